"""Document scoring with a class-based n-gram language model.

P(word | history) = P(class | previous classes) * P(word | class). Tokens are ASCII-lowercased
words, plus one end token per text. All counts are exact and cover the full training set.

Classes are assigned to *units*. Every word that meets the minimum count gets a dedicated unit, with
no limit on the number of such words. Rarer words have too little context to cluster, so they share
a unit by suffix, which also gives unseen words a class. The units and counts of the most common
words form a bounded lookup table that is broadcast. All other words are resolved with a join, which
therefore excludes the skewed keys. Tasks receive the class assignments as an array indexed by unit
id, which takes one byte per unit for fewer than 256 classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    length,
    log10,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from linkfold.llm.chunks import (
    binary_array,
    apply_in_chunks,
    to_byte_buffer,
    lengths_to_offsets,
    ranges,
    share,
    text_chunks,
)
from linkfold.llm.corpus import text_or_empty
from linkfold.llm.exchange_clustering import BucketLayout, cluster_units
from linkfold.llm.packets import PACKET_SCHEMA
from linkfold.llm.words import Words
from linkfold.plans.ordering import with_offsets
from linkfold.plans.scratch import (
    materialize,
    row_count,
    short_lived_shuffles,
    temporary_tables,
)

# Additive smoothing pseudocount, applied to every known word and to one unknown word.
SMOOTHING = 0.5

_BOUNDARY_UNIT = 0
_ENDING_BYTES, _ENDING_UNITS = 3, 1021
# In bytes. Longer words are always resolved with a join, which bounds the size of the broadcast.
_MAX_COMMON_WORD_LENGTH = 100
_TOKENS_PER_COUNT_BATCH = 4_000_000


@dataclass(frozen=True)
class Lexicon:
    """The most common words by descending count; the first ``own_units`` have dedicated units.

    Unit ids are assigned in this order: the boundary, the ``head_words``, the suffixes, the
    remaining dedicated units, and the ``joined_units`` of words that are not in the lexicon.
    """

    words: pa.Array
    counts: np.ndarray
    head_words: int
    own_units: int
    joined_units: int

    @property
    def head_units(self) -> int:
        return 1 + self.head_words + _ENDING_UNITS

    @property
    def units(self) -> int:
        return 1 + self.own_units + _ENDING_UNITS + self.joined_units

    @property
    def unit_type(self) -> np.dtype:
        return np.min_scalar_type(self.units)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count, or its suffix unit and 0 if not in the lexicon."""
        indices = pc.index_in(words.cast(self.words.type), self.words)
        indices = indices.fill_null(len(self.words)).to_numpy()
        data, offsets = to_byte_buffer(words)
        suffix = np.zeros(len(words), np.int64)
        for i in range(1, _ENDING_BYTES + 1):
            suffix = suffix << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        word_unit = indices + _ENDING_UNITS * (indices >= self.head_words)
        unit = np.where(
            indices < self.own_units,
            word_unit,
            self.head_words + suffix % _ENDING_UNITS,
        )
        return 1 + unit, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based n-gram model.

    ``word_counts`` is a materialized (word, count, unit) table of all training words. Its ``unit``
    is null where the lexicon lookup already returns the correct unit.
    """

    word_counts: DataFrame
    lexicon: Broadcast
    class_of_unit: np.ndarray
    transitions: np.ndarray
    class_masses: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score, perplexity) for every row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a
        smoothed unigram model. ``n_known`` counts the tokens seen in training. A null or empty text
        consists of the end token only. Rows are scored independently, so ids may be null or
        duplicated. Other input columns are dropped.
        """
        log_masses = np.log10(self.class_masses)
        unit_type = self.lexicon.value.unit_type
        score_chunk = partial(
            _score_chunk, unit_type, self.class_of_unit, self.transitions, log_masses
        )
        sums = apply_in_chunks(
            score_chunk, "n_tokens long, classes double", col("text"), col("own")
        )
        log_count_sum = col("words") + math.log10(self.texts + SMOOTHING)
        total_mass = self.tokens + SMOOTHING * (self.distinct_tokens + 1)
        return (
            _encode_documents(docs, self.lexicon, self.word_counts, "doc_id")
            .withColumn("sums", sums)
            .select(
                "doc_id",
                "sums.n_tokens",
                (col("n_known") + int(self.texts > 0)).alias("n_known"),
                (log_count_sum - col("sums.n_tokens") * math.log10(total_mass)).alias(
                    "base_score"
                ),
                (log_count_sum + col("sums.classes")).alias("score"),
            )
            .withColumn("perplexity", expr("power(10, -score / n_tokens)"))
        )


def fit_class_model(
    docs: DataFrame,
    order: int = 3,
    classes: int = 64,
    head_words: int = 8_000,
    common_words: int = 250_000,
    min_unit_count: int = 10,
    tolerance: float = 1e-3,
) -> ClassModel:
    """Fit a model on the full ``text`` of every row. Scores stay finite even if ``docs`` is empty.

    Every word seen at least ``min_unit_count`` times is clustered as a dedicated unit: up to
    ``head_words`` of the most frequent sequentially, and the rest in parallel. ``common_words``
    limits the number of broadcast words and does not affect scores. Clustering stops when a sweep
    gains less than ``tolerance`` nats per token.
    """
    if order < 1 or classes < 2 or classes**order > 2**24:
        raise ValueError(
            "The model needs order >= 1, classes >= 2 and classes**order <= 2**24."
        )
    texts = docs.select(text_or_empty().alias("text"))
    word_counts = materialize(
        _sum_counts(texts.mapInArrow(_count_words, "word binary, count long"))
    )
    max_lexicon_size = max(common_words, head_words)
    lexicon, word_counts = _vocabulary(
        word_counts, max_lexicon_size, head_words, min_unit_count
    )
    lexicon_bc = share(docs.sparkSession, lexicon)
    total_words = word_counts.agg(F.sum("count")).first()[0] or 0
    layout = BucketLayout(lexicon.head_units, lexicon.units, total_words)

    with short_lived_shuffles(docs.sparkSession), temporary_tables():
        with temporary_tables() as keep:
            encoded_df = _encode_documents(
                texts, lexicon_bc, word_counts.filter("unit IS NOT NULL")
            )
            encoded_df = keep(encoded_df.select("text", "own"))
        count_ngrams = partial(_count_ngrams, lexicon.unit_type)
        bigrams = encoded_df.mapInArrow(
            partial(count_ngrams, None, lexicon.units, 2, layout.packets), PACKET_SCHEMA
        )
        class_of_unit = cluster_units(
            bigrams, layout, _initial_classes(lexicon, classes), classes, tolerance
        )

        count_class_ngrams = partial(
            count_ngrams, class_of_unit, classes, order, _emit_ngram_counts
        )
        ngrams = _sum_counts(
            encoded_df.mapInArrow(count_class_ngrams, "ngram long, count long")
        )
        ngrams = _to_dense_counts(ngrams, classes**order).reshape((classes,) * order)
    n_texts = int(ngrams[..., _BOUNDARY_UNIT].sum())
    count_members = partial(
        _count_class_members, lexicon=lexicon_bc, class_of_unit=class_of_unit
    )
    member_counts = _to_dense_counts(
        _sum_counts(word_counts.mapInArrow(count_members, "class long, count long")),
        classes,
    )
    masses = ngrams.reshape(-1, classes).sum(0) + SMOOTHING * (member_counts + 1)
    totals = n_texts, int(ngrams.sum()), int(member_counts.sum()) + (n_texts > 0)
    return ClassModel(
        word_counts,
        lexicon_bc,
        class_of_unit,
        _estimate_transition_probs(ngrams),
        masses,
        *totals,
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.columns[0]).agg(F.sum("count").alias("count"))


def _to_dense_counts(counts: DataFrame, size: int) -> np.ndarray:
    """Collect a (key, count) table with integer keys below ``size`` into a dense array."""
    keys, totals = (column.to_numpy() for column in counts.toArrow().columns)
    return np.bincount(keys, totals, size)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words, counts = pc.value_counts(
            Words(chunk["text"], lower=True).values()
        ).flatten()
        yield pa.record_batch({"word": words.cast("binary"), "count": counts})


def _vocabulary(
    word_counts: DataFrame, max_size: int, head_words: int, min_unit_count: int
) -> tuple[Lexicon, DataFrame]:
    """Return the lexicon, and ``word_counts`` with a ``unit`` for each frequent word outside it.

    Cutoffs never split words with equal counts, so a histogram finds them without sorting the words.
    """
    is_short = length("word") <= _MAX_COMMON_WORD_LENGTH
    histogram = word_counts.filter(is_short).groupBy("count").agg(count("*"))
    histogram = histogram.orderBy(desc("count")).take(max_size)
    frequencies, words_per_frequency = np.array(histogram, np.int64).reshape(-1, 2).T
    cumulative_words = np.cumsum(words_per_frequency)
    min_common_count = frequencies[cumulative_words <= max_size].min(
        initial=np.iinfo(np.int64).max
    )
    is_common = is_short & (col("count") >= int(min_common_count))
    common_table = word_counts.filter(is_common).toArrow()
    common_table = common_table.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = common_table["word"].combine_chunks()
    counts = common_table["count"].to_numpy()
    n_head_words = cumulative_words[
        (cumulative_words <= head_words) & (frequencies >= min_unit_count)
    ].max(initial=0)
    n_word_units = int(np.count_nonzero(counts >= min_unit_count))

    # Continue numbering in lexicon order, so a word's unit id does not depend on the lexicon size.
    needs_join = ~is_common & (col("count") >= min_unit_count)
    overflow_df = word_counts.filter(needs_join).withColumns(
        {"is_long": ~is_short, "rank": -col("count")}
    )
    overflow_df = with_offsets(
        overflow_df, {"place": "1L"}, ["is_long", "rank", "word"]
    )
    unit = col("place") + (1 + n_word_units + _ENDING_UNITS)
    overflow_df = materialize(overflow_df.select("word", "count", unit.alias("unit")))
    word_counts = word_counts.filter(~needs_join).unionByName(
        overflow_df, allowMissingColumns=True
    )
    return (
        Lexicon(words, counts, int(n_head_words), n_word_units, row_count(overflow_df)),
        word_counts,
    )


def _initial_classes(lexicon: Lexicon, classes: int) -> np.ndarray:
    """Seed one class with each of the most frequent words; put all other units in the last class."""
    suffix_start = 1 + lexicon.head_words
    tail_start = lexicon.head_units
    ranked_units = chain(
        range(suffix_start),
        range(tail_start, lexicon.units),
        range(suffix_start, tail_start),
    )
    class_of_unit = np.full(lexicon.units, classes - 1, np.min_scalar_type(classes))
    for class_id, unit in zip(range(classes), ranked_units):
        class_of_unit[unit] = class_id
    return class_of_unit


def _encode_documents(
    docs: DataFrame, lexicon: Broadcast, word_counts: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Encode each ``text`` as packed unit ids, which ``_unpack_units`` merges with its ``own`` list.

    ``n_known`` counts the words found in the lexicon or in ``word_counts``, and ``words`` sums the
    log10 of all smoothed counts. Both exclude the end token.
    """
    schema = "text binary, n_known long, words double, rare array<struct<place: int, word: binary>>"
    encoded_col = apply_in_chunks(
        partial(_encode_chunk, lexicon), schema, text_or_empty()
    )
    encoded_df = materialize(
        docs.select(*passthrough_cols, encoded_col.alias("coded")).select(
            *passthrough_cols, "coded.*", monotonically_increasing_id().alias("row")
        )
    )
    unit_override = when(col("unit").isNotNull(), struct("place", "unit"))
    rare_stats_df = (
        encoded_df.select("row", inline("rare"))
        .join(word_counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_words"),
            collect_list(unit_override).alias("own"),
        )
    )
    return encoded_df.join(rare_stats_df, "row", "left").select(
        *passthrough_cols,
        "text",
        "own",
        (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
        (col("words") + zeroifnull("rare_words")).alias("words"),
    )


def _encode_chunk(lexicon: Broadcast, texts: pa.Array) -> dict:
    """Compute each text's unit ids and totals, treating ``rare`` (non-lexicon) words as unseen."""
    words = Words(texts, lower=True)
    codes, vocabulary = words.numbered()
    units, counts = lexicon.value.look_up(vocabulary)
    units = _append_end_tokens(
        units.astype(lexicon.value.unit_type)[codes], words, _BOUNDARY_UNIT
    )
    rare_indices = np.flatnonzero(counts[codes] == 0)
    rare_offsets = np.searchsorted(rare_indices, words.offsets)
    rare_entries = [
        rare_indices - words.offsets[words.rows[rare_indices]],
        vocabulary.take(codes[rare_indices]),
    ]
    rare_entries = pa.StructArray.from_arrays(rare_entries, ["place", "word"])
    return {
        "text": binary_array(
            units.view(np.uint8), units.itemsize * lengths_to_offsets(words.counts + 1)
        ),
        "n_known": words.counts - np.diff(rare_offsets),
        "words": np.bincount(
            words.rows, np.log10(counts + SMOOTHING)[codes], len(texts)
        ),
        "rare": pa.ListArray.from_arrays(rare_offsets, rare_entries),
    }


def _unpack_units(
    texts: pa.Array, own: pa.Array, unit_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unit id, with the ``own`` overrides applied, and each text's length."""
    data, offsets = to_byte_buffer(texts)
    units = data.view(unit_type).astype(np.int64)
    offsets = offsets // unit_type.itemsize
    positions, joined_units = (column.to_numpy() for column in own.flatten().flatten())
    units[
        np.repeat(offsets[:-1], own.value_lengths().fill_null(0).to_numpy()) + positions
    ] = joined_units
    return units, np.diff(offsets)


def _append_end_tokens(values: np.ndarray, words: Words, end_value) -> np.ndarray:
    """Convert per-word values to per-token values by inserting ``end_value`` after each text."""
    return np.insert(values, words.offsets[1:], end_value)


def _encode_ngrams(
    symbols: np.ndarray, lengths: np.ndarray, base: int, order: int
) -> np.ndarray:
    """Encode the n-gram ending at each token as an integer, left-padding texts with boundaries."""
    symbols, positions = symbols.astype(np.int64, copy=False), ranges(
        np.zeros_like(lengths), lengths
    )
    return sum(
        np.roll(symbols, lag) * (positions >= lag) * base**lag for lag in range(order)
    )


def _count_ngrams(
    unit_type: np.dtype,
    class_of_unit: np.ndarray | None,
    base: int,
    order: int,
    emit: Callable[[np.ndarray, np.ndarray], Iterator[pa.RecordBatch]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit partial counts of class n-grams, or of unit n-grams if ``class_of_unit`` is None."""
    buffer = []
    for chunk in text_chunks(batches):
        units, lengths = _unpack_units(chunk["text"], chunk["own"], unit_type)
        symbols = units if class_of_unit is None else class_of_unit[units]
        buffer.append(
            _encode_ngrams(symbols, lengths, base, order).astype(
                np.min_scalar_type(base**order)
            )
        )
        if sum(map(len, buffer)) >= _TOKENS_PER_COUNT_BATCH:
            partial_counts = np.unique(np.concatenate(buffer), return_counts=True)
            buffer = []
            yield from emit(*partial_counts)
    if buffer:
        yield from emit(*np.unique(np.concatenate(buffer), return_counts=True))


def _emit_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    yield pa.record_batch({"ngram": ngrams.astype(np.int64), "count": counts})


def _count_class_members(
    batches: Iterable[pa.RecordBatch], lexicon: Broadcast, class_of_unit: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = pc.coalesce(
            batch["unit"], pa.array(lexicon.value.look_up(batch["word"])[0])
        )
        member_counts = np.bincount(class_of_unit[units.to_numpy()])
        yield pa.record_batch(
            {"class": np.arange(len(member_counts)), "count": member_counts}
        )


def _estimate_transition_probs(ngrams: np.ndarray) -> np.ndarray:
    """Estimate P(class | history), using the next lower order as a Dirichlet prior at each order."""
    n_classes = ngrams.shape[-1]
    prior_strength = 2 * n_classes
    probs = np.full(n_classes, 1 / n_classes)
    for n_summed_axes in reversed(range(ngrams.ndim)):
        counts = ngrams.sum(tuple(range(n_summed_axes)))
        probs = (counts + prior_strength * probs) / (
            counts.sum(-1, keepdims=True) + prior_strength
        )
    return probs


def _score_chunk(
    unit_type: np.dtype,
    class_of_unit: np.ndarray,
    transitions: np.ndarray,
    log_masses: np.ndarray,
    texts: pa.Array,
    own: pa.Array,
) -> dict:
    """Return each text's token count and the class-dependent part of its score."""
    units, lengths = _unpack_units(texts, own, unit_type)
    token_classes = class_of_unit[units]
    probs = transitions.take(
        _encode_ngrams(token_classes, lengths, len(log_masses), transitions.ndim)
    )
    token_scores = np.log10(probs) - log_masses[token_classes]
    return {
        "n_tokens": lengths,
        "classes": np.add.reduceat(token_scores, lengths_to_offsets(lengths)[:-1]),
    }
