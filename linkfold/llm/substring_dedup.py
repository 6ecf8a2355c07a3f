"""Substring deduplication: remove long passages seen earlier in a corpus, using suffix automata.

Matching every document against every shard of the corpus would take quadratic time, so fingerprints
first determine which passages belong in a reference shard, and which shard each candidate range
must be checked against (``find_repeat_hints``). Only the automata, which compare the actual words,
decide what is removed.

Shards are broadcast in descending order of load until the broadcast budget is used up, and their
candidates are matched without a shuffle. Candidates for any remaining shard are shuffled to it
instead, spread over as many replicas of that shard as its load requires.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    inline_outer,
    length,
    lit,
    octet_length,
    pmod,
    replace,
    struct,
    when,
    zeroifnull,
)

from linkfold.llm.chunks import (
    CHUNK_BYTES,
    apply_in_chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    share,
    text_chunks,
)
from linkfold.llm.corpus import document_key, text_or_empty, apply_decisions
from linkfold.llm.repeat_hints import TILE_WINDOWS, find_repeat_hints
from linkfold.llm.suffix_automaton import SuffixAutomaton
from linkfold.llm.words import SPANS_TYPE, Words
from linkfold.plans.buckets import shuffle_partition_count
from linkfold.plans.joins import broadcast_budget, lookup
from linkfold.plans.scratch import materialize, short_lived_shuffles, temporary_tables

_REMOVAL_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["id", "version", "start", "end"], pa.int64())
)
_REMOVAL_SCHEMA = ", ".join(f"{name} long" for name in _REMOVAL_ARROW_SCHEMA.names)

# Upper bound on a pickled shard's size per word, excluding its text: two states and three edges.
_AUTOMATON_BYTES_PER_WORD = 80
_MAX_BROADCAST_SHARDS = 1_000
# Amount of candidate text that one shard replica handles, in multiples of the shard size.
_LOAD_PER_REPLICA = 6


def dedup_substrings(
    docs: DataFrame,
    window_words: int = 20,
    shard_bytes: int = 512 << 10,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, the maximal removed ``spans`` and ``kept_text``.

    A word is removed if it is in a window of ``window_words`` words that also starts earlier: in a
    smaller ``doc_id``, or at an earlier position in the same text. Words are split on whitespace
    and compared exactly. The whitespace around a removed span is preserved.

    A null text has no words. Rows with the same id and text are one document and share its result.
    Different texts with the same id are ordered by a hash of the text. A null id sorts last.

    ``shard_bytes`` is the text size per automaton, which takes about 100 times that in memory.
    ``chunk_bytes`` is the text size that a task fingerprints at once, using about 30 times that.
    """
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, got {window_words}")
    has_unique_ids, text_bytes = docs.agg(
        count_distinct("doc_id") == count("*"),
        zeroifnull(F.sum(octet_length(text_or_empty()))),
    ).first()
    # When ids are unique, windows do not need a version to identify their document.
    key = document_key() | ({"version": lit(0).cast("long")} if has_unique_ids else {})
    texts = docs.withColumns(key).select(*key, text_or_empty().alias("text"))
    if not has_unique_ids:
        texts = texts.distinct()
    with temporary_tables() as keep, short_lived_shuffles(docs.sparkSession):
        hints = materialize(
            find_repeat_hints(texts, window_words, text_bytes, chunk_bytes)
        )
        passages = materialize(_build_passages(texts, hints))
        removals = _verify_candidates(passages, window_words, shard_bytes).groupBy(
            "id", "version"
        )
        spans = keep(removals.agg(collect_set(struct("start", "end")).alias("spans")))
    schema = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string"
    return apply_decisions(
        docs,
        spans,
        key,
        lambda decision: apply_in_chunks(
            _remove_spans, schema, text_or_empty(), decision["spans"]
        ),
    )


class _Passages:
    """Rows of (id, version, start, text) as one sequence, with a separator after each passage."""

    def __init__(self, rows: pa.RecordBatch):
        self._words = Words(rows["text"])
        self.codes, self.vocabulary = self._words.numbered()
        self.origins = np.vstack(
            [rows[name].to_numpy() for name in ("id", "version", "start")]
        )
        self.offsets = self._words.offsets[:-1] + np.arange(rows.num_rows)

    def sequence(self, symbols: np.ndarray, separator: int) -> np.ndarray:
        return np.insert(symbols, self._words.offsets[1:], separator)


def _to_corpus_positions(
    origins: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Map positions in a sequence of passages to (id, version, word index) in the corpus."""
    passage_indices = np.searchsorted(offsets, positions, "right") - 1
    corpus_positions = origins[:, passage_indices]
    corpus_positions[2] += positions - offsets[passage_indices]
    return corpus_positions


class ReferenceShard:
    """A suffix automaton over passages in corpus order, so first occurrences are the earliest."""

    _GAP, _UNKNOWN = -1, -2

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by(
            [(name, "ascending") for name in ("id", "version", "start")]
        )
        passages = _Passages(pa.concat_batches(rows.to_batches()))
        self._vocabulary = passages.vocabulary
        self._layout = passages.origins, passages.offsets
        self._automaton = SuffixAutomaton(passages.sequence(passages.codes, self._GAP))

    def removals(self, rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
        """Return the maximal spans of the passages whose windows start earlier in this shard."""
        passages = _Passages(rows)
        symbols = pc.index_in(passages.vocabulary, self._vocabulary).fill_null(
            self._UNKNOWN
        )
        query = passages.sequence(symbols.to_numpy()[passages.codes], self._UNKNOWN)
        lengths, first_ends = self._automaton.matching_statistics(query, window)

        ends = np.flatnonzero(lengths == window)
        candidate_positions = _to_corpus_positions(
            passages.origins, passages.offsets, ends
        )
        source_positions = _to_corpus_positions(*self._layout, first_ends[ends])
        is_later = np.zeros(len(ends), bool)
        for candidate_field, source_field in zip(
            candidate_positions[::-1], source_positions[::-1]
        ):
            is_later = np.where(
                candidate_field == source_field,
                is_later,
                candidate_field > source_field,
            )

        ids, versions, last_word_indices = candidate_positions[:, is_later]
        is_span_start = run_start_mask(ends[is_later] - np.arange(len(ids)))
        spans = (
            last_word_indices[is_span_start] + 1 - window,
            last_word_indices[np.roll(is_span_start, -1)] + 1,
        )
        return pa.record_batch(
            [ids[is_span_start], versions[is_span_start], *spans], _REMOVAL_ARROW_SCHEMA
        )


def _build_passages(texts: DataFrame, hints: DataFrame) -> DataFrame:
    """Return (id, version, start, tile, reference, text) for both hint sides, by source tile."""
    tile_expr = (
        f"xxhash64(source_id, source_version, source_start DIV {TILE_WINDOWS}) AS tile"
    )
    source_exprs = (
        f"source_{name} AS {name}" for name in ("id", "version", "start", "end")
    )
    references = _merge_overlapping_ranges(
        hints.selectExpr(*source_exprs, tile_expr)
    ).withColumn("reference", lit(True))
    candidates = hints.selectExpr(
        "id", "version", "start", "end", tile_expr, "false AS reference"
    )
    ranges_by_doc = (
        references.unionByName(candidates)
        .groupBy("id", "version")
        .agg(collect_list(struct("start", "end", "tile", "reference")).alias("ranges"))
    )
    schema = "quotes array<struct<start: long, tile: long, reference: boolean, text: binary>>"
    extracted = apply_in_chunks(
        _extract_passage_texts, schema, col("text"), col("ranges")
    )
    return (
        texts.join(ranges_by_doc, ["id", "version"])
        .select("id", "version", extracted.alias("quoted"))
        .select("id", "version", inline_outer("quoted.quotes"))
        .withColumn("text", col("text").cast("string"))
    )


def _extract_passage_texts(texts: pa.Array, wanted: pa.Array) -> dict:
    words = Words(texts)
    range_offsets = lengths_to_offsets(wanted.value_lengths().to_numpy())
    start, end, tile, reference = wanted.flatten().flatten()
    first_word_indices = (
        words.offsets[offsets_to_segment_ids(range_offsets)] + start.to_numpy()
    )
    text = words.phrases(first_word_indices, end.to_numpy() - start.to_numpy())
    field_names = ["start", "tile", "reference", "text"]
    passages = pa.StructArray.from_arrays([start, tile, reference, text], field_names)
    return {"quotes": pa.ListArray.from_arrays(range_offsets, passages)}


def _merge_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping ranges within each tile, so that a shard stores each source passage once."""
    tile_keys = ["id", "version", "tile"]
    tile_window = Window.partitionBy(*tile_keys).orderBy("start")
    previous_max_end = F.max("end").over(
        tile_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.groupBy(*tile_keys, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("apart", col("start") > previous_max_end)
        .withColumn("island", count_if("apart").over(tile_window))
        .groupBy(*tile_keys, "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("island")
    )


def _verify_candidates(passages: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Match every candidate passage against the shard that contains its source tile."""
    spark = passages.sparkSession
    total_bytes = F.sum(octet_length("text"))
    n_shards = (
        passages.filter("reference").agg(total_bytes).first()[0] or 0
    ) // shard_bytes + 1
    passages = passages.withColumn("shard", pmod("tile", lit(n_shards))).drop("tile")

    n_symbols = length("text") - length(replace("text", lit(" "))) + 2
    estimated_bytes = octet_length("text") + _AUTOMATON_BYTES_PER_WORD * n_symbols.cast(
        "long"
    )
    shard_stats = materialize(
        passages.groupBy("shard").agg(
            F.sum(when(col("reference"), estimated_bytes)).alias("weight"),
            F.sum(when(~col("reference"), octet_length("text"))).alias("demand"),
        )
    )
    hot_shards = shard_stats.orderBy(desc("demand"), "shard").take(
        _MAX_BROADCAST_SHARDS
    )
    cumulative_bytes = accumulate(row.weight for row in hot_shards)
    broadcast_shard_ids = [
        row.shard
        for row, total in zip(hot_shards, cumulative_bytes)
        if total <= broadcast_budget(spark)
    ]
    is_broadcast = col("shard").isin(broadcast_shard_ids)

    replica_count_expr = f"ceil(demand / {_LOAD_PER_REPLICA * shard_bytes}) AS copies"
    shuffle_passages = lookup(
        passages.filter(~is_broadcast), shard_stats, "shard", replica_count_expr
    )
    return _match_by_broadcast(passages.filter(is_broadcast), window).union(
        _match_by_shuffle(shuffle_passages, window)
    )


def _match_by_broadcast(passages: DataFrame, window: int) -> DataFrame:
    spark = passages.sparkSession
    references = passages.filter("reference")
    candidates = passages.filter("NOT reference")

    def build_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        pickled = cloudpickle.dumps(ReferenceShard(rows))
        return pa.table({"shard": [key[0].as_py()], "built": [pickled]})

    grouped = references.repartition(shuffle_partition_count(spark), "shard").groupBy(
        "shard"
    )
    pickled_shards = grouped.applyInArrow(
        build_shard, "shard long, built binary"
    ).collect()
    match_batches = partial(
        _match_passage_batches, shards=share(spark, dict(pickled_shards)), window=window
    )
    return candidates.sortWithinPartitions("shard").mapInArrow(
        match_batches, _REMOVAL_SCHEMA
    )


def _match_passage_batches(
    batches: Iterable[pa.RecordBatch], shards: Broadcast, window: int
) -> Iterator[pa.RecordBatch]:
    """Match passages that are sorted by shard, deserializing one automaton at a time."""
    current_shard_id, shard = None, None
    for chunk in text_chunks(batches):
        shard_ids = chunk["shard"].to_numpy()
        starts = np.flatnonzero(run_start_mask(shard_ids)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(shard_ids)]):
            if shard_ids[start] != current_shard_id:
                current_shard_id = shard_ids[start]
                shard = pickle.loads(shards.value[shard_ids[start]])
            yield shard.removals(chunk[start:stop], window)


def _match_by_shuffle(passages: DataFrame, window: int) -> DataFrame:
    def match_shard(rows: pa.Table) -> pa.Table:
        shard = ReferenceShard(rows.filter(rows["reference"]))
        candidates = (
            rows.filter(pc.invert(rows["reference"])).combine_chunks().to_batches()
        )
        removals = [shard.removals(chunk, window) for chunk in text_chunks(candidates)]
        return pa.Table.from_batches(removals, _REMOVAL_ARROW_SCHEMA)

    all_replicas = "sequence(0L, copies - 1)"
    assigned_replica = "pmod(xxhash64(id, version, start), copies)"
    return (
        passages.selectExpr(
            "*",
            f"explode(IF(reference, {all_replicas}, array({assigned_replica}))) AS copy",
        )
        .repartition(shuffle_partition_count(passages.sparkSession), "shard", "copy")
        .groupBy("shard", "copy")
        .applyInArrow(match_shard, _REMOVAL_SCHEMA)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    words = Words(texts)
    is_removed = words.covered_by_spans(spans)
    return {
        "n_words": words.counts,
        "n_removed": words.count(is_removed),
        "spans": words.spans(is_removed),
        "kept_text": words.without(is_removed),
    }
