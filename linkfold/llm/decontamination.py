"""Detection of benchmark passages in training documents, using one FM-index per shard.

Each task splits its documents into shards, indexes one shard at a time, runs a backward search for
every benchmark phrase and locates the matches. The corpus is never shuffled. The benchmark is
broadcast in size-bounded blocks, and each block's spans are merged with those of earlier blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from linkfold.llm.chunks import (
    CHUNK_BYTES,
    apply_in_chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    share,
)
from linkfold.llm.corpus import unused_column_name, text_or_empty, with_struct_fields
from linkfold.llm.fm_index import FMIndex
from linkfold.llm.words import NON_PUNCTUATION, SPANS_TYPE, Words
from linkfold.plans.ordering import with_offsets
from linkfold.plans.scratch import materialize

_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, contaminated boolean, spans {SPANS_TYPE}, item_ids array<string>"

# Document separator symbol, which never appears in a phrase. Word symbols start after it.
_SEPARATOR = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``contaminated``, the matched ``spans`` and sorted ``item_ids``.

    Words are ASCII-lowercased runs of digits, ASCII letters and non-ASCII characters. The phrases
    of a ``benchmark`` row (item_id, text) are its sliding windows of ``window_words`` words, or the
    whole text if it is shorter. A word inside any phrase match counts as a hit. A document is
    contaminated if it has any hits and they make up at least ``min_percent`` percent of its words.

    Null text is treated as empty in both inputs. Rows are searched independently, so document ids
    do not matter. Item ids are deduplicated; an item with a null id can match but is not listed.
    """
    annotated_df, struct_name = _with_contamination_struct(
        docs, benchmark, window_words, min_percent, shard_bytes, block_bytes
    )
    return with_struct_fields(annotated_df, col(struct_name)).drop(struct_name)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, leaving the rest unchanged."""
    annotated_df, struct_name = _with_contamination_struct(
        docs, benchmark, window_words, min_percent, shard_bytes, block_bytes
    )
    return annotated_df.filter(~col(struct_name)["contaminated"]).drop(struct_name)


def remove_contaminated_spans(annotated_df: DataFrame) -> DataFrame:
    """Add ``kept_text``, the text with matched spans removed, to a ``find_contamination`` result."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
        words = Words(texts, NON_PUNCTUATION)
        return {"kept_text": words.without(words.covered_by_spans(spans))}

    return with_struct_fields(
        annotated_df,
        apply_in_chunks(
            remove_spans, "kept_text string", text_or_empty(), col("spans")
        ),
    )


class _BenchmarkPhrases:
    """The phrases of a block of benchmark items, stored as ranges into one array of word ids."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words(items["text"].combine_chunks(), NON_PUNCTUATION, lower=True)
        self.codes, self.vocabulary = words.numbered()
        lengths = np.minimum(words.counts, window_words)
        phrase_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.items = offsets_to_segment_ids(lengths_to_offsets(phrase_counts))
        self.ends = ranges(words.offsets[:-1] + lengths, phrase_counts)
        self.lengths = lengths[self.items]
        self.item_ids = items["item_id"].combine_chunks()


def _with_contamination_struct(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_percent: float,
    shard_bytes: int,
    block_bytes: int,
) -> tuple[DataFrame, str]:
    """Return ``docs`` with the contamination results in a struct column, and that column's name."""
    if window_words < 1:
        raise ValueError(f"window_words must be at least 1, got {window_words}")
    struct_name = unused_column_name(docs)
    previous_matches = lit(None).cast(SPANS_TYPE), lit(None).cast("array<string>")
    for block_index, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if block_index:
            docs = materialize(docs)
            previous_matches = (col(struct_name)["spans"], col(struct_name)["item_ids"])
        block = share(docs.sparkSession, _BenchmarkPhrases(items, window_words))
        search = partial(_search_shard, block, min_percent)
        result_col = apply_in_chunks(
            search,
            _CONTAMINATION_SCHEMA,
            text_or_empty(),
            *previous_matches,
            chunk_bytes=shard_bytes,
        )
        docs = docs.withColumn(struct_name, result_col)
    return docs, struct_name


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the benchmark items as Arrow tables that exceed ``block_bytes`` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    size_expr = "16L + octet_length(text) + coalesce(octet_length(item_id), 0)"
    total_bytes = items.selectExpr(f"sum({size_expr})").first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    items_with_offsets = materialize(
        with_offsets(items.distinct(), {"offset": size_expr}, ["item_id", "text"])
    )
    for start in range(0, total_bytes, block_bytes):
        block = items_with_offsets.filter(
            col("offset").between(start, start + block_bytes - 1)
        ).toArrow()
        if block.num_rows:
            yield block


def _search_shard(
    block: Broadcast,
    min_percent: float,
    texts: pa.Array,
    spans: pa.Array,
    item_ids: pa.Array,
) -> dict:
    phrases: _BenchmarkPhrases = block.value
    words = Words(texts, NON_PUNCTUATION, lower=True)
    codes, vocabulary = words.numbered()
    positions = np.arange(len(words)) + words.rows
    shard = np.full(len(words) + len(texts), _SEPARATOR, np.int32)
    shard[positions] = codes + _SEPARATOR + 1
    index = FMIndex(shard)

    symbols = pc.add(
        pc.index_in(phrases.vocabulary, vocabulary), _SEPARATOR + 1
    ).fill_null(-1)
    low, counts = index.search(
        symbols.to_numpy()[phrases.codes], phrases.ends, phrases.lengths
    )
    # Identical phrases share an index range and length. Deduplicate so each is located only once.
    matched = np.flatnonzero(counts)
    _, first_indices, inverse_indices = np.unique(
        low[matched] << 32 | phrases.lengths[matched],
        return_index=True,
        return_inverse=True,
    )
    unique_phrases = matched[first_indices]
    match_phrase_ids = offsets_to_segment_ids(
        lengths_to_offsets(counts[unique_phrases])
    )
    starts = np.searchsorted(
        positions, index.locate(ranges(low[unique_phrases], counts[unique_phrases]))
    )

    hit_mask = words.covered_by(
        starts, starts + phrases.lengths[unique_phrases][match_phrase_ids]
    )
    hit_mask |= words.covered_by_spans(spans)
    n_hit = words.count(hit_mask)

    item_ids_by_phrase = [set() for _ in unique_phrases]
    for phrase_id, item_id in zip(
        inverse_indices, phrases.item_ids.take(phrases.items[matched]).to_pylist()
    ):
        item_ids_by_phrase[phrase_id].add(item_id)
    item_ids_by_row = [set(previous_ids or ()) for previous_ids in item_ids.to_pylist()]
    for pair_key in np.unique(
        words.rows[starts] * len(unique_phrases) + match_phrase_ids
    ).tolist():
        row, phrase_id = divmod(pair_key, len(unique_phrases))
        item_ids_by_row[row] |= item_ids_by_phrase[phrase_id]
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * words.counts),
        "spans": words.spans(hit_mask),
        "item_ids": [sorted(ids - {None}) for ids in item_ids_by_row],
    }
