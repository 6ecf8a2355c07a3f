"""Deduplicate lines shared by many documents by sorting their hashes.

Only 128-bit line hashes with their document and position are sorted. The result is a compressed
bitmap per document of the lines to keep.

Hashes are streamed in two passes, ordered by hash, document and position. The first pass runs
map-side and marks a line as dropped in every document after the first ``min_documents``, so even a
line present in all documents shuffles only a few rows per task. The second pass is
range-partitioned by hash and resolves the rest. Each pass buffers only the top-ranked documents of
one hash.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    desc,
    length,
    lit,
    posexplode_outer,
    split,
    translate,
)

from linkfold.llm.chunks import apply_in_chunks, run_start_indices, run_start_mask
from linkfold.llm.corpus import (
    SMALLEST_ID,
    WHITESPACE,
    document_key,
    text_or_empty,
    apply_decisions,
)
from linkfold.plans.scratch import materialize, temporary_tables

_OCCURRENCE_SCHEMA = "high long, low long, id long, version long, position int"


def dedup_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` (before deduplication) and ``n_dropped``.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. A line of at least ``min_length`` code points that appears in at least ``min_documents``
    documents is kept only in the one with the largest ``doc_id``, which retains every occurrence.

    Null or empty text counts as one empty line. Rows with the same ID and text count as one
    document and get the same result. Different texts with the same ID are separate documents,
    ordered by text hash. Null IDs sort before all others.
    """
    return apply_keep_bitmaps(docs, line_keep_bitmaps(docs, min_length, min_documents))


def remove_shared_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Replace ``text`` with the lines ``dedup_lines`` keeps, preserving all rows and columns."""
    return _apply_bitmaps(
        docs, line_keep_bitmaps(docs, min_length, min_documents), "text string"
    )


def line_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return a materialized (id, version, keep_bitmap) table of documents with dropped lines.

    The bitmap is zlib-compressed and has one bit per line, set if the line is kept. Lines beyond
    the end of the bitmap are kept.
    """
    if min_documents < 1:
        raise ValueError(f"min_documents must be at least 1, got {min_documents}")
    with temporary_tables() as persist_result:
        local_ranks = materialize(
            _rank_occurrences(_line_occurrences(docs, min_length), min_documents)
        )
        candidates = local_ranks.filter(col("rank") < min_documents).drop(
            "rank", "holders"
        )
        global_ranks = _rank_occurrences(
            candidates.repartitionByRange("high", "low"), min_documents
        )
        duplicates = local_ranks.filter(col("rank") >= min_documents).union(
            global_ranks.filter((col("rank") > 0) & (col("holders") >= min_documents))
        )
        positions = duplicates.groupBy("id", "version").agg(
            collect_set("position").alias("dropped")
        )
        return persist_result(
            positions.mapInArrow(
                _build_bitmaps, "id long, version long, keep_bitmap binary"
            )
        )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply bitmaps from ``line_keep_bitmaps``. Text modified since then is left unfiltered."""
    return _apply_bitmaps(
        docs, bitmaps, "n_lines long, n_dropped long, kept_text string"
    )


def _apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, schema: str) -> DataFrame:
    return apply_decisions(
        docs,
        bitmaps,
        document_key(SMALLEST_ID),
        lambda decision: apply_in_chunks(
            _filter_lines, schema, text_or_empty(), decision["keep_bitmap"]
        ),
    )


def _line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    key_columns = [
        column.alias(name) for name, column in document_key(SMALLEST_ID).items()
    ]
    stripped = btrim("line", lit(WHITESPACE))
    normalized = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return (
        docs.select(*key_columns, split(text_or_empty(), "\n").alias("lines"))
        .select("id", "version", posexplode_outer("lines").alias("position", "line"))
        .filter(length(stripped) >= min_length)
        .withColumn("line", normalized)
        .selectExpr(
            "xxhash64(1, line) high",
            "xxhash64(2, line) low",
            "id",
            "version",
            "position",
        )
    )


def _rank_occurrences(occurrences: DataFrame, min_documents: int) -> DataFrame:
    sorted_df = occurrences.sortWithinPartitions(
        "high", "low", desc("id"), "version", "position"
    )
    rank_partition = partial(_rank_documents_per_hash, min_documents=min_documents)
    return sorted_df.mapInArrow(
        rank_partition, f"{_OCCURRENCE_SCHEMA}, rank long, holders long"
    )


def _rank_documents_per_hash(
    batches: Iterable[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Add each document's ``rank`` within a hash and the hash's document count, ``holders``.

    Both are exact up to ``min_documents``, which is enough to decide whether to drop a line.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches(
            [*(prev.select(batch.schema.names) for prev in pending), batch]
        )
        # Drop duplicate rows, which would otherwise accumulate in the pending buffer.
        rows = rows.filter(
            run_start_mask(*(column.to_numpy() for column in rows.columns))
        )
        high, low, ids, versions = (column.to_numpy() for column in rows.columns[:4])
        is_new_hash = run_start_mask(high, low)
        is_new_doc = is_new_hash | run_start_mask(ids, versions)
        hash_run = np.cumsum(is_new_hash)
        doc_run = np.cumsum(is_new_doc)
        rank = doc_run - doc_run[run_start_indices(is_new_hash)]
        rows = rows.append_column("rank", pa.array(rank))
        rows = rows.append_column(
            "holders", pa.array(np.bincount(hash_run[is_new_doc])[hash_run])
        )
        is_pending = (hash_run == hash_run[-1]) & (rank < min_documents)
        pending = [rows.filter(is_pending)]
        yield rows.filter(~is_pending)
    yield from pending


def _build_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = [
            _compress_bitmap(positions.values.to_numpy())
            for positions in batch["dropped"]
        ]
        documents = batch.drop_columns("dropped")
        yield documents.append_column("keep_bitmap", pa.array(bitmaps, "binary"))


def _compress_bitmap(dropped_positions: np.ndarray) -> bytes:
    return zlib.compress(~np.packbits(np.bincount(dropped_positions) > 0))


def _decompress_bitmap(bitmap: bytes, line_count: int) -> np.ndarray:
    return (
        np.unpackbits(
            ~np.frombuffer(zlib.decompress(bitmap), np.uint8), count=line_count
        )
        == 0
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> dict:
    line_counts = []
    dropped_counts = []
    kept_texts = []
    for text, bitmap in zip(texts.cast("binary").to_pylist(), bitmaps.to_pylist()):
        lines = text.split(b"\n")
        kept_lines = (
            list(compress(lines, _decompress_bitmap(bitmap, len(lines))))
            if bitmap
            else lines
        )
        line_counts.append(len(lines))
        dropped_counts.append(len(lines) - len(kept_lines))
        kept_texts.append(b"\n".join(kept_lines))
    result = pa.array(kept_texts, "binary")
    return {
        "n_lines": line_counts,
        "n_dropped": dropped_counts,
        "kept_text": result,
        "text": result,
    }
