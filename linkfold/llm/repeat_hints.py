"""Candidate generation for substring deduplication: ranges whose window fingerprints occur earlier.

Hints only route text to the reference shard that can verify it. Each chunk first deduplicates its
own windows, so a passage that appears in every document is shuffled once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from linkfold.llm.chunks import run_start_indices, run_start_mask, text_chunks
from linkfold.llm.packets import PACKET_SCHEMA, apply_per_bucket, pack, unpack
from linkfold.llm.words import Words

# Long documents are split into tiles of this many windows, which can go to different tasks.
TILE_WINDOWS = 4_096

# Odd multipliers of two independent rolling hashes: one fingerprints a window, one picks its bucket.
_NAMING = 0x9E3779B97F4A7C15
_PLACING = 0xC2B2AE3D27D4EB4F

# A window is (fingerprint, id, version, start); a repeat is (id, version, start) of it and its source.
_WINDOW_FIELDS, _REPEAT_FIELDS = 4, 6
_RANGE_COLUMNS = ["id", "version", "start", "end"]
_HINT_COLUMNS = [*_RANGE_COLUMNS, *(f"source_{name}" for name in _RANGE_COLUMNS)]


def find_repeat_hints(
    texts: DataFrame, window: int, text_bytes: int, chunk_bytes: int
) -> DataFrame:
    """Pair word ranges of (id, version, text) rows with the earlier ranges they may duplicate.

    Every window that also starts earlier is covered by a hint whose source range contains an
    earlier copy, unless 64-bit fingerprints collide within a bucket.
    """
    buckets = text_bytes // chunk_bytes + 1
    emit_packets = partial(
        _emit_window_packets, window=window, buckets=buckets, chunk_bytes=chunk_bytes
    )
    repeats = apply_per_bucket(
        texts.mapInArrow(emit_packets, PACKET_SCHEMA),
        buckets,
        partial(_match_bucket_windows, buckets),
        PACKET_SCHEMA,
    )
    schema = ", ".join(f"{name} long" for name in _HINT_COLUMNS)
    return apply_per_bucket(
        repeats, buckets, partial(_merge_consecutive_repeats, window), schema
    )


def _emit_window_packets(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, chunk_bytes):
        words = Words(chunk["text"])
        starts = words.window_starts(window)
        if not len(starts):
            continue
        codes, vocabulary = words.numbered()
        hashes = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(hashes, np.uint64, len(vocabulary))[codes]
        row_indices = words.rows[starts]
        key_columns = (
            chunk[name].to_numpy()[row_indices] for name in ("id", "version")
        )
        fingerprints = _rolling_hashes(hashes, window, _NAMING)[starts].view(np.int64)
        windows = np.vstack(
            [fingerprints, *key_columns, starts - words.offsets[row_indices]]
        )

        is_earliest, repeats = _find_repeats(windows)
        bucket_hashes = (
            _rolling_hashes(hashes, window, _PLACING)[starts[is_earliest]] >> 32
        )
        yield pack(windows.compress(is_earliest, axis=1), bucket_hashes % buckets)
        yield _pack_repeats(repeats, buckets)


def _rolling_hashes(hashes: np.ndarray, window: int, multiplier: int) -> np.ndarray:
    """Compute a polynomial hash of each window by recursively combining its halves' hashes."""
    if window == 1:
        return hashes * multiplier
    half = window // 2
    half_hashes = _rolling_hashes(hashes, half, multiplier)
    combined = half_hashes[:-half] * pow(multiplier, half, 2**64)
    combined += half_hashes[half:]
    return (
        (combined[:-1] + hashes[window - 1 :]) * multiplier if window % 2 else combined
    )


def _find_repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the earliest window per fingerprint, and the repeats with their sources."""
    order = np.argsort(windows[0])
    is_group_start = run_start_mask(windows[0][order])
    has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
    duplicate_indices = order[has_duplicate]
    group_ids = np.cumsum(is_group_start[has_duplicate]) - 1
    source_indices = _earliest_per_group(windows[1:], duplicate_indices, group_ids)
    is_earliest = np.ones(len(order), bool)
    is_earliest[duplicate_indices], is_earliest[source_indices] = False, True
    positions = windows[1:].take(duplicate_indices, axis=1)
    source_positions = windows[1:].take(source_indices[group_ids], axis=1)
    # Duplicate rows represent the same document, so exclude self-matches.
    return is_earliest, np.vstack([positions, source_positions]).compress(
        (positions != source_positions).any(axis=0), axis=1
    )


def _earliest_per_group(
    positions: np.ndarray, indices: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return the index with the smallest position in each run of ``group_ids``, without sorting."""
    for field in positions:
        values = field[indices]
        is_min = (
            values
            == np.minimum.reduceat(values, np.flatnonzero(run_start_mask(group_ids)))[
                group_ids
            ]
        )
        indices = indices[is_min]
        group_ids = group_ids[is_min]
    return indices[run_start_mask(group_ids)]


def _pack_repeats(repeats: np.ndarray, buckets: int) -> pa.RecordBatch:
    ids, versions, starts = repeats[:3].astype(np.uint64)
    bucket_hashes = (
        (ids + versions) * _NAMING + starts // TILE_WINDOWS
    ) * _PLACING >> 32
    return pack(repeats, bucket_hashes % buckets)


def _match_bucket_windows(buckets: int, packets: pa.Table) -> pa.Table:
    """Find repeats among a bucket's windows, and pass through those already found within chunks."""
    is_window = pc.equal(pc.binary_length(packets["widths"]), _WINDOW_FIELDS)
    _, repeats = _find_repeats(unpack(packets.filter(is_window), _WINDOW_FIELDS))
    repeat_packets = pa.table(_pack_repeats(repeats, buckets))
    return pa.concat_tables(
        [
            repeat_packets,
            packets.filter(pc.invert(is_window)).cast(repeat_packets.schema),
        ]
    )


def _document_sort_order(
    ids: np.ndarray, versions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return indices that group windows by document in start order, using a single sort key."""

    def dictionary_encode(values: np.ndarray) -> np.ndarray:
        return (
            pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)
        )

    document_codes = dictionary_encode(
        dictionary_encode(ids) << 32 | dictionary_encode(versions)
    )
    return np.argsort(document_codes << 32 | starts)


def _merge_consecutive_repeats(window: int, packets: pa.Table) -> pa.Table:
    """Merge consecutive repeats whose sources are in the same tile."""
    repeats = unpack(packets, _REPEAT_FIELDS)
    order = _document_sort_order(*repeats[:3])
    ids, versions, starts, *source_keys, source_starts = repeats.take(order, axis=1)
    is_run_start = run_start_mask(
        ids,
        versions,
        starts // TILE_WINDOWS,
        *source_keys,
        source_starts // TILE_WINDOWS,
    )
    is_run_start[1:] |= np.diff(starts) > 1
    run_starts = np.flatnonzero(is_run_start)

    def range_bounds(window_starts: np.ndarray) -> list[np.ndarray]:
        return [
            np.minimum.reduceat(window_starts, run_starts),
            np.maximum.reduceat(window_starts, run_starts) + window,
        ]

    run_keys = [ids[run_starts], versions[run_starts]]
    run_source_keys = [field[run_starts] for field in source_keys]
    return pa.table(
        [
            *run_keys,
            *range_bounds(starts),
            *run_source_keys,
            *range_bounds(source_starts),
        ],
        _HINT_COLUMNS,
    )
