"""Utilities for packed token ids and piecewise text encoding with a bounded cache."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkfold.llm.chunks import binary_array, to_byte_buffer, concat_segments

# Packed ids are contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_PIECE_LENGTH = 48
_POSITION_WEIGHTS = np.random.default_rng(0).integers(2**62, size=_MAX_PIECE_LENGTH)


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def ids_column_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def id_counts(packed: pa.Array) -> np.ndarray:
    return np.diff(to_byte_buffer(packed)[1]) // ID_TYPE.itemsize


def unpack_ids(packed: pa.Array) -> pa.Array:
    """Convert packed ids to lists of integers."""
    data, offsets = to_byte_buffer(packed)
    return pa.ListArray.from_arrays(offsets // ID_TYPE.itemsize, data.view("<i4"))


class _ByteStrings:
    """An append-only list of byte strings with no per-element Python object overhead."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("q", [0])

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_byte_buffer(values)
        self._offsets.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.tobytes()

    def take(self, rows: np.ndarray) -> pa.Array:
        data = np.frombuffer(self._data, np.uint8)
        offsets = np.frombuffer(self._offsets, np.int64)
        return binary_array(data, offsets).take(rows)


class PieceCache:
    """Caches the packed ids of up to ``capacity`` short pieces of text.

    The cache is part of a broadcast tokenizer, so a Python worker reuses it across tasks. Once
    full, it stops adding entries, since the pieces seen first in a corpus tend to be the most
    frequent. Lookups match on hash and then on value, so a collision only causes a cache miss.
    """

    def __init__(self, capacity: int = 1_000_000):
        self._capacity = capacity
        self._pieces = _ByteStrings()
        self._ids = _ByteStrings()
        self._sorted_hashes = np.empty(0, np.int64)
        self._rows = np.empty(0, np.int32)

    def encode(
        self,
        pieces: pa.Array,
        offsets: np.ndarray,
        encode_misses: Callable[[list[bytes]], Iterable[bytes]],
    ) -> pa.Array:
        """Return the packed ids of each text, whose ``pieces`` are delimited by ``offsets``."""
        dict_encoded = pc.dictionary_encode(pieces)
        distinct = dict_encoded.dictionary
        hashes = _hashes(dict_encoded.dictionary)
        hash_order = np.argsort(hashes)
        rows = self._find(distinct.take(hash_order), hashes[hash_order])
        hits = hash_order[rows >= 0]
        misses = hash_order[rows < 0]

        new_pieces = distinct.take(misses)
        encoded = encode_misses(new_pieces.to_numpy(zero_copy_only=False).tolist())
        new_ids = pa.array(encoded, pa.large_binary())
        ids = pa.concat_arrays([self._ids.take(rows[rows >= 0]), new_ids])
        self._remember(new_pieces, hashes[misses], new_ids)

        positions = np.empty(len(distinct), np.int32)
        positions[np.concatenate([hits, misses])] = np.arange(len(distinct))
        return concat_segments(ids.take(positions).take(dict_encoded.indices), offsets)

    def _find(self, pieces: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache row of each piece, or -1 for a miss."""
        rows = np.full(len(pieces), -1)
        slots = np.searchsorted(self._sorted_hashes, hashes)
        candidates = np.flatnonzero(slots < len(self._rows))
        candidates = candidates[
            self._sorted_hashes[slots[candidates]] == hashes[candidates]
        ]
        cached_rows = self._rows[slots[candidates]]
        is_match = pc.equal(
            self._pieces.take(cached_rows), pieces.take(candidates)
        ).to_numpy(zero_copy_only=False)
        rows[candidates[is_match]] = cached_rows[is_match]
        return rows

    def _remember(
        self, pieces: pa.Array, sorted_hashes: np.ndarray, ids: pa.Array
    ) -> None:
        cacheable = np.flatnonzero(
            np.diff(to_byte_buffer(pieces)[1]) <= _MAX_PIECE_LENGTH
        )
        to_insert = cacheable[: self._capacity - len(self._rows)]
        if not len(to_insert):
            return
        slots = np.searchsorted(self._sorted_hashes, sorted_hashes[to_insert])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, slots, sorted_hashes[to_insert]
        )
        self._rows = np.insert(
            self._rows, slots, len(self._rows) + np.arange(len(to_insert))
        )
        self._pieces.extend(pieces.take(to_insert))
        self._ids.extend(ids.take(to_insert))


def _hashes(pieces: pa.Array) -> np.ndarray:
    """Hash each piece as its length plus a randomly weighted sum of its leading bytes."""
    data, offsets = to_byte_buffer(pieces)
    lengths = np.diff(offsets)
    hashes = lengths.copy()
    remaining = np.arange(len(pieces))
    for position, weight in enumerate(_POSITION_WEIGHTS):
        remaining = remaining[lengths[remaining] > position]
        hashes[remaining] += data[offsets[remaining] + position] * weight
    return hashes
