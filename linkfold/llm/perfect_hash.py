"""A minimal perfect hash over byte strings, using the hash-and-displace algorithm.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (2009).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier that mixes every input bit into the upper half of a 64-bit product.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class PerfectHash:
    """Maps n distinct keys to slots 0..n-1 without collisions, using one table lookup per key."""

    def __init__(self, keys: Sequence[bytes]):
        self._size = len(keys)
        hashes = _hashes(keys)
        if len(np.unique(hashes)) < max(1, self._size):
            raise ValueError(
                "A perfect hash needs at least one key, and keys that hash apart."
            )
        self._shifts = self._displace(hashes.tolist())
        self._numbers = np.argsort(self.slots(keys))
        self._keys = pa.array(keys, pa.large_binary()).take(self._numbers)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary occupied slot."""
        hashes = _hashes(keys)
        displacements = self._shifts[hashes % len(self._shifts)]
        displaced_slots = self._slot(hashes, displacements.astype(np.uint64)).astype(
            np.int64
        )
        return np.where(displacements < 0, ~displacements, displaced_slots)

    def find(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return each string's index in the original key sequence, or -1 if not found."""
        slots = self.slots(strings)
        is_match = pc.equal(
            self._keys.take(slots), pa.array(strings, pa.large_binary())
        )
        return np.where(
            is_match.to_numpy(zero_copy_only=False), self._numbers[slots], -1
        )

    def _slot(self, key_hash, displacement):
        return (
            ((key_hash ^ displacement) * _HASH_MULTIPLIER & 2**64 - 1) >> 32
        ) % self._size

    def _displace(self, hashes: list[int]) -> np.ndarray:
        """Find a displacement that maps each bucket to free slots, largest bucket first.

        Single-key buckets store the bitwise complement of their slot instead.
        """
        buckets = [[] for _ in range(self._size // 2 + 1)]
        for key_hash in hashes:
            buckets[key_hash % len(buckets)].append(key_hash)
        displacements = np.zeros(len(buckets), np.int32)
        free_slots = set(range(self._size))
        for bucket_id, bucket in sorted(
            enumerate(buckets), key=lambda item: -len(item[1])
        ):
            if len(bucket) == 1:
                displacements[bucket_id] = ~free_slots.pop()
                continue
            for displacement in count():
                slots = {self._slot(key_hash, displacement) for key_hash in bucket}
                if len(slots) == len(bucket) and slots <= free_slots:
                    break
            displacements[bucket_id] = displacement
            free_slots -= slots
        return displacements


def _hashes(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))
