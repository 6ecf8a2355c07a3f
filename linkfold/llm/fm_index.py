"""An FM-index over one shard's word IDs, supporting batched phrase searches.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000).
"""

from __future__ import annotations

import numpy as np

from linkfold.llm.chunks import lengths_to_offsets, run_start_mask


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, pos: np.ndarray) -> np.ndarray:
        return (self._words[pos >> 6] >> (pos & 63).astype(np.uint64) & 1).astype(bool)

    def rank(self, pos: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (pos & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[pos >> 6] + np.bitwise_count(
            self._words[pos >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree in the pointerless wavelet matrix layout, with one bit vector per level.

    The root splits on the least significant bit, so symbols are sorted after the last level. A
    traversal therefore ends at the number of smaller symbols plus the rank of the queried symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, pos: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before ``pos``.

        ``symbols`` defaults to the symbols stored at ``pos``.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(pos)
            go_right = bits[pos] if symbols is None else symbols >> level & 1
            pos = np.where(go_right, bits.zeros + ones, pos - ones)
        return pos


class FMIndex:
    """An FM-index over positive symbols that samples every ``sample_every``-th text position."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self._last_column = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes % sample_every == 0
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each ``symbols[end - length:end]``.

        A negative symbol represents one that does not occur in the text.
        """
        row_ranges = np.tile([[0], [self._size]], len(ends))
        active = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0) + 1):
            symbol = symbols[ends[active] - step]
            low, high = self._last_column.sorted_rank(row_ranges[:, active], symbol) * (
                symbol >= 0
            )
            row_ranges[:, active] = low, high
            active = active[(low < high) & (lengths[active] > step)]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            sampled = self._sampled[rows]
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            rows = self._last_column.sorted_rank(rows[~sampled])
            pending = pending[~sampled]
            steps += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes.

    ``text`` must end with a 0 sentinel that occurs nowhere else.
    """
    order = np.arange(len(text))
    rank = text.astype(np.int64)
    tied, prefix_length = np.arange(len(text)), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_start)
        tied = tied.compress(~(is_start & np.roll(is_start, -1)))
        prefix_length = 2 * prefix_length
    return order
