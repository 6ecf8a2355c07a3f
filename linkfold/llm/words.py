"""Vectorized word splitting and span operations on a chunk of texts, using flat arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkfold.llm.chunks import (
    binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from linkfold.llm.corpus import WHITESPACE

# Lookup tables marking which byte values are part of a word.
NON_SPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
NON_PUNCTUATION = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

SPANS_TYPE = "array<struct<start: int, end: int>>"


class Words:
    """Splits texts into maximal runs of ``word_bytes``; ``lower`` lowercases ASCII letters.

    Words are indexed across the whole chunk; text ``i`` holds those from ``offsets[i]`` up to
    ``offsets[i + 1]``. ``starts`` and ``ends`` are byte offsets into the chunk.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NON_SPACE, lower: bool = False
    ):
        self._data, self._bounds = to_byte_buffer(texts)
        self._lower = lower
        self._inside = np.frombuffer(self._data.tobytes().translate(word_bytes), bool)
        continues = np.zeros(len(self._data) + 1, bool)
        continues[1:-1] = self._inside[1:] & self._inside[:-1]
        continues[self._bounds] = False
        self.starts = np.flatnonzero(self._inside > continues[:-1])
        self.ends = np.flatnonzero(self._inside > continues[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self._bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    def values(self) -> pa.Array:
        word_data = self._data[self._inside]
        if self._lower:
            word_data = np.frombuffer(word_data.tobytes().lower(), np.uint8)
        return binary_array(word_data, lengths_to_offsets(self.ends - self.starts))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return (indices, dictionary)."""
        encoded = pc.dictionary_encode(self.values())
        return encoded.indices.to_numpy(), encoded.dictionary

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each index range with a single space."""
        selected = self.values().take(ranges(starts, lengths))
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), selected
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", selected.type))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        return np.flatnonzero(
            np.arange(len(self)) + length <= self.offsets[1:][self.rows]
        )

    def covered_by(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall in any of the given index ranges."""
        size = len(self) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0

    def covered_by_spans(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the words in each text's spans, whose indices are relative to it."""
        text_offsets = np.repeat(
            self.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = spans.flatten().flatten()
        return self.covered_by(
            starts.to_numpy() + text_offsets, ends.to_numpy() + text_offsets
        )

    def count(self, covered: np.ndarray) -> np.ndarray:
        """Count the covered words in each text."""
        return np.diff(lengths_to_offsets(covered)[self.offsets])

    def runs(self, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (starts, ends) of the maximal runs of covered words, split at text boundaries."""
        continues = np.zeros(len(self) + 1, bool)
        continues[1:-1] = covered[1:] & covered[:-1]
        continues[self.offsets] = False
        return (
            np.flatnonzero(covered > continues[:-1]),
            np.flatnonzero(covered > continues[1:]) + 1,
        )

    def spans(self, covered: np.ndarray) -> pa.Array:
        """Return the maximal covered spans of each text; ``end`` is exclusive."""
        starts, ends = self.runs(covered)
        text_offsets = self.offsets[self.rows[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.offsets), spans)

    def without(self, covered: np.ndarray) -> pa.Array:
        """Return the texts with covered spans removed, leaving the surrounding bytes unchanged."""
        starts, ends = self.runs(covered)
        starts = self.starts[starts]
        ends = self.ends[ends - 1]
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self._data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self._bounds)
        ]
        return binary_array(self._data[keep_mask], self._bounds - removed_before)
