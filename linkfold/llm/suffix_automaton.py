"""A suffix automaton for matching substrings of a sequence of word ids.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text" (1985). For n symbols
it has at most 2n states and 3n edges.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Number of symbols compared at once when a match is first extended; the stride grows at each step.
_INITIAL_STRIDE = 256


class SuffixAutomaton:
    def __init__(self, symbols: Sequence[int]):
        self._symbols = _as_array(symbols)
        self._windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        # Per state: edges, suffix link, and the length and first end position of its longest string.
        self._states = edges, link, depth, first_end = [{}], [-1], [0], [-1]
        last = 0
        for position, symbol in enumerate(self._symbols.tolist()):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            depth.append(position + 1)
            first_end.append(position)
            while (
                state >= 0 and (target := edges[state].setdefault(symbol, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if depth[target] == depth[state] + 1:
                link[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            link.append(link[target])
            depth.append(depth[state] + 1)
            first_end.append(first_end[target])
            link[target] = link[last] = clone
            while state >= 0 and edges[state][symbol] == target:
                edges[state][symbol] = clone
                state = link[state]

    def matching_statistics(
        self, symbols: Sequence[int], window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match ending at each symbol, capped at ``window``,
        and the end position of that match's first occurrence in the indexed sequence.

        Once a full window matches, the following states are those of the indexed sequence until
        the two sequences differ, so a long repeat is processed in one step.
        """
        edges, link, depth, first_end = self._states
        window_states, window_ends = self._window_states(window)
        symbols = _as_array(symbols)
        lengths = np.full(len(symbols), window)
        ends = np.empty(len(symbols), np.int64)
        symbols_view, lengths_view, ends_view = map(
            memoryview, (symbols, lengths, ends)
        )
        state = length = pos = 0
        while pos < len(symbols_view):
            while (target := edges[state].get(symbols_view[pos])) is None and state:
                state = link[state]
                length = depth[state]
            if target is not None:
                state, length = target, length + 1
            if length < window:
                lengths_view[pos], ends_view[pos] = length, first_end[state]
                pos += 1
                continue
            source_pos = first_end[state]
            run_length = _common_prefix_length(
                symbols[pos:], self._symbols[source_pos:]
            )
            ends[pos : pos + run_length] = window_ends[
                source_pos : source_pos + run_length
            ]
            state = int(window_states[source_pos + run_length - 1])
            length = window
            pos = pos + run_length
        return lengths, ends

    def _window_states(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and first end position of the window ending at each position."""
        if window not in self._windows:
            link, depth, first_end = map(np.array, self._states[1:])
            ancestors = np.where(
                (link >= 0) & (depth[link] >= window), link, np.arange(len(link))
            )
            while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
                ancestors = next_ancestors
            # Only prefix states contain a string that starts at the first symbol.
            states = ancestors[np.flatnonzero(depth == first_end + 1)[1:]]
            self._windows[window] = states, first_end[states]
        return self._windows[window]


def _as_array(symbols: Sequence[int]) -> np.ndarray:
    return (
        symbols if isinstance(symbols, np.ndarray) else np.fromiter(symbols, np.int64)
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        stop = min(limit, 4 * start + _INITIAL_STRIDE)
        if (
            mismatch_offset := (left[start:stop] != right[start:stop]).tobytes().find(1)
        ) >= 0:
            return start + mismatch_offset
        start = stop
    return limit
