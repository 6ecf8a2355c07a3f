"""Vectorized helpers for the bounded subgraph processed by a single task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


class LocalGraph:
    """Two id columns of an Arrow table, dictionary-encoded to 0..size-1 for use as array indices.

    If ``by`` is given, the same id gets a different index for each value of that column.
    """

    def __init__(
        self, rows: pa.Table, left_col: str, right_col: str, by: str | None = None
    ):
        endpoint_ids = pa.concat_arrays(
            [*rows[left_col].chunks, *rows[right_col].chunks]
        )
        codes, self.size = _dictionary_encode(endpoint_ids)
        if by:
            graph_codes, num_graphs = _dictionary_encode(rows[by].combine_chunks())
            codes, self.size = _dictionary_encode(
                pa.array(codes * num_graphs + np.tile(graph_codes, 2))
            )
        self.left, self.right = np.split(codes, 2)

        positions = np.empty(self.size, dtype=np.int64)
        positions[codes] = np.arange(len(codes))
        self.ids = endpoint_ids.take(positions)
        self.graphs = rows[by].take(positions % rows.num_rows) if by else None

    def neighbors(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel (node, neighbor) arrays for all edges incident to ``nodes``."""
        offsets, degrees, neighbors = self._adjacency
        counts = degrees[nodes]
        shifts = np.repeat(offsets[nodes] - np.cumsum(counts) + counts, counts)
        return np.repeat(nodes, counts), neighbors[shifts + np.arange(len(shifts))]

    @cached_property
    def _adjacency(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        endpoints = np.concatenate([self.left, self.right])
        degrees = np.bincount(endpoints)
        neighbors = np.concatenate([self.right, self.left])[np.argsort(endpoints)]
        return np.cumsum(degrees) - degrees, degrees, neighbors


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, int]:
    if pa.types.is_integer(values.type) and not values.null_count:
        codes, uniques = pd.factorize(values.to_numpy())
        return codes, len(uniques)
    encoded = pc.dictionary_encode(values, null_encoding="encode")
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the minimum value per group, or the dtype's maximum for an empty group."""
    min_values = np.full(num_groups, np.iinfo(values.dtype).max, dtype=values.dtype)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def random_priorities(ids: pa.Array, seed: int) -> np.ndarray:
    """Return a pseudo-random priority per id, deterministic across tasks for a given seed."""
    hashes = pd.util.hash_array(ids.to_numpy(zero_copy_only=False), categorize=False)
    return pd.util.hash_array(hashes + np.uint64(seed))
