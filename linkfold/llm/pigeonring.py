"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments holds at most l * d / m of the differences
(Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).

Chains whose distance threshold rounds down to zero must match exactly, so their bits form the
shuffle key. Longer chains prune candidate pairs within a bucket before all bits are compared.
Fingerprints in an oversized bucket can only differ outside its key, so those bits are recursively
split into a new ring until every bucket is within the size limit. Splitting never loses a link.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, explode, get, lit, sequence

from linkfold.functions.arrays import find_component_roots
from linkfold.llm.chunks import run_start_indices, run_start_mask
from linkfold.plans.buckets import TaskLimits, apply_in_buckets
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize, row_count

_ALL_BITS = 2**64 - 1


@dataclass(frozen=True)
class Chain:
    """A traversal of the ring from one starting segment.

    ``free`` masks the bits that may still differ; ``budgets`` holds (mask, threshold) filters.
    """

    free: int = _ALL_BITS
    budgets: tuple[tuple[int, int], ...] = ()

    def split(self, num_segments: int, distance: int) -> list[Chain]:
        """Split the free bits into a ring and return one chain per starting segment."""
        bits = [1 << bit for bit in range(64) if self.free >> bit & 1]
        bounds = [len(bits) * i // num_segments for i in range(num_segments + 1)]
        ring = [sum(bits[low:high]) for low, high in zip(bounds, bounds[1:])]
        chains = []
        for start in range(num_segments):
            prefixes = accumulate((ring[start:] + ring[:start])[:-1], operator.or_)
            # Keep only the longest prefix per threshold, since it implies the shorter ones.
            masks = {
                n * distance // num_segments: mask for n, mask in enumerate(prefixes, 1)
            }
            free_mask = self.free & ~masks.pop(0)
            chains.append(
                Chain(
                    free_mask,
                    tuple((mask, threshold) for threshold, mask in masks.items()),
                )
            )
        return chains


def hamming_links(
    fingerprints: DataFrame, distance: int, max_bucket: int = 1_000
) -> DataFrame:
    """Return (src, dst) edges between the distinct ``fingerprint`` values.

    The edges form the same connected components as all pairs within Hamming ``distance``. Buckets
    with more than ``max_bucket`` fingerprints are split further. Each task returns a spanning
    forest rather than every matching pair.
    """
    if not 0 <= distance < 32:
        raise ValueError(f"distance must be from 0 to 31, got {distance}")
    num_segments = max(2, 2 * distance + 1)
    # A bucket with fewer free bits than segments cannot be split, and cannot exceed this size.
    max_bucket = max(max_bucket, 2 ** (num_segments - 1))
    chains, entry_dfs, entry_count = [Chain()], [], 0
    pending_chains = [0]
    pending_count = row_count(fingerprints)
    pending_df = fingerprints.selectExpr("0 AS chain", "fingerprint")
    while pending_chains:
        entries = _build_bucket_entries(
            pending_df, pending_chains, chains, num_segments, distance
        )
        entry_count += num_segments * pending_count
        bucket_sizes = entries.groupBy("chain", "key").count()
        oversized = materialize(bucket_sizes.filter(col("count") > max_bucket))
        counts_by_chain = dict(oversized.groupBy("chain").sum("count").collect())
        pending_chains = sorted(counts_by_chain)
        pending_count = sum(counts_by_chain.values())
        if pending_chains:
            pending_df = materialize(
                lookup(entries, oversized, ["chain", "key"], how="left_semi")
            )
            entries = lookup(entries, oversized, ["chain", "key"], how="left_anti")
        entry_dfs.append(entries)
    return apply_in_buckets(
        reduce(DataFrame.unionByName, entry_dfs),
        ["chain", "key"],
        TaskLimits.of(fingerprints.sparkSession).buckets(entry_count),
        partial(_link_buckets, chains=chains, distance=distance),
        "src long, dst long",
    )


def _build_bucket_entries(
    rows: DataFrame,
    parent_ids: list[int],
    chains: list[Chain],
    num_segments: int,
    distance: int,
) -> DataFrame:
    """Split the parent chains and explode each row into one (chain, key, fingerprint) per child.

    The child chains are appended to ``chains`` in place.
    """
    first_child_id, key_masks = len(chains), []
    for parent_id in parent_ids:
        children = chains[parent_id].split(num_segments, distance)
        key_masks += [_ALL_BITS ^ child.free for child in children]
        chains += children
    masks = lit(np.array(key_masks, np.uint64).view(np.int64))
    offset = (
        array_position(lit(parent_ids), col("chain")).cast("int") - 1
    ) * num_segments
    child = col("child")
    return rows.withColumn(
        "child", explode(sequence(offset, offset + num_segments - 1))
    ).select(
        (child + first_child_id).alias("chain"),
        col("fingerprint").bitwiseAND(get(masks, child)).alias("key"),
        "fingerprint",
    )


def _link_buckets(
    _: int, rows: pa.Table, chains: list[Chain], distance: int
) -> pa.Table:
    rows = rows.sort_by([("chain", "ascending"), ("key", "ascending")])
    chain_ids, keys, values = (
        rows[name].to_numpy() for name in ("chain", "key", "fingerprint")
    )
    roots = np.arange(len(values))
    bounds = [*np.flatnonzero(run_start_mask(chain_ids)), len(chain_ids)]
    for group in map(slice, bounds, bounds[1:]):
        filters = [*chains[chain_ids[group.start]].budgets, (_ALL_BITS, distance)]
        roots[group] = group.start + _find_bucket_roots(
            keys[group], values[group].view(np.uint64), filters
        )
    is_linked = roots != np.arange(len(roots))
    return pa.table({"src": values[is_linked], "dst": values[roots[is_linked]]})


def _find_bucket_roots(
    keys: np.ndarray, values: np.ndarray, filters: list[tuple[int, int]]
) -> np.ndarray:
    """Return each row's component root after comparing it with earlier rows in its bucket."""
    active = roots = np.arange(len(keys))
    index_in_bucket = active - run_start_indices(run_start_mask(keys))
    for lag in range(1, index_in_bucket.max() + 1):
        active = active[index_in_bucket[active] >= lag]
        matches = active
        diff_bits = values[active] ^ values[active - lag]
        for mask, threshold in filters:
            within_threshold = (
                np.bitwise_count(diff_bits & np.uint64(mask)) <= threshold
            )
            matches = matches[within_threshold]
            diff_bits = diff_bits[within_threshold]
        matches = matches[roots[matches] != roots[matches - lag]]
        if len(matches):
            roots = find_component_roots(
                roots[matches], roots[matches - lag], len(roots)
            )[roots]
    return roots
