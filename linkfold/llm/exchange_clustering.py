"""Word clustering with the exchange algorithm, maximizing the likelihood of a class bigram model.

The objective is that of Brown et al., "Class-Based n-gram Models of Natural Language" (1992). In
each sweep, tasks aggregate a materialized neighbor table into counts of how often each unit
precedes and follows each class. Every unit is then reassigned to the class with the largest
likelihood gain.

*Head* units are frequent enough to shift the class totals, so they are reassigned sequentially.
*Tail* units, of which there can be any number, are reassigned in parallel by the tasks that hold
their counts, using the totals after the head update. Neighbors are counted under their previous
classes until the next sweep, which also verifies that the likelihood increased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkfold.llm.chunks import run_start_mask
from linkfold.llm.packets import apply_per_bucket, pack, unpack
from linkfold.plans.scratch import materialize, temporary_tables

_HEAD_UNITS_PER_ROW = 32
_TAIL_UNITS_PER_ROW = 1024
_TOKENS_PER_ROW = 250_000
_BIGRAMS_PER_PACK = 1_000_000


@dataclass(frozen=True)
class BucketLayout:
    """Partitions ``units`` into buckets, one per neighbor table row, with ``head`` buckets first.

    All neighbors of a tail unit go to a single bucket. The neighbors of a head unit are spread over
    a number of buckets that grows with ``tokens``.
    """

    head: int
    units: int
    tokens: int

    @property
    def head_groups(self) -> int:
        return self.head // _HEAD_UNITS_PER_ROW + 1

    @property
    def head_buckets(self) -> int:
        return self.head_groups * (
            self.tokens // (self.head_groups * _TOKENS_PER_ROW) + 1
        )

    @property
    def tail_buckets(self) -> int:
        n_tail_units = self.units - self.head
        return (
            max(n_tail_units // _TAIL_UNITS_PER_ROW, self.tokens // _TOKENS_PER_ROW) + 1
        )

    def members(self, bucket: int) -> np.ndarray:
        if bucket < self.head_buckets:
            return np.arange(bucket % self.head_groups, self.head, self.head_groups)
        return np.arange(
            self.head + bucket - self.head_buckets, self.units, self.tail_buckets
        )

    def packets(
        self, bigrams: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Route the count of each bigram, encoded as ``left * units + right``, to both its units."""
        # Most bigrams occur once. Packing those separately means their counts take no space.
        for group_indices in map(np.flatnonzero, (counts == 1, counts > 1)):
            for start in range(0, len(group_indices), _BIGRAMS_PER_PACK):
                batch_indices = group_indices[start : start + _BIGRAMS_PER_PACK]
                left, right = np.divmod(
                    bigrams[batch_indices].astype(np.int64), self.units
                )
                for side, (unit, neighbor) in enumerate([(right, left), (left, right)]):
                    bucket, member_index = self._locate(unit, neighbor)
                    keys = (2 * member_index + side) * self.units + neighbor
                    yield pack(np.stack([keys, counts[batch_indices]]), bucket)

    def _locate(
        self, unit: np.ndarray, neighbor: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket of each (unit, neighbor) pair and the unit's index among its members."""
        in_tail = unit >= self.head
        stride = np.where(in_tail, self.tail_buckets, self.head_groups)
        member_index, bucket = np.divmod(unit - in_tail * self.head, stride)
        base_bucket = np.where(
            in_tail, self.head_buckets, neighbor * self.head_groups % self.head_buckets
        )
        return base_bucket + bucket, member_index


def cluster_units(
    packets: DataFrame,
    layout: BucketLayout,
    initial_classes: np.ndarray,
    n_classes: int,
    tolerance: float,
) -> np.ndarray:
    """Refine ``initial_classes``, indexed by unit id, using bigram counts from ``layout.packets``.

    Class 0 is reserved for unit 0, the text boundary. Iteration stops when a sweep gains no more
    than ``tolerance`` nats per token.
    """
    with temporary_tables():
        neighbors = materialize(_build_neighbor_table(packets, layout))
        best, best_likelihood, candidate = initial_classes, -np.inf, initial_classes
        while True:
            contexts, tail_totals = _aggregate_contexts(
                neighbors, layout, candidate, n_classes
            )
            bigram_counts = (
                _sum_by_class(contexts, candidate[: layout.head], n_classes)
                + tail_totals
            )[:, n_classes:]
            likelihood = log_likelihood(bigram_counts)
            if likelihood - best_likelihood <= tolerance * bigram_counts.sum():
                return candidate if likelihood > best_likelihood else best
            best, best_likelihood = candidate, likelihood
            head_classes = run_exchange_sweep(
                contexts, best[: layout.head], n_classes, tail_totals
            )
            totals = _sum_by_class(contexts, head_classes, n_classes) + tail_totals
            candidate = np.concatenate(
                [head_classes, _reassign_tail_units(neighbors, layout, best, totals)]
            )


def log_likelihood(bigram_counts: np.ndarray) -> float:
    """Compute the class-dependent part of the log-likelihood from class bigram counts."""
    return (
        _xlogx(bigram_counts).sum()
        - _xlogx(bigram_counts.sum(0)).sum()
        - _xlogx(bigram_counts.sum(1)).sum()
    )


def run_exchange_sweep(
    contexts: np.ndarray,
    class_of_unit: np.ndarray,
    n_classes: int,
    tail_totals: np.ndarray | float = 0,
) -> np.ndarray:
    """Reassign each unit in turn to its best class and return the new assignments.

    A row of ``contexts`` counts the classes before a unit, then those after it. ``tail_totals``
    holds the contexts of all other units, summed by class.
    """
    class_of_unit, totals = (
        class_of_unit.copy(),
        _sum_by_class(contexts, class_of_unit, n_classes) + tail_totals,
    )
    class_counts = totals.sum(1) / 2
    for unit in 1 + np.flatnonzero(contexts[1:].any(1)):
        nonzero_cols = np.flatnonzero(contexts[unit])
        unit_count = contexts[unit].sum() / 2
        totals[class_of_unit[unit]] -= contexts[unit]
        class_counts[class_of_unit[unit]] -= unit_count
        base_totals = totals[:, nonzero_cols]
        gains = (
            _xlogx(base_totals + contexts[unit, nonzero_cols]) - _xlogx(base_totals)
        ).sum(1)
        gains -= 2 * (_xlogx(class_counts + unit_count) - _xlogx(class_counts))
        class_of_unit[unit] = best_class = 1 + np.argmax(gains[1:])
        totals[best_class] += contexts[unit]
        class_counts[best_class] += unit_count
    return class_of_unit


def best_classes(
    contexts: np.ndarray, class_of_unit: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each unit's best class with all others fixed. ``totals`` sums all contexts by class."""
    width = contexts.shape[1]
    class_counts = totals.sum(1) / 2
    unit_counts = contexts.sum(1) / 2
    gains = -2 * _xlogx_delta(class_counts, unit_counts[:, None])
    for column in range(width):
        nonzero_rows = np.flatnonzero(contexts[:, column])
        counts, inverse_indices = np.unique(
            contexts[nonzero_rows, column], return_inverse=True
        )
        gains[nonzero_rows] += _xlogx_delta(totals[:, column], counts[:, None])[
            inverse_indices
        ]
    current_gains = _xlogx_delta(totals[class_of_unit] - contexts, contexts).sum(1)
    gains[np.arange(len(gains)), class_of_unit] = current_gains - 2 * _xlogx_delta(
        class_counts[class_of_unit] - unit_counts, unit_counts
    )
    # Exclude empty classes: each unit would prefer one, so a parallel update would move them all there.
    gains[:, class_counts == 0] = -np.inf
    return (1 + np.argmax(gains[:, 1:], 1)).astype(class_of_unit.dtype)


def _xlogx_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _xlogx(counts + increment) - _xlogx(counts)


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _sum_by_class(
    contexts: np.ndarray, class_of_unit: np.ndarray, n_classes: int
) -> np.ndarray:
    width = contexts.shape[1]
    flat_indices = class_of_unit.astype(np.int64)[:, None] * width + np.arange(width)
    return np.bincount(
        flat_indices.ravel(), contexts.ravel(), n_classes * width
    ).reshape(n_classes, width)


def _build_neighbor_table(packets: DataFrame, layout: BucketLayout) -> DataFrame:
    """Build one row per bucket with each member's left and right neighbors and their counts."""

    def aggregate_bucket(rows: pa.Table) -> pa.Table:
        keys, counts = unpack(rows, 2)
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys[order]))
        member_sides, neighbor_ids = np.divmod(keys[order[starts]], layout.units)
        counts = np.add.reduceat(counts[order], starts)
        bucket = rows["bucket"][0].as_py()
        arrays = {
            "lengths": np.bincount(
                member_sides, minlength=2 * len(layout.members(bucket))
            ),
            "others": neighbor_ids.astype(np.min_scalar_type(layout.units)),
            "counts": counts.astype(np.min_scalar_type(counts.max())),
        }
        packed = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.table({"bucket": pa.array([bucket], "int32"), **packed})

    schema = "bucket int, lengths binary, others binary, counts binary"
    return apply_per_bucket(
        packets, layout.head_buckets + layout.tail_buckets, aggregate_bucket, schema
    )


def _iter_bucket_contexts(
    batches: Iterable[pa.RecordBatch],
    layout: BucketLayout,
    class_of_unit: np.ndarray,
    n_classes: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bucket of the neighbor table with the context counts of its members."""
    for batch in batches:
        for bucket, lengths, neighbor_ids, counts in zip(*batch.columns):
            lengths = np.frombuffer(lengths.as_buffer(), np.int64)
            neighbor_ids = np.frombuffer(
                neighbor_ids.as_buffer(), np.min_scalar_type(layout.units)
            )
            counts = np.frombuffer(
                counts.as_buffer(), f"u{len(counts.as_buffer()) // len(neighbor_ids)}"
            )
            flat_indices = np.repeat(
                n_classes * np.arange(len(lengths)), lengths
            ) + class_of_unit.take(neighbor_ids)
            contexts = np.bincount(flat_indices, counts, n_classes * len(lengths))
            yield bucket.as_py(), contexts.reshape(-1, 2 * n_classes)


def _aggregate_contexts(
    neighbors: DataFrame,
    layout: BucketLayout,
    class_of_unit: np.ndarray,
    n_classes: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect context counts per unit for the head and per class for the tail.

    The size of the result does not depend on the size of the corpus.
    """
    tail_group = layout.head_groups
    schema = "bucket int, counts binary"

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for bucket, contexts in _iter_bucket_contexts(
            batches, layout, class_of_unit, n_classes
        ):
            group = bucket % layout.head_groups
            if bucket >= layout.head_buckets:
                group = tail_group
                contexts = _sum_by_class(
                    contexts, class_of_unit[layout.members(bucket)], n_classes
                )
            sums[group] = sums.get(group, 0) + contexts
        counts = pa.array([part.tobytes() for part in sums.values()], "binary")
        yield pa.record_batch(
            {"bucket": pa.array(list(sums), "int32"), "counts": counts}
        )

    def merge_partial_sums(rows: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(part.as_buffer()) for part in rows["counts"])
        return pa.table({"bucket": rows["bucket"][:1], "counts": [counts.tobytes()]})

    head_contexts = np.zeros((layout.head, 2 * n_classes))
    tail_totals = np.zeros((n_classes, 2 * n_classes))
    group_sums_df = apply_per_bucket(
        neighbors.mapInArrow(aggregate_partition, schema),
        tail_group + 1,
        merge_partial_sums,
        schema,
    )
    for group, packed in group_sums_df.collect():
        counts = np.frombuffer(packed).reshape(-1, 2 * n_classes)
        if group == tail_group:
            tail_totals = counts
        else:
            head_contexts[layout.members(group)] = counts
    return head_contexts, tail_totals


def _reassign_tail_units(
    neighbors: DataFrame,
    layout: BucketLayout,
    class_of_unit: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Return the tail units' new classes. Only the assignments are collected, not the counts."""

    def reassign_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket, contexts in _iter_bucket_contexts(
            batches, layout, class_of_unit, len(totals)
        ):
            assignments = best_classes(
                contexts, class_of_unit[layout.members(bucket)], totals
            )
            yield pa.record_batch(
                {"bucket": [bucket], "targets": [assignments.tobytes()]}
            )

    updated_classes = class_of_unit.copy()
    if layout.units > layout.head:
        tail_df = neighbors.filter(f"bucket >= {layout.head_buckets}")
        for bucket, assignments in tail_df.mapInArrow(
            reassign_partition, "bucket long, targets binary"
        ).collect():
            updated_classes[layout.members(bucket)] = np.frombuffer(
                assignments, class_of_unit.dtype
            )
    return updated_classes[layout.head :]
