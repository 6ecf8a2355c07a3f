"""Connected components by bucketed contraction: one shuffle per iteration and no hot keys.

The working set is a table of memberships (node, group): nodes that share a group, or groups that
share a node, are connected.

* Each input slice is first contracted locally, without a shuffle. This deduplicates edges and
  reduces a hub to one row per slice, regardless of its degree.
* Each iteration hash-partitions the memberships by node into bounded buckets. A bucket holds every
  group of its nodes, so it can merge those groups into local components (*pieces*) and retire the
  nodes. Only groups that also have rows in other buckets become nodes of the next iteration. The
  table never grows, and no node has more than one row per bucket that wrote it.
* A piece's representative is its first group in a pseudo-random order shared by all buckets.
  Neighboring pieces often pick the same representative, which shortens even a chain of sorted ids
  by a constant factor, so the number of iterations is logarithmic.
* Pieces track their minimum node id and node count. A piece with no group in another bucket is a
  finished component. Labels are propagated back from parent to child pieces; no piece is larger
  than a bucket, so those joins have no hot keys either.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import LongType, StructField, StructType

from linkfold.functions.arrays import (
    LocalGraph,
    random_priorities,
    min_by_group,
    find_component_roots,
)
from linkfold.operators.edges import fill_null_endpoints
from linkfold.plans.buckets import TaskLimits, apply_in_buckets, apply_in_slices
from linkfold.plans.iteration import Step
from linkfold.plans.joins import fits_broadcast, measure_size_bytes
from linkfold.plans.scratch import (
    register_row_count,
    materialize,
    row_count,
    temporary_tables,
    write_and_count,
)

# An iteration's table holds two kinds of rows.
# Membership rows (node, group) feed the next iteration. The row with node = group is the piece's
# head row, which also stores its membership count (fanout), id (piece), minimum node (low) and size.
# Retired rows map an input node or an earlier piece to the piece it was merged into (parent) and,
# if that is a finished component, include its low and size.
_IS_MEMBERSHIP = "group IS NOT NULL"
_IS_HEAD = "node = group"
_IS_RETIRED = "group IS NULL"
_IS_FINISHED_ROOT = "group IS NULL AND node = low"

# The intermediate arrays for encoding, merging and aggregation use far more memory than the row.
_WORKING_BYTES_PER_ROW = 640


@dataclass(frozen=True)
class ContractionStats:
    """Metrics for one iteration. The first iteration retires exactly the nodes of the graph."""

    iteration: int
    retired: int
    finished_components: int
    open_pieces: int
    open_memberships: int
    converged: bool


class Contraction:
    """Computes connected components of (src, dst) rows with ids of any ordered, non-nested type.

    ``by`` names a column whose values, including null, split the rows into separate graphs.
    """

    stats_type = ContractionStats
    needs_earlier_tables = True

    def __init__(self, edges: DataFrame, by: str | None = None):
        self._spark = edges.sparkSession
        self._limits = TaskLimits.of(self._spark).with_working_memory(
            _WORKING_BYTES_PER_ROW
        )
        self._by = by
        self._graph = ["graph"] if by else []
        self._edges = fill_null_endpoints(edges, *([f"`{by}` AS graph"] if by else []))

        input_schema = self._edges.schema
        types = {name: input_schema[name].dataType for name in self._graph}
        types |= dict.fromkeys(("node", "group", "low"), input_schema["src"].dataType)
        types |= dict.fromkeys(("fanout", "piece", "parent", "size"), LongType())
        self._schema = StructType([StructField(*field) for field in types.items()])

    def advance(
        self, steps: list[Step[ContractionStats]], path: str
    ) -> ContractionStats:
        iteration = len(steps) + 1
        with temporary_tables():
            merged = self._merge_open(steps) if steps else self._merge_input()
            counts = write_and_count(
                merged, path, [_IS_RETIRED, _IS_FINISHED_ROOT, _IS_HEAD, _IS_MEMBERSHIP]
            )
        return ContractionStats(iteration, *counts, converged=counts[-1] == 0)

    def labels(self, steps: list[Step[ContractionStats]]) -> DataFrame:
        """Return (node, component_id, component_size), using each node's piece if not converged."""
        return self._label_from(steps, self._read(steps[-1]).filter(_IS_HEAD))

    def is_nearly_done(self, steps: list[Step[ContractionStats]]) -> bool:
        """Return whether the remaining rows fit in one bucket, so at most one iteration is left."""
        return self._buckets(self._open(steps[-1])) == 1

    def final_labels(self, steps: list[Step[ContractionStats]]) -> DataFrame:
        """Return the labels once ``is_nearly_done``, without materializing the last iteration."""
        return self._label_from(steps, self._merge_open(steps))

    def final_roots(self, steps: list[Step[ContractionStats]]) -> DataFrame:
        """Return the minimum ``node`` of each component. Requires ``is_nearly_done``."""
        rows = reduce(DataFrame.union, map(self._read, steps), self._merge_open(steps))
        return rows.filter(_IS_FINISHED_ROOT).select(*self._graph, "node")

    def _merge_input(self) -> DataFrame:
        schema = StructType(
            [self._schema[n] for n in (*self._graph, "node", "group", "fanout")]
        )
        collapsed = apply_in_slices(self._edges, _collapse, schema, self._limits)
        return self._merge(materialize(collapsed), 1)

    def _merge_open(self, steps: list[Step[ContractionStats]]) -> DataFrame:
        return self._merge(self._open(steps[-1]), len(steps) + 1)

    def _open(self, step: Step[ContractionStats]) -> DataFrame:
        memberships = self._read(step).filter(_IS_MEMBERSHIP).drop("parent")
        return register_row_count(memberships, step.stats.open_memberships)

    def _buckets(self, memberships: DataFrame) -> int:
        num_rows = row_count(memberships)
        return self._limits.buckets(num_rows, measure_size_bytes(memberships, num_rows))

    def _merge(self, memberships: DataFrame, iteration: int) -> DataFrame:
        merge_fn = partial(_merge_bucket, iteration=iteration)
        num_buckets = self._buckets(memberships)
        return apply_in_buckets(
            memberships, [*self._graph, "node"], num_buckets, merge_fn, self._schema
        )

    def _label_from(
        self, steps: list[Step[ContractionStats]], pieces: DataFrame
    ) -> DataFrame:
        """Propagate labels to the nodes, given low and size for the last step's unfinished pieces."""
        num_rows = steps[-1].stats.open_pieces
        for step in reversed(steps):
            retired = self._read(step).filter(_IS_RETIRED)
            pieces = self._hand_down(retired, pieces, num_rows) if num_rows else retired
            num_rows = step.stats.retired
        by_exprs = [f"graph AS `{self._by}`"] if self._by else []
        return pieces.selectExpr(
            *by_exprs, "node", "low AS component_id", "size AS component_size"
        )

    def _hand_down(
        self, retired: DataFrame, parents: DataFrame, num_parents: int
    ) -> DataFrame:
        parents = parents.selectExpr(
            "piece AS parent", "low AS their_low", "size AS their_size"
        )
        if fits_broadcast(parents, num_parents):
            parents = broadcast(parents)
        return retired.join(parents, "parent", "left").selectExpr(
            *self._graph,
            "node",
            "piece",
            "coalesce(low, their_low) AS low",
            "coalesce(size, their_size) AS size",
        )

    def _read(self, step: Step) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(step.path)


def _find_local_components(
    rows: pa.Table, left_col: str, right_col: str
) -> tuple[LocalGraph, np.ndarray]:
    graph = LocalGraph(
        rows, left_col, right_col, "graph" if "graph" in rows.column_names else None
    )
    return graph, find_component_roots(graph.left, graph.right, graph.size)


def _graph_column(graph: LocalGraph, codes: np.ndarray) -> dict:
    return {} if graph.graphs is None else {"graph": graph.graphs.take(codes)}


def _membership_columns(
    graph: LocalGraph, roots: np.ndarray, members: np.ndarray, seed: int
) -> dict:
    """Build the columns that assign each of ``members`` to its piece's representative group."""
    member_roots = roots[members]
    ids = graph.ids.take(members)
    priorities = random_priorities(ids, seed)
    is_representative = (
        priorities == min_by_group(member_roots, priorities, graph.size)[member_roots]
    )
    group_by_root = np.empty(graph.size, dtype=np.int64)
    group_by_root[member_roots[is_representative]] = members[is_representative]
    fanout = np.where(
        group_by_root[member_roots] == members,
        np.bincount(member_roots, minlength=graph.size)[member_roots],
        0,
    )
    columns = {
        "node": ids,
        "group": graph.ids.take(group_by_root[member_roots]),
        "fanout": fanout,
    }
    return _graph_column(graph, members) | columns


def _collapse(edges: pa.Table) -> pa.Table:
    graph, roots = _find_local_components(edges, "src", "dst")
    return pa.table(_membership_columns(graph, roots, np.arange(graph.size), seed=0))


def _find_nodes_to_retire(
    graph: LocalGraph, rows: pa.Table
) -> tuple[np.ndarray, pa.Table]:
    """Return the pieces with head rows in this bucket, or its input nodes in the first iteration."""
    if "size" in rows.column_names:
        head_indices = np.flatnonzero(rows["size"].is_valid())
        return graph.left[head_indices], rows.select(["piece", "low", "size"]).take(
            head_indices
        )
    nodes = np.flatnonzero(np.bincount(graph.left))
    null_piece_ids = pa.nulls(len(nodes), pa.int64())
    columns = {
        "piece": null_piece_ids,
        "low": graph.ids.take(nodes),
        "size": np.ones_like(nodes),
    }
    return nodes, pa.table(columns)


class _LocalComponentTotals:
    """The minimum node id and node count of each non-empty piece."""

    def __init__(
        self, roots: np.ndarray, retired_codes: np.ndarray, retired_rows: pa.Table
    ):
        self._totals = (
            retired_rows.append_column("root", [roots[retired_codes]])
            .group_by("root", use_threads=False)
            .aggregate([("low", "min"), ("size", "sum")])
        )
        row_by_root = np.full(len(roots), -1)
        row_by_root[self._totals["root"].to_numpy()] = np.arange(self._totals.num_rows)
        self._row = row_by_root[roots]
        self.has_nodes = self._row >= 0

    def columns(self, codes: np.ndarray, wanted: np.ndarray) -> dict:
        """Return ``low`` and ``size`` for each code's piece, or null where ``wanted`` is false."""
        indices = pa.array(self._row[codes], mask=~(wanted & self.has_nodes[codes]))
        selected = self._totals.take(indices)
        return {"low": selected["low_min"], "size": selected["size_sum"]}


def _merge_bucket(bucket: int, rows: pa.Table, iteration: int) -> pa.Table:
    graph, roots = _find_local_components(rows, "node", "group")
    piece_ids = (bucket << 32) + roots
    retired_codes, retired_rows = _find_nodes_to_retire(graph, rows)
    totals = _LocalComponentTotals(roots, retired_codes, retired_rows)

    # A group spans buckets unless this one holds its head rows and all rows counted in their fanout.
    expected_counts = np.bincount(graph.right, weights=rows["fanout"].to_numpy())
    shared_groups = np.flatnonzero(np.bincount(graph.right) != expected_counts)
    shared_counts = np.bincount(roots[shared_groups], minlength=graph.size)[roots]
    # Drop pieces that contain no nodes and do not connect at least two shared groups.
    shared_groups = shared_groups[
        (shared_counts[shared_groups] > 1) | totals.has_nodes[shared_groups]
    ]

    memberships = _membership_columns(graph, roots, shared_groups, seed=iteration)
    is_head = memberships["fanout"] > 0
    memberships |= {
        "piece": pa.array(piece_ids[shared_groups], mask=~is_head),
        **totals.columns(shared_groups, is_head),
    }

    retired = {
        "node": retired_rows["low"],
        "piece": retired_rows["piece"],
        "parent": piece_ids[retired_codes],
    }
    retired |= _graph_column(graph, retired_codes)
    retired |= totals.columns(retired_codes, wanted=shared_counts[retired_codes] == 0)

    return pa.concat_tables(
        [pa.table(memberships), pa.table(retired)], promote_options="default"
    )
