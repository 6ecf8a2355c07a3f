"""Strongly connected components.

The job finds the edges that lie on a cycle and labels them as an undirected graph. Nodes are ranked
randomly, and each is assigned two landmarks: the lowest-ranked node that reaches it and the
lowest-ranked node it reaches. An edge whose endpoints differ in either landmark is not on a cycle.
If all four landmarks are the same node, the edge is on a cycle through that node. The remaining
edges are retested with a new ranking.

A high-degree pivot always ranks first, which usually resolves the giant component in one round. The
undecided edges split into weakly connected components, which no cycle can span. Only large ones
need distributed passes; small ones are hashed into buckets and tested locally in batches.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from linkfold.functions.arrays import LocalGraph
from linkfold.operators.components import label_nodes
from linkfold.operators.edges import ENDPOINT_COLUMNS, as_edges, fill_null_endpoints
from linkfold.operators.pieces import apply_to_small_components, split_by_size
from linkfold.plans.joins import lookup, lookup_ends, placed
from linkfold.plans.scratch import (
    register_row_count,
    materialize,
    materialize_parts,
    release,
    row_count,
    temporary_tables,
)

_DIRECTIONS_SQL = "stack(2, true, dst, src, false, src, dst) AS (forward, node, sender)"


def label_strong_components(edges: DataFrame) -> DataFrame:
    """Return (node, component_id, component_size), treating edges as directed from src to dst."""
    distinct_edges = fill_null_endpoints(as_edges(edges)).distinct()
    with temporary_tables() as keep:
        pairs, undecided = materialize_parts(distinct_edges, "true", "src <> dst")
        cyclic_dfs = [pairs.selectExpr("stack(2, src, src, dst, dst) AS (src, dst)")]
        seeds = count()
        while row_count(undecided):
            undecided = _trim_dead_ends(undecided)
            small, large = split_by_size(undecided, label_nodes(undecided))
            cyclic_dfs.append(
                apply_to_small_components(
                    small, _edges_on_cycles, "src bigint, dst bigint"
                )
            )
            if not row_count(large):
                break
            cyclic_edges, undecided = _classify_edges(
                large, next(seeds), _select_pivot_node(large)
            )
            cyclic_dfs.append(cyclic_edges.select(*ENDPOINT_COLUMNS))
        return keep(label_nodes(reduce(DataFrame.union, cyclic_dfs)))


def _min_in_out_degrees(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("stack(2, src, 1, 0, dst, 0, 1) AS (node, leaving, arriving)")
        .groupBy("node")
        .agg(expr("least(sum(leaving), sum(arriving)) AS traffic"))
    )


def _select_pivot_node(edges: DataFrame) -> int:
    return _min_in_out_degrees(edges).agg(max_by("node", "traffic")).first()[0] or 0


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Keep the edges whose endpoints both have nonzero in-degree and out-degree."""
    return materialize(
        lookup_ends(
            edges, _min_in_out_degrees(edges).filter("traffic > 0"), how="left_semi"
        )
    )


def _classify_edges(edges: DataFrame, seed: int, pivot: int) -> list[DataFrame]:
    """Return the edges proven to be on a cycle and the edges still undecided."""
    # The hash is a bijection on a single 64-bit value, so ranks can be used as node ids.
    rank_exprs = (
        f"xxhash64({seed}, {endpoint}) ^ xxhash64({seed}, {pivot}L) ^ shiftleft(1L, 63) AS {endpoint}"
        for endpoint in ENDPOINT_COLUMNS
    )
    ranked = edges.selectExpr("struct(src, dst) AS edge", *rank_exprs)
    bidirectional = register_row_count(
        ranked.selectExpr(_DIRECTIONS_SQL), 2 * row_count(edges)
    )
    with placed(bidirectional, "forward", "sender") as arcs:
        state = _landmarks(arcs)
    landmarks = state.groupBy("node").agg(
        expr("min(landmark) FILTER (WHERE forward) AS upstream"),
        expr("min(landmark) FILTER (WHERE NOT forward) AS downstream"),
    )
    classified = (
        lookup_ends(
            ranked,
            register_row_count(landmarks, row_count(state)),
            "upstream",
            "downstream",
        )
        .filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
        .selectExpr("edge.*", "src_upstream = src_downstream AS cyclic")
    )
    parts = materialize_parts(classified, "cyclic", "NOT cyclic")
    release(state)
    return parts


def _landmarks(arcs: DataFrame) -> DataFrame:
    """Propagate landmarks in both directions into a materialized (forward, node, landmark) table.

    Each node also takes its landmark's landmark (pointer jumping), so long paths converge quickly.
    """
    initial_expr = "stack(2, node, least(node, sender), sender, sender)"
    candidates = arcs.selectExpr("forward", initial_expr, "false")
    state = None
    while True:
        next_state = (
            candidates.toDF("forward", "node", "landmark", "held")
            .groupBy("forward", "node")
            .agg(
                expr("min(landmark) AS landmark"),
                expr(
                    "NOT min(landmark) <=> min(landmark) FILTER (WHERE held) AS changed"
                ),
            )
        )
        previous_state, (state, changed) = state, materialize_parts(
            next_state, "true", "changed"
        )
        if previous_state is not None:
            release(previous_state)
        if not row_count(changed):
            return state
        join_keys = ["forward", "node AS sender"]
        # The pivot has the minimum rank, so nodes that have it as their landmark skip the lookup.
        improvable = state.filter("landmark < node AND landmark > shiftleft(1L, 63)")
        pointers = improvable.selectExpr("forward", "node", "landmark AS sender")
        messages = lookup(
            arcs, changed, join_keys, "landmark", how="inner"
        ).unionByName(lookup(pointers, state, join_keys, "landmark", how="inner"))
        candidates = messages.selectExpr("forward", "node", "landmark", "false").union(
            state.selectExpr("forward", "node", "landmark", "true")
        )


def _edges_on_cycles(edges: pa.Table) -> pa.Table:
    """Return the cyclic edges in a bucket of whole components by repeating the landmark test."""
    graph = LocalGraph(edges, *ENDPOINT_COLUMNS)
    rng = np.random.default_rng(0)
    is_cyclic = np.zeros(edges.num_rows, bool)
    undecided = np.arange(edges.num_rows)
    while len(undecided):
        ranks = rng.permutation(graph.size)
        src = ranks[graph.left[undecided]]
        dst = ranks[graph.right[undecided]]
        upstream = _first_reaching_landmark(src, dst, graph.size)
        downstream = _first_reaching_landmark(dst, src, graph.size)
        landmarks_match = (upstream[src] == upstream[dst]) & (
            downstream[src] == downstream[dst]
        )
        is_cyclic[undecided] = landmarks_match & (upstream[src] == downstream[src])
        undecided = undecided[landmarks_match & (upstream[src] != downstream[src])]
    return edges.filter(is_cyclic)


def _first_reaching_landmark(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    landmarks = np.arange(size)
    while (needs_update := landmarks[src] < landmarks[dst]).any():
        np.minimum.at(landmarks, dst[needs_update], landmarks[src[needs_update]])
        landmarks = landmarks[landmarks]
    return landmarks
