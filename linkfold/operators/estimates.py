"""Cheap estimates for sizing a graph before, or instead of, the exact jobs."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkfold.operators.contraction import Contraction
from linkfold.operators.edges import as_edges
from linkfold.operators.regrouping import initial_adjacency
from linkfold.plans.buckets import shuffles_sized_for
from linkfold.plans.iteration import IterationRunner, Step
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize, row_count, temporary_tables
from linkfold.sources.tables import create_local_table


def estimate_size(edges: DataFrame, by: str, precision: int = 14) -> DataFrame:
    """Count rows and estimate distinct nodes and links for each ``by`` group.

    Scans the input once and shuffles only HyperLogLog (HLL) sketches. The standard error is
    1.04 / sqrt(2 ** precision), which is under 1% by default.
    """
    node_sketch = (
        f"hll_union(hll_sketch_agg(src, {precision}), hll_sketch_agg(dst, {precision}))"
    )
    link_hash = "IF(src <> dst, xxhash64(least(src, dst), greatest(src, dst)), NULL)"
    return (
        as_edges(edges)
        .groupBy(by)
        .agg(
            expr("count(*) AS input_rows"),
            expr(f"hll_sketch_estimate({node_sketch}) AS approx_nodes"),
            expr(
                f"hll_sketch_estimate(hll_sketch_agg({link_hash}, {precision})) AS approx_links"
            ),
        )
    )


def estimate_component_count(edges: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return the exact node count and a component count accurate to ``tolerance * num_nodes``.

    A contraction's n open pieces, if any, form between 1 and n components. Iteration stops as soon
    as the lower and upper bounds round to the same multiple of about twice the allowed error, and
    labels are never propagated back to the nodes. The result is the true count rounded, so it does
    not depend on how the input is partitioned.
    """

    def get_rounded_bounds(steps: list[Step]) -> set[int]:
        num_nodes = steps[0].stats.retired
        open_pieces = steps[-1].stats.open_pieces
        num_finished = sum(step.stats.finished_components for step in steps)
        bin_width = 2 * int(tolerance * num_nodes) + 1
        bounds = (num_finished + min(open_pieces, 1), num_finished + open_pieces)
        return {
            min(max(1, (bound + bin_width // 2) // bin_width * bin_width), num_nodes)
            for bound in bounds
        }

    spark = edges.sparkSession
    labeler = Contraction(as_edges(edges))
    with temporary_tables():
        steps = IterationRunner(sys.maxsize).run(
            spark, labeler, lambda completed: len(get_rounded_bounds(completed)) == 1
        )
    row = (steps[0].stats.retired, *get_rounded_bounds(steps))
    return create_local_table(
        spark, [row], "num_nodes bigint, approx_components bigint"
    )


def estimate_reach(
    edges: DataFrame, max_hops: int = 3, precision: int = 9
) -> DataFrame:
    """Count the nodes within h hops of each node as ``reach_<h>``, approximately for h > 1.

    A node's HLL sketch for h hops is the union of its neighbors' sketches for h - 1, so a path
    through a high-degree node costs one fixed-size sketch per link, regardless of fan-out. Shuffle
    partitions are sized so that each task can sort its sketches in memory.
    """
    with temporary_tables() as keep:
        adjacency = materialize(initial_adjacency(edges))
        with shuffles_sized_for(
            edges.sparkSession, row_count(adjacency) * 2**precision
        ):
            return keep(_estimate_reach_from_adjacency(adjacency, max_hops, precision))


def _estimate_reach_from_adjacency(
    adjacency: DataFrame, max_hops: int, precision: int
) -> DataFrame:
    sketches = materialize(
        adjacency.groupBy("node").agg(
            expr("count(*) AS reach_1"),
            expr(f"hll_sketch_agg(neighbor, {precision}) AS sketch"),
        )
    )
    reach = sketches.drop("sketch")
    for hops in range(2, max_hops + 1):
        neighbor_sketches = lookup(adjacency, sketches, "node AS neighbor", "sketch")
        sketches = neighbor_sketches.groupBy("node").agg(
            expr("hll_union_agg(sketch) AS sketch")
        )
        if hops < max_hops:
            sketches = materialize(sketches)
        sizes = sketches.selectExpr("node", "hll_sketch_estimate(sketch) AS size")
        reach = reach.join(sizes, "node").selectExpr(
            *reach.columns, f"greatest(reach_{hops - 1}, size) AS reach_{hops}"
        )
    return reach
