"""Distributed generation of reproducible, uniform random graphs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkfold.plans.ordering import with_offsets
from linkfold.plans.scratch import materialize_parts, release, row_count

DEFAULT_EDGE_FACTOR = 1.0
DEFAULT_SEED = 42


def random_graph(
    spark: SparkSession,
    num_nodes: int,
    edge_factor: float = DEFAULT_EDGE_FACTOR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate a self-loop per id below ``num_nodes``, plus ``edge_factor`` random links per node.

    The link count is at least one, capped at that of the complete graph. All link sets of that size
    are equally likely, and the result depends only on the arguments, not on the cluster.
    """
    if num_nodes < 0 or edge_factor < 0:
        raise ValueError(
            f"Cannot build a graph of {num_nodes} nodes at edge factor {edge_factor}"
        )
    self_loops = spark.range(num_nodes).selectExpr("id AS src", "id AS dst")
    num_links = max(1, int(edge_factor * num_nodes))
    if num_links >= math.comb(num_nodes, 2):
        return self_loops.union(_all_links(spark, num_nodes))
    return self_loops.union(_first_distinct_draws(spark, num_nodes, num_links, seed))


def _all_links(spark: SparkSession, num_nodes: int) -> DataFrame:
    pairs = spark.range(num_nodes * num_nodes).selectExpr(
        f"id DIV {num_nodes} AS src", f"id % {num_nodes} AS dst"
    )
    return pairs.filter("src < dst")


def _first_distinct_draws(
    spark: SparkSession, num_nodes: int, num_links: int, seed: int
) -> DataFrame:
    """Return the first ``num_links`` distinct links of an unbounded sequence of independent draws.

    Every link in the first ``num_links`` draws is selected, so only the later draws, which make up
    for duplicates, need to be ranked.
    """
    max_links = math.comb(num_nodes, 2)
    expected_draws = -max_links * math.log1p(-num_links / max_links)
    num_draws = math.ceil(1.01 * expected_draws) + 100
    while True:
        selected, candidates = materialize_parts(
            _distinct_draws(spark, num_nodes, num_draws, seed),
            f"draw < {num_links}",
            f"draw >= {num_links}",
        )
        num_missing = num_links - row_count(selected)
        if num_missing == 0:
            return selected.drop("draw")
        if num_missing <= row_count(candidates):
            extra = with_offsets(candidates, {"place": "1L"}, ["draw"]).filter(
                f"place < {num_missing}"
            )
            return selected.drop("draw").union(extra.select("src", "dst"))
        release(selected)
        num_draws *= 2


def _distinct_draws(
    spark: SparkSession, num_nodes: int, num_draws: int, seed: int
) -> DataFrame:
    return (
        spark.range(num_draws)
        .selectExpr("id", f"pmod(xxhash64({seed}L, 0, id), {num_nodes}) AS one")
        .selectExpr(
            "*", f"1 + pmod(xxhash64({seed}L, 1, id), {num_nodes - 1}) AS distance"
        )
        .selectExpr("*", f"(one + distance) % {num_nodes} AS other")
        .groupBy(expr("least(one, other) AS src"), expr("greatest(one, other) AS dst"))
        .agg(F.min("id").alias("draw"))
    )
