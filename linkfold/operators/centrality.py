"""PageRank within each connected component.

Multiplied by the size of its component, a node's score is a *rank* that obeys the same equation in
every component, so all are solved together and no large one is ever grouped as a whole. On an
undirected graph that equation has real eigenvalues, which lets Chebyshev's semi-iteration (Golub
and Varga, 1961) shrink the error by 0.56 a pass where plain repetition manages 0.85.

Small components are hashed into buckets and take their passes there. The links of the others stay
where they are first put, so a pass shuffles only ranks and shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from linkfold.functions.arrays import LocalGraph
from linkfold.operators.edges import ENDPOINT_COLUMNS, to_arcs, degrees
from linkfold.operators.graph import Graph
from linkfold.operators.pieces import apply_to_small_components, split_by_size
from linkfold.plans.joins import lookup, placed
from linkfold.plans.scratch import (
    register_row_count,
    materialize,
    release,
    row_count,
    temporary_tables,
)

# The passes of the small components that one job looks ahead; the defaults need fewer.
_LOOKAHEAD_ITERATIONS = 32
# Below this, rounding in the sums could keep the error bound from ever being met.
_MIN_TOLERANCE = 1e-6


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """(node, component_id, score), the scores of each component adding up to 1.

    Passes go on until every score is proven to be within the relative ``tolerance`` of its exact
    value. Loops, repeats and weights are ignored, and a node without links scores 1.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, got {damping}")
    if not tolerance >= _MIN_TOLERANCE:
        raise ValueError(
            f"tolerance must be at least {_MIN_TOLERANCE}, got {tolerance}"
        )
    ranks = _solve(graph.links, graph.labels, damping, tolerance)
    return graph.labels.join(ranks, "node", "left").selectExpr(
        "node", "component_id", "coalesce(rank, 1D) / component_size AS score"
    )


def _solve(
    links: DataFrame, labels: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    with temporary_tables() as keep:
        small, large = split_by_size(links, labels)
        state = materialize(
            degrees(large).selectExpr("*", "1D AS rank", "1D AS previous")
        )
        nodes = row_count(state)
        ahead = _small_component_convergence_stats(small, damping)
        with placed(
            register_row_count(to_arcs(large), 2 * row_count(large)), "neighbor"
        ) as around:
            for passes, weight in enumerate(_chebyshev_weights(damping), 1):
                extremes = [next(ahead)]
                if nodes:
                    following = _advance(around, state, nodes, damping, weight)
                    earlier, state = state, materialize(following)
                    release(earlier)
                    extremes.append(_convergence_stats(state, damping))
                if _error_bound(extremes, damping) <= tolerance / (1 + tolerance):
                    break
        finish = partial(_bucket_ranks, damping=damping, passes=passes)
        ranks = apply_to_small_components(small, finish, "node bigint, rank double")
        if nodes:
            ranks = ranks.union(state.selectExpr("node", "previous + residual"))
        return keep(ranks)


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight


def _advance(
    around: DataFrame, state: DataFrame, nodes: int, damping: float, weight: float
) -> DataFrame:
    """The next ranks, and the ``residual`` by which the ``previous`` ones miss their equation."""
    shares = register_row_count(
        state.selectExpr("node", "rank / degree AS share"), nodes
    )
    received = lookup(around, shares, "node AS neighbor", "share").select(
        "node", "share"
    )
    return (
        received.unionByName(state, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            (1 - damping + damping * F.sum("share")).alias("due"),
            *(F.max(name).alias(name) for name in ("degree", "rank", "previous")),
        )
        .selectExpr(
            "node",
            "degree",
            f"previous + {weight}D * (due - previous) AS rank",
            "rank AS previous",
            "due - rank AS residual",
        )
    )


def _convergence_stats(state: DataFrame, damping: float) -> tuple[float, float]:
    """The largest residual per link, and the most links per rank."""
    residual_per_link = F.max(F.abs("residual") / col("degree"))
    links_per_rank = F.max(col("degree") / greatest("previous", lit(1.0 - damping)))
    return tuple(state.select(residual_per_link, links_per_rank).first())


def _error_bound(extremes: list[tuple[float, float]], damping: float) -> float:
    """No ``previous`` rank is further than this share of itself from the solution.

    A pass maps ranks equal to the degrees onto themselves. So if no residual exceeds r per link,
    no error exceeds r / (1 - damping) per link. No exact rank is below 1 - damping.
    """
    residual_per_link, links_per_rank = map(max, zip(*extremes))
    return residual_per_link * links_per_rank / (1 - damping)


def _small_component_convergence_stats(
    small: DataFrame, damping: float
) -> Iterator[tuple[float, float]]:
    """The ``_extremes`` of all small components, pass by pass."""
    for start in count(0, _LOOKAHEAD_ITERATIONS):
        steps = range(start, start + _LOOKAHEAD_ITERATIONS)
        measure = partial(_bucket_convergence_stats, damping=damping, steps=steps)
        found = apply_to_small_components(
            small, measure, "step bigint, residual double, links double"
        )
        largest = found.groupBy("step").max("residual", "links").collect()
        by_step = {row.step: row[1:] for row in largest}
        yield from (by_step.get(step, (0.0, 0.0)) for step in steps)


def _iterate_bucket_ranks(
    local: LocalGraph, damping: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """The degrees, and for each pass the ranks that it starts from and the ranks they make due."""
    nodes = np.append(local.left, local.right)
    neighbors = np.append(local.right, local.left)
    degree = np.bincount(nodes)
    rank = previous = np.ones(local.size)
    for weight in _chebyshev_weights(damping):
        due = 1 - damping + damping * np.bincount(nodes, (rank / degree)[neighbors])
        yield degree, rank, due
        rank, previous = previous + weight * (due - previous), rank


def _bucket_convergence_stats(
    links: pa.Table, damping: float, steps: range
) -> pa.Table:
    passes = islice(
        _iterate_bucket_ranks(LocalGraph(links, *ENDPOINT_COLUMNS), damping),
        steps.start,
        steps.stop,
    )
    rows = [
        (
            step,
            np.max(abs(due - rank) / degree),
            np.max(degree / np.maximum(rank, 1 - damping)),
        )
        for step, (degree, rank, due) in zip(steps, passes)
    ]
    return pa.table(list(zip(*rows)), ["step", "residual", "links"])


def _bucket_ranks(links: pa.Table, damping: float, passes: int) -> pa.Table:
    local = LocalGraph(links, *ENDPOINT_COLUMNS)
    _, _, due = next(islice(_iterate_bucket_ranks(local, damping), passes - 1, None))
    return pa.table({"node": local.ids, "rank": due})
