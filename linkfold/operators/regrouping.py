"""Connected components by minimum-neighbor regrouping, in plain DataFrame operations.

The state is a symmetric set of pairs (node, neighbor) in which every node is its own neighbor. Each
iteration connects all neighbors of a node to its minimum neighbor. At convergence, each component
is a star centered on its smallest node.

The iteration history and intermediate labels depend only on the graph, not on its partitioning. The
state can grow far beyond the input on long chains of sorted ids, so this is not the default
algorithm.

Self-loops never change and a pair always changes together with its reverse, so only the links
(src < dst) are stored and shuffled. The full relation is expanded only on demand. The functions
here accept either edges or a state, so iterations can also be run manually.

A component that has become a star never changes again. Its links remain in that iteration's table,
so the cost of later iterations depends only on the components that have not yet converged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkfold.operators.edges import (
    to_arcs,
    as_edges,
    distinct_links,
    fill_null_endpoints,
    symmetrize,
)
from linkfold.plans.iteration import Step
from linkfold.plans.joins import lookup, lookup_ends
from linkfold.plans.scratch import (
    materialize,
    materialize_parts,
    temporary_tables,
    write_and_count,
)

_TRANSITION_SCHEMA = "src bigint, dst bigint, was_present boolean, is_present boolean"
_ADDED = "is_present AND NOT was_present"
_REMOVED = "was_present AND NOT is_present"


@dataclass(frozen=True)
class RegroupingStats:
    """Counts of the ordered pairs that one iteration added to and removed from the state."""

    iteration: int
    added_edges: int
    removed_edges: int
    converged: bool


class Regrouping:
    """Connected-components labeler for (src, dst) rows of 64-bit ids."""

    stats_type = RegroupingStats
    needs_earlier_tables = True

    def __init__(self, edges: DataFrame):
        self._edges = edges

    def advance(self, steps: list[Step[RegroupingStats]], path: str) -> RegroupingStats:
        initial_minimums = None if steps else self._first_minimums
        with temporary_tables():
            if steps:
                links = _active_links(self._links(steps[-1]))
            else:
                links = _initial_links(self._edges, initial_minimums)
            added, removed = write_and_count(
                _transition(links), path, [_ADDED, _REMOVED]
            )
        return RegroupingStats(
            len(steps) + 1, 2 * added, 2 * removed, added == removed == 0
        )

    def labels(self, steps: list[Step[RegroupingStats]]) -> DataFrame:
        """Return each node with its minimum neighbor in the latest state as ``component_id``.

        That value never increases, so it is the minimum over all initial and added neighbors.
        """
        return (
            self._links(*steps)
            .filter(_ADDED)
            .selectExpr("dst AS node", "src AS neighbor")
            .union(self._first_minimums)
            .groupBy("node")
            .agg(F.min("neighbor").alias("component_id"))
        )

    @cached_property
    def _first_minimums(self) -> DataFrame:
        return materialize(min_neighbors(self._edges))

    def _links(self, *steps: Step) -> DataFrame:
        reader = self._edges.sparkSession.read.schema(_TRANSITION_SCHEMA)
        return reader.parquet(*(step.path for step in steps)).filter("is_present")


def _initial_links(edges: DataFrame, minimums: DataFrame) -> DataFrame:
    """Return the links of the initial state, with each endpoint's minimum neighbor."""
    return lookup_ends(distinct_links(edges), minimums, "min_neighbor", costly=True)


def _active_links(state: DataFrame) -> DataFrame:
    """Return the links outside converged stars, with each endpoint's minimum neighbor.

    A src with no newly added link and no smaller neighbor is the center of a converged star: it
    was the minimum neighbor of all its neighbors, and none of them linked to any other node.
    """
    nodes = (
        state.selectExpr("dst AS node", "src AS neighbor", "boolean(NULL) AS gained")
        .union(state.selectExpr("src", "src", "NOT was_present"))
        .groupBy("node")
        .agg(
            expr("min(neighbor) AS min_neighbor"),
            expr(
                "max(gained) IS NOT NULL AND (max(gained) OR min(neighbor) < node) AS busy"
            ),
            expr("count_if(gained IS NULL) > 1 AS torn"),
        )
    )
    # A node with only one smaller neighbor needs no lookup: that neighbor is the link's src.
    active_nodes, multi_parent_nodes = materialize_parts(
        nodes.filter("busy OR torn"), "busy", "torn"
    )
    links = state.select("src", "dst")
    links = lookup(
        links,
        active_nodes,
        "node AS src",
        "min_neighbor AS src_min_neighbor",
        how="inner",
    )
    return lookup(
        links, multi_parent_nodes, "node AS dst", "min_neighbor", sampled=state
    ).selectExpr(
        "src",
        "dst",
        "src_min_neighbor",
        "coalesce(min_neighbor, src) AS dst_min_neighbor",
    )


def _transition(links: DataFrame) -> DataFrame:
    """Return the links of the current and next states, with a presence flag for each state.

    A link connects each endpoint to the other endpoint's minimum neighbor. If src is already the
    minimum neighbor of dst, the link is retained instead. Old and new links are aggregated
    together, so a single shuffle both deduplicates them and compares the two states.
    """
    return (
        links.selectExpr("""inline(array(
                struct(src, dst, false AS emitted),
                struct(src_min_neighbor AS src, dst, true AS emitted),
                struct(dst_min_neighbor AS src, IF(dst_min_neighbor = src, dst, src) AS dst,
                       true AS emitted)))""")
        .groupBy("src", "dst")
        .agg(expr("bit_or(IF(emitted, 2, 1)) AS states"))
        .selectExpr(
            "src", "dst", "states <> 2 AS was_present", "states <> 1 AS is_present"
        )
    )


def _as_edges(df: DataFrame) -> DataFrame:
    """Normalize edges or a state to edges. A state read as edges is its own initial state."""
    is_state = {"node", "neighbor"} <= set(df.columns) and "src" not in df.columns
    return as_edges(df.selectExpr("node AS src", "neighbor AS dst") if is_state else df)


def min_neighbors(edges: DataFrame) -> DataFrame:
    """Return each node with the minimum id among itself and its direct neighbors."""
    return (
        fill_null_endpoints(_as_edges(edges))
        .selectExpr("explode(array(src, dst)) AS node", "least(src, dst) AS neighbor")
        .groupBy("node")
        .agg(F.min("neighbor").alias("min_neighbor"))
    )


def initial_adjacency(edges: DataFrame) -> DataFrame:
    """Build the initial state (node, neighbor): symmetric links plus a self-loop per node."""
    canonical_pairs = (
        fill_null_endpoints(_as_edges(edges))
        .selectExpr(
            """inline(array(struct(least(src, dst) AS src, greatest(src, dst) AS dst),
                            struct(src, src AS dst), struct(dst AS src, dst)))"""
        )
        .distinct()
    )
    return symmetrize(canonical_pairs)


def adjacency_with_minimum(edges: DataFrame) -> DataFrame:
    """Return the initial state with each node's minimum neighbor, flagging the matching pair."""
    adjacency = lookup(
        initial_adjacency(edges),
        min_neighbors(edges),
        "node",
        "min_neighbor",
        costly=True,
    )
    return adjacency.selectExpr("*", "neighbor = min_neighbor AS is_min_neighbor")


def emitted_pairs(edges: DataFrame) -> DataFrame:
    """Return the state after one iteration, with the number of times each pair was emitted.

    A pair (l, n), where m is the minimum neighbor of l, emits (m, n) and its reverse, or a single
    pair when n = m. Each node also emits its self-loop once.
    """
    pair_counts = (
        adjacency_with_minimum(edges)
        .selectExpr(
            "explode(IF(node = neighbor, array(min_neighbor, node), array(min_neighbor))) AS src",
            "neighbor AS dst",
        )
        .groupBy("src", "dst")
        .agg(expr("count(*) AS times_emitted"))
    )
    return symmetrize(pair_counts, "times_emitted")


def pair_changes(edges: DataFrame) -> DataFrame:
    """Return the ordered pairs added to or removed from the state in the first iteration."""
    edges = _as_edges(edges)
    links = _initial_links(edges, min_neighbors(edges))
    changed = _transition(links).filter("was_present <> is_present")
    return to_arcs(changed, "IF(is_present, 'added', 'removed') AS change")
