"""Multi-source shortest paths, measured in hops.

The first levels use breadth-first search (BFS) without reshuffling the links, and each link is
traversed only once from each endpoint. In most graphs this leaves few nodes, if any, unvisited.

One pass per level is too slow for long chains, so beyond those levels each pass also removes an
independent set of nodes of degree one or two and connects their neighbors with shortcuts of the
same path length. This shrinks chains, cycles and trees by a constant factor, so they take a
logarithmic number of passes; only a mesh still takes one pass per level. The removed nodes are then
restored in reverse order, with distances derived from their former neighbors.

A node with no remaining links is not carried beyond the table of its last pass, so the cost of both
the search and the restore phase depends only on the part of the graph that is still active.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from linkfold.operators.components import label_nodes
from linkfold.operators.edges import to_arcs
from linkfold.operators.graph import Graph
from linkfold.plans.joins import lookup, lookup_ends, placed
from linkfold.plans.scratch import (
    register_row_count,
    materialize,
    materialize_parts,
    release,
    row_count,
    temporary_tables,
)

# State rows are (src, dst, hops, source, fresh). A row with src < dst is a link of length hops.
# A row with src = dst holds that node's best known distance; fresh means it just improved.
_STATE_FILTERS = ("true", "src = dst", "fresh")
_DISTANCE_COLUMNS = ("src AS node", "hops", "source")


class Search:
    """Eagerly runs a search over distinct links (src < dst) from distinct (node) ``sources``.

    ``reached`` is a materialized (node, hops, source) table of the reachable nodes and their nearest
    source, with ties broken by the smallest source id. ``passes`` is the number of passes run.
    ``name`` is the column of ``sources`` that holds the source id.
    """

    def __init__(self, links: DataFrame, sources: DataFrame, name: str = "node"):
        initial_state = links.selectExpr(
            "src", "dst", "1 hops", "bigint(NULL) source", "false fresh"
        )
        initial_state = initial_state.union(
            sources.selectExpr("node", "node", "0", name, "true")
        )
        with temporary_tables() as keep:
            state, known, updated = materialize_parts(initial_state, *_STATE_FILTERS)
            history = []
            while row_count(updated):
                to_remove = materialize(
                    _independent_low_degree_nodes(state, seed=len(history))
                )
                next_state = _advance(state, known, to_remove, passes=len(history))
                history.append((to_remove, known))
                state, known, updated = materialize_parts(next_state, *_STATE_FILTERS)
            reached = register_row_count(
                known.selectExpr(*_DISTANCE_COLUMNS), row_count(known)
            )
            for removed, known in reversed(history):
                previous, reached = reached, materialize(
                    _restore_removed_nodes(removed, known, reached)
                )
                release(previous, removed, known)
            self.reached = keep(reached)
            self.passes = len(history)


def _independent_low_degree_nodes(state: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of nodes of degree one or two.

    ``low`` and ``high`` are the node's neighbors, and are equal for a leaf.
    """
    aggregations = {
        "low": "min(neighbor)",
        "high": "max(neighbor)",
        "low_length": "min_by(hops, neighbor)",
        "high_length": "max_by(hops, neighbor)",
    }
    candidates = (
        to_arcs(state.filter("src < dst"), "hops")
        .groupBy("node")
        .agg(
            expr("count(*) AS degree"),
            *(expr(f"{v} {k}") for k, v in aggregations.items()),
        )
        .filter("degree <= 2")
    )
    # Each candidate excludes the neighbors that rank after it in a random order.
    return (
        candidates.selectExpr("*", "explode(array(node, low, high)) AS named")
        .filter(f"xxhash64({seed}, named) >= xxhash64({seed}, node)")
        .groupBy(expr("named AS node"))
        .agg(
            expr("every(named = node) AS unopposed"),
            *(F.min(k).alias(k) for k in aggregations),
        )
        .filter("unopposed")
    )


def _advance(
    state: DataFrame, known: DataFrame, leaving: DataFrame, passes: int
) -> DataFrame:
    """Relax all links using the known distances and replace ``leaving`` nodes with shortcuts."""
    distances = register_row_count(
        known.selectExpr(*_DISTANCE_COLUMNS), row_count(known)
    )
    links = lookup_ends(state.filter("src < dst"), distances, "hops", "source")

    def build_relaxation_sql(endpoint: str, neighbor: str) -> str:
        current = f"struct({endpoint}_hops AS hops, {endpoint}_source AS source, false AS fresh)"
        candidate = f"struct({neighbor}_hops + hops AS hops, {neighbor}_source AS source, true AS fresh)"
        operands = f"IF({endpoint}_hops IS NULL, NULL, {current}), IF({neighbor}_hops IS NULL, NULL, {candidate})"
        return f"least({operands}) AS at_{endpoint}"

    # A distance <= passes is final, so that node's links can be dropped after this relaxation.
    links_and_distances = links.selectExpr(
        "*", build_relaxation_sql("src", "dst"), build_relaxation_sql("dst", "src")
    ).selectExpr(
        f"""stack(3, src, dst, IF(least(src_hops, dst_hops) <= {passes}, NULL, hops), source, false,
                     src, src, at_src.hops, at_src.source, at_src.fresh,
                     dst, dst, at_dst.hops, at_dst.source, at_dst.fresh)
            AS (src, dst, hops, source, fresh)"""
    )
    # A negative length is a tombstone: min() selects it, which deletes the removed node's link.
    link_updates = leaving.selectExpr(
        """stack(3, node, low, -1, node, high, -1,
                    low, high, IF(low < high, low_length + high_length, NULL))""",
        "NULL",
        "false",
    )
    return (
        links_and_distances.union(link_updates)
        .filter("hops IS NOT NULL")
        .groupBy(expr("least(src, dst) AS src"), expr("greatest(src, dst) AS dst"))
        .agg(expr("min(struct(hops, source, fresh)) AS best"))
        .select("src", "dst", "best.*")
        .filter("hops >= 0")
    )


def _restore_removed_nodes(
    removed: DataFrame, known: DataFrame, reached: DataFrame
) -> DataFrame:
    """Merge distances for a pass's removed or inactive nodes into the results of later passes."""
    arcs = removed.selectExpr(
        "node", "stack(2, low, low_length, high, high_length) (neighbor, length)"
    )
    return (
        lookup(arcs, reached, "node AS neighbor", "hops", "source", how="inner")
        .selectExpr("node", "hops + length AS hops", "source")
        .union(reached)
        .union(known.selectExpr(*_DISTANCE_COLUMNS))
        .groupBy("node")
        .agg(expr("min(struct(hops, source)) AS best"))
        .select("node", "best.*")
    )


def _shortest_paths(
    links: DataFrame,
    sources: DataFrame,
    search_remaining: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return a materialized (node, source, hops) table of the nodes reachable from any source.

    The result has a ``parent`` column if ``sources`` does. ``search_remaining(links, frontier)``
    takes the unexplored links and returns the nodes beyond the frontier, with their hops from it.
    """
    parent_cols = sources.drop("node").columns
    initial_frontier = sources.selectExpr(
        "node", "bigint(node) AS source", "0 AS hops", *parent_cols
    )
    # Limit BFS to roughly the number of passes needed to contract the longest possible chain.
    max_bfs_depth = max(1, row_count(links).bit_length())
    with temporary_tables() as keep:
        levels = [materialize(initial_frontier)]
        with placed(
            register_row_count(to_arcs(links), 2 * row_count(links)), "node"
        ) as arcs:
            while row_count(levels[-1]) and len(levels) <= max_bfs_depth:
                levels.append(materialize(_expand_frontier(arcs, levels)))
            if row_count(levels[-1]):
                remaining = search_remaining(
                    _unexplored_links(arcs, levels), levels[-1]
                )
                levels.append(remaining.withColumn("hops", col("hops") + max_bfs_depth))
        return keep(reduce(DataFrame.unionByName, levels))


def _expand_frontier(arcs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the frontier's unvisited neighbors. Visited ones can only be in the last two levels."""
    candidates = lookup(arcs, levels[-1], "node", "source", how="inner")
    candidates = candidates.selectExpr("neighbor AS node", "source", "node AS parent")
    visited = [level.selectExpr("node", "NULL", "NULL") for level in levels[-2:]]
    return (
        reduce(DataFrame.union, visited, candidates)
        .groupBy("node")
        .agg(
            expr("min(source) AS source"),
            expr("min(parent) AS parent"),
            expr("every(source IS NOT NULL) AS is_new"),
        )
        .filter("is_new")
        .withColumn("hops", lit(len(levels)))
        .select(levels[0].columns)
    )


def _unexplored_links(arcs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Materialize the links whose endpoints are both in or beyond the last level."""
    explored = register_row_count(
        reduce(DataFrame.union, levels[:-1]), sum(map(row_count, levels[:-1]))
    )
    unexplored = lookup(arcs, explored, "node", how="left_anti").filter(
        "node < neighbor"
    )
    unexplored = unexplored.selectExpr("node AS src", "neighbor AS dst")
    return materialize(
        lookup(unexplored, levels[-2], "node AS dst", how="left_anti", costly=True)
    )


def _distances_beyond_frontier(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the distances of all reachable nodes beyond ``frontier``.

    Components with no source are filtered out first to avoid reshuffling their links on every pass.
    """
    labels = label_nodes(links)
    reachable_components = (
        lookup(labels, frontier, "node", how="left_semi")
        .select("component_id")
        .distinct()
    )
    reachable_nodes = lookup(
        labels, reachable_components, "component_id", how="left_semi"
    ).select("node")
    reachable_links = lookup(links, reachable_nodes, "node AS src", how="left_semi")
    return Search(reachable_links, frontier, name="source").reached.filter("hops > 0")


def _tree_beyond_frontier(links: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the distance and parent of each node beyond ``frontier``."""
    reached = Search(links, frontier, name="source").reached
    parents = (
        lookup_ends(links, reached, "hops")
        .filter("src_hops <> dst_hops")
        .groupBy(expr("IF(src_hops > dst_hops, src, dst) AS node"))
        .agg(expr("min(IF(src_hops > dst_hops, dst, src)) AS parent"))
    )
    return reached.join(parents, "node")


def shortest_path_tree(graph: Graph) -> DataFrame:
    """Materialize a shortest-path tree per component as (node, component_id, hops, parent).

    ``parent`` is the smallest neighbor one hop closer to the root, or null for a root.
    """
    links = graph.links
    roots = graph.roots.selectExpr("node", "bigint(NULL) AS parent")
    tree = _shortest_paths(links, roots, _tree_beyond_frontier)
    return register_row_count(
        tree.withColumnRenamed("source", "component_id"), row_count(tree)
    )


def nearest_marked(graph: Graph, marked: DataFrame) -> DataFrame:
    """Return each node's nearest marked node as (node, source, hops), with nulls if unreachable."""
    reached = _shortest_paths(
        graph.links, marked.select("node").distinct(), _distances_beyond_frontier
    )
    return graph.nodes.join(reached, "node", "left")


def diameter_bounds(graph: Graph) -> DataFrame:
    """Bound each component's diameter within a factor of two using a single search.

    The maximum depth is the lower bound. Any two nodes are connected through the root, so the sum
    of the depths of the two deepest nodes is an upper bound.
    """
    depth_counts = shortest_path_tree(graph).groupBy("component_id", "hops").count()
    return (
        depth_counts.groupBy("component_id")
        .agg(
            expr("sum(count) AS num_nodes"),
            expr("max(hops) AS depth"),
            expr("max(IF(count > 1 OR hops = 0, hops, hops - 1)) AS second_depth"),
        )
        .selectExpr(
            "component_id",
            "num_nodes",
            "depth AS diameter_low",
            "int(least(depth + second_depth, num_nodes - 1)) AS diameter_high",
        )
    )
