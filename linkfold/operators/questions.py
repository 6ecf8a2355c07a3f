"""Batch queries on node pairs: connectivity, paths, first connection date and strength.

A query is a row with ``src``, ``dst`` and a unique key column. Queries do not modify the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, unix_date

from linkfold.operators.distances import shortest_path_tree
from linkfold.operators.edges import as_edges, canonicalize_links, link_strengths
from linkfold.operators.graph import Graph
from linkfold.operators.spanning import MergeHierarchy
from linkfold.operators.trees import tree_paths
from linkfold.plans.joins import lookup_ends
from linkfold.plans.scratch import materialize


def are_connected(graph: Graph, queries: DataFrame, key_col: str) -> DataFrame:
    """Return both endpoints' components (null for an unknown node) and whether they match."""
    pairs = as_edges(queries).select(key_col, "src", "dst")
    return lookup_ends(pairs, graph.labels, "component_id").selectExpr(
        key_col,
        "src_component_id AS src_component",
        "dst_component_id AS dst_component",
        "coalesce(src_component_id = dst_component_id, false) AS connected",
    )


def connecting_paths(graph: Graph, queries: DataFrame, key_col: str) -> DataFrame:
    """Return each connected pair's path in the shortest-path tree of its component's root."""
    tree = shortest_path_tree(graph)
    pairs = as_edges(queries).select(key_col, "src", "dst")
    enriched_pairs = lookup_ends(
        pairs, tree, "component_id", "hops", "parent", how="inner"
    )
    connected_pairs = materialize(
        enriched_pairs.filter("src_component_id = dst_component_id").select(
            key_col, "src", "dst", "src_hops", "dst_hops", "src_parent", "dst_parent"
        )
    )
    return tree_paths(tree, connected_pairs, key_col).selectExpr(
        key_col,
        "path[0] AS src",
        "element_at(path, -1) AS dst",
        "path",
        "size(path) - 1 AS hops",
    )


def first_connected(
    edges: DataFrame, time_col: str, queries: DataFrame, key_col: str
) -> DataFrame:
    """Return the date on which each pair of distinct nodes first became connected."""
    dated_links = canonicalize_links(
        as_edges(edges).filter(col(time_col).isNotNull()), time_col
    )
    links = dated_links.groupBy("src", "dst").agg(
        F.min(unix_date(to_date(time_col))).alias("cost")
    )
    bottlenecks = MergeHierarchy(links).bottlenecks(
        as_edges(queries).filter("src <> dst"), key_col
    )
    return bottlenecks.selectExpr(
        key_col, "date_from_unix_date(int(cost)) AS connected_on"
    )


def connection_strength(
    edges: DataFrame, queries: DataFrame, key_col: str
) -> DataFrame:
    """Return the highest strength threshold that keeps each pair of distinct nodes connected."""
    links = link_strengths(as_edges(edges)).selectExpr(
        "src", "dst", "-strength AS cost"
    )
    bottlenecks = MergeHierarchy(links).bottlenecks(
        as_edges(queries).filter("src <> dst"), key_col
    )
    return bottlenecks.selectExpr(key_col, "abs(cost) AS strength")
