"""Connected components of subgraphs filtered by strength, degree, attribute or triangle support."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from linkfold.functions.arrays import LocalGraph
from linkfold.operators.components import label_nodes
from linkfold.operators.edges import (
    STRENGTH_SQL,
    as_edges,
    degrees,
    distinct_links,
    distinct_nodes,
    link_strengths,
)
from linkfold.operators.graph import Graph
from linkfold.plans.buckets import apply_in_slices
from linkfold.plans.joins import lookup, lookup_ends
from linkfold.plans.scratch import materialize, materialize_parts, release, row_count

_PLAIN_PASSES = 3


def _levels(edges: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Replicate each edge once per threshold it meets, with the threshold's index as ``level``.

    A link meets a threshold if any of its rows does, so no prior aggregation is needed.
    """
    thresholds_sql = ", ".join(f"{float(threshold)}D" for threshold in thresholds)
    exploded = edges.select("src", "dst", "weight").selectExpr(
        "*", f"posexplode(array({thresholds_sql})) AS (level, threshold)"
    )
    return exploded.filter(f"{STRENGTH_SQL} >= threshold")


def label_by_strength(edges: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Label every node with one column per named threshold, using links at least that strong."""
    edges = as_edges(edges)
    labels = label_nodes(
        _levels(edges.filter("src <> dst"), list(thresholds.values())), by="level"
    )
    columns = (
        expr(f"min(IF(level = {level}, component_id, node))").alias(name)
        for level, name in enumerate(thresholds)
    )
    all_nodes = labels.unionByName(distinct_nodes(edges), allowMissingColumns=True)
    return all_nodes.groupBy("node").agg(*columns)


def limit_component_sizes(
    edges: DataFrame, max_size: int, thresholds: Sequence[float]
) -> DataFrame:
    """Split large components by dropping links below successively higher thresholds.

    Each node gets its component from the first level at which it has at most ``max_size`` nodes,
    where level 0 is the full graph. If no level qualifies, the node gets its component from the
    last level and is marked ``oversized``.
    """
    last_level = len(thresholds)
    labels = label_nodes(_levels(as_edges(edges), [0.0, *thresholds]), by="level")
    is_eligible = f"component_size <= {max_size} OR level = {last_level}"
    # A node has no row at levels where all its edges are filtered out, so treat it as a singleton.
    return (
        labels.groupBy("node")
        .agg(expr(f"""coalesce(
                    min(IF({is_eligible}, struct(level, component_id, component_size), NULL)),
                    struct(max(level) + 1 AS level, node AS component_id, 1L AS component_size)
                ) AS chosen"""))
        .selectExpr(
            "node",
            "chosen.level AS split_level",
            "chosen.component_id",
            "chosen.component_size",
            f"chosen.component_size > {max_size} AS oversized",
        )
    )


def contract_strong_groups(edges: DataFrame, threshold: float) -> DataFrame:
    """Contract links that meet ``threshold`` into groups and aggregate the links between groups."""
    strong_links, weak_links = materialize_parts(
        link_strengths(as_edges(edges)),
        f"strength >= {threshold}D",
        f"strength < {threshold}D",
    )
    group_exprs = (
        f"""struct(coalesce({endpoint}_component_id, {endpoint}) AS id,
                   coalesce({endpoint}_component_size, 1) AS size)"""
        for endpoint in ("src", "dst")
    )
    return (
        lookup_ends(
            weak_links, label_nodes(strong_links), "component_id", "component_size"
        )
        .selectExpr("strength", f"sort_array(array({', '.join(group_exprs)})) AS ends")
        .selectExpr(
            "ends[0].id AS group_a",
            "ends[1].id AS group_b",
            "ends[0].size AS size_a",
            "ends[1].size AS size_b",
            "strength",
        )
        .filter("group_a <> group_b")
        .groupBy("group_a", "group_b", "size_a", "size_b")
        .agg(expr("count(*) AS num_links"), expr("max(strength) AS max_strength"))
    )


def label_without_hubs(graph: Graph, max_degree: int) -> DataFrame:
    """Label components after removing all links of nodes whose degree exceeds ``max_degree``."""
    hubs = materialize(degrees(graph.links).filter(f"degree > {max_degree}"))
    labels = label_nodes(lookup_ends(graph.links, hubs, how="left_anti"))
    return (
        graph.nodes.join(labels, "node", "left")
        .join(hubs, "node", "left")
        .selectExpr(
            "node",
            "degree IS NOT NULL AS is_hub",
            "coalesce(component_id, node) AS component_id",
        )
    )


def label_within_attribute(
    edges: DataFrame, registry: DataFrame, attribute: str
) -> DataFrame:
    """Label registered nodes using only links whose endpoints share a non-null attribute value."""
    nodes = materialize(registry.select("node", attribute))
    links = distinct_links(as_edges(edges))
    with_attributes = lookup_ends(links, nodes, attribute, how="inner", costly=True)
    labels = label_nodes(with_attributes.filter(f"src_{attribute} = dst_{attribute}"))
    return nodes.join(labels, "node", "left").selectExpr(
        "node", attribute, "coalesce(component_id, node) AS component_id"
    )


def label_k_core(graph: Graph, k: int) -> DataFrame:
    """Label the k-core: the maximal subgraph in which every node has at least ``k`` neighbors.

    Each pass computes global degrees, then peels each slice of links locally as far as possible.
    This is safe because degrees never increase. If convergence is slow, links between low-degree
    nodes are colocated first, so that a long cascade of removals takes few passes.
    """
    links, stale_tables = graph.links, []
    for iteration in itertools.count():
        nodes, low_degree_nodes = materialize_parts(
            degrees(links), "true", f"degree < {k}"
        )
        if not row_count(low_degree_nodes):
            break
        with_degrees = lookup_ends(links, nodes, "degree")
        if iteration >= _PLAIN_PASSES:
            with_degrees = _colocate_low_degree_links(with_degrees, max_degree=2 * k)
        links = materialize(
            apply_in_slices(with_degrees, partial(_peel, k=k), links.schema)
        )
        release(nodes, *stale_tables)
        stale_tables = [links]
    core = label_nodes(links).join(nodes, "node")
    return core.selectExpr("node", "component_id", "degree AS core_degree")


def _colocate_low_degree_links(links: DataFrame, max_degree: int) -> DataFrame:
    """Range-partition and sort links to colocate those incident to each low-degree component."""
    components = label_nodes(
        links.filter(f"greatest(src_degree, dst_degree) <= {max_degree}")
    )
    keyed_links = links.selectExpr(
        "*", "IF(src_degree <= dst_degree, src, dst) AS anchor"
    )
    labeled_links = lookup(
        keyed_links, components, "node AS anchor", "component_id", costly=True
    )
    sort_keys = [coalesce("component_id", "anchor"), "anchor"]
    return labeled_links.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _peel(links: pa.Table, k: int) -> pa.Table:
    graph = LocalGraph(links, "src", "dst")
    degree = np.empty(graph.size, dtype=np.int64)
    degree[graph.left], degree[graph.right] = links["src_degree"], links["dst_degree"]
    removed = degree < k
    frontier = np.flatnonzero(removed)
    while len(frontier):
        _, neighbors = graph.neighbors(frontier)
        np.subtract.at(degree, neighbors, 1)
        frontier = np.unique(neighbors[(degree[neighbors] < k) & ~removed[neighbors]])
        removed[frontier] = True
    return links.select(["src", "dst"]).filter(
        ~removed[graph.left] & ~removed[graph.right]
    )


def triangle_links(links: DataFrame) -> DataFrame:
    """Return the links that belong to at least one triangle.

    Each link is oriented from its lower-degree endpoint to the other. This bounds out-degree by the
    square root of twice the link count and keeps it especially low for hubs. Each triangle is then
    found once, by intersecting two adjacency lists.
    """
    with_degrees = lookup_ends(
        links, degrees(links).filter("degree > 1"), "degree", how="inner"
    )
    adjacency = materialize(
        with_degrees.groupBy(
            expr("IF(src_degree <= dst_degree, src, dst) AS node")
        ).agg(expr("collect_list(IF(src_degree <= dst_degree, dst, src)) AS ahead"))
    )
    arcs = adjacency.filter("size(ahead) > 1").selectExpr(
        "node", "ahead", "explode(ahead) AS second"
    )
    triangle_edges = (
        lookup(arcs, adjacency, "node AS second", "ahead AS beyond", how="inner")
        .selectExpr(
            "node", "second", "explode(array_intersect(ahead, beyond)) AS third"
        )
        .selectExpr("stack(3, node, second, node, third, second, third) AS (src, dst)")
    )
    return distinct_links(triangle_edges)


def label_triangle_backed(graph: Graph) -> DataFrame:
    """Label every node using only links that belong to a triangle, and count those per node."""
    backed_links = materialize(triangle_links(graph.links))
    labels = label_nodes(backed_links).join(degrees(backed_links), "node")
    return graph.nodes.join(labels, "node", "left").selectExpr(
        "node",
        "coalesce(component_id, node) AS component_id",
        "coalesce(degree, 0) AS backed_links",
    )
