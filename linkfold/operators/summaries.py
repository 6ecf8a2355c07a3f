"""Summary statistics for the components of a graph.

All summaries use plain aggregates, so the rows of a giant component are partially aggregated within
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from linkfold.operators.edges import degrees, distinct_links
from linkfold.operators.graph import Graph
from linkfold.plans.ordering import with_offsets


def count_components(graph: Graph) -> DataFrame:
    """Return one row with node, link, component and singleton counts and the largest size."""
    sizes = graph.components.select("num_nodes")
    links = distinct_links(graph.edges).selectExpr("0L AS num_nodes")
    return sizes.union(links).selectExpr(
        "coalesce(sum(num_nodes), 0) AS num_nodes",
        "count_if(num_nodes = 0) AS num_links",
        "count_if(num_nodes > 0) AS num_components",
        "count_if(num_nodes = 1) AS num_singletons",
        "coalesce(max(num_nodes), 0) AS largest_size",
    )


def _labeled_degrees(graph: Graph) -> DataFrame:
    node_degrees = degrees(distinct_links(graph.edges))
    return graph.labels.join(node_degrees, "node", "left").fillna({"degree": 0})


def profile_components(graph: Graph) -> DataFrame:
    """Return node, link and independent cycle counts, maximum degree and density per component."""
    return (
        _labeled_degrees(graph)
        .groupBy("component_id")
        .agg(
            expr("count(*) AS num_nodes"),
            expr("sum(degree) DIV 2 AS num_links"),
            expr("max(degree) AS max_degree"),
        )
        .selectExpr(
            "*",
            "num_links - num_nodes + 1 AS num_cycles",
            "try_divide(num_links, double(num_nodes) * (num_nodes - 1) / 2) AS density",
        )
    )


def size_histogram(graph: Graph) -> DataFrame:
    """Count components and nodes per component size, with the cumulative share of nodes."""
    sizes = (
        graph.components.groupBy(expr("num_nodes AS component_size"))
        .agg(expr("count(*) AS num_components"))
        .selectExpr("*", "component_size * num_components AS num_nodes")
    )
    return with_offsets(
        sizes, {"nodes_before": "num_nodes"}, ["component_size"]
    ).selectExpr(
        *sizes.columns,
        f"(nodes_before + num_nodes) / {graph.num_nodes} AS cumulative_share",
    )


def rank_largest(graph: Graph, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` largest components, each with its node share and highest-degree node."""
    return (
        _labeled_degrees(graph)
        .groupBy("component_id")
        .agg(
            expr("count(*) AS num_nodes"),
            expr("min(struct(-degree AS lack, node)) AS hub"),
        )
        .orderBy(desc("num_nodes"), "component_id")
        .limit(top_n)
        .selectExpr(
            "row_number() OVER (ORDER BY num_nodes DESC, component_id) AS size_rank",
            "component_id",
            "num_nodes",
            f"num_nodes / {graph.num_nodes} AS node_share",
            "hub.node AS hub_node",
            "-hub.lack AS hub_degree",
        )
    )


def roll_up_attributes(graph: Graph, registry: DataFrame) -> DataFrame:
    """Aggregate the registry per component, with the oldest registered node as representative."""
    attributes = registry.selectExpr(
        "node",
        "district",
        "activity",
        "flagged",
        "struct(created_at IS NULL AS undated, created_at, node) AS seniority",
    )
    return (
        graph.labels.join(attributes, "node", "left")
        .groupBy("component_id")
        .agg(
            expr("count(*) AS num_nodes"),
            expr("count(seniority) AS registered_nodes"),
            expr("count(DISTINCT district) AS num_districts"),
            expr("coalesce(sum(activity), 0) AS total_activity"),
            expr("count_if(flagged) AS flagged_nodes"),
            expr("min(seniority).node AS representative"),
        )
    )
