"""Pagination, dense indexing, sharding, sampling and subgraph extraction for labeled graphs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from linkfold.operators.edges import canonicalize_links
from linkfold.operators.graph import Graph
from linkfold.plans.buckets import shuffle_partition_count
from linkfold.plans.joins import lookup
from linkfold.plans.ordering import with_offsets
from linkfold.plans.scratch import register_row_count

_SALTS_PER_TASK = 16


def paginate_members(graph: Graph, page_size: int = 1000) -> DataFrame:
    """Split each component's nodes, in ascending order, into pages of at most ``page_size``."""
    return (
        with_offsets(graph.labels, {"place": "1L"}, ["node"], by=["component_id"])
        .groupBy("component_id", expr(f"place DIV {page_size} AS page_no"))
        .agg(
            expr("sort_array(collect_list(node)) AS members"),
            expr("max(component_size) AS component_size"),
        )
    )


def assign_dense_ids(graph: Graph) -> DataFrame:
    """Index components from 0, largest first, and nodes from 0, contiguously per component."""
    sort_keys = [desc("component_size"), "component_id", "node"]
    weights = {"node_index": "1L", "roots_before": "bigint(node = component_id)"}
    return with_offsets(graph.labels, weights, sort_keys).selectExpr(
        "node",
        "component_id",
        "IF(node = component_id, roots_before, roots_before - 1) AS component_index",
        "node_index",
    )


def assign_shards(graph: Graph, shards: int = 64) -> DataFrame:
    """Assign whole components to ``shards`` shards, roughly balanced by node count.

    A component larger than the average shard gets a dedicated shard. The rest are range-partitioned
    by their starting offset in the cumulative node count, so no shard exceeds the average by more
    than the size of its last component.
    """
    is_oversized = f"num_nodes * {shards} > {graph.num_nodes}"
    oversized = graph.components.filter(is_oversized)
    num_oversized, oversized_nodes = oversized.selectExpr(
        "count(*)", "coalesce(sum(num_nodes), 0)"
    ).first()
    weights = {"place": "1L", "start": "num_nodes"}
    offsets = with_offsets(
        graph.components, weights, [desc("num_nodes"), "component_id"]
    )
    remaining_nodes = max(1, graph.num_nodes - oversized_nodes)
    range_shard_expr = f"{num_oversized} + (start - {oversized_nodes}) * {shards - num_oversized} DIV {remaining_nodes}"
    shard_expr = f"int(IF({is_oversized}, place, {range_shard_expr})) AS shard"
    return offsets.selectExpr("component_id", "num_nodes", shard_expr)


def labeled_edges(graph: Graph) -> DataFrame:
    """Return input rows that have a non-null endpoint, adding or replacing ``component_id``."""
    edges = graph.edges.drop("component_id")
    keyed_edges = edges.selectExpr("*", "coalesce(src, dst) AS _end").filter(
        "_end IS NOT NULL"
    )
    return graph.with_component(keyed_edges, "_end").drop("_end")


def write_shards(graph: Graph, assignment: DataFrame, path: str) -> None:
    """Write the labeled edges as Parquet, partitioned by shard.

    Rows are repartitioned by shard to limit the file count. Large components are salted in
    proportion to their node count, and the rebalance hint splits any remaining skewed partitions.
    """
    labeled = labeled_edges(graph)
    sharded = lookup(
        labeled, assignment, "component_id", "shard", "num_nodes", costly=True
    )
    salts_per_node = (
        _SALTS_PER_TASK
        * shuffle_partition_count(sharded.sparkSession)
        / max(1, graph.num_nodes)
    )
    salt = expr(f"pmod(xxhash64(src, dst), ceil(num_nodes * {salts_per_node}D))")
    (
        sharded.withColumn("salt", salt)
        .hint("rebalance", "shard", "salt")
        .select(*labeled.columns, "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a uniform sampling predicate that depends only on ``component_id`` and the seed."""
    sample_hash = expr(f"shiftrightunsigned(xxhash64({seed}L, component_id), 11)")
    return sample_hash < int(fraction * 2**53)


def largest_component_links(graph: Graph) -> DataFrame:
    """Return the distinct links of the largest component, each with its input row count."""
    largest = graph.components.orderBy(desc("num_nodes"), "component_id").first()
    component_id = lit(largest and largest.component_id).cast("bigint")
    members = graph.labels.filter(col("component_id") == component_id)
    register_row_count(members, largest.num_nodes if largest else 0)
    links = (
        canonicalize_links(graph.edges)
        .groupBy("src", "dst")
        .agg(expr("count(*) AS input_rows"))
    )
    component_links = lookup(
        links, members, "node AS src", "component_id", how="inner", costly=True
    )
    return component_links.select("src", "dst", "component_id", "input_rows")
