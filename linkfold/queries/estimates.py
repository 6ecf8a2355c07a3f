"""Approximate graph metrics for graph_edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfold.operators import estimates
from linkfold.operators.distances import diameter_bounds
from linkfold.queries.inputs import read_main_edges, read_main_graph


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate node and edge counts per edge kind, for sizing a run."""
    return estimates.estimate_size(read_main_edges(spark, data_dir), by="kind")


def approx_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the component count to within 1% of the node count, without labeling nodes."""
    return estimates.estimate_component_count(
        read_main_edges(spark, data_dir), tolerance=0.01
    )


def approx_reach_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of nodes within one, two and three hops of each node."""
    return estimates.estimate_reach(read_main_edges(spark, data_dir), max_hops=3)


def approx_component_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diameter bounds per component; a long chain often indicates incorrect merges."""
    return diameter_bounds(read_main_graph(spark, data_dir))
