"""Input readers shared by the predefined jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfold.operators.graph import Graph
from linkfold.operators.labelings import get_labeling
from linkfold.sources.tables import read_table


def read_main_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges")


def read_main_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph(read_main_edges(spark, data_dir))


def read_claimed_labeling(
    spark: SparkSession, data_dir: str, labeler: str
) -> DataFrame:
    return get_labeling(read_table(spark, data_dir, "claimed_labels"), labeler)
