"""Model scoring queries. Ground-truth labels from May 2025 on are held out and affect no result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkfold.models.anomalies import describe_components, rank_anomalies
from linkfold.models.flags import score_nodes
from linkfold.models.links import link_accepted_candidates, train_matcher
from linkfold.queries.inputs import read_main_graph
from linkfold.sources.tables import read_table

HOLDOUT_START = date(2025, 5, 1)


def learned_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate link and label the components formed by the accepted links."""
    candidates = read_table(spark, data_dir, "candidate_links")
    return link_accepted_candidates(
        candidates, train_matcher(candidates, HOLDOUT_START)
    )


def node_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each registered node's probability of being flagged, to prioritize review."""
    registry = read_table(spark, data_dir, "graph_nodes")
    return score_nodes(read_main_graph(spark, data_dir), registry, HOLDOUT_START)


def component_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all components by how anomalous their size, structure, strength, growth and flags are."""
    registry = read_table(spark, data_dir, "graph_nodes")
    return rank_anomalies(
        describe_components(read_main_graph(spark, data_dir), registry, "seen_at")
    )
