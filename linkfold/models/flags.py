"""Scoring registered nodes by how likely they are to be flagged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, to_date, when

from linkfold.models.scoring import Scorer
from linkfold.operators.graph import Graph
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize

# Pseudocount per grouping column: the number of reviews needed to outweigh the overall flag rate.
_PRIOR_COUNTS = {"component_id": 2, "district": 50}


def score_nodes(graph: Graph, registry: DataFrame, cutoff: date) -> DataFrame:
    """Return (node, component_id, score) per registered node, using reviews before ``cutoff``.

    The features are the node's activity and age, its component size, and the flag rates of the
    *other* reviewed nodes in its component and district. Labels from the cutoff onward are set to
    null in the first step to prevent target leakage.
    """
    verdict = when(to_date("reviewed_at") < cutoff, col("flagged")).alias("verdict")
    nodes = materialize(
        registry.select("node", "district", "activity", "created_at", verdict)
        .join(graph.labels, "node", "left")
        .withColumn("component_id", coalesce("component_id", "node"))
    )
    reviewed = nodes.filter("verdict IS NOT NULL")
    base_rate = reviewed.selectExpr("(count_if(verdict) + 1) / (count(*) + 2)").first()[
        0
    ]

    features = [
        "log1p(activity)",
        f"log1p(datediff(DATE '{cutoff}', created_at))",
        "ln(coalesce(component_size, 1))",
    ]
    node_features = nodes
    for group_col, prior_count in _PRIOR_COUNTS.items():
        node_features = _with_group_log_odds(
            node_features, reviewed, group_col, prior_count, base_rate
        )
        features.append(f"{group_col}_odds")
    node_features = materialize(node_features)

    scorer = Scorer.fit(
        node_features.filter("verdict IS NOT NULL"), features, "verdict"
    )
    return scorer.score(node_features).select("node", "component_id", "score")


def _with_group_log_odds(
    nodes: DataFrame,
    reviewed: DataFrame,
    group_col: str,
    prior_count: int,
    base_rate: float,
) -> DataFrame:
    """Target-encode ``group_col`` as the smoothed leave-one-out log-odds of being flagged."""
    counts = reviewed.groupBy(group_col).agg(
        expr("count_if(verdict) AS yes"), expr("count_if(NOT verdict) AS no")
    )
    positives = f"coalesce(yes, 0) - int(verdict IS TRUE) + {prior_count * base_rate}D"
    negatives = (
        f"coalesce(no, 0) - int(verdict IS FALSE) + {prior_count * (1 - base_rate)}D"
    )
    return lookup(nodes, counts, group_col, "yes", "no", costly=True).selectExpr(
        *nodes.columns, f"ln(({positives}) / ({negatives})) AS {group_col}_odds"
    )
