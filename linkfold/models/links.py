"""Classification of candidate links, and connected components over the accepted links."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from linkfold.models.scoring import Scorer
from linkfold.operators.components import label_nodes
from linkfold.operators.edges import as_edges
from linkfold.plans.joins import lookup_ends
from linkfold.plans.scratch import materialize

_FEATURES = ("name_score", "place_score", "shared_keys")


def train_matcher(candidates: DataFrame, cutoff: date) -> Scorer:
    """Train an ``is_match`` classifier on the labeled candidates proposed before ``cutoff``."""
    labeled = candidates.filter(
        col("is_match").isNotNull() & (to_date("proposed_at") < cutoff)
    )
    return Scorer.fit(labeled, _FEATURES, "is_match")


def link_accepted_candidates(
    candidates: DataFrame, matcher: Scorer, threshold: float = 0.5
) -> DataFrame:
    """Score each candidate and add its endpoints' component ids in the graph of accepted links."""
    scored = materialize(
        matcher.score(as_edges(candidates)).selectExpr(
            "candidate_id",
            "src",
            "dst",
            "score",
            f"score >= {threshold}D AND src IS NOT NULL AND dst IS NOT NULL AS accepted",
        )
    )
    return lookup_ends(
        scored, label_nodes(scored.filter("accepted")), "component_id"
    ).selectExpr(
        "candidate_id",
        "score",
        "accepted",
        "coalesce(src_component_id, src) AS src_component",
        "coalesce(dst_component_id, dst) AS dst_component",
    )
