"""Anomaly ranking of components using a histogram-based outlier score (HBOS).

Each component feature is discretized into coarse bins. The model is a table of bin frequencies
among components of similar size; a component's score is the total surprisal, in bits, of its size
and its feature bins. Fitting takes one aggregation, the model has at most a few thousand rows, and
every score can be attributed to the feature that caused it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, to_date, unix_date

from linkfold.operators.edges import STRENGTH_SQL, to_arcs, canonicalize_links
from linkfold.operators.graph import Graph
from linkfold.plans.joins import lookup
from linkfold.plans.ordering import with_offsets
from linkfold.plans.scratch import materialize

_NUM_BINS = 8
# Each feature is a fraction from 0 to 1, or null where it does not apply.
_FEATURES = (
    "cycle_share",
    "hub_share",
    "mean_strength",
    "active_share",
    "recency",
    "flagged_share",
    "unregistered_share",
)
# Smoothing pseudocount: the number of similar-sized components needed to outweigh the global prior.
_PRIOR_PEER_COUNT = 10


def describe_components(graph: Graph, registry: DataFrame, time_col: str) -> DataFrame:
    """Compute the size and features of each component.

    ``cycle_share`` is the fraction of links beyond a spanning tree, and ``hub_share`` the fraction
    incident to the highest-degree node. ``active_share`` is the fraction of the observed period
    over which the links first appeared, and ``recency`` is their mean position in that period.
    """
    edges = graph.edges.withColumn("day", unix_date(to_date(time_col)))
    start_day, span_days = (
        edges.selectExpr("min(day)", "max(day) - min(day)").fillna(0).first()
    )
    links = (
        canonicalize_links(edges, "weight", "day")
        .groupBy("src", "dst")
        .agg(
            expr(f"bigint(rint(max({STRENGTH_SQL}) * 1e6)) AS millionths"),
            expr(f"min(day) - {start_day} AS day"),
        )
    )
    node_stats = (
        to_arcs(links, "millionths", "day")
        .groupBy("node")
        .agg(
            expr("count(*) AS degree"),
            expr("sum(millionths) AS millionths"),
            *(
                expr(f"{func}(day) AS {func}_day")
                for func in ("min", "max", "sum", "count")
            ),
        )
    )
    return (
        graph.labels.join(node_stats, "node", "left")
        .join(registry.selectExpr("node", "flagged IS TRUE AS flagged"), "node", "left")
        .groupBy("component_id")
        .agg(
            expr("count(*) AS num_nodes"),
            expr("coalesce(sum(degree), 0) DIV 2 AS num_links"),
            expr("1 - 2 * (count(*) - 1) / sum(degree) AS cycle_share"),
            expr("2 * max(degree) / sum(degree) AS hub_share"),
            expr("sum(millionths) / sum(degree) / 1e6 AS mean_strength"),
            expr(f"(max(max_day) - min(min_day)) / {span_days + 1} AS active_share"),
            expr(
                f"try_divide(sum(sum_day), sum(count_day)) / {span_days + 1} AS recency"
            ),
            expr("count_if(flagged) / count(*) AS flagged_share"),
            expr("count_if(flagged IS NULL) / count(*) AS unregistered_share"),
        )
    )


def rank_anomalies(component_features: DataFrame) -> DataFrame:
    """Add ``anomaly_rank`` (1 is the most anomalous), ``anomaly_score`` and ``main_reason``."""
    component_features = materialize(component_features)
    bins = _bin_features(component_features)
    bin_keys = ["trait", "peers", "bin"]
    scores = (
        lookup(
            bins,
            _compute_surprisal(bins.groupBy(*bin_keys).count()),
            bin_keys,
            "microbits",
        )
        .groupBy("component_id")
        .agg(
            expr("sum(microbits) / 1e6 AS anomaly_score"),
            expr("max(struct(microbits, trait)).trait AS main_reason"),
        )
    )
    sort_keys = [desc("anomaly_score"), "component_id"]
    ranked = with_offsets(
        scores.join(component_features, "component_id"), {"ahead": "1L"}, sort_keys
    )
    return ranked.selectExpr("ahead + 1 AS anomaly_rank", "* EXCEPT (ahead)")


def _bin_features(component_features: DataFrame) -> DataFrame:
    """Unpivot to one binned row per component and feature. Size is compared across all components."""
    size_class = "floor(log2(num_nodes))"
    rows = [f"'size', -1L, {size_class}"] + [
        f"'{feature}', {size_class}, coalesce(floor({feature} * {_NUM_BINS}), -1)"
        for feature in _FEATURES
    ]
    return component_features.selectExpr(
        "component_id", f"stack({len(rows)}, {', '.join(rows)}) AS (trait, peers, bin)"
    )


def _compute_surprisal(bin_counts: DataFrame) -> DataFrame:
    """Compute the smoothed leave-one-out surprisal of each histogram bin.

    Values are stored as integer millionths of a bit so that sums and ranks are deterministic.
    """

    def leave_one_out_count(*partition_cols: str) -> str:
        return f"(sum(count) OVER (PARTITION BY {', '.join(partition_cols)}) - 1)"

    prior = f"({leave_one_out_count('trait', 'bin')} + 1) / ({leave_one_out_count('trait')} + {_NUM_BINS})"
    smoothed_count = f"count - 1 + {_PRIOR_PEER_COUNT} * {prior}"
    probability = f"({smoothed_count}) / ({leave_one_out_count('trait', 'peers')} + {_PRIOR_PEER_COUNT})"
    return bin_counts.selectExpr(
        "*", f"bigint(-1e6 * log2({probability})) AS microbits"
    )
