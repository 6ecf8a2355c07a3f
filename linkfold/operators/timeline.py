"""Component growth and lineage over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, to_date, trunc

from linkfold.operators.components import label_nodes
from linkfold.operators.edges import as_edges
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import (
    register_row_count,
    materialize,
    materialize_parts,
    release,
    row_count,
)
from linkfold.sources.tables import create_local_table

_GROWTH_SCHEMA = """month_start date, num_nodes bigint, num_links bigint, num_components bigint,
                    largest_size bigint"""


def growth_by_month(
    edges: DataFrame, time_col: str, months_per_run: int = 6
) -> DataFrame:
    """Return node, link and component counts and the largest component size at each month end.

    Each run labels a batch of months. The next run starts from the latest labels instead of the
    earlier edges, so no link is replicated more than ``months_per_run`` times.
    """
    dated_edges = as_edges(edges).select(
        "src", "dst", trunc(to_date(time_col), "month").alias("month")
    )
    dated_edges = dated_edges.filter("month IS NOT NULL")
    months = sorted(
        row.month for row in dated_edges.select("month").distinct().collect()
    )
    first_seen = materialize(
        dated_edges.groupBy(
            expr("least(src, dst) AS src"), expr("greatest(src, dst) AS dst")
        ).agg(F.min("month").alias("month"))
    )
    new_link_counts = dict(
        first_seen.filter("src < dst").groupBy("month").count().collect()
    )

    monthly_stats, labels = {}, None
    for start in range(0, len(months), months_per_run):
        batch_months = months[start : start + months_per_run]
        batch_edges = first_seen.filter(
            col("month").between(batch_months[0], batch_months[-1])
        )
        if labels is not None:
            seed_labels = labels.filter(col("month_start") == months[start - 1])
            batch_edges = batch_edges.union(
                seed_labels.select("node", "component_id", "month_start")
            )
        exploded = batch_edges.withColumn("month_start", explode(lit(batch_months)))
        previous, labels = labels, label_nodes(
            exploded.filter("month <= month_start"), "month_start"
        )
        monthly_stats |= {
            month: stats
            for month, *stats in _aggregate_component_stats(labels).collect()
        }
        if previous is not None:
            release(previous)

    summary, num_links = [], 0
    for month in months:
        num_links += new_link_counts.get(month, 0)
        num_nodes, num_components, largest_size = monthly_stats.get(month, (0, 0, 0))
        summary.append((month, num_nodes, num_links, num_components, largest_size))
    return create_local_table(edges.sparkSession, summary, _GROWTH_SCHEMA)


def _aggregate_component_stats(labels: DataFrame) -> DataFrame:
    roots = labels.filter("node = component_id").groupBy("month_start")
    return roots.agg(F.sum("component_size"), count("*"), F.max("component_size"))


def lineage(edges: DataFrame, time_col: str, cutoff: date) -> DataFrame:
    """Map the components of edges before ``cutoff`` to those of edges on or after it.

    Returns one row per pair of old and new components that share nodes; a null id means the nodes
    are absent from that period. The relation is joined, left, continued, split, merged or
    regrouped.
    """
    period_edges = as_edges(edges).withColumn(
        "is_new", to_date(time_col) >= lit(cutoff)
    )
    transitions, overlaps = materialize_parts(
        label_nodes(period_edges.filter("is_new IS NOT NULL"), by="is_new")
        .groupBy("node")
        .agg(
            expr("min(component_id) FILTER (WHERE NOT is_new) AS old_component_id"),
            expr("min(component_id) FILTER (WHERE is_new) AS new_component_id"),
        )
        .groupBy("old_component_id", "new_component_id")
        .agg(expr("count(*) AS num_nodes")),
        "true",
        "old_component_id IS NOT NULL AND new_component_id IS NOT NULL",
    )
    for join_key, flag_col in (
        ("old_component_id", "splits"),
        ("new_component_id", "merges"),
    ):
        multi_matches = register_row_count(
            overlaps.groupBy(join_key).count().filter("count > 1"),
            row_count(overlaps) // 2,
        )
        transitions = lookup(
            transitions, multi_matches, join_key, f"true AS {flag_col}", costly=True
        )
    return transitions.selectExpr(
        "old_component_id",
        "new_component_id",
        "num_nodes",
        """CASE WHEN old_component_id IS NULL THEN 'joined'
                WHEN new_component_id IS NULL THEN 'left'
                WHEN splits AND merges THEN 'regrouped'
                WHEN splits THEN 'split'
                WHEN merges THEN 'merged'
                ELSE 'continued' END AS relation""",
    )
