"""Daily component membership history, computed without labeling each daily snapshot.

As a graph grows, a node serves as a label until it is replaced, at most once, by a smaller one.
These *label transitions* take one row per node and encode the full history. They are computed by
divide and conquer over the date range: in each interval, the links of the first half are labeled
and the endpoints in the second half are replaced by those labels. All intervals are labeled in
parallel and no link is duplicated, so d days take about log2(d) labeling passes over a table that
only shrinks.
"""

from __future__ import annotations

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date, unix_date

from linkfold.operators.components import label_nodes
from linkfold.operators.edges import as_edges
from linkfold.plans.joins import lookup, lookup_ends
from linkfold.plans.scratch import (
    materialize_parts,
    release,
    row_count,
    temporary_tables,
)


def membership_history(edges: DataFrame, time_col: str) -> DataFrame:
    """Return the label history as SCD Type 2 rows (node, component_id, valid_from, valid_to).

    A day's graph contains the rows whose ``time_col`` is on or before that day; rows with a null
    time are ignored. A node's validity intervals are contiguous and start on its first-seen date.
    ``valid_to`` is exclusive, and null for the current interval.
    """
    dated_edges = as_edges(edges).select(
        "src", "dst", unix_date(to_date(time_col)).alias("day")
    )
    with temporary_tables() as keep:
        pairs, links = materialize_parts(
            _first_seen_links(dated_edges), "true", "src < dst"
        )
        first_seen = (
            pairs.selectExpr("explode(array(src, dst)) AS node", "day")
            .groupBy("node")
            .agg(F.min("day").alias("arrival"))
        )
        changes = keep(
            first_seen.join(
                _resolve_label_transitions(_compute_label_transitions(links)),
                "node",
                "left",
            ).selectExpr(
                "node",
                "array_prepend(coalesce(labels, array()), node) AS labels",
                "array_prepend(coalesce(days, array()), arrival) AS days",
            )
        )
    return (
        changes.selectExpr(
            "node", "days", "posexplode(labels) AS (place, component_id)"
        )
        .selectExpr(
            "node",
            "component_id",
            "date_from_unix_date(days[place]) AS valid_from",
            "date_from_unix_date(get(days, place + 1)) AS valid_to",
        )
        .filter("valid_to IS NULL OR valid_from < valid_to")
    )


def labels_as_of(history: DataFrame, day: date) -> DataFrame:
    """Return (node, component_id) from a membership history as of the end of ``day``."""
    is_expired = (col("valid_to") <= day).eqNullSafe(True)
    return history.filter((col("valid_from") <= day) & ~is_expired).select(
        "node", "component_id"
    )


def _first_seen_links(dated_edges: DataFrame) -> DataFrame:
    """Return each undirected edge's first-seen day. One null endpoint yields a self-loop."""
    return (
        dated_edges.filter("day IS NOT NULL AND coalesce(src, dst) IS NOT NULL")
        .groupBy(expr("least(src, dst) AS src"), expr("greatest(src, dst) AS dst"))
        .agg(F.min("day").alias("day"))
    )


def _compute_label_transitions(links: DataFrame) -> DataFrame:
    """Return (day, node, component_id): when a node stops being a label, and its replacement."""
    days = sorted(row.day for row in links.select("day").distinct().collect())
    # Intervals of 2 * 2**level days need splitting only if one of them has links in both halves.
    levels = {
        ((a - days[0]) ^ (b - days[0])).bit_length() - 1 for a, b in pairwise(days)
    }
    current = links
    for level in sorted(levels, reverse=True):
        previous = current
        current = _contract_odd_halves(
            current, f"shiftright(day - ({days[0]}), {level})"
        )
        if previous is not links:
            release(previous)
    return label_nodes(current, by="day").filter("node <> component_id")


def _contract_odd_halves(links: DataFrame, half_expr: str) -> DataFrame:
    """Replace the endpoints in each odd half-interval with the preceding half's final labels."""
    with temporary_tables() as keep:
        links = links.withColumn("half", expr(half_expr))
        first_half = links.filter("half % 2 = 0")
        second_half = links.filter("half % 2 = 1")
        labels = label_nodes(first_half.withColumn("half", expr("half + 1")), by="half")
        contracted = lookup_ends(
            second_half, labels, "component_id", by=["half"]
        ).selectExpr(
            "coalesce(src_component_id, src) AS src",
            "coalesce(dst_component_id, dst) AS dst",
            "day",
        )
        return keep(
            first_half.drop("half").union(
                _first_seen_links(contracted.filter("src <> dst"))
            )
        )


def _resolve_label_transitions(transitions: DataFrame) -> DataFrame:
    """Collect each node's later labels, at most one per day, as (node, labels, days).

    Transition chains are resolved by pointer doubling.
    """
    predicates = ("true", "tip IS NULL", "tip IS NOT NULL")
    initial_chains = transitions.selectExpr(
        "node",
        "array(component_id) AS labels",
        "array(day) AS days",
        "component_id AS tip",
    )
    chains, resolved, pending = materialize_parts(initial_chains, *predicates)
    while row_count(pending):
        next_cols = ("labels AS more_labels", "days AS more_days", "tip AS next_tip")
        extended = lookup(pending, chains, "node AS tip", *next_cols).selectExpr(
            "node",
            "concat(labels, coalesce(more_labels, array()))",
            "concat(days, coalesce(more_days, array()))",
            "next_tip",
        )
        previous_chains = chains
        chains, resolved, pending = materialize_parts(
            resolved.union(extended), *predicates
        )
        release(previous_chains)
    return chains
