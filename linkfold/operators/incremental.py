"""Incremental updates to stored labels and links, without relabeling the whole graph.

A change feed has the columns event_id, op ("add" or "remove"), src, dst and event_time. The stored
tables are only scanned; shuffle volume is proportional to the batch and the components it affects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkfold.operators.components import label_nodes
from linkfold.operators.edges import (
    ENDPOINT_COLUMNS,
    as_edges,
    distinct_links,
    distinct_nodes,
    fill_null_endpoints,
    canonicalize_links,
    self_loops,
)
from linkfold.plans.joins import lookup, lookup_ends
from linkfold.plans.scratch import (
    register_row_count,
    materialize,
    row_count,
    temporary_tables,
)
from linkfold.sources.versioned import Table

_VALID_EVENT = "op IN ('add', 'remove') AND event_time IS NOT NULL AND src <> dst"


def compute_label_changes(stored_labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the (node, component_id) rows to insert or update for a batch of new edges.

    Each stored component is contracted to one node, its label, so the old edges are not needed.
    """
    batch = materialize(fill_null_endpoints(as_edges(edges)).distinct())
    batch_nodes = register_row_count(distinct_nodes(batch), 2 * row_count(batch))
    known_labels = materialize(
        lookup(stored_labels, batch_nodes, "node", how="left_semi")
    )
    merged = label_contracted_edges(batch, known_labels)

    old_labels = known_labels.selectExpr("component_id AS node").distinct()
    inserted = merged.join(old_labels, "node", "left_anti")
    id_mapping = register_row_count(
        merged.filter("component_id < node"), row_count(merged)
    )
    updated = lookup(
        stored_labels,
        id_mapping,
        "node AS component_id",
        "component_id AS new_id",
        how="inner",
    )
    return inserted.select("node", "component_id").union(
        updated.select("node", "new_id")
    )


def label_contracted_edges(
    edges: DataFrame, known_labels: DataFrame, by: str | None = None
) -> DataFrame:
    """Label new edges after replacing each node in ``known_labels`` with its ``component_id``."""
    group_cols = [by] if by else []
    endpoint_exprs = (
        f"coalesce({endpoint}_component_id, {endpoint}) AS {endpoint}"
        for endpoint in ENDPOINT_COLUMNS
    )
    contracted = lookup_ends(
        edges, known_labels, "component_id", by=group_cols
    ).selectExpr(*group_cols, *endpoint_exprs)
    return label_nodes(contracted, by)


def add_edges(labels: Table, edges: DataFrame) -> None:
    """Upsert the label changes caused by new edges. This operation is idempotent."""
    with temporary_tables():
        if labels.exists():
            labels.upsert(compute_label_changes(labels.read(), edges))
        else:
            labels.upsert(label_nodes(as_edges(edges)).drop("component_size"))


def remove_links(labels: Table, edges: DataFrame, removed: DataFrame) -> None:
    """Relabel the components that may have split. ``edges`` is the graph before the removal."""
    with temporary_tables():
        stored_labels, removed = labels.read(), materialize(distinct_links(removed))
        src_nodes = register_row_count(
            removed.selectExpr("src AS node").distinct(), row_count(removed)
        )
        affected_components = (
            lookup(stored_labels, src_nodes, "node", how="left_semi")
            .select("component_id")
            .distinct()
        )
        members = materialize(
            lookup(stored_labels, affected_components, "component_id", how="left_semi")
        )

        affected_links = lookup(
            canonicalize_links(edges), members, "node AS src", how="left_semi"
        ).distinct()
        remaining_links = lookup(
            affected_links, removed, ENDPOINT_COLUMNS, how="left_anti", costly=True
        )
        relabeled = label_nodes(
            remaining_links.select(*ENDPOINT_COLUMNS).union(self_loops(members))
        )
        changed = relabeled.join(members, ["node", "component_id"], "left_anti")
        labels.upsert(changed.select("node", "component_id"))


def invalid_events(feed: DataFrame) -> DataFrame:
    """Return events with an unknown op, a null event_time, or null or identical endpoints."""
    return feed.filter(f"({_VALID_EVENT}) IS NOT TRUE")


def latest_valid_events(feed: DataFrame) -> DataFrame:
    """Return the latest valid event for each link, breaking ties by highest event_id."""
    return (
        canonicalize_links(
            as_edges(feed).filter(_VALID_EVENT), "event_time", "event_id", "op"
        )
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(expr("max(struct(event_time, event_id, op)) AS latest"))
        .select(*ENDPOINT_COLUMNS, "latest.*")
    )


def apply_feed(labels: Table, edges: DataFrame, feed: DataFrame) -> None:
    """Apply a change feed to the stored labels of ``edges``. Nodes are never deleted."""
    with temporary_tables():
        events = materialize(latest_valid_events(feed))
        remove_links(labels, as_edges(edges), events.filter("op = 'remove'"))
        add_edges(labels, events.filter("op = 'add'"))


def initial_links(edges: DataFrame, time_type: str = "timestamp_ntz") -> DataFrame:
    """Return the initial rows of a link table, with every link in ``edges`` marked as live."""
    return distinct_links(as_edges(edges)).selectExpr(
        *ENDPOINT_COLUMNS,
        "true AS is_live",
        "bigint(NULL) AS last_event_id",
        f"cast(NULL AS {time_type}) AS last_event_time",
        "true AS was_stored",
    )


def merge_feed(links: Table, feed: DataFrame) -> None:
    """Upsert each link's latest valid event, unless the stored event is at least as recent.

    A removed link is kept as a tombstone so that a late-arriving add event cannot restore it.
    """
    with temporary_tables():
        events = materialize(latest_valid_events(feed))
        existing_links = lookup(links.read(), events, ENDPOINT_COLUMNS, how="left_semi")
        newer_events = events.join(
            existing_links, list(ENDPOINT_COLUMNS), "left"
        ).filter(
            "last_event_id IS NULL OR (event_time, event_id) > (last_event_time, last_event_id)"
        )
        links.upsert(
            newer_events.selectExpr(
                *ENDPOINT_COLUMNS,
                "op = 'add' AS is_live",
                "event_id AS last_event_id",
                "event_time AS last_event_time",
                "coalesce(was_stored, false) AS was_stored",
            )
        )
