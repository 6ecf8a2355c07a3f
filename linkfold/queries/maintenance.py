"""Queries for incremental label and link updates, and component growth, lineage and history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkfold.operators import incremental, timeline
from linkfold.operators.history import membership_history
from linkfold.plans.scratch import work_folder
from linkfold.queries import sql
from linkfold.queries.inputs import read_main_edges, read_main_graph
from linkfold.sources.exports import Export
from linkfold.sources.tables import read_table
from linkfold.sources.versioned import Table


def _store_labels(spark: SparkSession, data_dir: str, output: str | None) -> Table:
    labels = Table(spark, output or work_folder(spark, "labels"), keys=["node"])
    labels.replace(
        read_main_graph(spark, data_dir).labels.select("node", "component_id")
    )
    return labels


def _with_previous_labels(current: DataFrame, previous: DataFrame) -> DataFrame:
    return current.join(previous.toDF("node", "previous_component_id"), "node", "left")


def components_incremental_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store labels, upsert changes from the feed's add events, and return each node's outcome."""
    labels = _store_labels(spark, data_dir, output)
    previous_labels = labels.read()
    incremental.add_edges(
        labels, read_table(spark, data_dir, "edge_feed").filter("op = 'add'")
    )
    return _with_previous_labels(labels.read(), previous_labels).selectExpr(
        "*",
        """CASE WHEN previous_component_id IS NULL THEN 'inserted'
                WHEN previous_component_id <> component_id THEN 'updated'
                ELSE 'unchanged' END AS outcome""",
    )


UPSERTED_LABELS_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH},
combined AS (
    SELECT src, dst FROM graph_edges UNION ALL SELECT src, dst FROM edge_feed WHERE op = 'add'),
{sql.components("grown", "combined")}
SELECT node, g.component_id, l.component_id AS previous_component_id,
       CASE g.component_id = l.component_id
           WHEN true THEN 'unchanged' WHEN false THEN 'updated' ELSE 'inserted' END AS outcome
FROM grown g LEFT JOIN labeled l USING (node)"""


def components_after_removals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the labels, then split and merge components as the feed removes and adds links."""
    labels = _store_labels(spark, data_dir, output)
    previous_labels = labels.read()
    feed = read_table(spark, data_dir, "edge_feed")
    incremental.apply_feed(labels, read_main_edges(spark, data_dir), feed)
    return _with_previous_labels(labels.read(), previous_labels)


LABELS_AFTER_FEED_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}, {sql.LATEST_VALID_EVENTS},
present AS (
    SELECT src, dst FROM links FULL JOIN deciding USING (src, dst)
    WHERE op IS DISTINCT FROM 'remove'
    UNION ALL SELECT node, node FROM nodes),
{sql.components("changed", "present")}
SELECT node, c.component_id, l.component_id AS previous_component_id
FROM changed c LEFT JOIN labeled l USING (node)"""


def link_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the graph's links, merge the feed into them, and quarantine invalid events."""
    output = output or work_folder(spark, "link-table")
    feed = read_table(spark, data_dir, "edge_feed")
    links = Table(spark, f"{output}/links", keys=["src", "dst"])
    links.replace(incremental.initial_links(read_main_edges(spark, data_dir)))
    incremental.merge_feed(links, feed)
    Export(spark, f"{output}/quarantine").write(incremental.invalid_events(feed))
    return links.read().drop("last_event_time")


MERGED_LINKS_SQL = f"""
WITH {sql.GRAPH}, {sql.LATEST_VALID_EVENTS}
SELECT src, dst, op IS DISTINCT FROM 'remove' AS is_live, event_id AS last_event_id,
       input_rows IS NOT NULL AS was_stored
FROM links FULL JOIN deciding USING (src, dst)"""


def component_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative graph statistics as of the end of each month."""
    return timeline.growth_by_month(read_main_edges(spark, data_dir), "seen_at")


MONTHLY_GROWTH_SQL = f"""
WITH RECURSIVE
months AS (
    SELECT DISTINCT date_trunc('month', seen_at)::DATE AS month_start
    FROM graph_edges WHERE seen_at IS NOT NULL),
so_far AS (FROM months JOIN graph_edges ON seen_at < month_start + INTERVAL 1 MONTH),
{sql.components("labeled", "so_far", by="month_start")}
SELECT month_start, count(node) AS num_nodes,
       (SELECT count(DISTINCT (least(src, dst), greatest(src, dst))) FROM so_far s
        WHERE s.month_start = m.month_start AND src <> dst) AS num_links,
       count(DISTINCT component_id) AS num_components,
       coalesce(max(component_size), 0) AS largest_size
FROM months m LEFT JOIN labeled ON graph = month_start GROUP BY month_start"""


def component_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the components of edges seen before April 2025 to those of edges seen from then on."""
    return timeline.lineage(
        read_main_edges(spark, data_dir), "seen_at", date(2025, 4, 1)
    )


LINEAGE_SQL = f"""
WITH RECURSIVE
{sql.components("labeled", "graph_edges WHERE seen_at IS NOT NULL", by="seen_at >= '2025-04-01'")},
flows AS (
    SELECT o.component_id AS was, n.component_id AS became, count(*) AS num_nodes
    FROM (FROM labeled WHERE NOT graph) o FULL JOIN (FROM labeled WHERE graph) n USING (node)
    GROUP BY ALL)
SELECT was AS old_component_id, became AS new_component_id, num_nodes,
       CASE WHEN was IS NULL THEN 'joined' WHEN became IS NULL THEN 'left'
            ELSE ['continued', 'split', 'merged', 'regrouped'][
                1 + (count(became) OVER (PARTITION BY was) > 1)::INT
                  + 2 * (count(was) OVER (PARTITION BY became) > 1)::INT]
       END AS relation
FROM flows"""


def component_membership_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each node's labels with validity intervals (SCD Type 2) for point-in-time lookups."""
    history = Export(spark, output or work_folder(spark, "membership-history"))
    history.write(membership_history(read_main_edges(spark, data_dir), "seen_at"))
    return history.read()


MEMBERSHIP_HISTORY_SQL = f"""
WITH RECURSIVE
days AS (SELECT DISTINCT seen_at::DATE AS as_of FROM graph_edges WHERE seen_at IS NOT NULL),
so_far AS (FROM days JOIN graph_edges ON seen_at::DATE <= as_of),
{sql.components("labeled", "so_far", by="as_of")}
SELECT node, component_id, min(graph) AS valid_from,
       lead(min(graph)) OVER (PARTITION BY node ORDER BY min(graph)) AS valid_to
FROM labeled GROUP BY node, component_id"""
