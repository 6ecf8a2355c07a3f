"""Queries that run the streaming jobs by replaying the stored feed and edge files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkfold.plans.ordering import with_offsets
from linkfold.plans.scratch import work_folder
from linkfold.queries import sql
from linkfold.queries.inputs import read_main_graph
from linkfold.sources.tables import read_table
from linkfold.sources.text import write_lines
from linkfold.streaming import jobs
from linkfold.streaming.sources import replay_feed, split_deliveries, watch_text

_NUM_BATCHES = 3


def _replay(job: jobs.StreamJob, spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "edge_feed")
    job.drain(replay_feed(feed, work_folder(spark, "feed"), _NUM_BATCHES))
    return job.result()


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label table from scratch by streaming the feed's add events."""
    return _replay(
        jobs.LabelStream(spark, work_folder(spark, "label-stream")), spark, data_dir
    )


STREAMED_LABELS_SQL = f"""
WITH RECURSIVE {sql.components("labeled", "edge_feed WHERE op = 'add'")}
SELECT node, component_id FROM labeled"""


def stream_daily_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute components independently for each day's streamed add events."""
    job = jobs.DailyLabelStream(spark, work_folder(spark, "daily-stream"))
    return _replay(job, spark, data_dir)


DAILY_LABELS_SQL = f"""
WITH RECURSIVE dated AS (FROM edge_feed WHERE op = 'add' AND event_time IS NOT NULL),
{sql.components("labeled", "dated", by="event_time::DATE")}
SELECT graph AS event_day, node, component_id, component_size FROM labeled"""


def stream_distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct links added by the stream, deduplicating replayed events."""
    return _replay(
        jobs.LinkStream(spark, work_folder(spark, "link-stream")), spark, data_dir
    )


STREAMED_LINKS_SQL = """
SELECT least(src, dst) AS src, greatest(src, dst) AS dst, count(DISTINCT event_id) AS num_events,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM edge_feed f WHERE op = 'add' AND f.src <> f.dst GROUP BY 1, 2"""


def stream_merge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each streamed add event that would merge two components of graph_edges."""
    labels = read_main_graph(spark, data_dir).labels
    job = jobs.MergeAlertStream(spark, work_folder(spark, "alert-stream"), labels)
    return _replay(job, spark, data_dir)


MERGE_ALERTS_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH},
added AS (
    SELECT DISTINCT event_id, unnest([src, dst]) AS one, unnest([dst, src]) AS other
    FROM edge_feed WHERE op = 'add')
SELECT event_id, a.component_id AS component_a, b.component_id AS component_b,
       a.component_size AS size_a, b.component_size AS size_b
FROM added JOIN labeled a ON a.node = one JOIN labeled b ON b.node = other
WHERE a.component_id < b.component_id"""


def stream_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files in edge_lines through a landing directory in batches and return the audit.

    The stream is stopped after each batch and resumed for the next.
    """
    lines = read_table(spark, data_dir, "edge_lines")
    landing_dir = work_folder(spark, "inbox")
    job_dir = work_folder(spark, "file-stream")
    for batch in split_deliveries(lines, _NUM_BATCHES):
        write_lines(batch, landing_dir)
        job = jobs.EdgeFileStream(spark, job_dir)
        job.drain(watch_text(spark, landing_dir))
    return _with_stored_line_numbers(job.result(), lines)


def _with_stored_line_numbers(audit: DataFrame, lines: DataFrame) -> DataFrame:
    """Map the 1-based ``first_bad_line`` to the table's ``line_no``, which may have gaps."""
    offsets = with_offsets(
        lines.drop("line_text"), {"place": "1L"}, ["line_no"], by=["file_name"]
    )
    line_lookup = offsets.selectExpr(
        "file_name", "place + 1 AS first_bad_line", "line_no"
    )
    renumbered = audit.join(line_lookup, ["file_name", "first_bad_line"], "left")
    return renumbered.withColumn("first_bad_line", line_lookup["line_no"]).select(
        audit.columns
    )


FILE_AUDIT_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT file_name, count(*) FILTER (status = 'ok') AS good_lines,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) - good_lines - blank_lines AS bad_lines,
       min(line_no) FILTER (status NOT IN ('ok', 'blank')) AS first_bad_line,
       bad_lines = 0 AS accepted
FROM parsed_lines GROUP BY file_name"""
