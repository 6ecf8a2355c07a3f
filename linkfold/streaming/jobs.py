"""Streaming jobs. Each stores its checkpoint and its tables under one directory.

Spark may replay a micro-batch after a restart, and the tables skip batches that are already
committed, so every batch is applied exactly once. There are no watermarks: late events are never
dropped, and duplicates are detected no matter how long ago the original arrived.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from linkfold.operators.edges import ENDPOINT_COLUMNS, canonicalize_links
from linkfold.plans.buckets import apply_in_slices
from linkfold.plans.joins import lookup, lookup_ends
from linkfold.plans.scratch import materialize, temporary_tables
from linkfold.sources.batches import BatchTable
from linkfold.sources.edge_text import validate_edge_files
from linkfold.sources.tables import create_local_table
from linkfold.sources.text import with_file_name
from linkfold.sources.versioned import Table
from linkfold.streaming.labels import LabelStore

_ADDITION = "op = 'add'"


class StreamJob(ABC):
    """Writes micro-batches to ``table``. A new job on the same folder resumes from checkpoint."""

    table_name: str
    table_schema: str
    table_keys: tuple[str, ...] = ()
    table_section: str | None = None
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        path = f"{folder}/{self.table_name}"
        if self.table_keys:
            self.table = Table(spark, path, self.table_keys, section=self.table_section)
        else:
            self.table = BatchTable(spark, path, self.table_schema, self.table_section)
        self._spark = spark
        self._progress_folder = f"{folder}/progress"

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._progress_folder)
            .foreachBatch(self._take_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def result(self) -> DataFrame:
        """Return the current table contents, which are empty until the first batch."""
        if self.table.exists():
            return self.table.read()
        return create_local_table(self._spark, [], self.table_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def store(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must write to ``table`` last."""

    def _take_batch(self, rows: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Stateful operators commit their state only when their output is consumed.
            rows.write.format("noop").mode("append").save()
            return
        with temporary_tables():
            self.store(rows, batch_id)


class LabelStream(StreamJob):
    """Incrementally maintains (node, component_id) labels as links are added.

    Nodes are hash-partitioned into ``node_buckets`` buckets. A batch reads only those it touches.
    """

    table_name = "nodes"
    table_schema = "node bigint, component_id bigint"

    def __init__(self, spark: SparkSession, folder: str, node_buckets: int = 32):
        self.table_section = f"pmod(xxhash64(node), {node_buckets})"
        super().__init__(spark, folder)
        self._labels = LabelStore(
            self.table, Table(spark, f"{folder}/merges", ["component_id"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(_ADDITION).select(*ENDPOINT_COLUMNS)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self._labels.add(rows, batch_id)

    def result(self) -> DataFrame:
        return self._labels.read() if self.table.exists() else super().result()


class DailyLabelStream(StreamJob):
    """Labels each day's added links as a separate graph. Late events update their event day.

    A batch reads only the partitions of the days that it touches.
    """

    table_name = "nodes"
    table_schema = "event_day date, node bigint, component_id bigint"
    table_section = "unix_date(event_day)"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["event_day", "component_id"]
        merges = Table(spark, f"{folder}/merges", keys, section=self.table_section)
        self._labels = LabelStore(self.table, merges, by="event_day")

    def prepare(self, stream: DataFrame) -> DataFrame:
        add_events = stream.filter(f"{_ADDITION} AND event_time IS NOT NULL")
        return add_events.selectExpr("date(event_time) AS event_day", *ENDPOINT_COLUMNS)

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self._labels.add(rows, batch_id)

    def result(self) -> DataFrame:
        """Return the labels with ``component_size``.

        Sizes are computed on read, as storing them would rewrite a component whenever it grows.
        """
        labels = materialize(
            self._labels.read() if self.table.exists() else super().result()
        )
        component_keys = ["event_day", "component_id"]
        sizes = labels.groupBy(*component_keys).count()
        labels_with_sizes = lookup(
            labels, sizes, component_keys, "count AS component_size"
        )
        return labels_with_sizes.select(
            "event_day", "node", "component_id", "component_size"
        )


class LinkStream(StreamJob):
    """Maintains the distinct added links, with their event count and first and last event time.

    The state holds every event id and link seen so far, so use the RocksDB state store.
    """

    table_name = "links"
    table_schema = """src bigint, dst bigint, num_events bigint,
                      first_seen timestamp_ntz, last_seen timestamp_ntz"""
    table_keys = ENDPOINT_COLUMNS
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = canonicalize_links(stream.filter(_ADDITION), "event_id", "event_time")
        # Streaming deduplication shuffles every duplicate, so deduplicate map-side first.
        return (
            apply_in_slices(events, _distinct_rows, events.schema)
            .dropDuplicates(["event_id"])
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(
                expr("count(*) AS num_events"),
                expr("min(event_time) AS first_seen"),
                expr("max(event_time) AS last_seen"),
            )
        )

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.table.upsert(rows, batch_id)


def _distinct_rows(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


class MergeAlertStream(StreamJob):
    """Appends an alert for each added link that would merge two components of static ``labels``.

    Events are deduplicated against the alert table, so the stream is stateless. A replayed event
    keeps its ``logged_at``, so only the alert partitions for the batch's dates are read.
    """

    table_name = "alerts"
    table_schema = """event_id bigint, component_a bigint, component_b bigint,
                      size_a bigint, size_b bigint, logged_on date"""
    table_section = "coalesce(unix_date(logged_on), 0)"

    def __init__(self, spark: SparkSession, folder: str, labels: DataFrame):
        super().__init__(spark, folder)
        self._labels = materialize(labels)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return canonicalize_links(
            stream.filter(_ADDITION), "event_id", "date(logged_at) AS logged_on"
        )

    def result(self) -> DataFrame:
        return super().result().drop("logged_on")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        events = materialize(rows.distinct())
        labeled = lookup_ends(
            events, self._labels, "component_id", "component_size", how="inner"
        )
        is_ordered = "src_component_id < dst_component_id"
        alerts = labeled.filter("src_component_id <> dst_component_id").selectExpr(
            "event_id",
            "least(src_component_id, dst_component_id) AS component_a",
            "greatest(src_component_id, dst_component_id) AS component_b",
            f"IF({is_ordered}, src_component_size, dst_component_size) AS size_a",
            f"IF({is_ordered}, dst_component_size, src_component_size) AS size_b",
            "logged_on",
        )
        if self.table.exists():
            existing_alerts = lookup(
                self.table.read_near(events), events, "event_id", how="left_semi"
            )
            alerts = alerts.join(existing_alerts, "event_id", "left_anti")
        self.table.append(alerts, batch_id)


class EdgeFileStream(StreamJob):
    """Loads valid text edge files into ``edges``, quarantines bad lines and audits every file."""

    table_name = "audit"
    table_schema = """file_name string, good_lines bigint, blank_lines bigint, bad_lines bigint,
                      first_bad_line bigint, accepted boolean"""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = BatchTable(spark, f"{folder}/edges")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def store(self, rows: DataFrame, batch_id: int) -> None:
        validated = validate_edge_files(rows)
        self.edges.append(validated.edges, batch_id)
        self.quarantine.append(validated.bad_lines, batch_id)
        audit = self._file_names(batch_id).join(validated.audit, "file_name", "full")
        empty_file_defaults = {
            "good_lines": 0,
            "blank_lines": 0,
            "bad_lines": 0,
            "accepted": True,
        }
        self.table.append(audit.fillna(empty_file_defaults), batch_id)

    def _file_names(self, batch_id: int) -> DataFrame:
        """List a batch's files from the checkpoint's source log, as empty files yield no rows."""
        log_glob = (
            f"{self._progress_folder}/sources/0/{{{batch_id},{batch_id}.compact}}"
        )
        entries = self._spark.read.schema("path string, batchId bigint").json(log_glob)
        paths = entries.filter(f"batchId = {batch_id}").selectExpr(
            "replace(path, ':///', ':/') path"
        )
        return with_file_name(paths).select("file_name").distinct()
