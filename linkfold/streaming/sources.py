"""Streaming sources for feed events and text edge files, and helpers to replay stored data."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from linkfold.sources.text import scan_lines

FEED_SCHEMA = """event_id bigint, op string, src bigint, dst bigint,
                 event_time timestamp_ntz, logged_at timestamp_ntz"""

_REPLAY_FILE_ROWS = 5_000_000


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def watch_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from Parquet files as they arrive in ``folder``."""
    return _reader(spark, files_per_batch).schema(FEED_SCHEMA).parquet(folder)


def watch_text(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files as they arrive in ``folder``.

    Leave ``files_per_batch`` unset for multipart files, whose parts must be in one micro-batch.
    """
    return scan_lines(_reader(spark, files_per_batch), folder)


def replay_feed(feed: DataFrame, folder: str, num_batches: int) -> DataFrame:
    """Replay a stored feed as a stream by writing range-partitioned files to ``folder``."""
    files_per_batch = max(1, math.ceil(feed.count() / num_batches / _REPLAY_FILE_ROWS))
    partitioned = feed.repartitionByRange(
        num_batches * files_per_batch, "logged_at", "event_id"
    )
    partitioned.write.parquet(folder)
    return watch_feed(feed.sparkSession, folder, files_per_batch)


def split_deliveries(lines: DataFrame, num_deliveries: int) -> Iterator[DataFrame]:
    """Split ``lines`` by file name hash, so that each file belongs to exactly one delivery."""
    for bucket in range(num_deliveries):
        yield lines.filter(f"pmod(xxhash64(file_name), {num_deliveries}) = {bucket}")
