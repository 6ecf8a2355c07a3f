"""Apply vectorized Arrow functions to hash buckets and partition slices of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BUCKET_SETTING = "spark.linkfold.bucketRows"
BUCKET_BYTES_SETTING = "spark.linkfold.bucketBytes"

_MIN_ROWS_PER_TASK = 25_000
_OUTPUT_BATCH_ROWS = 65_536


@dataclass(frozen=True)
class TaskLimits:
    """Row and byte limits for the slice or hash bucket that a Python worker holds in memory."""

    bucket_rows: int = 2_000_000
    bucket_bytes: int = 256 * 1024 * 1024
    parallelism: int = 8

    @classmethod
    def of(cls, spark: SparkSession) -> TaskLimits:
        return cls(
            int(spark.conf.get(BUCKET_SETTING, str(cls.bucket_rows))),
            int(spark.conf.get(BUCKET_BYTES_SETTING, str(cls.bucket_bytes))),
            spark.sparkContext.defaultParallelism,
        )

    def with_working_memory(self, bytes_per_row: int) -> TaskLimits:
        """Return limits with the row count capped so working arrays fit in ``bucket_bytes``."""
        max_rows = max(self.bucket_bytes // bytes_per_row, _MIN_ROWS_PER_TASK)
        return replace(self, bucket_rows=min(self.bucket_rows, max_rows))

    def buckets(self, rows: int, size: float = 0) -> int:
        """Return the bucket count for ``rows`` and ``size`` bytes, a multiple of the cores used."""
        cores = max(1, min(self.parallelism, math.ceil(rows / _MIN_ROWS_PER_TASK)))
        min_buckets = max(rows / self.bucket_rows, size / self.bucket_bytes)
        return cores * max(1, math.ceil(min_buckets / cores))


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that costs more than its byte size suggests."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


@contextmanager
def shuffles_sized_for(spark: SparkSession, size: float) -> Iterator[None]:
    """Temporarily configure enough shuffle partitions for data that expands to ``size`` bytes.

    Spark sizes tasks by input bytes, which underestimates them if a join then widens the rows.
    """
    num_partitions = math.ceil(size / TaskLimits.of(spark).bucket_bytes)
    overrides = {
        "spark.sql.shuffle.partitions": max(
            num_partitions, shuffle_partition_count(spark)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    original_conf = (
        {name: spark.conf.get(name) for name in overrides} if num_partitions > 1 else {}
    )
    try:
        for name in original_conf:
            spark.conf.set(name, overrides[name])
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def apply_in_buckets(
    df: DataFrame,
    keys: Sequence[str],
    buckets: int,
    func: Callable[[int, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Hash rows by ``keys`` into ``buckets`` buckets and call ``func(bucket_id, rows)`` on each.

    A task processes its buckets sequentially, so memory use is independent of the partition count.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_bucket(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        result = (
            _call_with_arrow_cleanup(func, key[0].as_py(), rows)
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )
        return pa.Table.from_batches(
            result.to_batches(_OUTPUT_BATCH_ROWS), arrow_schema
        )

    return (
        df.selectExpr(
            "*", f"int(pmod(xxhash64({', '.join(keys)}), {buckets})) AS bucket"
        )
        .repartitionById(
            min(buckets, shuffle_partition_count(df.sparkSession)), "bucket"
        )
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )


def apply_in_slices(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    limits: TaskLimits | None = None,
) -> DataFrame:
    """Call ``func`` on slices of each partition, bounded by the task limits, without a shuffle.

    Slice boundaries depend on row order, which may change when a task is recomputed. Materialize
    the result before shuffling it.
    """
    limits = limits or TaskLimits.of(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_slices(batches, limits):
            yield from _call_with_arrow_cleanup(func, rows).to_batches(
                _OUTPUT_BATCH_ROWS
            )

    return df.mapInArrow(process_partition, schema)


def _call_with_arrow_cleanup(func: Callable[..., pa.Table], *args) -> pa.Table:
    """Call ``func``, releasing unused Arrow memory to the OS before and after.

    Otherwise Arrow's pool retains memory that NumPy cannot use, and a reused worker's footprint
    grows with each call.
    """
    pool = pa.default_memory_pool()
    pool.release_unused()
    result = func(*args)
    pool.release_unused()
    return result


def _iter_slices(
    batches: Iterable[pa.RecordBatch], limits: TaskLimits
) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        while batch.num_rows:
            max_rows = math.ceil(
                (limits.bucket_bytes - num_bytes)
                * batch.num_rows
                / max(1, batch.nbytes)
            )
            buffer.append(batch.slice(0, min(limits.bucket_rows - num_rows, max_rows)))
            batch = batch.slice(buffer[-1].num_rows)
            num_rows = num_rows + buffer[-1].num_rows
            num_bytes = num_bytes + buffer[-1].nbytes
            if num_rows >= limits.bucket_rows or num_bytes >= limits.bucket_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)
