"""Append-only Parquet tables for streaming output, partitioned by batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from linkfold.plans import files


class BatchTable:
    """A table with one ``batch=<number>`` directory per batch, readable by any Parquet reader.

    Each batch is written to a staging directory and then renamed into the table, so the commit is
    atomic wherever directory renames are. Appends are idempotent: existing batches are skipped.

    ``section`` is an optional SQL expression that evaluates to a non-null integer. It subpartitions
    each batch and requires a ``schema``, since an empty batch then writes no file to infer it from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        section: str | None = None,
    ):
        self._spark = spark
        self.folder = folder.rstrip("/")
        self._schema, self._section = schema, section
        if files.exists(spark, f"{self.folder}/_journal"):
            raise ValueError(
                f"{self.folder} holds a journaled Table; use a new folder."
            )

    def exists(self) -> bool:
        return files.exists(self._spark, self.folder)

    def has_batch(self, batch_id: int) -> bool:
        return files.exists(self._spark, f"{self.folder}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan().drop("batch", "section")

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the ``section`` partitions that ``df`` maps to, or all rows if it is unset."""
        if not self._section:
            return self.read()
        return (
            self._scan()
            .filter(partition_filter(df, self._section))
            .drop("batch", "section")
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            return
        if self._schema:
            schema = StructType.fromDDL(self._schema)
            df = df.select([df[field.name].cast(field.dataType) for field in schema])
        staging_path = files.unique_path(f"{self.folder}_staged", "batch")
        if self._section:
            write_partitioned(df, self._section, staging_path)
        else:
            df.write.parquet(staging_path)
        files.move(self._spark, staging_path, f"{self.folder}/batch={batch_id}")

    def _scan(self) -> DataFrame:
        reader = self._spark.read
        if self._schema:
            reader = reader.schema(f"{self._schema}, section bigint")
        return reader.parquet(self.folder)


def write_partitioned(df: DataFrame, section: str, path: str) -> None:
    """Write ``df`` as Parquet, partitioned by the SQL expression ``section``."""
    rebalanced = df.withColumn("section", expr(section)).hint("rebalance", "section")
    rebalanced.write.partitionBy("section").parquet(path)


def partition_filter(df: DataFrame, section: str) -> Column:
    """Build a partition-pruning predicate from the distinct values of ``section`` in ``df``."""
    return col("section").isin(
        [row[0] for row in df.selectExpr(section).distinct().collect()]
    )
