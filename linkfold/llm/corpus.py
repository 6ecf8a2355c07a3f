"""Column and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLE_BUCKETS = 2**48


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key(null_id: int = LARGEST_ID) -> dict[str, Column]:
    """Return a composite key (id, text hash) that identifies documents despite duplicate or null ids.

    Rows with the same id and text count as one document. A null id sorts as ``null_id``.
    """
    return {
        "id": coalesce(col("doc_id").cast("long"), lit(null_id)),
        "version": xxhash64(isnull("doc_id"), text_or_empty()),
    }


def in_fold(fold: int, folds: int = 5) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, mod ``folds``, is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return (doc_id, good) for each id whose valid (0 or 1) ``quality`` labels agree."""
    return (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .filter("low = high")
        .selectExpr("doc_id", "low = 1 AS good")
    )


def sample_by_hash(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample about ``n_rows`` rows by content hash, independent of partitioning and row order."""
    return df.filter(_sample_bucket(df) < _SAMPLE_BUCKETS * n_rows / max(1, df.count()))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` training rows, keeping all rows if ``df`` is within the limit."""
    return sample_by_hash(df, 2 * max_rows).orderBy(_sample_bucket(df)).limit(max_rows)


def _sample_bucket(df: DataFrame) -> Column:
    return pmod(xxhash64(*df.columns), lit(_SAMPLE_BUCKETS))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    name = "_result"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = unused_column_name(df)
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def apply_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    join_keys: Mapping[str, Column],
    apply_fn: Callable[[Column], Column],
) -> DataFrame:
    """Left-join ``decisions`` to ``docs`` and add the fields of ``apply_fn(decision)`` as columns.

    ``decision`` is the matching row of ``decisions`` as a struct, or null if there is no match.
    """
    temp_name = unused_column_name(docs)
    decision = col(temp_name)
    join_condition = [column == decision[field] for field, column in join_keys.items()]
    joined_df = docs.join(
        decisions.select(struct("*").alias(temp_name)), join_condition, "left"
    )
    return with_struct_fields(joined_df, apply_fn(decision)).drop(temp_name)
