"""Read and write text files as numbered lines, without forcing a whole file through one task.

Directories named ``file_part=<name>.<number>`` are treated as consecutive parts of one logical file
with that name. ``write_lines`` uses this layout so that large files are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from linkfold.plans.buckets import shuffle_partition_count
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize

_PART_FOLDER = r"/file_part=([^/]*)\.[0-9]+/[^/]+\z"
_BYTE_ORDER_MARK = "\ufeff"


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read each line of the files under ``path``, with its file path and block offset."""
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "value AS line_text",
    )


def with_position(lines: DataFrame) -> DataFrame:
    """Add a ``position`` that is consecutive within each block. Call directly after the scan."""
    return lines.withColumn("position", monotonically_increasing_id())


def with_file_name(df: DataFrame) -> DataFrame:
    """Add ``file_name``, the logical file that each ``path`` belongs to."""
    path = _unescape(col("path"))
    logical_name = _unescape(regexp_extract(path, _PART_FOLDER, 1))
    return df.withColumn(
        "file_name", when(path.rlike(_PART_FOLDER), logical_name).otherwise(path)
    )


def _unescape(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def index_blocks(lines: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the file, line offset and any ``agg_exprs`` for each block of materialized lines."""
    blocks = lines.groupBy("path", "block").agg(
        expr("min(position) AS first_position"), expr("count(*) AS lines"), *agg_exprs
    )
    return materialize(
        with_file_name(blocks).selectExpr(
            "*",
            """sum(lines) OVER (PARTITION BY file_name ORDER BY path, block)
               - lines - first_position + 1 AS line_shift""",
        )
    )


def number_lines(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replace each line's path, block and position with ``file_name`` and a 1-based ``line_no``."""
    joined = lookup(lines, blocks, ["path", "block"], "file_name", "line_shift")
    other_cols = [
        name for name in lines.columns if name not in ("path", "block", "position")
    ]
    return joined.selectExpr(
        "file_name", "position + line_shift AS line_no", *other_cols
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as (file_name, line_no, line_text) rows."""
    lines = materialize(with_position(scan_lines(spark.read, path)))
    return number_lines(lines, index_blocks(lines))


def write_lines(lines: DataFrame, folder: str, part_lines: int = 2_000_000) -> None:
    """Append (file_name, line_no, line_text) rows to ``folder`` as text files."""
    file_part = expr(f"format_string('%s.%012d', file_name, line_no DIV {part_lines})")
    text = col("line_text")
    is_first_line = (
        row_number().over(Window.partitionBy("file_part").orderBy("line_no")) == 1
    )
    # Readers strip one BOM from the start of a file, so add another to preserve the line's own.
    extra_bom = when(
        is_first_line & text.startswith(_BYTE_ORDER_MARK), lit(_BYTE_ORDER_MARK)
    )
    (
        lines.withColumn("file_part", file_part)
        .repartition(shuffle_partition_count(lines.sparkSession), "file_part")
        .withColumn("line_text", concat_ws("", extra_bom, text))
        .sortWithinPartitions("file_part", "line_no")
        .select("file_part", "line_text")
        .write.partitionBy("file_part")
        .mode("append")
        .text(folder, lineSep="\n")
    )
