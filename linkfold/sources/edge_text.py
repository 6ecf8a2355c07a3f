"""Read text edge files (one edge per line) and write labels in the matching text format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, split

from linkfold.functions.columns import with_columns_evaluated_once
from linkfold.functions.ids import parse_id, strip_padding
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize_parts, row_count
from linkfold.sources.text import index_blocks, number_lines, scan_lines, with_position

# Fields are separated by one or more commas or ASCII whitespace characters.
FIELD_SEPARATOR = r"[,\s]+"

MALFORMED = "status IN ('too_few_fields', 'bad_id')"


def parse_edge_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``line_text`` and add ``status``, ``src`` and ``dst`` columns.

    The status is ok, blank, too_few_fields or bad_id, and both endpoints are null unless it is ok.
    Fields after the second are ignored. If ``strict``, a malformed line fails the job instead, and
    the error message includes the line.
    """
    fields = split(strip_padding(col("line_text")), FIELD_SEPARATOR, 3)
    tokenized = with_columns_evaluated_once(lines, _fields=fields)
    parsed = with_columns_evaluated_once(
        tokenized, src=parse_id(get("_fields", 0)), dst=parse_id(get("_fields", 1))
    )
    error_expr = "IF(coalesce(get(_fields, 1), '') = '', 'too_few_fields', 'bad_id')"
    if strict:
        error_expr = f"""raise_error(concat('Malformed edge line "', line_text, '": ', {error_expr}))"""
    return parsed.selectExpr(
        "*",
        f"""CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'ok'
                 WHEN _fields IS NULL OR _fields = array('') THEN 'blank'
                 ELSE {error_expr} END AS status""",
    ).selectExpr(
        *(f"`{name}`" for name in lines.columns),
        "status",
        "IF(status = 'ok', src, NULL) AS src",
        "IF(status = 'ok', dst, NULL) AS dst",
    )


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read edges from text files in strict mode, failing the job on the first malformed line."""
    parsed = parse_edge_lines(
        spark.read.text(path).selectExpr("value AS line_text"), strict=True
    )
    return parsed.filter("status = 'ok'").select("src", "dst")


@dataclass(frozen=True)
class EdgeFiles:
    """Validation results for text edge files. Any malformed line rejects the entire file."""

    edges: DataFrame
    """(src, dst) from the accepted files."""

    bad_lines: DataFrame
    """(file_name, line_no, status, line_text) for every malformed line."""

    audit: DataFrame
    """Line counts, first malformed line number and acceptance status for each non-empty file."""

    @property
    def rejected_files(self) -> DataFrame:
        """Each rejected file with its first malformed line."""
        first_bad_line = expr("min(struct(line_no, status, line_text)) AS first")
        return (
            self.bad_lines.groupBy("file_name")
            .agg(first_bad_line)
            .select("file_name", "first.*")
        )


def validate_edge_files(raw_lines: DataFrame) -> EdgeFiles:
    """Split ``scan_lines`` output into accepted edges and rejects, parsing each line once."""
    parsed = parse_edge_lines(with_position(raw_lines))
    lines, valid, malformed = materialize_parts(
        parsed.withColumn("line_text", expr(f"IF({MALFORMED}, line_text, NULL)")),
        "true",
        "status = 'ok'",
        MALFORMED,
    )
    blocks = index_blocks(
        lines,
        expr("count_if(status = 'ok') AS good_lines"),
        expr("count_if(status = 'blank') AS blank_lines"),
        expr(f"count_if({MALFORMED}) AS bad_lines"),
        expr(f"min(IF({MALFORMED}, position, NULL)) AS first_bad_position"),
    )
    audit = blocks.groupBy("file_name").agg(
        *(
            F.sum(name).alias(name)
            for name in ("good_lines", "blank_lines", "bad_lines")
        ),
        expr("min(first_bad_position + line_shift) AS first_bad_line"),
        expr("sum(bad_lines) = 0 AS accepted"),
    )
    if row_count(malformed):
        rejected = blocks.join(audit.filter("NOT accepted"), "file_name", "left_semi")
        valid = lookup(
            valid, rejected.select("path").distinct(), "path", how="left_anti"
        )
    bad_lines = number_lines(malformed, blocks).select(
        "file_name", "line_no", "status", "line_text"
    )
    return EdgeFiles(valid.select("src", "dst"), bad_lines, audit)


def read_edge_files(spark: SparkSession, path: str) -> EdgeFiles:
    """Read and validate the text edge files under ``path``."""
    return validate_edge_files(scan_lines(spark.read, path))


def write_labels(labels: DataFrame, path: str) -> None:
    """Write ``node,component_id`` as headerless CSV, sorted by node across all part files."""
    labels.select("node", "component_id").orderBy("node").write.csv(path)
