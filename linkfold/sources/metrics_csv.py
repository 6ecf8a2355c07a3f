"""Read and write benchmark metrics as CSV. Layouts vary, so each file is parsed by its own header.

Readers take (file_name, line_no, line_text) rows, as returned by ``text.read_lines`` for a folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, regexp_replace, translate, when

from linkfold.functions.columns import with_columns_evaluated_once
from linkfold.functions.csv import join_record, format_six_decimals, split_record
from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize_parts

# The columns of the standard metrics layout, in file order.
METRIC_COLUMNS = (
    "num_nodes",
    "num_edges",
    "iterations",
    "elapsed_seconds",
    "components",
    "status",
    "error",
)
# The column prefixes of the layout that records two engines side by side.
ENGINES = ("dataframe", "rdd")

_BOM_OR_CR_PATTERN = "\\A\ufeff|\r\\z"
_SIZE_COLUMNS = METRIC_COLUMNS[:2]
_NUMBER_TYPES = {
    "num_nodes": "bigint",
    "num_edges": "bigint",
    "iterations": "int",
    "elapsed_seconds": "double",
    "components": "bigint",
}
_DIGITS_PATTERN = r"\A[0-9]+\z"
_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def _parse_records(lines: DataFrame, *header_exprs: str) -> DataFrame:
    """Split each non-empty data line into ``fields`` and attach its file's header metadata.

    ``header_exprs`` are SQL expressions over the ``header`` array. The ``whole`` column is true
    when the line has the same number of fields as the header.
    """
    text = regexp_replace("line_text", _BOM_OR_CR_PATTERN, "")
    headers = lines.filter("line_no = 1").select(
        "file_name", split_record(text).alias("header")
    )
    header_metadata = headers.selectExpr(
        "file_name", "size(header) AS width", *header_exprs
    )
    data_lines = with_columns_evaluated_once(
        lines.filter("line_no > 1"), text=text
    ).filter("text <> ''")
    records = lookup(
        data_lines, header_metadata, "file_name", *header_metadata.columns[1:]
    )
    parsed = with_columns_evaluated_once(records, fields=split_record(col("text")))
    return parsed.selectExpr("*", "size(fields) <=> width AS whole")


def _header_positions(prefix: str = "") -> str:
    """Build SQL for each metric's header index (-1 if absent). Size columns are never prefixed."""
    index_exprs = (
        f"int(array_position(header, '{name if name in _SIZE_COLUMNS else prefix + name}')) - 1 AS {name}"
        for name in METRIC_COLUMNS
    )
    return f"struct({', '.join(index_exprs)}) AS position"


def _text_field(name: str) -> Column:
    return expr(f"nullif(get(fields, position.{name}), '')")


def _with_numeric_fields(records: DataFrame, *names: str) -> DataFrame:
    def parse_number(name: str) -> Column:
        text = expr(f"get(fields, position.{name})")
        dtype = _NUMBER_TYPES[name]
        return when(
            text.rlike(_DECIMAL_PATTERN if dtype == "double" else _DIGITS_PATTERN),
            text.try_cast(dtype),
        )

    return with_columns_evaluated_once(
        records, **{name: parse_number(name) for name in names}
    )


def parse_metric_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse lines of any layout into typed runs (one row per line and engine) and rejected lines.

    A line is valid if its field count matches the header and its node count can be parsed. Other
    unparseable numbers, missing columns and empty fields become null.
    """
    engine_structs = ", ".join(
        f"struct('{name}' AS engine, {_header_positions(f'{name}_')})"
        for name in ENGINES
    )
    layouts = f"""IF(array_contains(header, '{ENGINES[0]}_status'), array({engine_structs}),
                     array(struct('unstated' AS engine, {_header_positions()}))) AS layouts"""
    records = _parse_records(lines, layouts).selectExpr("*", "inline_outer(layouts)")
    typed_df = _with_numeric_fields(records, *_NUMBER_TYPES).select(
        "file_name",
        "line_no",
        "engine",
        *_NUMBER_TYPES,
        _text_field("status").alias("status"),
        _text_field("error").alias("error"),
        expr("IF(whole AND num_nodes IS NOT NULL, NULL, line_text) AS line_text"),
    )
    runs, rejects = materialize_parts(
        typed_df, "line_text IS NULL", "line_text IS NOT NULL"
    )
    return (
        runs.drop("line_text"),
        rejects.select("file_name", "line_no", "line_text").distinct(),
    )


def successful_runs(lines: DataFrame) -> DataFrame:
    """Return node count, elapsed time and iterations for well-formed lines with status ``ok``.

    ``readable`` is false if any of these fails to parse. A file without an iterations column yields
    null iterations; one without a status, node count or elapsed time column yields no rows.
    """
    ok_records = (
        _parse_records(lines, _header_positions())
        .filter("whole AND position.num_nodes >= 0 AND position.elapsed_seconds >= 0")
        .filter(_text_field("status") == "ok")
    )
    numeric_cols = ("num_nodes", "elapsed_seconds", "iterations")
    return _with_numeric_fields(ok_records, *numeric_cols).selectExpr(
        *lines.columns,
        *numeric_cols,
        """num_nodes IS NOT NULL AND elapsed_seconds IS NOT NULL
           AND (iterations IS NOT NULL OR position.iterations < 0) AS readable""",
    )


def _format_as_strings(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    dtypes = dict(runs.dtypes)
    return runs.withColumns(
        {
            c: (
                format_six_decimals(c)
                if dtypes[c] == "double"
                else runs[c].cast("string")
            )
            for c in columns
        }
    ).withColumns({c: translate(c, "\n", " ") for c in columns if c.endswith("error")})


def with_metric_line(runs: DataFrame) -> DataFrame:
    """Replace the metric columns with ``line``, the CSV record ``write_metrics`` would write."""
    line = join_record(*map(col, METRIC_COLUMNS))
    return (
        _format_as_strings(runs, METRIC_COLUMNS)
        .withColumn("line", line)
        .drop(*METRIC_COLUMNS)
    )


def write_metrics(
    runs: DataFrame,
    path: str,
    columns: Sequence[str] = METRIC_COLUMNS,
    by: Sequence[str] = (),
) -> None:
    """Write UTF-8 CSV files with a header and seconds to six decimals, partitioned by ``by``."""
    _format_as_strings(runs, columns).select(*columns, *by).write.partitionBy(
        list(by)
    ).csv(
        path,
        header=True,
        encoding="UTF-8",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
