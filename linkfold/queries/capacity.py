"""Capacity planning: random graphs sized to graph_nodes, benchmark sweeps and their metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linkfold.jobs import metrics, sweeps
from linkfold.operators import timings
from linkfold.plans.scratch import work_folder
from linkfold.sources.exports import Export
from linkfold.sources.random_graph import random_graph
from linkfold.sources.tables import read_table
from linkfold.sources.versioned import Table

_RECORDS_CTE = r"""
split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(',' || regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g'),
                           ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM metric_lines),
records AS (
    SELECT file_name, r.line_no, r.fields, h.fields AS header
    FROM split r JOIN split h USING (file_name)
    WHERE h.line_no = 1 AND r.line_no > 1 AND len(r.fields) = len(h.fields))"""


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, {name})], '')"


def _number_sql(name: str, sql_type: str) -> str:
    pattern = "[0-9]+([.][0-9]+)?" if sql_type == "DOUBLE" else "[0-9]+"
    return f"try_cast(regexp_extract({_field_sql(name)}, '^{pattern}$') AS {sql_type})"


def _registry_size(spark: SparkSession, data_dir: str) -> int:
    return read_table(spark, data_dir, "graph_nodes").count()


def random_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible sparse random graph with as many nodes as graph_nodes has rows."""
    return random_graph(spark, _registry_size(spark, data_dir))


def scaling_sweep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sequence[int] = sweeps.SCALING_SIZES,
) -> DataFrame:
    """Benchmark labeling at each of ``sizes`` and at the size of graph_nodes."""
    config = sweeps.Sweep([*sizes, _registry_size(spark, data_dir)])
    return sweeps.time_scaling(spark, config, output or work_folder(spark, "sweep"))


def scaling_sweep_two_entries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: Sequence[int] = sweeps.COMPARISON_SIZES,
) -> DataFrame:
    """Benchmark the table and pairs entry points on the same graphs, up to graph_nodes' size."""
    config = sweeps.Sweep([*sizes, _registry_size(spark, data_dir)])
    runs_df = sweeps.compare_entry_points(
        spark, config, output or work_folder(spark, "comparison")
    )
    return runs_df.selectExpr(
        "step",
        "num_nodes",
        "num_edges",
        "table_iterations",
        "table_elapsed_seconds AS table_seconds",
        "table_components",
        "table_status",
        "pairs_elapsed_seconds AS pairs_seconds",
        "pairs_components",
        "pairs_status",
    )


def scaling_curve_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the successful runs from the CSV files in metric_lines, for a scaling plot."""
    quarantine = Export(spark, output or work_folder(spark, "unreadable-runs"))
    return metrics.scaling_curve(
        read_table(spark, data_dir, "metric_lines"), quarantine
    )


SCALING_CURVE_SQL = f"""
WITH {_RECORDS_CTE}
SELECT file_name, line_no, {_number_sql("'num_nodes'", "BIGINT")} AS num_nodes,
       {_number_sql("'elapsed_seconds'", "DOUBLE")} AS elapsed_seconds,
       {_number_sql("'iterations'", "INT")} AS iterations
FROM records
WHERE {_field_sql("'status'")} = 'ok' AND num_nodes IS NOT NULL AND elapsed_seconds IS NOT NULL
  AND (iterations IS NOT NULL OR 'iterations' NOT IN header)"""


def metrics_csv_unify(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV files in metric_lines into one typed table, unifying their schemas."""
    output = output or work_folder(spark, "metrics")
    table = Table(spark, f"{output}/runs")
    quarantine = Table(spark, f"{output}/quarantine")
    metrics.load_metrics(read_table(spark, data_dir, "metric_lines"), table, quarantine)
    return table.read()


UNIFIED_METRICS_SQL = f"""
WITH {_RECORDS_CTE},
runs AS (
    SELECT *, IF(engine = 'unstated', '', engine || '_') AS prefix
    FROM (SELECT *, unnest(IF('dataframe_status' IN header, ['dataframe', 'rdd'], ['unstated']))
                    AS engine
          FROM records))
SELECT file_name, line_no, engine, {_number_sql("'num_nodes'", "BIGINT")} AS num_nodes,
       {_number_sql("'num_edges'", "BIGINT")} AS num_edges,
       {_number_sql("prefix || 'iterations'", "INT")} AS iterations,
       {_number_sql("prefix || 'elapsed_seconds'", "DOUBLE")} AS elapsed_seconds,
       {_number_sql("prefix || 'components'", "BIGINT")} AS components,
       {_field_sql("prefix || 'status'")} AS status, {_field_sql("prefix || 'error'")} AS error
FROM runs WHERE num_nodes IS NOT NULL"""


def metrics_csv_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export sweep_runs as standard metrics CSV files; return the line written for each run."""
    export = Export(spark, output or work_folder(spark, "metrics-export"))
    return metrics.export_runs(read_table(spark, data_dir, "sweep_runs"), export)


METRIC_LINES_SQL = r"""
SELECT DISTINCT run_id, engine, array_to_string(list_transform(
    [num_nodes::TEXT, num_edges::TEXT, iterations::TEXT, printf('%.6f', elapsed_seconds),
     components::TEXT, status, replace(error, chr(10), ' ')],
    lambda f: IF(regexp_matches(f, '[,"\r\n]'),
                 '"' || replace(f, '"', '""') || '"', coalesce(f, ''))
), ',') AS line
FROM sweep_runs"""


def engine_speedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, median runtimes and the speedup of dataframe over rdd, per graph size."""
    return timings.compare_engines(
        read_table(spark, data_dir, "sweep_runs"), "dataframe", "rdd"
    )


ENGINE_SPEEDUP_SQL = """
WITH runs AS (
    SELECT DISTINCT *,
           IF(status = 'ok' AND isfinite(elapsed_seconds) AND elapsed_seconds > 0,
              elapsed_seconds, NULL) AS seconds
    FROM sweep_runs WHERE engine IN ('dataframe', 'rdd'))
SELECT num_nodes, count(*) AS runs, count(*) FILTER (status <> 'ok') AS failed_runs,
       median(seconds) FILTER (engine = 'dataframe') AS dataframe_seconds,
       median(seconds) FILTER (engine = 'rdd') AS rdd_seconds,
       rdd_seconds / dataframe_seconds AS speedup,
       max(iterations) FILTER (status = 'ok') AS max_iterations
FROM runs GROUP BY num_nodes"""


def runtime_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each engine's runtime as a power law of edge count and extrapolate to a billion edges."""
    fit_df = timings.fit_power_law(read_table(spark, data_dir, "sweep_runs"))
    return fit_df.selectExpr(
        "*", "exp(intercept + exponent * ln(1e9)) AS seconds_at_billion"
    )


SCALING_FIT_SQL = """
WITH points AS (
    SELECT DISTINCT run_id, engine, num_edges, ln(num_edges) AS x, ln(elapsed_seconds) AS y
    FROM sweep_runs
    WHERE status = 'ok' AND num_edges > 0 AND isfinite(elapsed_seconds) AND elapsed_seconds > 0)
SELECT engine, count(*) AS runs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS exponent,
       IF(count(DISTINCT y) > 1, corr(y, x) ** 2, NULL) AS r_squared,
       exp(intercept) * 1e9 ** exponent AS seconds_at_billion
FROM points GROUP BY engine HAVING count(DISTINCT num_edges) > 1"""
