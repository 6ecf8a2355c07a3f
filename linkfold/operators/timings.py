"""Reports over recorded timing runs. Rows that share a ``run_id`` are duplicates and count once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from linkfold.plans.joins import lookup
from linkfold.plans.ordering import with_offsets
from linkfold.plans.scratch import materialize

_HAS_VALID_TIMING = (
    "status = 'ok' AND elapsed_seconds > 0 AND elapsed_seconds < double('inf')"
)


def _distinct_runs(runs: DataFrame, *columns: str) -> DataFrame:
    return runs.select(
        "run_id", "engine", "status", "elapsed_seconds", *columns
    ).distinct()


def exact_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` of each group by rank, without collecting the group's values."""
    value_counts = materialize(df.groupBy(*group_cols, value_col).count())
    totals = value_counts.groupBy(*group_cols).agg(F.sum("count").alias("total"))
    ranked = with_offsets(value_counts, {"below": "count"}, [value_col], group_cols)
    return (
        lookup(ranked, totals, group_cols, "total", costly=True)
        .filter("below <= total DIV 2 AND below + count > (total - 1) DIV 2")
        .groupBy(*group_cols)
        .agg(avg(value_col).alias("median"))
    )


def compare_engines(runs: DataFrame, engine: str, baseline: str) -> DataFrame:
    """Report runs, failures, median times and the speedup over ``baseline`` per graph size."""
    runs = runs.filter(col("engine").isin(engine, baseline))
    runs = _distinct_runs(runs, "num_nodes", "iterations")
    counts = runs.groupBy("num_nodes").agg(
        expr("count(*) AS runs"),
        expr("count_if(NOT status <=> 'ok') AS failed_runs"),
        expr("max(iterations) FILTER (WHERE status = 'ok') AS max_iterations"),
    )
    seconds_cols = {name: f"{name}_seconds" for name in (engine, baseline)}
    medians = (
        exact_medians(
            runs.filter(_HAS_VALID_TIMING), "elapsed_seconds", ["num_nodes", "engine"]
        )
        .groupBy("num_nodes")
        .pivot("engine", list(seconds_cols))
        .max("median")
        .withColumnsRenamed(seconds_cols)
    )
    speedup = (col(seconds_cols[baseline]) / col(seconds_cols[engine])).alias("speedup")
    return counts.join(medians, "num_nodes", "left").select(
        "num_nodes",
        "runs",
        "failed_runs",
        *seconds_cols.values(),
        speedup,
        "max_iterations",
    )


def fit_power_law(runs: DataFrame) -> DataFrame:
    """Fit ln(seconds) = intercept + exponent * ln(edges) by least squares for each engine."""
    return (
        _distinct_runs(
            runs.filter(f"{_HAS_VALID_TIMING} AND num_edges > 0"), "num_edges"
        )
        .selectExpr("*", "ln(num_edges) AS x", "ln(elapsed_seconds) AS y")
        .groupBy("engine")
        .agg(
            expr("count(*) AS runs"),
            expr("regr_intercept(y, x) AS intercept"),
            expr("regr_slope(y, x) AS exponent"),
            expr("IF(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared"),
            expr("min(num_edges) < max(num_edges) AS sizes_differ"),
        )
        .filter("sizes_differ")
        .drop("sizes_differ")
    )
