"""Benchmarks for component labeling on random graphs of increasing size."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linkfold.jobs.labeling import label_pairs
from linkfold.operators.components import Labeling, connected_components
from linkfold.plans.scratch import materialize, row_count, temporary_tables
from linkfold.sources.exports import Export
from linkfold.sources.metrics_csv import METRIC_COLUMNS, write_metrics
from linkfold.sources.random_graph import (
    DEFAULT_EDGE_FACTOR,
    DEFAULT_SEED,
    random_graph,
)
from linkfold.sources.tables import create_local_table

# Default node counts for the scaling benchmark and the table vs. pairs comparison.
SCALING_SIZES = (1_000, 10_000, 100_000, 500_000)
COMPARISON_SIZES = (100, 200, 500)

_METRIC_TYPES = {
    "labeled_nodes": "bigint",
    "components": "bigint",
    "iterations": "int",
    "elapsed_seconds": "double",
    "status": "string",
    "error": "string",
}

_log = logging.getLogger("linkfold")


@dataclass(frozen=True)
class Sweep:
    """Benchmark sweep settings. The graph for ``sizes[i]`` is generated with ``seed + i``."""

    sizes: Sequence[int]
    edge_factor: float = DEFAULT_EDGE_FACTOR
    max_iterations: int = 30
    seed: int = DEFAULT_SEED
    method: str | None = None

    def __post_init__(self) -> None:
        if not self.sizes:
            raise ValueError("A sweep needs at least one graph size.")

    def graph(self, spark: SparkSession, step: int) -> DataFrame:
        return random_graph(spark, self.sizes[step], self.edge_factor, self.seed + step)

    def label_table(self, edges_df: DataFrame) -> Labeling:
        return connected_components(edges_df, self.max_iterations, method=self.method)

    def label_pairs(self, edges_df: DataFrame) -> Labeling:
        pairs_df = edges_df.toDF("_1", "_2")
        return label_pairs(
            edges_df.sparkSession, pairs_df, self.max_iterations, method=self.method
        )


def time_scaling(spark: SparkSession, sweep: Sweep, output: str) -> DataFrame:
    """Return one row of metrics per graph size and export them as CSV to ``<output>/metrics``."""
    export = Export(spark, f"{output}/metrics")
    return _run_sweep(spark, sweep, {"": sweep.label_table}, export, METRIC_COLUMNS)


def compare_entry_points(spark: SparkSession, sweep: Sweep, output: str) -> DataFrame:
    """Return ``table_`` and ``pairs_`` metrics per size and export to ``<output>/comparison``."""
    entry_points = {"table_": sweep.label_table, "pairs_": sweep.label_pairs}
    return _run_sweep(spark, sweep, entry_points, Export(spark, f"{output}/comparison"))


def _run_sweep(
    spark: SparkSession,
    sweep: Sweep,
    entry_points: Mapping[str, Callable[[DataFrame], Labeling]],
    export: Export,
    export_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Benchmark every size, exporting after each so an interruption loses at most one size."""
    metric_fields = (
        f"{prefix}{name} {dtype}"
        for prefix in entry_points
        for name, dtype in _METRIC_TYPES.items()
    )
    schema = f"step int, num_nodes bigint, num_edges bigint, {', '.join(metric_fields)}"
    rows = []
    for step, size in enumerate(sweep.sizes):
        with temporary_tables():
            rows.append(
                (
                    step,
                    size,
                    *_benchmark_size(spark, sweep, step, list(entry_points.values())),
                )
            )
        df = create_local_table(spark, rows, schema)
        write_fn = partial(
            write_metrics, df.coalesce(1), columns=export_columns or df.columns
        )
        path = export.replace(write_fn)
        _log.info("Timed %d nodes; the rows so far are in %s", size, path)
    return df


def _benchmark_size(
    spark: SparkSession,
    sweep: Sweep,
    step: int,
    labelers: list[Callable[[DataFrame], Labeling]],
) -> tuple:
    try:
        edges_df = materialize(sweep.graph(spark, step))
    except Exception as error:
        return (0, *_failure_metrics(error) * len(labelers))
    return (
        row_count(edges_df),
        *(
            value
            for labeler in labelers
            for value in _benchmark_labeler(labeler, edges_df)
        ),
    )


def _benchmark_labeler(
    labeler: Callable[[DataFrame], Labeling], edges_df: DataFrame
) -> tuple:
    try:
        start_time = time.perf_counter()
        labeling = labeler(edges_df).require_converged()
        elapsed_seconds = time.perf_counter() - start_time
        num_components = labeling.table.select("component_id").distinct().count()
    except Exception as error:
        return _failure_metrics(error)
    return (
        row_count(labeling.table),
        num_components,
        labeling.iterations,
        elapsed_seconds,
        "ok",
        "",
    )


def _failure_metrics(error: Exception) -> tuple:
    _log.warning("A timing run failed: %s", error)
    return 0, 0, 0, 0.0, "failed", f"{type(error).__name__}: {error}"
