"""Jobs that load and export metrics CSV files and extract scaling curves from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from linkfold.plans.joins import lookup
from linkfold.plans.scratch import materialize_parts, row_count, temporary_tables
from linkfold.sources.exports import Export
from linkfold.sources.metrics_csv import (
    METRIC_COLUMNS,
    parse_metric_lines,
    successful_runs,
    with_metric_line,
    write_metrics,
)
from linkfold.sources.versioned import Table

_log = logging.getLogger("linkfold")


def load_metrics(lines_df: DataFrame, metrics: Table, quarantine: Table) -> None:
    """Load CSV lines into a typed table, replacing rows previously loaded from the same files."""
    with temporary_tables():
        loaded_files_df = lines_df.select("file_name").distinct()
        for table, df in zip((metrics, quarantine), parse_metric_lines(lines_df)):
            if table.exists():
                unchanged_df = lookup(
                    table.read(), loaded_files_df, "file_name", how="left_anti"
                )
                df = df.unionByName(unchanged_df)
            table.replace(df)


def scaling_curve(lines_df: DataFrame, quarantine: Export) -> DataFrame:
    """Return the node count, elapsed time and iterations of successful runs for a scaling plot.

    Lines marked successful whose numeric fields cannot be parsed are written to ``quarantine``.
    """
    valid_df, invalid_df = materialize_parts(
        successful_runs(lines_df), "readable", "NOT readable"
    )
    quarantine.write(invalid_df.select("file_name", "line_no", "line_text"))
    if count := row_count(invalid_df):
        _log.warning(
            "%d successful runs have unreadable numbers; see %s", count, quarantine.path
        )
    if not row_count(valid_df):
        _log.warning("No successful run was found.")
    return valid_df.select(
        "file_name", "line_no", "num_nodes", "elapsed_seconds", "iterations"
    )


def export_runs(runs_df: DataFrame, export: Export) -> DataFrame:
    """Export deduplicated runs partitioned by engine, and return (run_id, engine, line)."""
    distinct_df = runs_df.select("run_id", "engine", *METRIC_COLUMNS).distinct()
    export.replace(lambda path: write_metrics(distinct_df, path, by=["engine"]))
    return with_metric_line(distinct_df)
