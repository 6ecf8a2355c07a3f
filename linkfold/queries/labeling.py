"""Queries that run the connected components job through each of its entry points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkfold.jobs.labeling import label_pairs, label_text_files
from linkfold.jobs.validation import cross_validate
from linkfold.operators.components import (
    connected_components,
    iteration_history,
    convergence_trace,
)
from linkfold.plans.iteration import DEFAULT_MAX_ITERATIONS, show_progress
from linkfold.plans.scratch import work_folder
from linkfold.queries import sql
from linkfold.queries.inputs import read_claimed_labeling, read_main_edges
from linkfold.sources.exports import Export
from linkfold.sources.tables import read_table
from linkfold.sources.text import write_lines


def components_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each node in graph_edges with the smallest id in its component, sorted by node."""
    return connected_components(read_main_edges(spark, data_dir)).labels


COMPONENT_LABELS_SQL = (
    f"WITH RECURSIVE {sql.LABELED_GRAPH} SELECT node, component_id FROM labeled"
)


def components_from_text_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recreate the text files stored in edge_lines and run the text labeling job on them."""
    input_dir = work_folder(spark, "edge-files")
    write_lines(read_table(spark, data_dir, "edge_lines"), input_dir)
    return label_text_files(
        spark, input_dir, output or work_folder(spark, "text-labels")
    ).labels


TEXT_FILE_LABELS_SQL = f"""
WITH RECURSIVE {sql.PARSED_LINES},
accepted AS (
    SELECT src, dst FROM parsed_lines
    QUALIFY bool_and(status IN ('ok', 'blank')) OVER (PARTITION BY file_name)),
{sql.components("labeled", "accepted")}
SELECT node, component_id FROM labeled"""


def components_from_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label edge_exports as unnamed string pairs, quarantining pairs with an invalid id."""
    pairs_df = (
        read_table(spark, data_dir, "edge_exports")
        .select("src", "dst")
        .toDF("_1", "_2")
    )
    quarantine = Export(spark, output or work_folder(spark, "bad-pairs"))
    return label_pairs(spark, pairs_df, quarantine=quarantine).labels


PAIR_LABELS_SQL = f"""
WITH RECURSIVE {sql.VALIDATED_EXPORTS},
{sql.components("labeled", "checked_exports WHERE status <> 'bad_id'")}
SELECT node, component_id FROM labeled"""


def components_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop a run after one iteration, resume it from the checkpoint, and write the labels."""
    state_folder = work_folder(spark, "state")
    connected_components(read_main_edges(spark, data_dir), 1, state_folder=state_folder)
    result = connected_components(
        read_main_edges(spark, data_dir), state_folder=state_folder
    )
    export = Export(spark, output or work_folder(spark, "labels"))
    export.write(result.table.select("node", "component_id"))
    return export.read()


def label_settling_trace(
    spark: SparkSession,
    data_dir: str,
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
    progress: Callable[[str], None] | None = show_progress,
) -> DataFrame:
    """Return each node's label after every iteration of the main job, and when it converged."""
    return convergence_trace(
        read_main_edges(spark, data_dir), max_iterations, progress=progress
    ).table


def contraction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return progress statistics for each contraction iteration, for tuning bucket sizes."""
    return iteration_history(read_main_edges(spark, data_dir), method="contraction")


def cross_validation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate two labeling methods against each other and the legacy and external labels."""
    validation = cross_validate(
        read_main_edges(spark, data_dir),
        expected=read_claimed_labeling(spark, data_dir, "legacy"),
        external=read_claimed_labeling(spark, data_dir, "external"),
        output=output or work_folder(spark, "validation"),
    )
    return validation.report(spark)


CROSS_VALIDATION_SQL = f"""
WITH RECURSIVE {sql.LABELED_GRAPH}, {sql.CLAIMS},
checks(check_name, checked, differing) AS (
    SELECT unnest(['main_vs_expected', 'second_vs_expected']), true,
           count(*) FILTER (component_id IS DISTINCT FROM label)
    FROM labeled FULL JOIN legacy USING (node)
    UNION ALL SELECT 'main_vs_second', true, 0
    UNION ALL
    SELECT 'external_vs_main', count(label) > 0,
           count(*) FILTER (component_id IS DISTINCT FROM label)
    FROM labeled FULL JOIN outside USING (node))
SELECT check_name, checked, differing = 0 OR NOT checked AS ok,
       IF(checked, differing, 0) AS differing_nodes
FROM checks"""
