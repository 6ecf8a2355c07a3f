"""Component labeling jobs for each input type: tables, text files and loosely typed pairs."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from linkfold.operators.components import Labeling, connected_components
from linkfold.operators.edges import ENDPOINT_COLUMNS, check_ids
from linkfold.plans.iteration import DEFAULT_MAX_ITERATIONS
from linkfold.plans.scratch import materialize, materialize_parts, row_count
from linkfold.sources.edge_text import read_edge_files, write_labels
from linkfold.sources.exports import Export
from linkfold.sources.pairs import Pairs, pairs_table

_MAX_LOGGED_FILES = 20

_log = logging.getLogger("linkfold")


def label_table(
    spark: SparkSession,
    path: str,
    output: str,
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
    **options,
) -> Labeling:
    """Label a Parquet edge table and export the labels as Parquet to ``<output>/labels``."""
    labeling = connected_components(spark.read.parquet(path), max_iterations, **options)
    labels_path = Export(spark, f"{output}/labels").replace(
        labeling.labels.write.parquet
    )
    _log.info("Wrote the labels to %s", labels_path)
    return labeling


def label_text_files(
    spark: SparkSession,
    path: str,
    output: str,
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
    **options,
) -> Labeling:
    """Label the graph read from the valid text edge files under ``path``.

    Exports ``node,component_id`` lines to ``<output>/labels``, and each rejected file with its
    first malformed line to ``<output>/rejected_files``. ``options`` are forwarded to
    ``connected_components``.
    """
    edge_files = read_edge_files(spark, path)
    rejected_df = materialize(edge_files.rejected_files)
    report_path = Export(spark, f"{output}/rejected_files").replace(
        rejected_df.write.json
    )
    if row_count(rejected_df):
        _log.warning(
            "Rejected %d edge files; all are listed in %s",
            row_count(rejected_df),
            report_path,
        )
        for row in rejected_df.orderBy("file_name").take(_MAX_LOGGED_FILES):
            _log.warning("%s, line %d: %s: %r", *row)

    labeling = connected_components(edge_files.edges, max_iterations, **options)
    labels_path = Export(spark, f"{output}/labels").replace(
        lambda dest: write_labels(labeling.table, dest)
    )
    _log.info("Wrote the labels to %s", labels_path)
    return labeling


def label_pairs(
    spark: SparkSession,
    pairs: Pairs,
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
    quarantine: Export | None = None,
    **options,
) -> Labeling:
    """Label a graph given as positional pairs: an RDD, a list or any two-column DataFrame.

    Ids are cast to 64-bit integers before comparison. Pairs with an invalid id overwrite
    ``quarantine``, or fail the job if no quarantine is given. Use ``Labeling.pairs`` to get the
    result as an RDD.
    """
    edges_df = pairs_table(spark, pairs, *ENDPOINT_COLUMNS)
    if quarantine is not None:
        checked_df = check_ids(edges_df).selectExpr(
            *ENDPOINT_COLUMNS,
            "IF(status = 'bad_id', struct(raw_src AS src, raw_dst AS dst), NULL) AS bad",
        )
        edges_df, invalid_df = materialize_parts(
            checked_df, "bad IS NULL", "bad IS NOT NULL"
        )
        quarantine.write(invalid_df.select("bad.*"))
    return connected_components(edges_df, max_iterations, **options)
