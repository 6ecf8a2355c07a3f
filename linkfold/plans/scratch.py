"""Intermediate tables in the cluster's shared checkpoint folder.

Iterative jobs truncate their lineage by writing Parquet under ``spark.checkpoint.dir``. These
tables survive executor loss, and their row counts are cached so that later steps can size
partitions and choose broadcast joins from actual counts instead of estimates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from linkfold.plans.files import OwnedFolder, unique_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_row_counts: WeakKeyDictionary[DataFrame, Callable[[], int]] = WeakKeyDictionary()
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "temporary_tables", default=None
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    # Local mode runs in a single process, and Spark cleans up this folder on shutdown.
    return SparkFiles.getRootDirectory()


def _run_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _run_folders:
        folder = OwnedFolder(spark, root, "linkfold")
        folder.delete_on_exit()
        _run_folders[key] = folder.path
    return _run_folders[key]


def work_folder(spark: SparkSession, name: str) -> str:
    """Return a unique shared folder path that is cleaned up when the application exits."""
    return unique_path(_run_folder(spark), name)


def table_folder(spark: SparkSession) -> OwnedFolder:
    """Return a new shared folder scoped to the enclosing ``temporary_tables`` block."""
    folder = OwnedFolder(spark, _run_folder(spark), "table")
    if (scope := _scope.get()) is not None:
        scope.append(folder)
    return folder


def _write(frame: DataFrame, path: str) -> DataFrame:
    # Numeric ids rarely repeat enough to benefit from dictionary encoding.
    options = {
        f"parquet.enable.dictionary#{col}": dtype == "string"
        for col, dtype in frame.dtypes
    }
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = False
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _count_matching(table: DataFrame, conditions: Sequence[str]) -> list[int]:
    # An Observation on the write would avoid this job, but it waits for a listener event that a
    # busy cluster may drop, and in Spark 4.1 it breaks serialization of the session's MLlib models.
    return list(
        table.selectExpr(*(f"count_if({cond})" for cond in conditions)).collect()[0]
    )


def write_and_count(
    frame: DataFrame, path: str, conditions: Sequence[str]
) -> list[int]:
    """Write a table and count the written rows that match each SQL condition."""
    return _count_matching(_write(frame, path), conditions)


def materialize_parts(frame: DataFrame, *conditions: str) -> list[DataFrame]:
    """Materialize ``frame`` and return a filtered view for each SQL condition.

    Row counts for all views are computed lazily in one pass, when the first is requested.
    """
    folder = table_folder(frame.sparkSession)
    table = _write(frame, folder.path)
    get_counts = cache(partial(_count_matching, table, conditions))
    views = [table.filter(condition) for condition in conditions]
    for index, view in enumerate(views):
        _row_counts[view] = lambda index=index: get_counts()[index]
        _table_folders[view] = folder
    return views


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame``, unless it is already materialized or has a registered row count."""
    return frame if has_row_count(frame) else materialize_parts(frame, "true")[0]


def register_row_count(frame: DataFrame, max_rows: int) -> DataFrame:
    """Register ``max_rows`` as the row count upper bound of a view over materialized tables."""
    _row_counts[frame] = lambda: max_rows
    return frame


def has_row_count(frame: DataFrame) -> bool:
    return frame in _row_counts


def row_count(frame: DataFrame) -> int:
    """Return the registered row count of a table or view, falling back to ``frame.count()``."""
    return _row_counts.get(frame, frame.count)()


def release(*tables: DataFrame) -> None:
    """Delete intermediate tables that no query plan will read again."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.delete()


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate tables created inside the block on exit.

    Yields a function that materializes a result if needed and retains it beyond the block.
    """
    outer_scope, folders = _scope.get(), []

    def retain(result: DataFrame) -> DataFrame:
        if _table_folders.get(result) not in folders:
            [result] = materialize_parts(result, "true")
        folders.remove(_table_folders[result])
        if outer_scope is not None:
            outer_scope.append(_table_folders[result])
        return result

    token = _scope.set(folders)
    try:
        yield retain
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.delete()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as that query finishes.

    Spark otherwise keeps them until garbage collection, so a sequence of large steps would need
    enough disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
