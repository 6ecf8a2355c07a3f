"""Labeling every node with the smallest id in its connected component."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable
from dataclasses import astuple, dataclass, fields
from functools import reduce

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from linkfold.operators.contraction import Contraction
from linkfold.operators.edges import as_edges, distinct_pairs, require_columns
from linkfold.operators.regrouping import Regrouping, min_neighbors
from linkfold.operators.stars import Stars
from linkfold.plans.iteration import (
    DEFAULT_MAX_ITERATIONS,
    Labeler,
    IterationRunner,
    Step,
    read_saved_method,
    show_progress,
)
from linkfold.plans.scratch import register_row_count, temporary_tables
from linkfold.sources.tables import create_local_table

METHODS = {"contraction": Contraction, "stars": Stars, "regrouping": Regrouping}
DEFAULT_METHOD = "stars"

_log = logging.getLogger("linkfold")


@dataclass(frozen=True)
class Labeling:
    """The result of a run: a materialized, unordered label table and per-iteration statistics.

    With the contraction method, the table also includes each node's ``component_size``.
    """

    table: DataFrame
    history: tuple

    @property
    def iterations(self) -> int:
        return len(self.history)

    @property
    def converged(self) -> bool:
        """Whether the labels are final. If not, each is still a member of its node's component."""
        return bool(self.history) and self.history[-1].converged

    def require_converged(self) -> Labeling:
        """Return self, or raise if not converged. Use where partial labels give wrong results."""
        if not self.converged:
            raise RuntimeError(
                f"The labeling did not converge in {self.iterations} iterations."
            )
        return self

    @property
    def labels(self) -> DataFrame:
        """(node, component_id) in ascending node order."""
        return self.table.select("node", "component_id").orderBy("node")

    @property
    def pairs(self) -> RDD[tuple[int, int]]:
        """The labels as plain tuples, for callers that work with RDDs."""
        return self.labels.rdd.map(tuple)


def connected_components(
    edges: DataFrame,
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
    *,
    method: str | None = None,
    progress: Callable[[str], None] | None = show_progress,
    state_folder: str | None = None,
    save_every: int = 1,
) -> Labeling:
    """Compute the connected components of the undirected (``src``, ``dst``) edge list ``edges``.

    Endpoints are cast to 64-bit integers. A null endpoint creates no link; self-loops and duplicate
    edges are allowed. Reaching ``max_iterations`` is not an error: see ``Labeling.converged``. With
    ``max_iterations=0``, each node is labeled with its smallest direct neighbor.

    ``method`` is "stars", "contraction" or "regrouping"; all converge to the same labels. The
    default is stars: its iterations and partial labels depend only on the graph, and labels never
    increase with more iterations. Contraction is faster, but its partial labels depend on the
    physical layout of the rows.

    ``progress`` receives one message per iteration; with None, messages are only logged. If
    ``state_folder`` is set, the run is checkpointed every ``save_every`` iterations, and calling
    again resumes from the latest checkpoint using its saved method. The edges may be reordered
    between calls, but a different edge set is rejected.
    """
    edges = as_edges(edges)
    saved_method = (
        read_saved_method(edges.sparkSession, state_folder) if state_folder else None
    )
    labeler = _create_labeler(method or saved_method or DEFAULT_METHOD, edges)
    fingerprint = _fingerprint(edges) if state_folder else None
    runner = IterationRunner(
        max_iterations, progress, state_folder, save_every, fingerprint
    )
    with temporary_tables() as keep:
        steps = runner.run(edges.sparkSession, labeler)
        return _build_labeling(keep(_labels_after(steps, labeler, edges)), steps)


def convergence_trace(
    edges: DataFrame,
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
    *,
    progress: Callable[[str], None] | None = show_progress,
) -> Labeling:
    """Run the default ``connected_components`` method and include each node's label history.

    ``labels`` lists the node's label at every iteration from 0 to ``iterations``. ``settled_at`` is
    the first iteration at which it equals ``component_id``. Each iteration is run only once.
    """
    edges = as_edges(edges)
    labeler = _create_labeler(DEFAULT_METHOD, edges)
    with temporary_tables() as keep:
        steps = IterationRunner(max_iterations, progress).run(
            edges.sparkSession, labeler
        )
        labels_by_iteration = (
            _labels_after(steps[:iteration], labeler, edges).withColumn(
                "cap", lit(iteration)
            )
            for iteration in range(len(steps) + 1)
        )
        trace = (
            reduce(DataFrame.union, labels_by_iteration)
            .groupBy("node")
            .agg(
                expr(
                    "sort_array(collect_list(struct(cap, component_id))).component_id labels"
                )
            )
            .selectExpr(
                "node",
                "element_at(labels, -1) AS component_id",
                f"{len(steps)} AS iterations",
                "labels",
                "int(array_position(labels, element_at(labels, -1)) - 1) AS settled_at",
            )
        )
        return _build_labeling(keep(trace), steps)


def label_nodes(edges: DataFrame, by: str | None = None) -> DataFrame:
    """Run to convergence and return a materialized (node, component_id, component_size) table.

    Ids keep their type, which may be string. Each value of the optional ``by`` column, including
    null, defines a separate graph; all graphs are labeled in the same run.
    """
    require_columns(edges)
    labeler = Contraction(edges, by)
    with temporary_tables() as keep:
        steps = IterationRunner(sys.maxsize).run(
            edges.sparkSession, labeler, until=labeler.is_nearly_done
        )
        return register_row_count(
            keep(labeler.final_labels(steps)), steps[0].stats.retired
        )


def component_roots(edges: DataFrame) -> DataFrame:
    """Materialize each component's smallest node as a (node) table, without labeling the rest."""
    labeler = Contraction(edges)
    with temporary_tables() as keep:
        steps = IterationRunner(sys.maxsize).run(
            edges.sparkSession, labeler, until=labeler.is_nearly_done
        )
        return keep(labeler.final_roots(steps))


def iteration_history(
    edges: DataFrame,
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
    *,
    method: str = "regrouping",
    progress: Callable[[str], None] | None = None,
) -> DataFrame:
    """Return one row of statistics per iteration, without building the label table."""
    spark = edges.sparkSession
    labeler = _create_labeler(method, as_edges(edges))
    with temporary_tables():
        steps = IterationRunner(max_iterations, progress).run(spark, labeler)
    return _stats_table(spark, labeler.stats_type, [step.stats for step in steps])


def _create_labeler(method: str, edges: DataFrame) -> Labeler:
    if method not in METHODS:
        raise ValueError(f"method must be one of {sorted(METHODS)}, got {method!r}")
    return METHODS[method](edges)


def _labels_after(steps: list[Step], labeler: Labeler, edges: DataFrame) -> DataFrame:
    return (
        labeler.labels(steps)
        if steps
        else min_neighbors(edges).toDF("node", "component_id")
    )


def _build_labeling(table: DataFrame, steps: list[Step]) -> Labeling:
    labeling = Labeling(table, tuple(step.stats for step in steps))
    if not labeling.converged:
        _log.warning(
            "Stopped at the cap of %d iterations; labels may be partial.", len(steps)
        )
    return labeling


def _fingerprint(edges: DataFrame) -> str:
    """Return a digest of the edge set that ignores row order, edge direction and duplicates."""
    num_pairs, digest = (
        distinct_pairs(edges).selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    )
    return f"{num_pairs}:{digest}"


def _stats_table(spark: SparkSession, stats_type: type, history: list) -> DataFrame:
    types = {"iteration": "int", "converged": "boolean"}
    schema = ", ".join(
        f"{f.name} {types.get(f.name, 'bigint')}" for f in fields(stats_type)
    )
    return create_local_table(spark, [astuple(stats) for stats in history], schema)
