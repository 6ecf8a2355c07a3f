"""Validate two labeling methods against each other and against expected and external labels."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from linkfold.operators.components import connected_components
from linkfold.operators.labelings import as_labeling, diff_labelings
from linkfold.plans.iteration import DEFAULT_MAX_ITERATIONS
from linkfold.plans.scratch import materialize, row_count, temporary_tables
from linkfold.sources.exports import Export
from linkfold.sources.pairs import Pairs
from linkfold.sources.tables import create_local_table

_COMPARISONS = (
    ("main", "expected"),
    ("second", "expected"),
    ("main", "second"),
    ("external", "main"),
)

_log = logging.getLogger("linkfold")


@dataclass(frozen=True)
class CheckResult:
    """The result of comparing two labelings. A skipped check counts as passing."""

    name: str
    checked: bool = False
    ok: bool = True
    differing_nodes: int = 0


@dataclass(frozen=True)
class ValidationResult:
    checks: tuple[CheckResult, ...]
    main_iterations: int

    @property
    def passed(self) -> bool:
        return all(check.ok for check in self.checks)

    def report(self, spark: SparkSession) -> DataFrame:
        schema = (
            "check_name string, checked boolean, ok boolean, differing_nodes bigint"
        )
        return create_local_table(
            spark, [astuple(check) for check in self.checks], schema
        )


def cross_validate(
    edges_df: DataFrame,
    expected: Pairs,
    output: str,
    external: Pairs | Callable[[DataFrame], Pairs] | None = None,
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
) -> ValidationResult:
    """Label ``edges_df`` with the default method (main) and contraction (second), and compare.

    ``external`` is an optional extra labeling, or a function that computes one from the edges; it
    is skipped if empty. Mismatched nodes are exported to ``<output>/<check name>``, sorted by
    node. Failed checks are returned, not raised. A labeling that does not converge within
    ``max_iterations`` raises an error, since its partial labels would cause spurious mismatches.
    """
    spark = edges_df.sparkSession
    with temporary_tables():
        main = connected_components(edges_df, max_iterations)
        _log.info("The main labeling took %d iterations", main.iterations)
        second = connected_components(edges_df, max_iterations, method="contraction")
        labelings = {
            "main": main.require_converged().table,
            "second": second.require_converged().table,
            "expected": materialize(as_labeling(spark, expected)),
        }
        if external is not None:
            pairs = external(edges_df) if callable(external) else external
            external_df = materialize(as_labeling(spark, pairs))
            if row_count(external_df):
                labelings["external"] = external_df
        checks = tuple(
            _run_check(labelings, left, right, output) for left, right in _COMPARISONS
        )
    return ValidationResult(checks, main.iterations)


def _run_check(
    labelings: dict[str, DataFrame], left: str, right: str, output: str
) -> CheckResult:
    name = f"{left}_vs_{right}"
    if left not in labelings:
        return CheckResult(name)
    diff_df = materialize(diff_labelings(labelings[left], labelings[right]))
    # A passing check writes an empty export, overwriting the output of any earlier failure.
    writer = diff_df.orderBy("node").write.option("header", True)
    path = Export(diff_df.sparkSession, f"{output}/{name}").replace(writer.csv)
    # Externally supplied labels may contain duplicate nodes.
    mismatch_count = diff_df.select("node").distinct().count()
    if mismatch_count:
        _log.warning("%s: %d nodes differ; see %s", name, mismatch_count, path)
    return CheckResult(name, True, mismatch_count == 0, mismatch_count)
