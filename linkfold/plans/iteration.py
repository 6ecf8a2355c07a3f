"""Iterative labeling loop with an iteration limit, progress reporting and checkpointing."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Generic, Protocol, TypeVar

from pyspark.sql import DataFrame, SparkSession

from linkfold.plans.files import OwnedFolder
from linkfold.plans.journal import Journal
from linkfold.plans.scratch import table_folder

DEFAULT_MAX_ITERATIONS = 100

Stats = TypeVar("Stats")

_log = logging.getLogger("linkfold")


@dataclass(frozen=True)
class Step(Generic[Stats]):
    """The statistics and output table path of a completed iteration."""

    stats: Stats
    path: str


class Labeler(Protocol[Stats]):
    """A labeling algorithm. It is stateless between iterations so that runs can be resumed."""

    stats_type: type[Stats]
    needs_earlier_tables: bool

    def advance(self, steps: list[Step[Stats]], path: str) -> Stats:
        """Run the iteration that follows ``steps`` and write its table to ``path``."""

    def labels(self, steps: list[Step[Stats]]) -> DataFrame:
        """Return the current labels after ``steps``."""


def show_progress(line: str) -> None:
    print(line, file=sys.stderr, flush=True)


def format_progress(stats) -> str:
    """Format an iteration's statistics as ``name=value`` pairs."""
    return " ".join(f"{name}={value}" for name, value in asdict(stats).items())


@dataclass(frozen=True)
class IterationRunner:
    """Runs iterations until one reports ``converged`` or ``max_iterations`` is reached.

    ``progress`` receives one line per iteration. If ``state_folder`` is set, iteration tables are
    written there and the history is checkpointed every ``save_every`` iterations and when the loop
    ends. A later run resumes from the last complete checkpoint, provided that its input
    ``fingerprint`` matches.
    """

    max_iterations: int = DEFAULT_MAX_ITERATIONS
    progress: Callable[[str], None] | None = None
    state_folder: str | None = None
    save_every: int = 1
    fingerprint: str | None = None

    def __post_init__(self) -> None:
        if self.max_iterations < 0:
            raise ValueError(
                f"max_iterations must not be negative, got {self.max_iterations}"
            )
        if self.save_every < 1:
            raise ValueError(f"save_every must be at least 1, got {self.save_every}")

    def run(
        self,
        spark: SparkSession,
        labeler: Labeler[Stats],
        until: Callable[[list[Step[Stats]]], bool] = lambda steps: steps[
            -1
        ].stats.converged,
    ) -> list[Step[Stats]]:
        """Run and return all steps, including restored ones. ``until`` allows early stopping."""
        journal = Journal(spark, self.state_folder) if self.state_folder else None
        steps = self._restore(journal, labeler) if journal else []
        written_folders: list[OwnedFolder] = []

        def should_stop() -> bool:
            return len(steps) >= self.max_iterations or (bool(steps) and until(steps))

        while not should_stop():
            folder = self._next_folder(spark, len(steps) + 1)
            written_folders.append(folder)
            steps.append(Step(labeler.advance(steps, folder.path), folder.path))
            if len(steps) % self.save_every == 0 or should_stop():
                if journal:
                    self._save(journal, labeler, steps)
                while len(written_folders) > 1 and not labeler.needs_earlier_tables:
                    written_folders.pop(0).delete()
            (self.progress or _log.info)(format_progress(steps[-1].stats))
        return steps

    def _next_folder(self, spark: SparkSession, iteration: int) -> OwnedFolder:
        if self.state_folder:
            return OwnedFolder(spark, self.state_folder, f"iteration-{iteration:04d}")
        return table_folder(spark)

    def _save(self, journal: Journal, labeler: Labeler, steps: list[Step]) -> None:
        run_metadata = {"method": type(labeler).__name__, "input": self.fingerprint}
        journal.append(run_metadata | {"steps": [asdict(step) for step in steps]})

    def _restore(self, journal: Journal, labeler: Labeler[Stats]) -> list[Step[Stats]]:
        state = journal.latest()
        if state is None:
            return []
        if state["method"] != type(labeler).__name__:
            raise ValueError("The state folder was written by another labeling method.")
        if state.get("input") != self.fingerprint:
            raise ValueError("The state folder was written for other edges.")
        return [
            Step(labeler.stats_type(**step["stats"]), step["path"])
            for step in state["steps"]
        ]


def read_saved_method(spark: SparkSession, state_folder: str) -> str | None:
    """Return the labeling method name from the latest checkpoint, or None if there is none."""
    state = Journal(spark, state_folder).latest()
    return state["method"].lower() if state else None
