"""Plain file exports at a fixed path, replaced on each run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkfold.plans import files
from linkfold.plans.journal import Journal


class Export:
    """Output files of any format, stored directly in ``folder`` so that any reader can open them.

    Files are fully written to a staging directory and then moved into place, so a failed job leaves
    the previous export intact and a job can read the export it is about to replace. Files from
    earlier runs are archived under ``_superseded``, which Spark readers ignore, until their owner
    removes them. Files that were not written by an export are never modified.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.path = folder.rstrip("/")
        self._journal = Journal(spark, folder)
        self._own_version: str | None = None

    def replace(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a new staging directory, publish its files and return ``path``."""
        staging_dir = files.OwnedFolder(self._spark, self.path, "_staged")
        try:
            write_fn(staging_dir.path)
            self._publish(staging_dir)
        finally:
            staging_dir.delete()
        return self.path

    def write(self, df: DataFrame) -> None:
        """Replace the export with ``df``, written as Parquet."""
        self.replace(df.write.parquet)

    def read(self) -> DataFrame:
        return self._spark.read.parquet(self.path)

    def _publish(self, staging_dir: files.OwnedFolder) -> None:
        previous = self._journal.latest() or {"version": "", "entries": []}
        existing = set(files.list_folder(self._spark, self.path))
        entries = files.list_folder(self._spark, staging_dir.path)
        if conflicts := existing.intersection(entries).difference(previous["entries"]):
            raise FileExistsError(
                f"{self.path} holds {sorted(conflicts)}, which no export wrote."
            )

        archive_dir = files.OwnedFolder(
            self._spark, f"{self.path}/_superseded", "version"
        )
        for name in existing.intersection(previous["entries"]):
            files.move(self._spark, f"{self.path}/{name}", f"{archive_dir.path}/{name}")
        # Update the journal first, so the next run can also replace a partially published export.
        self._journal.append({"version": staging_dir.name, "entries": entries})
        for name in sorted(entries, key=lambda name: name == "_SUCCESS"):
            files.move(self._spark, f"{staging_dir.path}/{name}", f"{self.path}/{name}")
        if previous["version"] == self._own_version:
            archive_dir.delete()
        self._own_version = staging_dir.name
