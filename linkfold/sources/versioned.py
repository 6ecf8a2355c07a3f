"""Versioned Parquet tables with atomic upserts, backed by a journal that lists the current parts.

Nothing is overwritten in place. A failed write leaves the previous version readable, and a job
can safely read the table it is about to replace. A writer deletes only the superseded directories
that it wrote itself; those from earlier runs remain until their owner removes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, max_by, struct
from pyspark.sql.types import StructType

from linkfold.plans.files import OwnedFolder
from linkfold.plans.joins import fits_broadcast
from linkfold.plans.journal import Journal
from linkfold.plans.scratch import register_row_count, write_and_count
from linkfold.sources.batches import partition_filter, write_partitioned

# A part is compacted only if it is at most this many times the size of all newer parts combined.
_COMPACTION_RATIO = 4


@dataclass
class _Version:
    """A table's journal record. ``parts`` maps directory names to row counts, oldest first."""

    keys: list[str]
    section: str | None = None
    schema: dict | None = None
    parts: dict[str, int] = field(default_factory=dict)
    batch: int = -1


class Table:
    """A Parquet table that supports replace, append and, given non-null ``keys``, upsert.

    Each write adds a part containing only its own rows. Parts are merged on read, with newer ones
    taking precedence. When the part count exceeds ``most_parts``, the newest parts are compacted
    into one, leaving much larger, older parts untouched. Streaming jobs pass their ``batch`` id
    with each write, and batches that are already committed are skipped.

    ``section`` is an optional SQL partition expression. It must evaluate to a non-null integer and,
    if the table has keys, depend only on them. ``read_near`` uses it for partition pruning. An
    existing table loads its keys and partition expression from the journal.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        most_parts: int = 16,
        section: str | None = None,
    ):
        self._spark = spark
        self.folder = folder.rstrip("/")
        self._keys, self._section = list(keys), section
        self._most_parts = most_parts
        self._journal = Journal(spark, folder)
        self._own_parts: dict[str, OwnedFolder] = {}
        self._superseded: set[str] = set()

    def exists(self) -> bool:
        return bool(self._version().parts)

    def has_batch(self, batch: int | None) -> bool:
        return batch is not None and batch <= self._version().batch

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. The result does not reflect later writes."""
        version = self._version()
        if not version.parts:
            raise FileNotFoundError(f"There is no table at {self.folder}")
        return self._read(version, list(version.parts))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the current version, pruned to the partitions that the rows of ``df`` map to."""
        version = self._version()
        if not version.section:
            return self.read()
        return self._read(
            version, list(version.parts), partition_filter(df, version.section)
        )

    def replace(self, df: DataFrame) -> None:
        version = self._version()
        version.schema, version.keys = df.schema.jsonValue(), self._keys or version.keys
        self._swap_parts(version, list(version.parts), df)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        if self._version().keys:
            raise ValueError("A table with keys takes upserts, not appends.")
        self._add_part(df, batch)

    def upsert(self, df: DataFrame, batch: int | None = None) -> None:
        """Insert rows, or replace those with the same keys. ``df`` must have one row per key."""
        if not self._version().keys:
            raise ValueError("Only a table with keys can be upserted.")
        self._add_part(df, batch)

    def _version(self) -> _Version:
        record = self._journal.latest()
        return _Version(**record) if record else _Version(self._keys, self._section)

    def _read(
        self, version: _Version, part_names: list[str], predicate: Column | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.schema)

        def scan_parts(*parts: str) -> DataFrame:
            paths = [f"{self.folder}/{part}" for part in parts]
            if predicate is None:
                return self._spark.read.schema(schema).parquet(
                    *paths, recursiveFileLookup=True
                )
            reader = self._spark.read.schema(
                StructType(list(schema)).add("section", "long")
            )
            return (
                reduce(DataFrame.union, map(reader.parquet, paths))
                .filter(predicate)
                .drop("section")
            )

        row_counts = [version.parts[name] for name in part_names]
        if version.keys and len(part_names) > 1:
            base, *upserts = map(scan_parts, part_names)
            return _apply_upserts(base, upserts, version.keys, sum(row_counts[1:]))
        return register_row_count(scan_parts(*part_names), sum(row_counts))

    def _write(self, version: _Version, df: DataFrame) -> tuple[str, int]:
        part_dir = OwnedFolder(self._spark, self.folder, "part")
        if version.section:
            write_partitioned(df, version.section, part_dir.path)
            num_rows = self._spark.read.schema(df.schema).parquet(part_dir.path).count()
        else:
            [num_rows] = write_and_count(df, part_dir.path, ["true"])
        self._own_parts[part_dir.name] = part_dir
        return part_dir.name, num_rows

    def _add_part(self, df: DataFrame, batch: int | None) -> None:
        if self.has_batch(batch):
            return
        version = self._version()
        version.schema = version.schema or df.schema.jsonValue()
        schema = StructType.fromJson(version.schema)
        typed_df = df.select(
            [df[column.name].cast(column.dataType) for column in schema]
        )
        part_name, num_rows = self._write(version, typed_df)
        if num_rows or not version.parts:
            version.parts[part_name] = num_rows
        else:
            self._own_parts.pop(part_name).delete()
        if batch is not None:
            version.batch = batch
        if batch is not None or part_name in version.parts:
            self._journal.append(asdict(version))
        if len(version.parts) > self._most_parts:
            self._fold(version)

    def _fold(self, version: _Version) -> None:
        part_names = list(version.parts)
        row_counts = list(version.parts.values())
        start = len(part_names) - 2
        while start > 0 and row_counts[start - 1] <= _COMPACTION_RATIO * sum(
            row_counts[start:]
        ):
            start -= 1
        compacted = self._read(version, part_names[start:]).hint("rebalance")
        self._swap_parts(version, part_names[start:], compacted)

    def _swap_parts(
        self, version: _Version, replaced_parts: list[str], df: DataFrame
    ) -> None:
        part_name, num_rows = self._write(version, df)
        retained_parts = {
            part: size
            for part, size in version.parts.items()
            if part not in replaced_parts
        }
        version.parts = retained_parts | {part_name: num_rows}
        self._journal.append(asdict(version))
        # Keep the parts just replaced until the next swap, as readers may still be using them.
        for expired_part in self._superseded & self._own_parts.keys():
            self._own_parts.pop(expired_part).delete()
        self._superseded = set(replaced_parts)


def _apply_upserts(
    base: DataFrame, upserts: list[DataFrame], keys: list[str], num_changes: int
) -> DataFrame:
    versioned_parts = (
        part.selectExpr("*", f"{i} AS _version") for i, part in enumerate(upserts)
    )
    changes = reduce(DataFrame.union, versioned_parts)
    latest = changes.groupBy(*keys).agg(
        max_by(struct(*base.columns), "_version").alias("_row")
    )
    changed_keys = changes.select(*keys)
    if fits_broadcast(changed_keys, num_changes):
        changed_keys = broadcast(changed_keys)
    return latest.select("_row.*").unionByName(
        base.join(changed_keys, keys, "left_anti")
    )
