"""Commit log of sequentially numbered JSON records that mark data folders as complete."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from linkfold.plans import files


class Journal:
    """An append-only, single-writer log under ``<folder>/_journal``.

    Data is written to a new folder before the record that references it is committed, so partial
    output from an interrupted writer is never read and needs no cleanup.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder.rstrip('/')}/_journal"
        self._known_length = 0

    def latest(self) -> dict | None:
        """Return the latest fully written record, or None if there is none."""
        for index in reversed(range(self._length())):
            try:
                return json.loads(files.read_text(self._spark, self._path(index)))
            except json.JSONDecodeError:
                continue
        return None

    def append(self, record: dict) -> None:
        files.create_text(self._spark, self._path(self._length()), json.dumps(record))

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:010d}.json"

    def _length(self) -> int:
        """Count records by exponential search, which relies on them being numbered without gaps."""
        stride = 1
        while stride:
            if files.exists(self._spark, self._path(self._known_length + stride - 1)):
                self._known_length += stride
                stride *= 2
            else:
                stride //= 2
        return self._known_length
