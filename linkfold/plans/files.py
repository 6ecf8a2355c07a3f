"""Hadoop FileSystem helpers for small metadata files stored alongside Spark tables."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark resolves it to."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in a folder."""
    fs, hadoop_path = _locate(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file; return an empty string on a checksum failure (e.g. a partial write)."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return ""
        raise
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


class OwnedFolder:
    """A uniquely named folder owned by this process. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = unique_path(parent, prefix)
        self.name = self.path.rpartition("/")[2]

    def delete(self) -> None:
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def delete_on_exit(self) -> None:
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def unique_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across writers and retries."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"
