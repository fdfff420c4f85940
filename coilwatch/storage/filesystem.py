"""Helpers for small-file I/O and listings on any file system that Spark supports."""

import re
import uuid
from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if the path is a folder or does not exist."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return (
        hadoop_fs.getFileStatus(hadoop_path).getLen()
        if hadoop_fs.isFile(hadoop_path)
        else None
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    hadoop_fs, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in hadoop_fs.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, in the format used by Spark's file listings."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()


def in_task(folder_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and slash-terminated path for a folder URI from `to_uri`. For use in tasks."""
    arrow_fs, root = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", folder_uri))
    return arrow_fs, root.rstrip("/") + "/"


def file_opener() -> Callable[[str, str], pa.NativeFile]:
    """Return a function that tasks use to open a file by folder URI and name, caching one connection per folder."""
    connect = cache(in_task)

    def open_file(folder_uri: str, name: str) -> pa.NativeFile:
        arrow_fs, root = connect(folder_uri)
        return arrow_fs.open_input_file(root + name)

    return open_file


def write_text(spark: SparkSession, path: str, text: str) -> None:
    hadoop_fs, hadoop_path = _resolve(spark, path)
    stream = hadoop_fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    hadoop_fs, hadoop_path = _resolve(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A new, uniquely named folder that is deleted when the application exits, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
