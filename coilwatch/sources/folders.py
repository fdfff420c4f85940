"""Read a folder tree of text files as (file_path, modified_at, file_size, content) rows, with relative paths.

Spark's built-in file sources collect the file listing on the driver, and skip empty files and names starting with '_'
or '.'. Here, tasks list and read the tree through Arrow file systems instead, so the listing stays distributed.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.errors import MissingInputError
from coilwatch.functions.literals import string
from coilwatch.operators.frames import (
    MAX_TASKS,
    with_columns,
    create_local_df,
    union_by_name,
)
from coilwatch.storage import filesystem
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store

FOLDERS_PER_TASK = 64
FILES_PER_TASK = 2048
BYTES_PER_TASK = 32 << 20

_LISTING_SCHEMA = "file_path STRING, millis BIGINT, file_size BIGINT, is_folder BOOLEAN"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_IS_SKIPPED_BY_STREAM = f"file_size = 0 OR file_path RLIKE {string('(^|/)[_.]')}"


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in the folder. A file is opened only if its `content` is used."""
    return _with_content(list_files(spark, folder), folder)


def stream_folder(
    spark: SparkSession, folder: str, options: dict, store: Store
) -> DataFrame:
    """Stream files from the folder tree as they arrive.

    Files that Spark's file source skips are discovered each time the stream starts. Each is appended once to the
    store's `passed_over_files` table, which is unioned into the stream.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    root = filesystem.qualify_path(spark, folder).rstrip("/")
    file_stream = with_columns(
        reader.options(recursiveFileLookup=True, **options).load(folder),
        file_path=f"substring(path, {len(root) + 2})",
        millis="unix_millis(modificationTime)",
        file_size="length",
    )
    file_stream = _decode_files(file_stream).where(f"NOT ({_IS_SKIPPED_BY_STREAM})")

    skipped_files = list_files(spark, folder).where(_IS_SKIPPED_BY_STREAM)
    path = store.claim("passed_over_files")
    if store.has("passed_over_files"):
        skipped_files = skipped_files.join(
            spark.read.schema(file_stream.schema).parquet(path),
            "file_path",
            "left_anti",
        )
    _with_content(skipped_files, folder).write.parquet(path, mode="append")
    return file_stream.union(
        spark.readStream.schema(file_stream.schema).options(**options).parquet(path)
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files in the folder tree using a breadth-first traversal."""
    if not filesystem.exists(spark, folder):
        raise MissingInputError(f"{folder} does not exist")
    uri = filesystem.to_uri(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = filesystem.in_task(uri)
        for parent in (
            parent for batch in batches for parent in batch["file_path"].to_pylist()
        ):
            entries = arrow_fs.get_file_info(fs.FileSelector(root + parent))
            entries = [
                info
                for info in entries
                if info.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            columns = {
                "file_path": pa.array(
                    [info.path[len(root) :] for info in entries], pa.string()
                ),
                "millis": pa.array(
                    [(info.mtime_ns or 0) // 10**6 for info in entries], pa.int64()
                ),
                "file_size": pa.array([info.size for info in entries], pa.int64()),
                "is_folder": pa.array(
                    [not info.is_file for info in entries], pa.bool_()
                ),
            }
            yield pa.record_batch(columns)

    listings = []
    folders = create_local_df(spark, [("",)], "file_path STRING")
    folder_count = 1
    while folder_count:
        partitioned = folders.select("file_path").repartition(
            _num_partitions(spark, folder_count, folder_count / FOLDERS_PER_TASK),
            "file_path",
        )
        listings.append(
            materialize(
                partitioned.mapInArrow(list_entries, _LISTING_SCHEMA), "listing"
            )
        )
        folders = listings[-1].where("is_folder")
        folder_count = folders.count()
    return union_by_name(listings).where("NOT is_folder")


def make_size_partitioner(
    files: DataFrame, chunk_bytes: float = math.inf
) -> Callable[..., DataFrame]:
    """Return a function that repartitions by key into enough partitions to read `files`, whole or in chunks."""
    file_count, total_bytes = files.selectExpr(
        "count(1)", "coalesce(sum(file_size), 0)"
    ).first()
    num_partitions = _num_partitions(
        files.sparkSession,
        file_count + int(total_bytes / chunk_bytes),
        max(file_count / FILES_PER_TASK, total_bytes / BYTES_PER_TASK),
    )
    return lambda df, *keys: df.repartition(num_partitions, *keys)


def _with_content(files: DataFrame, folder: str) -> DataFrame:
    uri = filesystem.to_uri(files.sparkSession, folder)

    @F.arrow_udf("BINARY")
    def read_file(paths: pa.Array) -> pa.Array:
        arrow_fs, root = filesystem.in_task(uri)
        contents = []
        for path in paths.to_pylist():
            with arrow_fs.open_input_file(root + path) as file:
                contents.append(file.readall())
        return pa.array(contents, pa.binary())

    return _decode_files(
        make_size_partitioner(files)(files, "file_path").withColumn(
            "content", read_file("file_path")
        )
    )


def _num_partitions(
    spark: SparkSession, entry_count: int, target_partitions: float
) -> int:
    return max(
        1,
        min(entry_count, spark.sparkContext.defaultParallelism),
        min(math.ceil(target_partitions), MAX_TASKS),
    )


def _decode_files(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "file_path",
        "timestampadd(MILLISECOND, millis, TIMESTAMP_NTZ '1970-01-01') AS modified_at",
        "file_size",
        "make_valid_utf8(string(content)) AS content",
    )
