"""Decompress files so they can be read by byte range.

A compressed stream is not splittable, so a single task decompresses it in chunks to the cluster's shared scratch
folder. The decompressed copy can then be split across tasks like any other file.
"""

import re
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from coilwatch.sources.folders import make_size_partitioner
from coilwatch.storage import filesystem
from coilwatch.storage.scratch import materialize, scratch_path

# Maps file extensions to Arrow codec names.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
COMPRESSED_SUFFIX = rf"(?i)\.({'|'.join(CODECS)})$"

_CHUNK_BYTES = 1 << 22
# Match on the message: Arrow raises the same type for corrupt data as for storage failures, which need a task retry.
_CORRUPTION_ERROR_PATTERN = re.compile(
    "inflate failed|decompress failed|Truncated compressed stream"
)
_DECOMPRESSED_FILE_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "folder": pa.string(),
        "name": pa.string(),
        "file_size": pa.int64(),
    }
)


def inflated(files: DataFrame) -> DataFrame:
    """Decompress files and return each `file_path` with the `folder`, `name` and `file_size` of its decompressed copy.

    The input has the same columns, describing the compressed files. Corrupt files get a null `name`. Each attempt
    writes to a unique name and only completed attempts are returned, so executor loss never exposes a partial copy.
    """
    spark = files.sparkSession
    decompress = partial(
        _decompress_files, filesystem.to_uri(spark, scratch_path(spark, "inflated"))
    )
    partitioned = make_size_partitioner(files)(files, "file_path")
    decompressed = partitioned.mapInArrow(
        decompress, "file_path STRING, folder STRING, name STRING, file_size BIGINT"
    )
    return materialize(decompressed, "inflated-files")


def _decompress_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (arrow_fs, root), open_file = filesystem.in_task(folder), filesystem.file_opener()
    arrow_fs.create_dir(root)
    for file in (file for batch in batches for file in batch.to_pylist()):
        name = uuid.uuid4().hex
        codec = CODECS[re.search(COMPRESSED_SUFFIX, file["name"])[1].lower()]
        with open_file(
            file["folder"], file["name"]
        ) as source, arrow_fs.open_output_stream(root + name) as target:
            size = _try_copy_stream(pa.CompressedInputStream(source, codec), target)
        output_metadata = {
            "folder": folder,
            "name": None if size is None else name,
            "file_size": size or 0,
        }
        yield pa.RecordBatch.from_pylist(
            [file | output_metadata], _DECOMPRESSED_FILE_SCHEMA
        )


def _try_copy_stream(source: pa.NativeFile, target: pa.NativeFile) -> int | None:
    try:
        return sum(map(target.write, iter(partial(source.read, _CHUNK_BYTES), b"")))
    except OSError as error:
        if not _CORRUPTION_ERROR_PATTERN.search(str(error)):
            raise
        return None
