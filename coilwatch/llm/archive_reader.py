"""Read ZIP-packaged web archives (WACZ) without extracting them.

A package stores its WARC files uncompressed, alongside an index of their records. Reading has three stages:

1. `members`: tasks read each package's ZIP central directory to locate its WARC files and indexes.
2. `index`: tasks read the indexes, and a join with the members resolves each line to a byte range in its package.
3. `records`: tasks read only those ranges. Filter the index first to avoid fetching unneeded records.

Ranges are partitioned by archive and offset, so a large package is split across many tasks. Corrupt data neither fails
the job nor is silently dropped: an unreadable package, index line or record produces a row with the error in `problem`.
"""

import io
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from coilwatch.llm import zip_directory
from coilwatch.llm.corpus import join_skewed
from coilwatch.llm.warc import parse_record
from coilwatch.llm.zip_directory import (
    CHUNK_BYTES,
    DEFLATED,
    STORED,
    CorruptArchiveError,
    inflated,
)
from coilwatch.operators.frames import (
    MAX_TASKS,
    aggregate,
    with_columns,
    with_columns_no_inline,
)
from coilwatch.operators.joins import join_stored_groups, semi_join_keys
from coilwatch.sources.folders import list_files
from coilwatch.storage import filesystem
from coilwatch.storage.scratch import Workspace, materialize

TASK_ARCHIVES = 256
TASK_BYTES = 32 << 20
SPAN_BYTES = 2 << 20
# Maximum gap between records that are coalesced into a single read.
GAP_BYTES = 16 << 10
BATCH_BYTES = 4 << 20

_ROLE_PATTERNS = {
    "warc": re.compile(r"\.warc(\.gz)?\Z", re.I),
    "index": re.compile(r"\.cdxj?(\.gz)?\Z", re.I),
}
# Estimated per-row overhead, excluding the payload and text.
_ROW_BYTES = 4096
_TEXT, _LONG = pa.string(), pa.int64()
_MEMBER_FIELDS = {
    "archive": _TEXT,
    "name": _TEXT,
    "role": _TEXT,
    "method": _LONG,
    "offset": _LONG,
    "size": _LONG,
}
_RECORD_FIELDS = {
    **{
        "archive": _TEXT,
        "start": _LONG,
        "record_type": _TEXT,
        "record_id": _TEXT,
        "refers_to_id": _TEXT,
    },
    **{
        "page_id": _LONG,
        "url": _TEXT,
        "date": _TEXT,
        "status": _LONG,
        "content_type": _TEXT,
    },
    **{"payload_bytes": _LONG, "payload_digest": _TEXT},
}
# Some writers quote numeric index fields and some do not, so all fields are read as strings.
_INDEX_LINE_SCHEMA = "url STRING, mime STRING, status STRING, digest STRING, filename STRING, offset STRING, length STRING"


class Archives:
    """Reader for the packages listed in the `archive` column of `names`, as paths relative to `folder`."""

    def __init__(self, folder: str, names: DataFrame, span_bytes: int = SPAN_BYTES):
        self.folder = filesystem.to_uri(names.sparkSession, folder)
        self.span_bytes = span_bytes
        archives_df = _repartition_bounded(
            names.select("archive"), names.count() / TASK_ARCHIVES, "archive"
        ).distinct()
        self.members = materialize(
            self._each_archive(archives_df, _list_members, _MEMBER_FIELDS),
            "archive-members",
        )
        self._bytes = dict(
            aggregate(self.members, ["role"], size="sum(size)").collect()
        )

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str, span_bytes: int = SPAN_BYTES
    ) -> "Archives":
        """Open all .wacz and .zip files under a folder."""
        files_df = list_files(spark, folder).where(
            r"lower(file_path) RLIKE '\\.(wacz|zip)\\z'"
        )
        return cls(folder, files_df.selectExpr("file_path AS archive"), span_bytes)

    def index(self) -> DataFrame:
        """Return one row per index line, with url, mime, status, digest, and the `start` and `length` in its `archive`.

        Uncompressed indexes are split across multiple tasks.
        """
        is_uncompressed = f"method = {STORED} AND NOT endswith(lower(name), '.gz')"
        split_offsets = f"IF({is_uncompressed}, sequence(0L, greatest(size - 1, 0), {self.span_bytes}L), array(NULL))"
        splits_df = self.members.where("NOT role <=> 'warc'").selectExpr(
            "*", f"explode({split_offsets}) AS skip"
        )
        splits_df = _repartition_bounded(
            splits_df,
            self._bytes.get("index", 0) / self.span_bytes,
            "archive",
            "name",
            "skip",
        )
        text_df = self._each_archive(
            splits_df,
            partial(_read_indexes, self.span_bytes),
            {"archive": _TEXT, "text": _TEXT},
        )

        lines_df = text_df.selectExpr(
            "archive", "problem", r"explode_outer(split(text, '\n')) AS line"
        )
        lines_df = lines_df.where(r"line IS NULL OR NOT line RLIKE '\\A(!|\\s*\\z)'")
        entries_df = with_columns_no_inline(
            lines_df,
            entry=f"from_json(substring(line, instr(line, ' {{')), '{_INDEX_LINE_SCHEMA}')",
        ).selectExpr(
            *(
                "archive",
                "problem",
                "entry.url",
                "entry.mime",
                "try_cast(entry.status AS INT) AS status",
            ),
            *("entry.digest", "substring_index(entry.filename, '/', -1) AS member"),
            *(
                f"try_cast(entry.{name} AS BIGINT) AS {name}"
                for name in ("offset", "length")
            ),
        )
        warcs_df = aggregate(
            self.members.where("role = 'warc'"),
            ["archive", "substring_index(name, '/', -1) AS member"],
            warc="IF(count(1) = 1, max(struct(method, offset, size)), NULL)",
        )
        problem_expr = f"""CASE WHEN problem IS NOT NULL THEN problem
            WHEN (offset >= 0 AND length > 0) IS NOT TRUE THEN 'an index line names no range'
            WHEN warc IS NULL THEN concat_ws(' ', 'not exactly one member is named', member)
            WHEN warc.method != {STORED} THEN concat(member, ' is not stored as it is, so it has no ranges')
            WHEN length > warc.size - offset THEN concat('a range lies beyond the end of ', member) END"""
        joined_df = with_columns(
            join_stored_groups(
                entries_df, warcs_df, ["archive", "member"], "offset", how="left"
            ),
            problem=problem_expr,
        )
        start_expr = "IF(problem IS NULL, warc.offset + offset, NULL) AS start"
        return joined_df.selectExpr(
            "archive",
            "url",
            "mime",
            "status",
            "digest",
            start_expr,
            "length",
            "problem",
        )

    def records(
        self,
        entries: DataFrame | None = None,
        payloads: bool = True,
        texts: bool = False,
    ) -> DataFrame:
        """Read the records for the given `index` entries (all by default). Duplicate entries are read once.

        `payload_digest` is the hex SHA-256 of the payload as read. It is null for revisits; see `resolve_revisits`.
        With `texts`, textual payloads are also dechunked, decompressed and decoded into `text`. If that fails, `text`
        is null and `problem` contains the error.
        """
        entries = (self.index() if entries is None else entries).select(
            "archive", "start", "length", "problem"
        )
        spans_df = with_columns(entries, span=f"start DIV {self.span_bytes}")
        partitioned_df = _repartition_bounded(
            spans_df, self._bytes.get("warc", 0) / TASK_BYTES, "archive", "span"
        )
        fields = (
            _RECORD_FIELDS
            | ({"payload": pa.binary()} if payloads else {})
            | ({"text": _TEXT} if texts else {})
        )
        return self._each_archive(
            partitioned_df.sortWithinPartitions("archive", "start"),
            partial(_read_records, texts),
            fields,
        )

    def _each_archive(self, df: DataFrame, read_fn, fields: dict) -> DataFrame:
        """Group consecutive rows by archive, open each package, and return the output of `read_fn(file, rows)`."""
        folder = self.folder
        schema = pa.schema(fields | {"problem": _TEXT})

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            fs, root = filesystem.in_task(folder)
            for archive, rows in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("archive"),
            ):
                try:
                    with fs.open_input_file(root + archive) as file:
                        yield from (
                            {"archive": archive} | row for row in read_fn(file, rows)
                        )
                except FileNotFoundError:
                    yield {"archive": archive, "problem": "the package is absent"}

        return df.mapInArrow(
            lambda batches: _batch_by_bytes(read_partition(batches), schema),
            from_arrow_schema(schema),
        )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its original record, and add that record's page_id as `refers_to`.

    A revisit inherits its original's `problem`. If the original is missing, the payload stays null and `problem` is set.
    """
    payload_cols = [
        name
        for name in ("payload", "text", "payload_bytes", "payload_digest")
        if name in records_df.columns
    ]
    records_df = materialize(records_df, "records")
    is_revisit = "record_type <=> 'revisit'"
    revisits_df = records_df.where(is_revisit)
    non_revisits_df = records_df.where(f"NOT {is_revisit}")
    with Workspace(records_df.sparkSession) as workspace:
        original_ids_df = workspace.table(
            revisits_df.selectExpr("refers_to_id AS record_id").distinct(), "originals"
        )
        original_expr = (
            f"any_value(struct(page_id, problem, {', '.join(payload_cols)}))"
        )
        originals_df = aggregate(
            semi_join_keys(non_revisits_df, original_ids_df),
            ["record_id AS refers_to_id"],
            original=original_expr,
        )
        resolved_df = with_columns(
            join_skewed(revisits_df, originals_df, ["refers_to_id"], workspace, "left"),
            **{name: f"original.{name}" for name in payload_cols},
            refers_to="original.page_id",
            problem="IF(original IS NULL, 'the original record is absent', original.problem)",
        )
        return non_revisits_df.unionByName(
            materialize(resolved_df.drop("original"), "revisits"),
            allowMissingColumns=True,
        )


def _repartition_bounded(
    df: DataFrame, target_partitions: float, *keys: str
) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, min(math.ceil(target_partitions), MAX_TASKS)), *keys
    )


def _batch_by_bytes(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch rows by byte size, so consecutive oversized records use no more memory than the largest one."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += (
            _ROW_BYTES + len(row.get("payload") or "") + len(row.get("text") or "")
        )
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _list_members(file: pa.NativeFile, _: Iterable[dict]) -> Iterator[dict]:
    has_index = False
    try:
        for member in zip_directory.members(file):
            for role in (
                role
                for role, pattern in _ROLE_PATTERNS.items()
                if pattern.search(member.name)
            ):
                has_index |= role == "index"
                byte_range = {
                    "offset": member.data_offset(file),
                    "size": member.stored_size,
                }
                yield {
                    "name": member.name,
                    "role": role,
                    "method": member.method,
                } | byte_range
        if not has_index:
            raise CorruptArchiveError("the package has no index")
    except CorruptArchiveError as error:
        yield {"problem": str(error)}


def _read_indexes(
    span_bytes: int, file: pa.NativeFile, parts: Iterable[dict]
) -> Iterator[dict]:
    for split in parts:
        try:
            if split["problem"]:
                raise CorruptArchiveError(split["problem"])
            blocks = (
                _read_compressed_lines(file, split)
                if split["skip"] is None
                else [_read_plain_lines(file, split, span_bytes)]
            )
            yield from ({"text": block.decode(errors="replace")} for block in blocks)
        except (CorruptArchiveError, zlib.error) as error:
            yield {"problem": str(error)}


def _read_plain_lines(file: pa.NativeFile, split: dict, span_bytes: int) -> bytes:
    """Read the complete lines that start within the `span_bytes` bytes following the split's `skip` offset."""
    read_offset = max(split["skip"] - 1, 0)
    stream = io.BufferedReader(
        file.get_stream(split["offset"] + read_offset, split["size"] - read_offset)
    )
    remaining_bytes = (
        span_bytes + 1 - len(stream.readline()) if split["skip"] else span_bytes
    )
    lines = stream.read(max(remaining_bytes, 0))
    return lines + stream.readline() if lines and not lines.endswith(b"\n") else lines


def _read_compressed_lines(file: pa.NativeFile, split: dict) -> Iterator[bytes]:
    if split["method"] not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{split['name']} is encrypted or compressed by an unknown method"
        )
    chunks = iter(
        partial(file.get_stream(split["offset"], split["size"]).read, CHUNK_BYTES), b""
    )
    chunks = inflated(chunks, gzip=False) if split["method"] == DEFLATED else chunks
    partial_line = b""
    for chunk in (
        inflated(chunks, gzip=True) if split["name"].lower().endswith(".gz") else chunks
    ):
        lines, _, partial_line = (partial_line + chunk).rpartition(b"\n")
        yield lines
    yield partial_line


def _read_records(
    texts: bool, file: pa.NativeFile, entries: Iterable[dict]
) -> Iterator[dict]:
    for span, span_entries in groupby(entries, itemgetter("span")):
        if span is None:
            yield from ({"problem": entry["problem"]} for entry in span_entries)
            continue
        for ranges in _group_nearby_ranges(
            {entry["start"]: entry["start"] + entry["length"] for entry in span_entries}
        ):
            read_offset = min(ranges)
            data = file.read_at(max(ranges.values()) - read_offset, read_offset)
            for start, end in ranges.items():
                try:
                    yield {"start": start} | parse_record(
                        data[start - read_offset : end - read_offset], texts
                    )
                except (CorruptArchiveError, zlib.error) as error:
                    yield {"start": start, "problem": str(error)}


def _group_nearby_ranges(ranges: dict[int, int]) -> Iterator[dict[int, int]]:
    """Group byte ranges at most GAP_BYTES apart. `ranges` maps start to end offsets and must be sorted by start."""
    group, max_end = {}, 0
    for start, end in ranges.items():
        if group and start > max_end + GAP_BYTES:
            yield group
            group = {}
        group[start], max_end = end, max(max_end, end)
    yield group
