"""Split CSV and JSON files of any size and name into chunks that can each be parsed as a standalone file.

Spark's built-in readers match CSV columns by position, skip names that start with '_' or '.', and read a JSON document
in a single task. Here each byte range of a file is a row. A task reads from the first record boundary in its range to
the first one after it, then adds what the chunk needs to be valid: the header, enclosing brackets or column name.

A line break is always a record boundary, but a JSON comma may be inside a string or at another nesting depth. A first
pass therefore counts the quotes and brackets in each range, and cumulative sums give each range's initial parser state.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from coilwatch.functions.literals import string
from coilwatch.operators.frames import with_columns, create_local_df, union_by_name
from coilwatch.sources.compressed import COMPRESSED_SUFFIX, inflated
from coilwatch.sources.folders import make_size_partitioner, list_files
from coilwatch.storage import filesystem

FORMATS = ("csv", "json", "jsonl")
CHUNK_BYTES = 1 << 20
# A file with a longer record is reported as unreadable. An unclosed quote looks like an oversized record.
MAX_RECORD_BYTES = 256 << 20

# Metadata and temporary files that Spark and Hadoop write alongside their output.
_METADATA_PATH_PATTERN = (
    r"(\A|/)(_SUCCESS\z|\.[^/]*\.crc\z|_temporary/|_spark_metadata/)"
)

_LOOK_AHEAD = 1 << 13
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_JSON_PREFIX = rb"(?:\xef\xbb\xbf)?\s*+"
_JSON_KEY = rb'"(?:[^"\\]++|\\.)*+"'
_HEADER = re.compile(rb"(?:\xef\xbb\xbf)?(?: *+\r?\n)*+[^\n]*+\n?")
_COLUMN = re.compile(
    _JSON_PREFIX + rb"(?:\{|\}\s*+,)\s*+(" + _JSON_KEY + rb")\s*+:\s*+\{"
)
# An object is a record rather than a column-oriented table if its first value is a scalar or another object follows it.
_RECORD = re.compile(
    _JSON_PREFIX
    + rb"(?:(\{)\s*+(?:"
    + _JSON_KEY
    + rb"\s*+:\s*+[^{\[]|(?:\}|[^\n]*\}[ \t\r]*+\n)\s*+\{)|)"
)
_DEPTH_DELTA = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)
_IS_STRUCTURAL_CHAR = np.array([byte in b'[{]},"' for byte in range(256)])

_RANGE_COLUMNS = ["file_path", "format", "folder", "name", "start"]
_RANGE_SCHEMA = (
    "file_path STRING, format STRING, folder STRING, name STRING, start BIGINT"
)
_BRACKET_STATS_TYPE = pa.struct(
    dict.fromkeys(["rise", "lowest", "closing"], pa.int64())
)
_RANGE_STATS_SCHEMA = pa.schema(
    {"quotes": pa.int64(), "cases": pa.list_(_BRACKET_STATS_TYPE)}
)


class _ByteRange(NamedTuple):
    """A range of `size` bytes at offset `start`, with the JSON parser state at that offset.

    `in_string` is 1 inside a string, `depth` is the nesting depth, and `closed` is the previous column's end offset.
    """

    start: int
    size: int
    in_string: int
    depth: int
    closed: int


class _MalformedRangeError(Exception):
    """Raised when a byte range cannot be part of a well-formed file."""


def read_chunks(
    spark: SparkSession,
    path: str,
    chunk_bytes: int = CHUNK_BYTES,
    skip_empty: bool = False,
) -> DataFrame:
    """Read the file at `path`, or all files under it, as rows of (file_path, format, piece, content).

    `piece` orders the chunks within a file. `format` is 'csv' or 'json', or null if the extension is not in FORMATS; a
    file without an extension inherits the folder's. An extra extension from `compressed.CODECS` marks a compressed
    file. CSV must have one record per line. JSON Lines is converted to JSON arrays. `content` is null where a file is
    detected as malformed.
    """
    files = _prepare_uncompressed_files(spark, path)
    if skip_empty:
        files = files.where("file_size > 0 OR name IS NULL")
    start_expr = f"explode(sequence(0L, IF(format IS NULL, 0, greatest(file_size - 1, 0)), {chunk_bytes}L)) AS start"
    nested_expr = f"format <=> 'json' AND file_size > {chunk_bytes} AS nested"
    ranges = files.selectExpr(
        "file_path", "format", "folder", "name", nested_expr, start_expr
    )

    partition_by_size = make_size_partitioner(files, chunk_bytes)
    nested_ranges = _with_parser_state(
        partition_by_size(ranges.where("nested"), "file_path", "start"), chunk_bytes
    )
    ranges = union_by_name(
        [
            with_columns(
                ranges.where("NOT nested"), in_string="0", depth="0L", closed="0L"
            ),
            nested_ranges,
        ]
    )
    chunks = partition_by_size(ranges, "file_path", "start").mapInArrow(
        partial(_extract_chunks, chunk_bytes), f"{_RANGE_SCHEMA}, content BINARY"
    )
    return chunks.selectExpr(
        "file_path",
        "replace(format, 'jsonl', 'json') AS format",
        "start AS piece",
        "make_valid_utf8(string(content)) AS content",
    )


def _prepare_uncompressed_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each input `file_path` and `format`, with the `folder`, `name` and `file_size` of its uncompressed data."""
    extension_template = r"regexp_extract(lower({}), '\\.([^./]*)/*\\z', 1)"
    file_extension = extension_template.format(
        f"regexp_replace(file_path, {string(COMPRESSED_SUFFIX)}, '')"
    )
    resolved_extension = f"coalesce(nullif({file_extension}, ''), {extension_template.format(string(path))})"
    format_expr = f"IF({resolved_extension} IN {FORMATS}, {resolved_extension}, NULL)"

    folder, files = _list_input_files(spark, path)
    files = with_columns(
        files.select("file_path", "file_size"), folder=string(folder), name="file_path"
    )
    is_compressed = (
        f"file_path RLIKE {string(COMPRESSED_SUFFIX)} AND {format_expr} IS NOT NULL"
    )
    if not files.where(is_compressed).isEmpty():
        files = files.where(f"NOT ({is_compressed})").unionByName(
            inflated(files.where(is_compressed))
        )
    return with_columns(files, format=format_expr)


def _list_input_files(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Return the base folder URI and the names and sizes of its input files."""
    uri = filesystem.to_uri(spark, path)
    size = filesystem.file_size(spark, path)
    if size is None:
        return uri, list_files(spark, path).where(
            f"NOT file_path RLIKE {string(_METADATA_PATH_PATTERN)}"
        )
    name = filesystem.qualify_path(spark, path).rpartition("/")[2]
    return uri.rpartition("/")[0] + "/", create_local_df(
        spark, [(name, size)], "file_path STRING, file_size BIGINT"
    )


def _with_parser_state(ranges: DataFrame, size: int) -> DataFrame:
    """Add the `_ByteRange` parser state. Each range is one narrow row, so one task can handle any file's window."""
    schema = f"{_RANGE_SCHEMA}, quotes BIGINT, cases ARRAY<STRUCT<rise: BIGINT, lowest: BIGINT, closing: BIGINT>>"
    over_preceding = "OVER (PARTITION BY file_path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    states = ranges.mapInArrow(partial(_scan_ranges, size), schema)
    states = with_columns(
        states, in_string=f"int(coalesce(sum(quotes) {over_preceding}, 0) % 2)"
    )
    states = with_columns(
        states, depth=f"coalesce(sum(cases[in_string].rise) {over_preceding}, 0)"
    )
    column_end = (
        "IF(depth + cases[in_string].lowest = 1, cases[in_string].closing, NULL)"
    )
    return with_columns(
        states, closed=f"coalesce(max({column_end}) {over_preceding}, 0)"
    ).drop(*_RANGE_STATS_SCHEMA.names)


def _scan_ranges(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each range's quotes and compute its bracket stats for both initial states: outside and inside a string."""
    open_file = filesystem.file_opener()
    for batch in batches:
        range_stats = []
        for row in batch.to_pylist():
            with open_file(row["folder"], row["name"]) as file:
                start = row["start"]
                offsets, chars, quote_counts = _find_structural_chars(
                    file.read_at(size, start), _is_escaped(file, start)
                )
            cases = [
                _compute_bracket_stats(start + offsets[mask], chars[mask])
                for mask in (quote_counts % 2 == 0, quote_counts % 2 == 1)
            ]
            range_stats.append({"quotes": quote_counts.max(initial=0), "cases": cases})
        metadata = batch.select(_RANGE_COLUMNS)
        stats = pa.RecordBatch.from_pylist(range_stats, _RANGE_STATS_SCHEMA)
        yield pa.record_batch(
            metadata.columns + stats.columns,
            names=metadata.column_names + stats.column_names,
        )


def _compute_bracket_stats(offsets: np.ndarray, chars: np.ndarray) -> dict[str, int]:
    """Return the net depth change (`rise`), the minimum depth after a '}' (`lowest`) and its last offset (`closing`)."""
    depth_deltas = _DEPTH_DELTA[chars]
    closing_indices = np.flatnonzero(chars == ord("}"))[::-1]
    if not len(closing_indices):
        return {"rise": depth_deltas.sum()}
    depths = depth_deltas.cumsum()[closing_indices]
    return {
        "rise": depth_deltas.sum(),
        "lowest": depths.min(),
        "closing": offsets[closing_indices[depths.argmin()]],
    }


def _extract_chunks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    open_file = filesystem.file_opener()

    def read_range(row: dict) -> list[bytes | None]:
        if not (row["format"] and row["name"]):
            return [None]
        with open_file(row["folder"], row["name"]) as file:
            span = _ByteRange(
                row["start"], size, row["in_string"], row["depth"], row["closed"]
            )
            try:
                return list(_select_json_chunk_reader(file, row["format"])(file, span))
            except _MalformedRangeError:
                return [None]

    for batch in batches:
        metadata = batch.select(_RANGE_COLUMNS)
        for index, row in enumerate(batch.to_pylist()):
            for content in read_range(row):
                yield metadata.slice(index, 1).append_column(
                    "content", pa.array([content], pa.binary())
                )


def _select_json_chunk_reader(
    file: pa.NativeFile, extension: str
) -> Callable[[pa.NativeFile, _ByteRange], Iterator[bytes]]:
    if extension == "csv":
        return _read_csv_chunk
    return (
        _read_jsonl_chunk
        if extension == "jsonl" or _match_at_offset(file, 0, _RECORD)[1]
        else _read_json_document_chunk
    )


def _read_csv_chunk(file: pa.NativeFile, span: _ByteRange) -> Iterator[bytes]:
    header = _match_at_offset(file, 0, _HEADER)[0]
    for data, start, end in _read_aligned_range(file, span, _find_line_breaks):
        yield header + data[max(start, len(header) - span.start) : end and end + 1]


def _read_jsonl_chunk(file: pa.NativeFile, span: _ByteRange) -> Iterator[bytes]:
    for data, start, end in _read_aligned_range(file, span, _find_line_breaks):
        lines = data[start:end].removeprefix(_BYTE_ORDER_MARK).split(b"\n")
        yield b"[" + b",".join(filter(bytes.strip, lines)) + b"]"


def _read_json_document_chunk(file: pa.NativeFile, span: _ByteRange) -> Iterator[bytes]:
    """Yield a chunk, splitting an array between records or a column-oriented object between a column's values."""
    is_columnar = (
        _match_at_offset(file, 0, re.compile(_JSON_PREFIX + rb"(\{?)"))[1] == b"{"
    )
    starts_escaped = _is_escaped(file, span.start)

    def find_char_offsets(char: str, depth: int, data: bytes) -> np.ndarray:
        offsets, chars, quote_counts = _find_structural_chars(data, starts_escaped)
        unquoted = quote_counts % 2 == span.in_string
        return offsets[
            unquoted
            & (chars == ord(char))
            & (span.depth + np.cumsum(_DEPTH_DELTA[chars] * unquoted) == depth)
        ]

    def build_prefix(skipped: bytes) -> bytes:
        if not is_columnar:
            return b"["
        return (
            b"{%s:{"
            % _match_at_offset(
                file,
                (span.start + find_char_offsets("}", 1, skipped)).max(
                    initial=span.closed
                ),
                _COLUMN,
            )[1]
        )

    for data, start, end in _read_aligned_range(
        file, span, partial(find_char_offsets, ",", 1 + is_columnar)
    ):
        body = data[start:end].strip(b" \t\r\n")
        # Splitting at a comma with no value on one side would turn a malformed file into two valid chunks.
        if not body or (start and body[0] in b"]}") or (end and body[-1] in b"[{"):
            raise _MalformedRangeError
        yield (build_prefix(data[:start]) if start else b"") + body + (
            (b"}}" if is_columnar else b"]") if end else b""
        )


def _read_aligned_range(
    file: pa.NativeFile,
    span: _ByteRange,
    find_boundaries: Callable[[bytes], np.ndarray],
) -> Iterator[tuple[bytes, int, int | None]]:
    """Yield bytes from the range's start and the chunk's slice bounds, or nothing if no record starts in the range."""
    for data, at_eof in _read_with_growing_lookahead(file, span.start, span.size):
        boundaries = find_boundaries(data)
        in_range = boundaries[boundaries < span.size]
        after_range = boundaries[boundaries >= span.size]
        if span.start and not len(in_range):
            return
        if len(after_range) or at_eof:
            yield data, in_range[0] + 1 if span.start else 0, (
                after_range[0] if len(after_range) else None
            )
            return


def _match_at_offset(file: pa.NativeFile, start: int, pattern: re.Pattern) -> re.Match:
    for data, at_eof in _read_with_growing_lookahead(file, start, 0):
        if (match := pattern.match(data)) and (at_eof or match.end() < len(data)):
            return match


def _read_with_growing_lookahead(
    file: pa.NativeFile, start: int, size: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield (data, at_eof) for a range with increasing lookahead. Raise if iterated past EOF or the size limit."""
    lookahead, at_eof = _LOOK_AHEAD, False
    while lookahead <= MAX_RECORD_BYTES and not at_eof:
        data = file.read_at(size + lookahead, start)
        lookahead, at_eof = 8 * lookahead, len(data) < size + lookahead
        yield data, at_eof
    raise _MalformedRangeError


def _find_line_breaks(data: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))


def _find_structural_chars(
    data: bytes, starts_escaped: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset, byte value and cumulative quote count of each bracket, comma and unescaped quote."""
    masked = (
        (b" " + data[1:] if starts_escaped else data)
        .replace(b"\\\\", b"  ")
        .replace(b'\\"', b"  ")
    )
    values = np.frombuffer(masked, np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[values])
    return offsets, values[offsets], np.cumsum(values[offsets] == ord('"'))


def _is_escaped(file: pa.NativeFile, offset: int) -> bool:
    """Return whether an odd number of backslashes immediately precedes `offset`."""
    end = offset
    while end:
        start = max(0, end - 64)
        end = start + len(file.read_at(end - start, start).rstrip(b"\\"))
        if end > start:
            break
    return (offset - end) % 2 == 1
