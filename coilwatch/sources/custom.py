"""Read user-supplied CSV and JSON files whose schema is only known at read time.

Each file is parsed into one row with `columns` and `rows`, where each entry of `rows` is an array of cells in column
order. A cell is a struct of `number` and `text`, of which at most one is set; both are null for a missing value.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from coilwatch.errors import InputError, MissingInputError
from coilwatch.functions import text
from coilwatch.functions.literals import bind, alias_expressions
from coilwatch.functions.numeric import finite_or_null
from coilwatch.operators.frames import with_columns, with_columns_no_inline
from coilwatch.session import run_concurrently
from coilwatch.sources.compressed import COMPRESSED_SUFFIX
from coilwatch.sources.exports import Exports, deduplicate_names, typed_column_exprs
from coilwatch.sources.pieces import FORMATS, CHUNK_BYTES, read_chunks
from coilwatch.storage import filesystem

_MAX_NAMES_IN_ERROR = 10
_MISSING_CELL = "CAST(NULL AS STRUCT<number: DOUBLE, text: STRING>)"


def read_dataset(
    spark: SparkSession, path: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a dataset of any size from a file or folder into a DataFrame, inferring types unless it is Parquet.

    Every file is split across tasks and columns are matched by name, so the result does not depend on how rows are
    divided among files. A folder may mix CSV, record-oriented JSON, column-oriented JSON and JSON Lines, optionally
    compressed. Timestamps and nested JSON arrays and objects remain strings. Empty files and Spark's marker files are
    skipped; any other unreadable file raises an error, so no rows are silently dropped.
    """
    suffix = re.sub(COMPRESSED_SUFFIX, "", path.rstrip("/")).lower().rpartition(".")[2]
    is_folder = (
        filesystem.exists(spark, path) and filesystem.file_size(spark, path) is None
    )
    if suffix not in (*FORMATS, "parquet") and not is_folder:
        raise InputError(
            f"{path} is neither .csv, .json, .jsonl, .parquet nor a folder"
        )
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"{path} does not exist")
    if suffix == "parquet":
        return _read_parquet(spark, path)

    chunks = read_chunks(spark, path, piece_bytes, skip_empty=True)
    exports = Exports.parse(with_columns(chunks, dataset="''"), allow_nested=True)
    invalid_files = (
        exports.files.where("problem IS NOT NULL")
        .orderBy("file_path")
        .limit(_MAX_NAMES_IN_ERROR)
    )
    failures, column_exprs = run_concurrently(
        spark, invalid_files.collect, lambda: typed_column_exprs(exports.columns)
    )
    if failures:
        raise InputError(
            f"In {path}, "
            + ", ".join(f"{file.file_path} is {file.problem}" for file in failures)
        )
    return exports.records.selectExpr(
        *alias_expressions(
            dict(zip(deduplicate_names(column_exprs), column_exprs.values()))
        )
    )


def parse_tables(files: DataFrame) -> DataFrame:
    """Replace `content` with parsed `columns` and `rows`, or a `problem`: 'unsupported' suffix or 'unreadable' content.

    JSON must be an array of flat records, or an object of columns that each map row numbers to values.
    """
    is_csv = "endswith(lower(file_path), '.csv')"
    is_json = "endswith(lower(file_path), '.json')"
    table = f"""CASE WHEN {is_csv} THEN {_parse_csv_expr()}
        WHEN {is_json} AND {text.is_json_list("content")} THEN {_parse_json_records_expr()}
        WHEN {is_json} THEN {_parse_json_columns_expr()} END"""
    return with_columns(
        with_columns_no_inline(files, parsed=table),
        columns="parsed.columns",
        rows="parsed.rows",
        problem=f"CASE WHEN NOT ({is_csv} OR {is_json}) THEN 'unsupported' WHEN parsed IS NULL THEN 'unreadable' END",
    ).drop("content", "parsed")


def explode_cells(tables: DataFrame) -> DataFrame:
    """Explode readable files into one row per cell. A column's type is 'text' if any cell is text, else 'number'."""
    types = "transform(columns, (name, i) -> IF(exists(`rows`, r -> r[i].text IS NOT NULL), 'text', 'number'))"
    typed_tables = with_columns_no_inline(tables.where("problem IS NULL"), types=types)
    rows = typed_tables.selectExpr(
        "file_path", "columns", "types", "posexplode(`rows`) AS (place, cells)"
    )
    return rows.selectExpr(
        "file_path", "place", "inline(arrays_zip(columns, types, cells))"
    ).selectExpr(
        "file_path",
        "place + 1L AS row_no",
        "columns AS column_name",
        "types AS column_type",
        "cells.number AS number_value",
        "cells.text AS text_value",
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    if hidden_files := filesystem.glob_paths(spark, f"{path}/[_.]*.parquet"):
        raise InputError(
            f"Spark reads no Parquet file whose name starts with '_' or '.': {hidden_files[:_MAX_NAMES_IN_ERROR]}"
        )
    return spark.read.parquet(path, mergeSchema=True)


def _parse_csv_expr() -> str:
    typed_cell = bind(
        "amount",
        text.number("cell"),
        "struct(amount AS number, IF(amount IS NULL, cell, NULL) AS text)",
    )
    cells = f"transform(transform(places, p -> IF(get(fields, p) != '', get(fields, p), NULL)), cell -> {typed_cell})"
    rows = f"transform(slice(lines, 2, size(lines)), line -> {bind('fields', text.split_csv_line('line'), cells)})"
    column_indices = "transform(array_distinct(header), name -> int(array_position(header, name)) - 1)"
    table = bind(
        "header",
        text.split_csv_line("lines[0]"),
        _table("array_distinct(header)", bind("places", column_indices, rows)),
    )
    return bind("lines", text.lines("content"), f"IF(size(lines) > 0, {table}, NULL)")


def _parse_json_records_expr() -> str:
    cells = _align_json_values(
        "record",
        "transform(names, (name, i) -> i + 1L)",
        "array_position(names, entry.key)",
    )
    names = "array_distinct(flatten(transform(records, record -> map_keys(record))))"
    table = bind(
        "names", names, _table("names", f"transform(records, record -> {cells})")
    )
    parsed = text.parse_json_strict("content", "ARRAY<MAP<STRING, VARIANT>>")
    return bind(
        "records",
        parsed,
        f"IF(forall(records, record -> {text.is_flat_json('record')}), {table}, NULL)",
    )


def _parse_json_columns_expr() -> str:
    # For duplicate column names, keep the last occurrence.
    column = (
        "element_at(filter(map_entries(body), named -> named.key = name), -1).value"
    )
    cells = _align_json_values(column, "numbers", "try_cast(entry.key AS BIGINT)")
    rows = bind(
        "by_column",
        f"transform(array_distinct(map_keys(body)), name -> {cells})",
        "transform(numbers, (row_number, i) -> transform(by_column, cells -> cells[i]))",
    )
    row_keys = "flatten(transform(map_values(body), m -> map_keys(m)))"
    row_numbers = (
        f"sort_array(array_distinct(transform({row_keys}, k -> try_cast(k AS BIGINT))))"
    )
    table = _table("array_distinct(map_keys(body))", bind("numbers", row_numbers, rows))
    is_row_number = text.full_match("k", "[0-9]{1,18}")
    is_valid = f"forall(map_values(body), m -> {text.is_flat_json('m')}) AND forall({row_keys}, k -> {is_row_number})"
    return bind(
        "body",
        text.parse_json_strict("content", "MAP<STRING, MAP<STRING, VARIANT>>"),
        f"IF({is_valid}, {table}, NULL)",
    )


def _table(columns: str, rows: str) -> str:
    return f"named_struct('columns', {columns}, 'rows', {rows})"


def _align_json_values(json_object: str, indices: str, entry_index_expr: str) -> str:
    """Build SQL that aligns a JSON object's values to one cell per index, in index order, filling gaps with null."""
    is_text = "schema_of_variant(entry.value) IN ('STRING', 'BOOLEAN')"
    cell = f"""IF({is_text},
        struct(CAST(NULL AS DOUBLE) AS number, try_cast(entry.value AS STRING) AS text),
        struct({finite_or_null("try_cast(entry.value AS DOUBLE)")} AS number, CAST(NULL AS STRING) AS text))"""
    null_entries = (
        f"transform({indices}, slot -> struct(slot AS key, {_MISSING_CELL} AS value))"
    )
    entries = f"transform(map_entries({json_object}), entry -> struct({entry_index_expr} AS key, {cell} AS value))"
    return f"{text.deduplicate_by_key(f'concat({null_entries}, {entries})')}.value"
