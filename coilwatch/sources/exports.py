"""Parse user dataset exports into records keyed by column name, regardless of file format, size or column order.

A `record` maps column names to cells. A cell holds the raw `text` and, if numeric, the parsed `number`; a missing
cell is null. Each chunk of a file includes its own header, so one scan handles any number of schemas.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coilwatch.errors import InputError
from coilwatch.functions import text
from coilwatch.functions.literals import bind, string, struct
from coilwatch.functions.numeric import is_finite
from coilwatch.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    union_by_name,
)
from coilwatch.storage.scratch import materialize

MAX_COLUMNS = 10_000

# Bit flags for cell types. A column's type is inferred from the bitwise OR of its cells' flags.
_WHOLE, _FRACTION, _BOOLEAN, _WORD = 1, 2, 4, 8
_FILE_KEY = ["dataset", "file_path"]


@dataclass(frozen=True)
class Exports:
    """Parsed exports, held as three DataFrames that all include `dataset` and `file_path`.

    `records` has one row per data row; (piece, position) gives the order within a file. `columns` has one row per file
    and column. `files` has each file's `problem` ('unsupported', 'unreadable' or null), `row_count`, and `columns`
    with their null rates in `missing_shares`. A file with a problem may still have records from its valid chunks.
    """

    files: DataFrame
    columns: DataFrame
    records: DataFrame

    @classmethod
    def parse(cls, chunks: DataFrame, allow_nested: bool = False) -> "Exports":
        """Parse `pieces.read_chunks` output with an added `dataset` column. A file held in one row is a single chunk.

        JSON must be an array of records, or an object of columns that each map row numbers to values. Duplicate JSON
        cells keep the last value, while duplicate CSV column names keep the first column. A nested array or object
        makes the file unreadable, unless `allow_nested` is set, in which case it is kept as a compact JSON string.
        """
        is_valid_object = (
            "object IS NOT NULL" if allow_nested else text.is_flat_json("object")
        )
        table = f"""CASE WHEN format = 'csv' THEN {_parse_csv_expr()}
            WHEN format = 'json' AND {text.is_json_list("content")} THEN {_parse_json_records_expr(is_valid_object)}
            WHEN format = 'json' THEN {_parse_json_columns_expr(is_valid_object)} END"""
        rows = with_columns_no_inline(chunks, parsed=table).selectExpr(
            *_FILE_KEY,
            "format",
            "piece",
            "parsed.columns",
            "posexplode_outer(parsed.rows) AS (position, found)",
        )
        chunk_metadata = (
            "IF(coalesce(position, 0) = 0, struct(format, columns), NULL) AS about"
        )
        rows = materialize(
            rows.selectExpr(
                *_FILE_KEY, "piece", "bigint(position)", "found.*", chunk_metadata
            ),
            "export-rows",
        )

        complete_rows = rows.where("record IS NOT NULL AND row_key IS NULL").drop(
            "row_key", "about"
        )
        records = complete_rows.unionByName(
            materialize(
                _pivot_cells_to_rows(rows.where("row_key IS NOT NULL")), "export-rows"
            )
        )
        chunks = rows.where("about IS NOT NULL").selectExpr(
            *_FILE_KEY, "piece", "about.*"
        )
        columns = materialize(_column_counts(chunks, records), "export-columns")
        return cls(_summarize_files(chunks, columns, records), columns, records)


def cell(name: str | None) -> str:
    return f"try_element_at(record, {'string(NULL)' if name is None else string(name)})"


def typed_column_exprs(columns: DataFrame) -> dict[str, str]:
    """Map each name in the given `Exports.columns` rows, in first-seen order, to an expression of its narrowest type."""
    column_stats = aggregate(
        columns, ["name"], kinds="bit_or(kinds)", first="min(struct(file_path, first))"
    )
    column_stats = column_stats.orderBy("first").limit(MAX_COLUMNS + 1).collect()
    if len(column_stats) > MAX_COLUMNS:
        raise InputError(f"The files have more than {MAX_COLUMNS} different columns")

    def build_value_expr(name: str, type_flags: int) -> str:
        if type_flags in (_WHOLE, _BOOLEAN):
            return f"CAST({cell(name)}.text AS {'BIGINT' if type_flags == _WHOLE else 'BOOLEAN'})"
        return f"{cell(name)}.{'text' if type_flags & (_BOOLEAN | _WORD) else 'number'}"

    return {
        name: build_value_expr(name, type_flags) for name, type_flags, _ in column_stats
    }


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Append underscores to each name until it is non-empty and unique. Comparison is case-insensitive, as in Spark."""
    unique_names: dict[str, str] = {}
    for name in names:
        while not name or name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _pivot_cells_to_rows(cells: DataFrame) -> DataFrame:
    """Group column-oriented JSON cells into one record per row. A row's cells may span multiple chunks."""
    cells = cells.selectExpr(
        *_FILE_KEY,
        "row_key",
        "struct(piece, position) AS place",
        "explode(record) AS (name, cell)",
    )
    cells = cells.repartition(*_FILE_KEY, "row_key")
    latest_cells = aggregate(
        cells, [*_FILE_KEY, "row_key", "name"], cell="max_by(cell, place)"
    )
    rows = aggregate(
        latest_cells,
        [*_FILE_KEY, "row_key"],
        record="map_from_entries(collect_list(struct(name, cell)))",
    )
    return rows.selectExpr(*_FILE_KEY, "0L AS piece", "row_key AS position", "record")


def _column_counts(chunks: DataFrame, records: DataFrame) -> DataFrame:
    is_integer = f"{text.full_match('cell.text', ' *[+-]?[0-9]{1,19} *')} AND try_cast(cell.text AS BIGINT) IS NOT NULL"
    type_flag = f"""CASE WHEN cell.number IS NULL THEN IF(lower(cell.text) IN ('true', 'false'), {_BOOLEAN}, {_WORD})
        WHEN cell.number = rint(cell.number) AND {is_integer} THEN {_WHOLE} ELSE {_FRACTION} END"""
    names = chunks.selectExpr(
        *_FILE_KEY, "piece", "posexplode(columns) AS (position, name)"
    )
    cells = records.selectExpr(*_FILE_KEY, "explode(record) AS (name, cell)").where(
        "cell IS NOT NULL"
    )
    counts = aggregate(
        cells, [*_FILE_KEY, "name"], present="count(1)", kinds=f"bit_or({type_flag})"
    )
    return aggregate(
        union_by_name(
            [
                with_columns(
                    names, first="struct(piece, position)", present="0L", kinds="0"
                ),
                counts,
            ]
        ),
        [*_FILE_KEY, "name"],
        first="min(first)",
        present="sum(present)",
        kinds="bit_or(kinds)",
    )


def _summarize_files(
    chunks: DataFrame, columns: DataFrame, records: DataFrame
) -> DataFrame:
    problem = "CASE WHEN format IS NULL THEN 'unsupported' WHEN columns IS NULL THEN 'unreadable' END AS problem"
    partial_summaries = [
        chunks.selectExpr(*_FILE_KEY, problem),
        columns.selectExpr(*_FILE_KEY, "struct(first, name, present) AS counted"),
        aggregate(records, _FILE_KEY, row_count="count(1)"),
    ]
    files = aggregate(
        union_by_name(partial_summaries),
        _FILE_KEY,
        problem="max(problem)",
        row_count="coalesce(max(row_count), 0)",
        counted="sort_array(collect_list(counted))",
    )
    null_rates = "transform(counted.present, present -> try_divide(row_count - present, row_count))"
    return with_columns(files, columns="counted.name", missing_shares=null_rates).drop(
        "counted"
    )


def _parse_csv_expr() -> str:
    typed_cell = f"IF(field != '', {struct({'number': text.number('field'), 'text': 'field'})}, NULL)"
    cells = bind(
        "fields",
        text.split_csv_line("line"),
        "transform(places, place -> get(fields, place))",
    )
    record = f"map_from_arrays(names, transform({cells}, field -> {typed_cell}))"
    rows = f"transform(slice(lines, 2, size(lines)), line -> {_row_struct_expr('NULL', record)})"
    column_indices = "transform(names, name -> int(array_position(header, name)) - 1)"
    table = bind(
        "names",
        "array_distinct(header)",
        struct({"columns": "names", "rows": bind("places", column_indices, rows)}),
    )
    table = bind("header", text.split_csv_line("lines[0]"), table)
    return bind("lines", text.lines("content"), f"IF(size(lines) > 0, {table}, NULL)")


def _parse_json_records_expr(is_valid_object: str) -> str:
    entries = f"transform(map_entries(object), entry -> {struct({'key': 'entry.key', 'value': _json_cell_expr()})})"
    deduplicated = f"map_from_entries(transform({text.deduplicate_by_key('entries')}, entry -> struct(entry.key, entry.value)))"
    record = f"IF(size(array_distinct(entries.key)) = size(entries), map_from_entries(entries), {deduplicated})"
    rows = f"transform(objects, object -> {_row_struct_expr('NULL', bind('entries', entries, record))})"
    table = struct(
        {
            "columns": "array_distinct(flatten(transform(objects, object -> map_keys(object))))",
            "rows": rows,
        }
    )
    is_valid = f"forall(objects, object -> {is_valid_object})"
    return bind(
        "objects",
        text.parse_json_strict("content", "ARRAY<MAP<STRING, VARIANT>>"),
        f"IF({is_valid}, {table}, NULL)",
    )


def _parse_json_columns_expr(is_valid_object: str) -> str:
    """Build SQL that parses column-oriented JSON into one row per cell, with `row_key` identifying its source row."""
    cells = f"transform(map_entries(named.value), entry -> {_row_struct_expr('entry.key', f'map(named.key, {_json_cell_expr()})')})"
    rows = f"flatten(transform(map_entries(body), named -> {cells}))"
    table = struct({"columns": "array_distinct(map_keys(body))", "rows": rows})
    has_integer_keys = (
        f"forall(map_keys(object), key -> {text.full_match('key', '[0-9]{1,18}')})"
    )
    is_valid = (
        f"forall(map_values(body), object -> {is_valid_object} AND {has_integer_keys})"
    )
    body = text.parse_json_strict("content", "MAP<STRING, MAP<STRING, VARIANT>>")
    return bind("body", body, f"IF({is_valid}, {table}, NULL)")


def _row_struct_expr(key: str, record: str) -> str:
    return struct({"row_key": f"bigint({key})", "record": record})


def _json_cell_expr() -> str:
    number_value = "try_cast(entry.value AS DOUBLE)"
    text_value = "try_cast(entry.value AS STRING)"
    is_text = (
        f"{text.json_type('entry.value')} IN ('STRING', 'BOOLEAN', 'ARRAY', 'OBJECT')"
    )
    return f"""CASE WHEN {is_text} THEN {struct({"number": "NULL", "text": text_value})}
        WHEN {is_finite(number_value)} THEN {struct({"number": number_value, "text": text_value})} END"""
