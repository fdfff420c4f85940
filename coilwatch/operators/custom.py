"""Validate user-supplied files and extract the features and targets declared in their descriptors.

The functions take files in the format returned by `sources.custom.parse_tables`. Descriptors are joined in as data
and all datasets share one query plan, so the cost does not grow with the number of datasets.
"""

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from coilwatch.functions import text
from coilwatch.operators.frames import aggregate, with_columns, with_columns_no_inline

MAX_MISSING_FRACTION = 0.5

# A user-defined rule takes a file's table in row order and its declared feature columns, and returns a number or None.
TableRule = Callable[[pd.DataFrame, list[str]], float | None]


def validate(tables: DataFrame, specs: DataFrame) -> DataFrame:
    """Join each file to its descriptor, compute per-column `missing_shares`, and apply `with_validation_status`."""
    missing_count = (
        "size(filter(`rows`, r -> r[i].number IS NULL AND r[i].text IS NULL))"
    )
    fractions = (
        f"transform(columns, (name, i) -> try_divide({missing_count}, size(`rows`)))"
    )
    return with_validation_status(
        with_columns_no_inline(
            tables.join(specs, "dataset", "left"), missing_shares=fractions
        )
    )


def with_validation_status(files: DataFrame) -> DataFrame:
    """Add each file's `absent_columns` and `sparse_columns`, and a `status` that is 'ok' if it passes.

    A file fails if it lacks a declared feature column, or if any of its columns exceeds `MAX_MISSING_FRACTION`.
    """
    checked = with_columns(
        files,
        absent_columns="array_except(feature_columns, columns)",
        sparse_columns=f"filter(columns, (name, i) -> missing_shares[i] > {MAX_MISSING_FRACTION})",
    )
    status = """CASE WHEN feature_columns IS NULL THEN 'unknown_dataset'
        WHEN problem IS NOT NULL THEN problem
        WHEN size(absent_columns) > 0 THEN 'missing_columns'
        WHEN size(sparse_columns) > 0 THEN 'too_sparse'
        ELSE 'ok' END"""
    return with_columns(
        checked,
        status=status,
        examined="feature_columns IS NOT NULL AND problem IS NULL",
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where("status = 'ok'")


def file_report(validated: DataFrame) -> DataFrame:
    """Return one row per file with its status, its row, column and target counts, and its invalid columns."""
    return validated.selectExpr(
        "file_path",
        "dataset",
        "status",
        "IF(examined, bigint(size(`rows`)), NULL) AS row_count",
        "IF(examined, size(columns), NULL) AS column_count",
        "IF(examined, size(array_intersect(columns, target_columns)), NULL) AS target_count",
        "absent_columns",
        "sparse_columns",
    )


def column_report(validated: DataFrame) -> DataFrame:
    """Return one row per file and actual or required column, marked 'absent', 'too_sparse' or 'ok'."""
    exploded = validated.where("examined").selectExpr(
        "file_path",
        "feature_columns",
        "absent_columns",
        "inline(arrays_zip(concat(columns, absent_columns), missing_shares)) AS (column_name, missing_share)",
    )
    return exploded.selectExpr(
        "file_path",
        "column_name",
        "array_position(feature_columns, column_name) > 0 AS declared",
        "missing_share",
        f"""CASE WHEN array_contains(absent_columns, column_name) THEN 'absent'
            WHEN missing_share > {MAX_MISSING_FRACTION} THEN 'too_sparse' ELSE 'ok' END AS verdict""",
    )


def select_column_cells(tables: DataFrame, columns_expr: str) -> DataFrame:
    """Explode the selected columns into one (file_path, name, row_no, number, text) row per cell.

    `columns_expr` is a SQL array of (name, column) structs. A column absent from a file produces null cells, and a
    file with no rows produces one row per name with a null `row_no`.
    """
    selected = tables.selectExpr(
        "file_path", "columns", "`rows`", f"inline({columns_expr}) AS (name, source)"
    )
    indexed = with_columns_no_inline(
        selected, place="int(array_position(columns, source)) - 1"
    )
    explode_expr = (
        "posexplode_outer(transform(`rows`, r -> get(r, place))) AS (i, cell)"
    )
    cells = indexed.selectExpr("file_path", "name", explode_expr)
    return cells.selectExpr(
        "file_path", "name", "i + 1L AS row_no", "cell.number", "cell.text"
    )


def compute_statistical_features(tables: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max of each statistical feature's numeric values."""
    entries = """transform(filter(feature_specs, s -> s.kind = 'statistical'),
        s -> struct(s.feature AS key, s.source_column AS value))"""
    cells = select_column_cells(
        tables,
        f"transform({text.deduplicate_by_key(entries)}, s -> struct(s.key, s.value))",
    )
    return aggregate(
        cells,
        ["file_path", "name AS feature"],
        value_count="count(number)",
        mean="avg(number)",
        std="stddev_samp(number)",
        min="min(number)",
        max="max(number)",
    )


def extract_temporal_features(tables: DataFrame) -> DataFrame:
    """Extract hour and weekday per row and temporal feature, for files that have their declared timestamp column."""
    names = "array_distinct(filter(feature_specs, s -> s.kind = 'temporal').feature)"
    timestamped = tables.where("array_contains(columns, timestamp_column)")
    cells = select_column_cells(
        timestamped, f"transform({names}, name -> struct(name, timestamp_column))"
    )
    parsed = with_columns(
        cells.where("row_no IS NOT NULL"),
        moment=text.timestamp("text", allow_date=True),
    )
    time_exprs = ("hour(moment) AS hour", "weekday(moment) AS day_of_week")
    return parsed.selectExpr("file_path", "row_no", "name AS feature", *time_exprs)


def extract_targets(tables: DataFrame) -> DataFrame:
    """Extract the per-row values of the declared target columns present in each file."""
    cells = select_column_cells(
        tables,
        "transform(array_intersect(target_columns, columns), name -> struct(name, name))",
    )
    return cells.where("row_no IS NOT NULL").selectExpr(
        "file_path",
        "row_no",
        "name AS target",
        "number AS number_value",
        "text AS text_value",
    )


def apply_rule(tables: DataFrame, rule: TableRule) -> DataFrame:
    """Compute each file's `value` with a user-defined rule. Cells are passed as floats, strings or missing values.

    The rule runs in the task that read the file, so there is no shuffle. Files are converted one at a time because
    cells use far more memory as Python objects than they do in Arrow.
    """

    def evaluate_file(
        columns: pa.ListScalar, rows: pa.ListScalar, feature_columns: pa.ListScalar
    ) -> float | None:
        return rule(_to_pandas(columns.as_py(), rows.as_py()), feature_columns.as_py())

    def evaluate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = list(
                map(
                    evaluate_file,
                    batch["columns"],
                    batch["rows"],
                    batch["feature_columns"],
                )
            )
            yield batch.select(["file_path"]).append_column(
                "value", pa.array(pd.array(values, dtype="Float64"))
            )

    files = tables.select("file_path", "columns", "rows", "feature_columns")
    return files.mapInArrow(evaluate_batches, "file_path STRING, value DOUBLE")


def _to_pandas(columns, rows) -> pd.DataFrame:
    def get_cell_value(cell: dict | None) -> float | str | None:
        return cell and (cell["number"] if cell["text"] is None else cell["text"])

    return pd.DataFrame(
        [[get_cell_value(cell) for cell in row] for row in rows], columns=list(columns)
    )
