"""Helpers for common DataFrame operations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from coilwatch.functions.literals import (
    array,
    identifier,
    alias_expressions,
    string_array,
    struct,
)
from coilwatch.functions.numeric import finite_or_null

MIN_COMPUTE_TASK_ROWS = 4096
MAX_HEAVY_TASK_ROWS = 250_000
MAX_TASKS = 100_000
MAX_SORT_TASK_ROWS = 2_500_000


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by key expressions and compute named aggregates."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *map(F.expr, alias_expressions(aggregates))
    )


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add columns from SQL expressions, replacing existing columns of the same name in their current position."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def with_columns_no_inline(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive columns, such as a parsed file, without letting Catalyst inline their expressions.

    Catalyst inlines a regular column's expression into downstream filters and lambdas, where it is re-evaluated (once
    per element in a lambda). Generator output is never inlined.
    """
    return df.selectExpr("*", f"inline(array({struct(columns)}))")


def num_compute_partitions(df: DataFrame, rows: int) -> int:
    """Return a partition count for compute-intensive rows. Spark partitions by byte size and would create too few."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, rows // MIN_COMPUTE_TASK_ROWS),
        min(rows // MAX_HEAVY_TASK_ROWS, MAX_TASKS),
    )


def num_sort_partitions(df: DataFrame, rows: int) -> int:
    """Like `num_compute_partitions`, for rows shuffled directly from a scan to tasks that sort and stream them.

    Above the bypass merge threshold, Spark buffers a task's shuffle output in memory, where a highly compressed input
    split can take gigabytes. The threshold is therefore exceeded only when the reduce tasks would get too large.
    """
    sc = df.sparkSession.sparkContext
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    num_partitions = num_compute_partitions(df, rows)
    if (
        sc.defaultParallelism > bypass_threshold
        or rows > bypass_threshold * MAX_SORT_TASK_ROWS
    ):
        return num_partitions
    return min(num_partitions, bypass_threshold)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(summaries)
    return aggregate(
        combined, [], **{name: f"max({identifier(name)})" for name in combined.columns}
    )


def vector(columns: Iterable[str]) -> str:
    """Build a SQL expression that packs the columns into an array of doubles."""
    return f"CAST({array(map(identifier, columns))} AS ARRAY<DOUBLE>)"


def unpivot_by_position(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `position` (the column's index in the list) and `value`, keeping nulls."""
    return df.selectExpr(
        *id_cols, f"posexplode({vector(columns)}) AS (position, value)"
    )


def unpivot_by_name(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Like `unpivot_by_position`, but with the column name as `feature`."""
    return unpivot_by_position(df, columns, id_cols).selectExpr(
        *id_cols, f"{string_array(columns)}[position] AS feature", "value"
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    fields = df.schema.fields
    return [
        field.name
        for field in fields
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with nulls, which are skipped by aggregates and never satisfy comparisons."""
    return with_columns(
        df, **{name: finite_or_null(identifier(name)) for name in columns}
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame embedded in the query plan as a local relation, for settings or fitted statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    columns = {name: [record[name] for record in records] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns), struct_type)


def records(summary: DataFrame) -> list[dict]:
    """Collect rows to the driver as dicts. Use only for reports whose size does not grow with the data."""
    return [row.asDict(recursive=True) for row in summary.collect()]
