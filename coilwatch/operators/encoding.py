"""Label encoding. Integer codes follow Unicode code point order, independent of class frequency and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coilwatch.errors import InputError
from coilwatch.functions.literals import string_array
from coilwatch.operators.frames import aggregate
from coilwatch.operators.ordered import with_row_number

MAX_CLASSES = 1000


def build_label_encodings(df: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return the `code` and row count (`size`) for each distinct `value` of each `target` column."""
    counts = aggregate(
        df.unpivot([], list(targets), "target", "value"),
        ["target", "value"],
        size="count(1)",
    )
    return with_row_number(counts, ["target"], ["value"]).selectExpr(
        "target", "value", "int(place - 1) AS code", "size"
    )


def get_class_names(df: DataFrame, column: str) -> list[str]:
    """Return the distinct classes in a label column, ordered by code."""
    names = [
        name
        for (name,) in df.select(column)
        .distinct()
        .orderBy(column)
        .limit(MAX_CLASSES + 1)
        .collect()
    ]
    if len(names) > MAX_CLASSES:
        raise InputError(
            f"{column} has more than {MAX_CLASSES} values, too many for the classes of a model"
        )
    return names


def encode(label_expr: str, classes: Sequence[str]) -> str:
    """Build a SQL expression that maps a class name to its code, or to -1 if it is not in `classes`."""
    return f"int(array_position({string_array(classes)}, {label_expr}) - 1)"


def decode(code_expr: str, classes: Sequence[str]) -> str:
    return f"get({string_array(classes)}, {code_expr})"
