"""Validation and feature and target extraction for a single user dataset of any size, held in a regular DataFrame.

`operators.custom` does the same for a landing directory of many small files from multiple datasets.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.errors import InputError
from coilwatch.functions.literals import identifier, alias_expressions
from coilwatch.functions.numeric import finite_or_null
from coilwatch.operators.custom import MAX_MISSING_FRACTION
from coilwatch.operators.frames import (
    aggregate,
    with_columns,
    nullify_non_finite,
    records,
)

_STATISTICS = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


@dataclass(frozen=True)
class Descriptor:
    """Specification of a dataset's required columns, targets and derived features.

    `statistical` maps feature names to source columns, and `custom` maps them to any aggregate, including pandas UDFs.
    `key_columns` are passed through alongside the features so that rows can be traced to their source.
    """

    feature_columns: Sequence[str]
    target_columns: Sequence[str] = ()
    timestamp_column: str | None = None
    statistical: Mapping[str, str] = field(default_factory=dict)
    temporal: Sequence[str] = ()
    custom: Mapping[str, Column] = field(default_factory=dict)
    key_columns: Sequence[str] = ()

    @classmethod
    def from_spec(cls, spec: Mapping) -> "Descriptor":
        """Build a descriptor from a `custom_specs` row, skipping unnamed features and statistics with no source."""
        features = [
            entry
            for entry in spec["feature_specs"]
            if entry and entry["feature"] is not None
        ]
        stats = [
            entry
            for entry in features
            if entry["kind"] == "statistical" and entry["source_column"] is not None
        ]
        return cls(
            spec["feature_columns"],
            spec["target_columns"],
            spec["timestamp_column"],
            {entry["feature"]: entry["source_column"] for entry in stats},
            [entry["feature"] for entry in features if entry["kind"] == "temporal"],
        )

    def faults(self, df: DataFrame) -> dict[str, list[str]]:
        """Return validation failures: `absent` feature columns, and any columns that are `mostly_missing`."""
        null_rate_exprs = {
            name: f"avg(int({identifier(name)} IS NULL))" for name in df.columns
        }
        [null_rates] = (
            records(aggregate(_nullify_non_finite_floats(df), [], **null_rate_exprs))
            if null_rate_exprs
            else [{}]
        )
        return {
            "absent": [name for name in self.feature_columns if name not in df.columns],
            "mostly_missing": [
                name
                for name, rate in null_rates.items()
                if (rate or 0) > MAX_MISSING_FRACTION
            ],
        }

    def validate(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, or raise `InputError` if `faults` reports any failures."""
        failures = {
            reason.replace("_", " "): names
            for reason, names in self.faults(df).items()
            if names
        }
        if failures:
            raise InputError(
                "; ".join(
                    f"These columns are {reason}: {names}"
                    for reason, names in failures.items()
                )
            )
        return df

    def features_and_targets(self, df: DataFrame) -> DataFrame:
        """Select the key columns, dataset-level summary features, temporal features and targets for each row."""
        df = _nullify_non_finite_floats(df)
        literals = []
        if self.statistical or self.custom:
            summary = self.summary_features(df)
            summary_row = summary.first()
            literals = [
                F.lit(summary_row[col.name]).cast(col.dataType).alias(col.name)
                for col in summary.schema
            ]
        keys, targets = (
            [identifier(name) for name in names if name in df.columns]
            for names in (self.key_columns, self.target_columns)
        )
        return df.select(
            *keys,
            *literals,
            *map(F.expr, alias_expressions(self._time_parts(df))),
            *targets,
        )

    def summary_features(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Compute statistical and custom features, optionally grouped by `keys`. Statistics skip non-numeric values."""
        statistics = {
            f"{name}_{suffix}": F.expr(
                f"{function}({finite_or_null(f'try_cast({identifier(source)} AS DOUBLE)')})"
            )
            for name, source in self.statistical.items()
            for suffix, function in _STATISTICS.items()
        }
        features = (
            column.alias(name) for name, column in {**statistics, **self.custom}.items()
        )
        return df.groupBy(*map(identifier, keys)).agg(*features)

    def with_time_parts(self, df: DataFrame) -> DataFrame:
        """Add each temporal feature's hour and weekday, if `df` has the timestamp column."""
        return with_columns(df, **self._time_parts(df))

    def targets(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Select the key columns and the declared targets present in `df`."""
        present_targets = (name for name in self.target_columns if name in df.columns)
        return df.selectExpr(*map(identifier, (*keys, *present_targets)))

    def time_parts(self, time_expr: str | None) -> dict[str, str]:
        """Build SQL expressions for the temporal features, or return an empty dict if there is no `time_expr`."""
        parts = (
            {"hour": f"hour({time_expr})", "day_of_week": f"weekday({time_expr})"}
            if time_expr
            else {}
        )
        return {
            f"{name}_{part}": sql
            for name in self.temporal
            for part, sql in parts.items()
        }

    def _time_parts(self, df: DataFrame) -> dict[str, str]:
        if self.timestamp_column not in df.columns:
            return {}
        return self.time_parts(
            f"try_cast({identifier(self.timestamp_column)} AS TIMESTAMP_NTZ)"
        )


def _nullify_non_finite_floats(df: DataFrame) -> DataFrame:
    return nullify_non_finite(
        df, [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    )
