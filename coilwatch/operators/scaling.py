"""Column statistics, imputation and standardisation. Missing values must be null, as set by `nullify_non_finite`."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from coilwatch.functions.literals import (
    array,
    double,
    identifier,
    string,
    string_array,
    struct,
)
from coilwatch.functions.numeric import finite_or_null
from coilwatch.operators.frames import (
    aggregate,
    unpivot_by_position,
    with_columns,
    nullify_non_finite,
)
from coilwatch.operators.quantiles import exact_quantiles
from coilwatch.session import run_concurrently

Z_SCORE_LIMIT = 3.0
# Relative differences below this tolerance are treated as floating-point error.
RELATIVE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class ColumnScale:
    """A column's median, and its mean and population standard deviation after median imputation."""

    median: float = 0.0
    mean: float = 0.0
    std: float = 0.0

    @classmethod
    def after_filling(
        cls, median: float, non_null_fraction: float, mean: float, variance: float
    ) -> "ColumnScale":
        """Derive the imputed column's statistics from the non-null moments, as a mixture of those values and the median."""
        delta = mean - median
        imputed_variance = non_null_fraction * (
            variance + (1 - non_null_fraction) * delta * delta
        )
        if not math.isfinite(imputed_variance):
            # A single extreme value can overflow the moments. Scale the column to 0 rather than NaN in that case.
            return cls(median, 0.0, math.inf)
        return cls(
            median,
            non_null_fraction * mean + (1 - non_null_fraction) * median,
            math.sqrt(imputed_variance),
        )


@dataclass(frozen=True)
class Scaler:
    """Imputes missing values with the median, centres each column and scales non-constant columns to unit variance."""

    columns: dict[str, ColumnScale]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        values_df = nullify_non_finite(unpivot_by_position(df, features), ["value"])
        moments_df = aggregate(
            values_df,
            ["position"],
            present="count(value) / count(1)",
            mean="avg(value)",
            variance="var_pop(value)",
            constant=is_constant("min(value)", "max(value)"),
        )
        (_, medians), rows = run_concurrently(
            df.sparkSession,
            lambda: exact_quantiles(values_df, len(features), [0.5]),
            moments_df.collect,
        )
        columns = dict.fromkeys(features, ColumnScale())
        for position, non_null_fraction, mean, variance, constant in rows:
            [median] = medians[position]
            if constant:
                columns[features[position]] = ColumnScale(median, median, 0.0)
            elif non_null_fraction:
                columns[features[position]] = ColumnScale.after_filling(
                    median, non_null_fraction, mean, variance
                )
        return cls(columns)

    @classmethod
    def from_document(cls, document: dict) -> "Scaler":
        return cls({name: ColumnScale(**scale) for name, scale in document.items()})

    def to_document(self) -> dict:
        return asdict(self)["columns"]

    @property
    def features(self) -> list[str]:
        return list(self.columns)

    @property
    def medians(self) -> dict[str, float]:
        return {name: scale.median for name, scale in self.columns.items()}

    def only(self, features: Sequence[str]) -> "Scaler":
        return Scaler({name: self.columns[name] for name in features})

    def transform(self, df: DataFrame) -> DataFrame:
        def build_scaled_expr(name: str, scale: ColumnScale) -> str:
            imputed_expr = (
                f"coalesce({finite_or_null(identifier(name))}, {double(scale.median)})"
            )
            return f"({imputed_expr} - {double(scale.mean)}) / {double(scale.std or 1)}"

        return with_columns(
            df,
            **{
                name: build_scaled_expr(name, scale)
                for name, scale in self.columns.items()
            },
        )

    def outliers(
        self, df: DataFrame, key_col: str, threshold: float = Z_SCORE_LIMIT
    ) -> DataFrame:
        """Return the values more than `threshold` standard deviations from their column's mean, after imputation."""
        means = array(double(scale.mean) for scale in self.columns.values())
        stds = array(double(scale.std) for scale in self.columns.values())
        z_scores_df = unpivot_by_position(
            fill_nulls(df, self.medians), self.features, [key_col]
        ).selectExpr(
            key_col,
            f"{string_array(self.features)}[position] AS feature",
            "value",
            f"try_divide(value - {means}[position], {stds}[position]) AS z_score",
        )
        return z_scores_df.where(f"abs(z_score) > {double(threshold)}")


def is_constant(min_expr: str, max_expr: str) -> str:
    return (
        f"({max_expr} - {min_expr} <= {double(RELATIVE_TOLERANCE)} * abs({max_expr}))"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its non-null and null counts, mean, sample standard deviation, min and max."""
    profile_exprs = (
        struct(
            {
                "column_name": string(name),
                "present": f"count({column})",
                "missing": f"count(1) - count({column})",
                "mean": f"avg({column})",
                "std": f"stddev_samp({column})",
                "min": f"double(min({column}))",
                "max": f"double(max({column}))",
            }
        )
        for name, column in zip(columns, map(identifier, columns))
    )
    return aggregate(df, [], profiles=array(profile_exprs)).selectExpr(
        "inline(profiles)"
    )


def estimate_medians(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> dict[str, float]:
    """Estimate medians in one pass with mergeable sketches (rank error about 1/`accuracy`); 0 for an empty column."""
    median_exprs = {
        name: f"coalesce(percentile_approx({identifier(name)}, 0.5, {int(accuracy)}), 0D)"
        for name in columns
    }
    return aggregate(df, [], **median_exprs).first().asDict()


def fill_nulls(df: DataFrame, fill_values: dict[str, float]) -> DataFrame:
    return with_columns(
        df,
        **{
            name: f"coalesce({identifier(name)}, {double(value)})"
            for name, value in fill_values.items()
        },
    )
