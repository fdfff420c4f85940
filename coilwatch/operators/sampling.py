"""Deterministic stratified sampling. Rows are randomized by a seeded hash of their unique key, never by position."""

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.literals import array, double
from coilwatch.functions.numeric import seeded_hash, seeded_uniform
from coilwatch.operators.frames import aggregate, with_columns
from coilwatch.operators.ordered import with_row_number
from coilwatch.operators.quantiles import order_statistics

SEED = 42


def stratified_split(
    df: DataFrame,
    key_col: str,
    label_col: str,
    classes: int,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column ('train', 'validation' or 'test'), stratified by label. Label codes must be below `classes`.

    Split sizes are exact. The hash thresholds for each class are computed as order statistics, so assigning the
    split is a projection and the rows are never shuffled.
    """
    hash_expr = seeded_hash(seed, "split", key_col)

    def compute_cutoffs(sizes: list[int]) -> list[tuple[int, int]]:
        test_ratio = Fraction(str(test_fraction))
        val_ratio = Fraction(str(validation_fraction))
        test_counts = proportional_quotas(sizes, test_ratio)
        val_counts = proportional_quotas(
            [size - num_test for size, num_test in zip(sizes, test_counts)],
            val_ratio / (1 - test_ratio),
        )
        return [
            (num_test, num_test + num_val)
            for num_test, num_val in zip(test_counts, val_counts)
        ]

    sizes, order_stats = order_statistics(
        df.selectExpr(f"int({label_col}) AS position", f"{hash_expr} AS value"),
        classes,
        lambda sizes: [
            [cutoff - 1 for cutoff in cutoffs if cutoff]
            for cutoffs in compute_cutoffs(sizes)
        ],
    )

    def build_predicate(index: int) -> str:
        thresholds = (
            f"{hashes[cutoffs[index] - 1]}L" if cutoffs[index] else "NULL"
            for cutoffs, hashes in zip(compute_cutoffs(sizes), order_stats)
        )
        return f"{hash_expr} <= get({array(thresholds)}, {label_col})"

    return with_columns(
        df,
        split=f"CASE WHEN {build_predicate(0)} THEN 'test' WHEN {build_predicate(1)} THEN 'validation' ELSE 'train' END",
    )


def proportional_quotas(sizes: Sequence[int], fraction: Fraction) -> list[int]:
    """Return proportional per-class row counts that sum to `fraction` of all rows, rounded up.

    Uses the largest remainder method, breaking ties in favour of the larger class.
    """
    total = sum(sizes)
    target_count = math.ceil(total * fraction)
    allocations = [divmod(size * target_count, max(total, 1)) for size in sizes]
    num_remaining = target_count - sum(quota for quota, _ in allocations)
    round_up_indices = set(
        sorted(
            range(len(sizes)), key=lambda index: (-allocations[index][1], -sizes[index])
        )[:num_remaining]
    )
    return [
        quota + (index in round_up_indices)
        for index, (quota, _) in enumerate(allocations)
    ]


def balanced_sample(
    df: DataFrame, key_col: str, label_col: str, limit: int | None, seed: int = SEED
) -> DataFrame:
    """Add `class_size` and a `drawn` flag that marks up to `limit` random rows per class, or all rows if it is None."""
    numbered_df = with_row_number(
        df, [label_col], [seeded_hash(seed, "sample", key_col), key_col]
    )
    is_sampled = "true" if limit is None else f"place <= {int(limit)}"
    return numbered_df.selectExpr(
        *df.columns, "group_size AS class_size", f"{is_sampled} AS drawn"
    )


def assign_stratified_folds(
    df: DataFrame, key_col: str, label_col: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign `fold` round-robin over rows sorted by label, so fold sizes differ by at most 1, overall and per class."""
    numbered_df = with_row_number(
        df, [], [label_col, seeded_hash(seed, "folds", key_col), key_col]
    )
    return numbered_df.selectExpr(
        *df.columns, f"int((place - 1) % {int(num_folds)}) AS fold"
    )


def collect_training_sample(
    df: DataFrame, key_col: str, sample_size: int, total_rows: int, seed: int = SEED
) -> pa.Table:
    """Collect at most `sample_size` random rows out of `total_rows`, in deterministic order, for fitting on a sample."""
    random_expr = seeded_uniform(seed, "fitting", key_col)
    oversample_size = sample_size + 6 * math.sqrt(sample_size)
    return (
        df.where(f"{random_expr} < {double(oversample_size / max(total_rows, 1))}")
        .orderBy(F.expr(random_expr))
        .limit(sample_size)
        .toArrow()
    )


def class_weights(df: DataFrame, target_cols: Sequence[str]) -> DataFrame:
    """Compute the row count `size`, proportion `share` and balanced class `weight` for each target column and label."""
    labels_df = df.unpivot([], list(target_cols), "target", "label")
    total_expr = "sum(size) OVER (PARTITION BY target)"
    return with_columns(
        aggregate(labels_df, ["target", "label"], size="count(1)"),
        share=f"size / {total_expr}",
        weight=f"{total_expr} / (count(1) OVER (PARTITION BY target) * size)",
    )
