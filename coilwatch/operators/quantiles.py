"""Exact order statistics without sorting a column or collecting it on one node.

Spark's exact `percentile` holds every distinct value in one task. Here each pass builds a histogram with partial
aggregation, and the next pass refines only the bins that contain a requested rank. A rank is resolved once its bin's
min and max are equal, so instrument readings usually take one pass, and a trillion distinct values about four.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from coilwatch.functions.literals import array, double, struct
from coilwatch.operators.frames import aggregate
from coilwatch.operators.ordered import running_totals

BINS_PER_PASS = 4096


@dataclass
class _ValueRange:
    """A range of values in the group with index `pool`, and the requested ranks that fall within it."""

    pool: int
    low: float
    high: float
    size: int
    values_below: int
    ranks: list[int]


def order_statistics(
    df: DataFrame,
    num_groups: int,
    choose_ranks: Callable[[list[int]], Sequence[Iterable[int]]],
) -> tuple[list[int], list[dict[int, float]]]:
    """Return the size of each group and its values at the requested 0-based ranks.

    `df` has a group index `position` below `num_groups` and a finite double or long `value`; nulls are skipped.
    `choose_ranks` takes the group sizes and returns the ranks to compute for each group.
    """
    df = df.where("value IS NOT NULL")

    # Logarithmic bins don't need the value range up front, and the range of a double limits their number.
    resolution = min(max(4 * BINS_PER_PASS // max(num_groups, 1), 8), 1024)
    log_bin_expr = f"floor(ln(abs(double(value))) * {resolution})"
    histograms = _compute_histograms(
        df, "position", num_groups, ["signum(value)", log_bin_expr]
    )
    sizes = [int(histogram["size"].sum()) for histogram in histograms]
    ranges = [
        _ValueRange(group_id, 0, 0, sizes[group_id], 0, list(ranks))
        for group_id, ranks in enumerate(choose_ranks(sizes))
    ]

    order_stats: list[dict[int, float]] = [{} for _ in range(num_groups)]
    while True:
        refined = [
            subrange
            for value_range, histogram in zip(ranges, histograms)
            for subrange in _refine_range(value_range, histogram)
        ]
        for value_range in refined:
            if value_range.low == value_range.high:
                order_stats[value_range.pool].update(
                    dict.fromkeys(value_range.ranks, value_range.low)
                )
        ranges = [
            value_range for value_range in refined if value_range.low < value_range.high
        ]
        if not ranges:
            return sizes, order_stats
        candidates_df = df.selectExpr(
            "value", f"inline({_ranges_by_pool_expr(ranges, num_groups)}[position])"
        )
        bin_exprs = [
            f"floor((value - low) / (high - low) * {BINS_PER_PASS})",
            "IF(small, value, NULL)",
        ]
        histograms = _compute_histograms(
            candidates_df.where("value BETWEEN low AND high"),
            "span",
            len(ranges),
            bin_exprs,
        )


def exact_quantiles(
    df: DataFrame, num_groups: int, probabilities: Sequence[float]
) -> tuple[list[int], list[list[float | None]]]:
    """Return each group's size and linearly interpolated quantiles (None if empty). Input is as for `order_statistics`."""

    def get_bounding_ranks(size: int) -> list[int]:
        return [
            round_fn(p * (size - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
            if size
        ]

    def interpolate(values_by_rank: dict[int, float], rank: float) -> float:
        low = values_by_rank[math.floor(rank)]
        high = values_by_rank[math.ceil(rank)]
        return low + (high - low) * (rank % 1)

    sizes, order_stats = order_statistics(
        df, num_groups, lambda sizes: [get_bounding_ranks(size) for size in sizes]
    )
    return sizes, [
        [
            interpolate(values_by_rank, p * (size - 1)) if size else None
            for p in probabilities
        ]
        for size, values_by_rank in zip(sizes, order_stats)
    ]


def grouped_medians(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact interpolated `median` and non-null count `size` of `value`, for any number of groups of any size."""
    value_counts_df = aggregate(
        df.where("value IS NOT NULL"), [*group_cols, "value"], copies="count(1)"
    )
    middle_values_df = running_totals(
        value_counts_df, group_cols, ["value"], ["copies"]
    ).where(
        "2 * running_copies >= total_copies AND 2 * (running_copies - copies) <= total_copies"
    )
    return aggregate(
        middle_values_df,
        group_cols,
        median="min(value) / 2 + max(value) / 2",
        size="max(total_copies)",
    )


def _compute_histograms(
    df: DataFrame, group_col: str, num_groups: int, bin_exprs: Sequence[str]
) -> list[dict[str, np.ndarray]]:
    """Return one histogram per value of `group_col`, with the size, low and high of each bin in ascending order."""
    bins_df = aggregate(
        df,
        [group_col, *bin_exprs],
        size="count(1)",
        least="min(value)",
        most="max(value)",
    )
    table = bins_df.selectExpr(
        f"{group_col} AS owner", "size", "least AS low", "most AS high"
    ).toArrow()
    table = table.sort_by([("owner", "ascending"), ("low", "ascending")])
    columns = {name: table[name].to_numpy() for name in table.column_names}
    offsets = np.searchsorted(columns["owner"], np.arange(num_groups + 1))
    return [
        {name: column[start:end] for name, column in columns.items()}
        for start, end in zip(offsets, offsets[1:])
    ]


def _ranges_by_pool_expr(ranges: Sequence[_ValueRange], num_groups: int) -> str:
    """Build a SQL array literal of the ranges, with one entry per group. There is at most one range per requested rank."""
    entries: list[list[str]] = [[] for _ in range(num_groups)]
    for index, value_range in enumerate(ranges):
        low, high = (
            f"{bound}L" if isinstance(bound, int) else double(bound)
            for bound in (value_range.low, value_range.high)
        )
        is_small = value_range.size <= BINS_PER_PASS
        entries[value_range.pool].append(
            struct({"span": index, "low": low, "high": high, "small": is_small})
        )
    return array(map(array, entries))


def _refine_range(
    value_range: _ValueRange, histogram: dict[str, np.ndarray]
) -> list[_ValueRange]:
    """Return a subrange for each histogram bin that contains one of the requested ranks."""
    cumulative_counts = value_range.values_below + np.cumsum(histogram["size"])
    subranges: dict[int, _ValueRange] = {}
    for rank in value_range.ranks:
        index = int(np.searchsorted(cumulative_counts, rank, side="right"))
        low, high, size = (
            histogram[name][index].item() for name in ("low", "high", "size")
        )
        subranges.setdefault(
            index,
            _ValueRange(
                value_range.pool,
                low,
                high,
                size,
                int(cumulative_counts[index]) - size,
                [],
            ),
        ).ranks.append(rank)
    return list(subranges.values())
