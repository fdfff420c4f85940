"""Candidate tree split points for each feature, based on quantiles of all rows with finer resolution in both tails.

Sampled or evenly spaced quantiles cannot isolate a few critical rows among millions. Beyond the outermost quantiles,
the tail fraction is therefore halved repeatedly down to a single row. The widest gaps also get a split point.

Ranks come from histograms, with no global sort or sampling, so they are independent of partitioning and row order. A bin
is subdivided for the next pass if a target rank lies too far from its edges. This usually takes two or three passes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.matrices import from_matrix, to_matrix
from coilwatch.operators.frames import aggregate

QUANTILES = 32
NUM_WIDEST_GAPS = 3

_SUBDIVISIONS = 64
# Maximum rank error of a split point, as a fraction of the distance to the next target rank.
_TOLERANCE = 0.25


class _Bins(NamedTuple):
    """The non-empty histogram bins of one feature, in ascending order."""

    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bins that end nearest to each target rank, and the bins whose rank error exceeds the tolerance."""
        cum_counts = np.cumsum(self.size)
        num_rows = cum_counts[-1]
        shifts = np.arange(1, int(cum_counts[-1] // QUANTILES).bit_length())
        tail_ranks = num_rows // QUANTILES >> shifts
        ranks = np.concatenate(
            [
                tail_ranks,
                num_rows * np.arange(1, QUANTILES) // QUANTILES,
                num_rows - tail_ranks,
            ]
        )
        rank_bins = cum_counts.searchsorted(ranks)
        upper_error = cum_counts[rank_bins] - ranks
        lower_error = ranks - (cum_counts - self.size)[rank_bins]
        max_error = _TOLERANCE * np.minimum(
            np.minimum(ranks, num_rows - ranks), num_rows / QUANTILES
        )
        return rank_bins - (lower_error < upper_error), np.unique(
            rank_bins[np.minimum(upper_error, lower_error) > max_error]
        )

    def finer_edges(self) -> np.ndarray:
        coarse_bins = [
            index for index in self.locate()[1] if self.low[index] < self.high[index]
        ]
        return np.linspace(
            self.low[coarse_bins], self.high[coarse_bins], _SUBDIVISIONS, endpoint=False
        ).ravel()

    def points(self) -> np.ndarray:
        """Return split points midway between bins. A frequent value spanning a target rank gets one on each side."""
        lower, upper = self.high[:-1], self.low[1:]
        nearest_bins, frequent_bins = self.locate()
        num_gaps = QUANTILES if len(lower) < QUANTILES else NUM_WIDEST_GAPS
        widest_gaps = np.argsort(lower / 2 - upper / 2, kind="stable")[:num_gaps]
        is_selected = np.isin(
            np.arange(len(lower)),
            np.concatenate(
                [nearest_bins, frequent_bins, frequent_bins - 1, widest_gaps]
            ),
        )
        midpoints = lower / 2 + upper / 2
        return np.where(midpoints < upper, midpoints, lower)[is_selected]


@dataclass(frozen=True, eq=False)
class SplitPoints:
    """One sorted row of `points` per feature, padded with infinity. A value's bin index counts the points below it."""

    points: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, width: int) -> "SplitPoints":
        """Compute split points from all finite values in the `features` column."""
        magnitudes = np.exp2(
            np.union1d(np.arange(-1074.0, 1024), np.arange(-10, 10, 1 / 16))
        )
        edges = dict.fromkeys(
            range(width), np.concatenate([-magnitudes[::-1], [0], magnitudes])
        )
        points_by_feature = dict.fromkeys(range(width), ())
        while edges:
            histograms = _compute_histograms(df, width, edges)
            edges = {}
            for feature, bins in histograms.items():
                points_by_feature[feature] = bins.points()
                if len(refined_edges := bins.finer_edges()):
                    edges[feature] = np.union1d(bins.high, refined_edges)
        return cls.from_lists(list(points_by_feature.values()))

    @classmethod
    def from_lists(cls, points_by_feature: Sequence[Sequence[float]]) -> "SplitPoints":
        num_bins = max(map(len, points_by_feature)) + 1
        return cls(
            np.array(
                [
                    np.append(points, np.full(num_bins - len(points), np.inf))
                    for points in points_by_feature
                ]
            )
        )

    def to_lists(self) -> list[list[float]]:
        return [points[np.isfinite(points)].tolist() for points in self.points]

    @property
    def bins(self) -> int:
        """The maximum number of bins per feature. Bin indices fit in a byte for any number of rows."""
        return self.points.shape[1]

    def codes(self, vectors: pa.Array) -> np.ndarray:
        """Return one row of bin indices per feature vector. Runs on executors."""
        columns = to_matrix(vectors, len(self.points)).T
        return np.stack(
            [
                points[:-1].searchsorted(column)
                for points, column in zip(self.points, columns)
            ],
            axis=1,
        )

    def encoded(self, features_expr: str) -> Column:
        """Return the bin indices of a SQL array expression, as doubles."""

        @F.arrow_udf("ARRAY<DOUBLE>")
        def encode(vectors: pa.Array) -> pa.Array:
            return from_matrix(self.codes(vectors).astype(float))

        return encode(F.expr(features_expr))


def _compute_histograms(
    df: DataFrame, width: int, edges: dict[int, np.ndarray]
) -> dict[int, _Bins]:
    """Compute per-feature histograms in one pass. Bins exclude their lower edge and include their upper edge."""

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"], width)
            histograms = []
            for feature, feature_edges in edges.items():
                values = np.sort(matrix[np.isfinite(matrix[:, feature]), feature])
                bounds = np.concatenate(
                    [[0], values.searchsorted(feature_edges, "right"), [len(values)]]
                )
                nonempty_bins = np.flatnonzero(np.diff(bounds))
                starts = bounds[nonempty_bins]
                ends = bounds[nonempty_bins + 1]
                histograms.append(
                    (
                        np.full(len(nonempty_bins), feature),
                        nonempty_bins,
                        ends - starts,
                        values[starts],
                        values[ends - 1],
                    )
                )
            columns = list(map(np.concatenate, zip(*histograms)))
            yield pa.record_batch(columns, names=["feature", "bin", *_Bins._fields])

    schema = "feature BIGINT, bin BIGINT, size BIGINT, low DOUBLE, high DOUBLE"
    partials_df = df.select("features").mapInArrow(compute_partial_histograms, schema)
    table = aggregate(
        partials_df,
        ["feature", "bin"],
        size="sum(size)",
        low="min(low)",
        high="max(high)",
    ).toArrow()
    by_feature = table.to_pandas().sort_values("bin").groupby("feature")
    return {
        feature: _Bins(*(group[name].to_numpy() for name in _Bins._fields))
        for feature, group in by_feature
    }
