"""Vectorized trailing-window aggregates, computed per batch on executors.

Values are accumulated oldest first with the same recurrences as Spark's built-in aggregates, so results match exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class Trailing:
    """Window aggregates over the `length` rows preceding each row of a column. Nulls are ignored."""

    def __init__(self, column: pa.Array, length: int):
        padded = pa.concat_arrays(
            [pa.nulls(length, pa.float64()), column.cast(pa.float64(), False)]
        )
        self._values = padded.fill_null(0).to_numpy()
        self._present = padded.is_valid().to_numpy(False)
        self._length, self._rows = length, len(column)
        self.count = sum(self._steps(self._present))

    def lag(self, offset: int) -> pa.Array:
        lag_slice = slice(self._length - offset, self._length - offset + self._rows)
        return pa.array(self._values[lag_slice], mask=~self._present[lag_slice])

    def avg(self) -> pa.Array:
        return self._of_at_least(
            1, sum(self._steps(self._values)) / np.maximum(self.count, 1)
        )

    def count_above(self, threshold: float) -> pa.Array:
        return self._of_at_least(
            1, sum(self._steps(self._present & ~(self._values <= threshold)))
        )

    def min(self) -> pa.Array:
        return self._of_at_least(
            1,
            np.fmin.reduce(
                [*self._steps(np.where(self._present, self._values, np.nan))]
            ),
        )

    def max(self) -> pa.Array:
        return self._of_at_least(
            1,
            np.maximum.reduce(
                [*self._steps(np.where(self._present, self._values, -np.inf))]
            ),
        )

    def stddev_samp(self) -> pa.Array:
        count, mean, sum_squares = np.zeros((3, self._rows))
        for values, is_valid in zip(
            self._steps(self._values), self._steps(self._present)
        ):
            count += is_valid
            delta = np.where(is_valid, values - mean, 0)
            mean_delta = delta / np.maximum(count, 1)
            mean += mean_delta
            sum_squares += delta * (delta - mean_delta)
        return self._of_at_least(2, np.sqrt(sum_squares / np.maximum(count - 1, 1)))

    def covar_samp(self, other: "Trailing") -> pa.Array:
        """Return the sample covariance, or null unless both windows are complete."""
        mean_x, mean_y, co_moment = np.zeros((3, self._rows))
        for count, (x, y) in enumerate(
            zip(self._steps(self._values), other._steps(other._values)), start=1
        ):
            delta = x - mean_x
            mean_x += delta / count
            mean_y += (y - mean_y) / count
            co_moment += delta * (y - mean_y)
        is_incomplete = np.minimum(self.count, other.count) < max(self._length, 2)
        return pa.array(co_moment / max(self._length - 1, 1), mask=is_incomplete)

    def _steps(self, padded: np.ndarray) -> Iterator[np.ndarray]:
        return (padded[start : start + self._rows] for start in range(self._length))

    def _of_at_least(self, min_count: int, results: np.ndarray) -> pa.Array:
        return pa.array(results, mask=self.count < min_count)
