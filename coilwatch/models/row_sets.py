"""Executor-side row bitsets for applying a tree split to many rows at once.

A split costs the same regardless of how many rows a set contains, so bitsets suit the large nodes near the root.
"""

import numpy as np

# Total size limit for cached split masks, which are reused by other trees with the same split.
CACHE_BYTES = 32 << 20


class RowSets:
    """Row bitset operations over `columns`, a matrix of bin indices with shape (features, rows)."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.size = columns.shape[1]
        self._above: dict[tuple[int, int], np.ndarray] = {}

    def everyone(self) -> np.ndarray:
        return np.packbits(np.ones(self.size, bool))

    def sides(
        self, bitset: np.ndarray, feature: int, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split a bitset into rows whose bin index is at most the threshold and rows above it."""
        if (above_mask := self._above.get((feature, threshold))) is None:
            above_mask = np.packbits(self.columns[feature] > threshold)
            if len(self._above) * len(above_mask) < CACHE_BYTES:
                self._above[feature, threshold] = above_mask
        right = bitset & above_mask
        return bitset ^ right, right

    def flags(self, bitset: np.ndarray) -> np.ndarray:
        """Unpack a bitset into a mask with 1 for each row in the set and 0 otherwise."""
        return np.unpackbits(bitset, count=self.size)

    def rows(self, bitset: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.flags(bitset).view(bool))
