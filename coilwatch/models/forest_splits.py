"""Executor-side split finding for large forests, using label statistics aggregated by node and bin.

Classification counts rows per class. Regression counts rows and sums their labels, quantized to integers between the
node's label bounds. All sums are integers, so they are independent of row order and partitioning.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

_LABEL_STEPS = 2**30
# Gains below this fraction of the node's score are treated as rounding error.
_MIN_GAIN = 1e-13


@dataclass(frozen=True, eq=False)
class SplitRule:
    """Split criterion that evaluates `tries` random features per node.

    Minimizes Gini impurity, or variance if `class_weights` is empty.
    """

    width: int
    bins: int
    tries: int
    depth: int
    min_leaf: int
    class_weights: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.class_weights)

    def new_nodes(self, count: int, rng: np.random.Generator) -> np.ndarray:
        """Allocate `count` nodes, each with a random subset of candidate features.

        `low` and `high` bound a node's labels. After a split, its children are at `child` and `child + 1`.
        """
        fields = [
            ("feature", "i4"),
            ("cut", "u1"),
            ("child", "i4"),
            ("depth", "i2"),
            ("is_open", "?"),
            ("rows", "i8"),
        ]
        fields += [("low", "f8"), ("high", "f8"), ("gain", "f8")]
        nodes = np.zeros(
            count,
            [
                *fields,
                ("tried", "i4", (self.tries,)),
                ("value", "f8", (max(self.classes, 1),)),
            ],
        )
        nodes["tried"] = rng.random((count, self.width)).argsort(axis=1)[
            :, : self.tries
        ]
        return nodes

    def targets(
        self, labels: np.ndarray, weights: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each row's class index, or its weighted quantized label for regression."""
        if self.classes:
            return labels.astype(int)
        return (
            np.rint((labels - low) / np.where(high > low, high - low, 1) * _LABEL_STEPS)
            * weights
        )

    def tally(
        self, cells: np.ndarray, size: int, targets: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Aggregate label statistics by histogram cell, returning one column per cell in [0, `size`)."""
        if self.classes:
            return (
                np.bincount(targets * size + cells, weights, self.classes * size)
                .reshape(-1, size)
                .astype(int)
            )
        return np.array(
            [np.bincount(cells, weights, size), np.bincount(cells, targets, size)], int
        )

    def histograms(
        self,
        columns: Sequence[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
        low: float,
        high: float,
    ) -> list[np.ndarray]:
        """Build a histogram of one node's rows for each binned feature column (see `tally`).

        For large nodes, columns are aggregated in pairs into a joint histogram, whose marginals are the results.
        """
        weights = weights.astype(float)
        size = self.bins**2
        targets = self.targets(labels, weights, low, high)
        histograms = []
        for pair in batched(
            columns, 2 if len(labels) > (self.classes or 2) * size else 1
        ):
            if len(pair) == 1:
                histograms.append(self.tally(pair[0], self.bins, targets, weights))
                continue
            joint_histogram = self.tally(
                pair[0].astype(np.uint16) * self.bins + pair[1], size, targets, weights
            )
            histograms += [
                joint_histogram.reshape(-1, self.bins, self.bins).sum(axis=axis)
                for axis in (2, 1)
            ]
        return histograms

    def split(
        self,
        nodes: np.ndarray,
        sparse_histograms: Iterable[tuple],
        first_child: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Split nodes with sufficient gain in place and return their children.

        For each candidate feature, `sparse_histograms` yields the non-empty cells (`node * bins + bin`) and their sums.
        """
        best_scores = np.zeros(len(nodes))
        best_left = np.zeros((self.classes or 2, len(nodes)), int)
        for features, (cells, sums) in zip(nodes["tried"].T, sparse_histograms):
            scores, cuts, left, totals = self._best_cuts(cells, sums, len(nodes))
            improved = np.flatnonzero(scores > best_scores)
            best_scores[improved], best_left[:, improved] = (
                scores[improved],
                left[:, improved],
            )
            nodes["feature"][improved], nodes["cut"][improved] = (
                features[improved],
                cuts[improved],
            )

        gains = best_scores - self._merit(totals)
        parents = np.flatnonzero(gains > _MIN_GAIN * best_scores)
        step = (
            1
            if self.classes
            else (nodes["high"] - nodes["low"])[parents] / _LABEL_STEPS
        )
        nodes["gain"][parents] = gains[parents] * step * step
        nodes["child"][parents] = first_child + 2 * np.arange(len(parents))

        children = self.new_nodes(2 * len(parents), rng)
        sums = np.stack([best_left, totals - best_left], axis=2)[:, parents].reshape(
            len(totals), -1
        )
        for field in ("low", "high", "depth"):
            children[field] = nodes[field][parents].repeat(2)
        children["depth"] += 1
        children["rows"] = self._rows(sums)
        children["is_open"] = (children["depth"] < self.depth) & (
            children["rows"] >= 2 * self.min_leaf
        )
        if self.classes:
            children["is_open"] &= sums.max(axis=0) < children["rows"]
        nodes["rows"], nodes["value"] = self._rows(totals), self._values(nodes, totals)
        children["value"] = self._values(children, sums)
        return children

    def finish(
        self,
        roots: np.ndarray,
        rows: np.ndarray,
        node_ids: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Grow the subtrees under `roots` and return the roots followed by all their descendants.

        `node_ids` maps each of the `rows` to the index of its root.
        """
        bins, labels, weights = (
            rows["codes"].ravel(),
            rows["label"].copy(),
            rows["weight"].astype(float),
        )
        levels, num_nodes, offsets = (
            [roots.copy()],
            len(roots),
            np.arange(len(rows)) * self.width,
        )

        def build_histogram(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            cells = cell_offsets + bins.take(offsets + features.take(node_ids))
            has_rows = np.zeros(len(features) * self.bins, bool)
            positions = np.empty(len(features) * self.bins, "i4")
            has_rows[cells] = True
            nonempty_cells = np.flatnonzero(has_rows)
            positions[nonempty_cells] = np.arange(len(nonempty_cells))
            return nonempty_cells, self.tally(
                positions.take(cells).astype(int), len(nonempty_cells), targets, weights
            )

        while True:
            level = levels[-1]
            low = np.full(len(level), np.inf)
            high = np.full(len(level), -np.inf)
            np.minimum.at(low, node_ids, labels)
            np.maximum.at(high, node_ids, labels)
            self.bound(level, low, high)
            if not (is_open := level["is_open"].copy()).any():
                return np.concatenate(levels)
            nodes, (node_ids, offsets, labels, weights) = level[is_open], _filter_nodes(
                is_open, node_ids, offsets, labels, weights
            )
            targets = self.targets(
                labels,
                weights,
                low[is_open].take(node_ids),
                high[is_open].take(node_ids),
            )
            cell_offsets = node_ids * self.bins
            levels.append(
                self.split(
                    nodes,
                    map(build_histogram, nodes["tried"].T.astype(int)),
                    num_nodes,
                    rng,
                )
            )
            level[is_open], num_nodes, is_split = (
                nodes,
                num_nodes + len(levels[-1]),
                nodes["child"] > 0,
            )
            nodes, (node_ids, offsets, labels, weights) = nodes[
                is_split
            ], _filter_nodes(is_split, node_ids, offsets, labels, weights)
            node_ids = 2 * node_ids + (
                bins.take(offsets + nodes["feature"].take(node_ids))
                > nodes["cut"].take(node_ids)
            )

    def bound(self, nodes: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set each node's minimum and maximum label, and mark pure nodes as leaves."""
        nodes["low"], nodes["high"] = low, high
        nodes["is_open"] &= low < high
        label = low[low == high, None]
        nodes["value"][low == high] = (
            label == np.arange(self.classes) if self.classes else label
        )

    def _best_cuts(
        self, cells: np.ndarray, sums: np.ndarray, num_nodes: int
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best split score, split bin (lowest on ties), left-side sums and total sums."""
        node_ids = cells // self.bins
        offsets = cells.searchsorted(np.arange(num_nodes) * self.bins)
        totals = np.add.reduceat(sums, offsets, axis=1)
        sums[:, offsets[1:]] -= totals[:, :-1]
        left = sums.cumsum(axis=1)
        right = totals.take(node_ids, axis=1) - left
        is_valid = np.minimum(self._rows(left), self._rows(right)) >= self.min_leaf
        scores = (self._merit(left) + self._merit(right)) * is_valid
        best_scores = np.maximum.reduceat(scores, offsets)
        best_indices = np.flatnonzero(scores == best_scores.take(node_ids))
        first_best = best_indices[best_indices.searchsorted(offsets)]
        return best_scores, cells[first_best] % self.bins, left[:, first_best], totals

    def _rows(self, sums: np.ndarray) -> np.ndarray:
        return sums.sum(axis=0) if self.classes else sums[0]

    def _merit(self, sums: np.ndarray) -> np.ndarray:
        """Return a node score such that left + right - parent is the impurity decrease times the parent's weight."""
        if not self.classes:
            return np.square(sums[1], dtype=float) / np.maximum(sums[0], 1)
        weighted = sums * self.class_weights[:, None]
        return np.square(weighted).sum(axis=0) / np.maximum(
            weighted.sum(axis=0), self.class_weights.min()
        )

    def _values(self, nodes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        if not self.classes:
            return (
                nodes["low"]
                + (nodes["high"] - nodes["low"]) * (sums[1] / sums[0] / _LABEL_STEPS)
            )[:, None]
        weighted = sums.T * self.class_weights
        return weighted / weighted.sum(axis=1, keepdims=True)


def _filter_nodes(
    node_mask: np.ndarray, node_ids: np.ndarray, *columns: np.ndarray
) -> list[np.ndarray]:
    """Keep the rows of the nodes selected by `node_mask`, and reindex those nodes from zero."""
    if node_mask.all():
        return [node_ids, *columns]
    indices = np.flatnonzero(node_mask.take(node_ids))
    return [
        (node_mask.cumsum() - 1).take(node_ids.take(indices)),
        *(column.take(indices) for column in columns),
    ]
