"""Binary trees stored as flat arrays for vectorized inference on Arrow batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from coilwatch.functions.matrices import from_matrix, to_matrix
from coilwatch.models.row_sets import RowSets

_PATHS_PER_STEP = 1 << 15
_LEVELS_PER_STEP = 3
# Bitset traversal limits: maximum depth (a path must fit in a byte), minimum points, and points * splits per batch.
_SWEEP_DEPTH = 8
_MIN_SWEEP_POINTS = 512
_SWEEP_BITS = 1 << 24


@dataclass(frozen=True)
class Trees:
    """Array-backed trees. A point goes right if its `feature` value exceeds `threshold`. A leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def single_leaves(cls, values: np.ndarray) -> "Trees":
        nodes = np.arange(len(values))
        return cls(
            nodes,
            np.zeros_like(nodes),
            np.zeros(len(nodes)),
            np.stack([nodes, nodes], 1),
            values[:, None],
        )

    @classmethod
    def joined(cls, forests: Sequence["Trees"]) -> "Trees":
        offsets = np.cumsum([0, *(len(forest.feature) for forest in forests)])
        return cls(
            np.concatenate(
                [forest.roots + offset for forest, offset in zip(forests, offsets)]
            ),
            np.concatenate([forest.feature for forest in forests]),
            np.concatenate([forest.threshold for forest in forests]),
            np.concatenate(
                [forest.children + offset for forest, offset in zip(forests, offsets)]
            ),
            np.concatenate([forest.value for forest in forests]),
        )

    def split(
        self,
        leaves: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        values: np.ndarray,
    ) -> "Trees":
        """Return a copy with each of `leaves` split in two. `values` holds a pair of child values per split."""
        expanded = Trees.joined([self, Trees.single_leaves(values.ravel())])
        expanded.feature[leaves], expanded.threshold[leaves] = feature, threshold
        expanded.children[leaves] = expanded.roots[len(self.roots) :].reshape(-1, 2)
        return replace(expanded, roots=self.roots)

    def pruned(self, mask: np.ndarray) -> "Trees":
        """Return the trees with the nodes selected by `mask` converted to leaves."""
        return replace(
            self,
            children=np.where(
                mask[:, None], np.arange(len(mask))[:, None], self.children
            ),
        )

    def depths(self) -> np.ndarray:
        depths = np.zeros(len(self.feature), dtype=int)
        level = self.roots
        depth = 0
        while len(level):
            depths[level] = depth
            level = self.children[level[self.children[level, 0] != level]].ravel()
            depth = depth + 1
        return depths

    def descend(
        self, points: np.ndarray, start_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index per point and tree, starting from the roots or from the `start_nodes` matrix."""
        leaves = (
            np.tile(self.roots, len(points))
            if start_nodes is None
            else start_nodes.flatten()
        )
        row_offsets = np.repeat(
            np.arange(len(points)) * points.shape[1], len(self.roots)
        )
        nodes = leaves
        path_ids = np.arange(len(leaves))
        values = points.ravel()
        while len(nodes):
            goes_right = values.take(
                row_offsets + self.feature.take(nodes)
            ) > self.threshold.take(nodes)
            next_nodes = self.children.take(2 * nodes + goes_right)
            is_active, nodes = next_nodes != nodes, next_nodes
            if 2 * np.count_nonzero(is_active) <= len(nodes):
                leaves[path_ids] = nodes
                nodes = nodes[is_active]
                path_ids = path_ids[is_active]
                row_offsets = row_offsets[is_active]
        return leaves.reshape(len(points), len(self.roots))

    def descend_top(self, row_sets: RowSets, is_large: np.ndarray) -> np.ndarray:
        """Traverse a single tree over encoded features, returning each row's first node that is a leaf or not large."""
        stack = [(int(self.roots[0]), row_sets.everyone())]
        end_nodes = []
        # Each row's index into `end_nodes`, stored as one bitset per binary digit.
        bit_planes = np.zeros((8, len(stack[0][1])), np.uint8)
        while stack:
            node, row_mask = stack.pop()
            children = self.children[node].tolist()
            if (
                is_large[node]
                and children[0] != node
                and len(end_nodes) + len(stack) + 2 <= 2 ** len(bit_planes)
            ):
                stack += zip(
                    children,
                    row_sets.sides(
                        row_mask, int(self.feature[node]), int(self.threshold[node])
                    ),
                )
                continue
            for bit in range(len(end_nodes).bit_length()):
                if len(end_nodes) >> bit & 1:
                    bit_planes[bit] |= row_mask
            end_nodes.append(node)
        end_indices = np.zeros(row_sets.size, np.uint8)
        for bit in bit_planes[: (len(end_nodes) - 1).bit_length()][::-1]:
            end_indices += end_indices
            end_indices |= row_sets.flags(bit)
        return np.take(end_nodes, end_indices)

    def descend_one(self, points: np.ndarray, start_nodes: np.ndarray) -> np.ndarray:
        """Return each point's leaf index in a single tree, starting from its node in `start_nodes`."""
        # Node indices are doubled so that adding the branch (0 or 1) indexes the flattened children array.
        feature = self.feature.astype(int).repeat(2)
        threshold = self.threshold.repeat(2)
        children = 2 * self.children.astype(int).ravel()
        values = points.ravel()
        leaves = start_nodes.copy()
        is_split = self.children[:, 0] != np.arange(len(self.feature))
        num_features = points.shape[1]
        pending_rows = np.flatnonzero(is_split.take(start_nodes))
        for batch in np.split(
            pending_rows, range(_PATHS_PER_STEP, len(pending_rows), _PATHS_PER_STEP)
        ):
            row_offsets = batch * num_features
            nodes = 2 * start_nodes.take(batch)
            while len(nodes):
                for _ in range(_LEVELS_PER_STEP):
                    x = values.take(
                        row_offsets + feature.take(nodes, mode="wrap"), mode="wrap"
                    )
                    parents = nodes
                    nodes = children.take(
                        nodes + (x > threshold.take(nodes, mode="wrap")), mode="wrap"
                    )
                active = np.flatnonzero(nodes != parents)
                if 4 * len(active) <= 3 * len(nodes):
                    leaves[row_offsets // num_features] = nodes >> 1
                    nodes = nodes.take(active)
                    row_offsets = row_offsets.take(active)
        return leaves

    def leaf_values(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield leaf values as (point, tree, value) arrays, in batches small enough to fit in the CPU cache."""
        if len(points) >= _MIN_SWEEP_POINTS and 0 < self.depths().max() <= _SWEEP_DEPTH:
            yield from (
                self.value.take(leaves, axis=0) for leaves in self._swept(points)
            )
            return
        batch_size = max(1, _PATHS_PER_STEP // len(self.roots))
        for start in range(0, len(points), batch_size):
            yield self.value.take(
                self.descend(points[start : start + batch_size]), axis=0
            )

    def _swept(self, points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the same leaf indices as `descend` in batches, using bitset traversal for shallow trees.

        Node membership is stored as a bitset, so a split routes 64 points per operation. The branches a point takes
        in a tree form the binary index of its leaf in a lookup table.
        """
        levels = []
        nodes = self.roots
        tree_ids = np.arange(len(self.roots))
        leaf_lookup = self.roots
        while (is_split := self.children[nodes, 0] != nodes).any():
            nodes = nodes[is_split]
            tree_ids = tree_ids[is_split]
            leaf_lookup = self.children[leaf_lookup].ravel()
            levels.append((is_split, nodes, *np.unique(tree_ids, return_index=True)))
            nodes = self.children[nodes].ravel()
            tree_ids = tree_ids.repeat(2)
        splits = np.concatenate([level[1] for level in levels])
        feature_splits = []
        for feature in np.unique(self.feature[splits]):
            feature_nodes = splits[self.feature[splits] == feature]
            thresholds, ranks = np.unique(
                self.threshold[feature_nodes], return_inverse=True
            )
            feature_splits.append((feature, feature_nodes, thresholds, ranks))

        step = max(_SWEEP_BITS // len(splits), _MIN_SWEEP_POINTS)
        offsets = np.arange(len(self.roots)) << len(levels)
        for batch in np.array_split(points, -(-len(points) // step)):
            row_ids = np.arange(len(batch))
            n_words = -(-len(batch) // 64)
            bits = np.uint64(1) << (row_ids % 64).astype("u8")
            goes_right = np.empty((len(self.feature), n_words), "u8")
            for feature, feature_nodes, thresholds, ranks in feature_splits:
                bins = thresholds.searchsorted(batch[:, feature]) * ~np.isnan(
                    batch[:, feature]
                )
                bin_masks = np.zeros((n_words, len(thresholds) + 1), "u8")
                np.add.at(
                    bin_masks.ravel(), row_ids // 64 * bin_masks.shape[1] + bins, bits
                )
                goes_right[feature_nodes] = (
                    ~bin_masks.cumsum(axis=1).take(ranks, axis=1).T
                )
            masks = ~np.zeros((len(self.roots), n_words), "u8")
            paths = np.zeros((len(self.roots), len(batch)), "u1")
            for is_split, nodes, active_trees, tree_starts in levels:
                right_masks = (masks := masks[is_split]) & goes_right[nodes]
                branch_bits = (
                    np.bitwise_or.reduceat(right_masks, tree_starts)
                    .astype("<u8")
                    .view("u1")
                )
                paths += paths
                paths[active_trees] |= np.unpackbits(
                    branch_bits, axis=1, count=len(batch), bitorder="little"
                )
                masks = np.stack([masks ^ right_masks, right_masks], axis=1).reshape(
                    2 * len(nodes), -1
                )
            yield leaf_lookup.take(np.ascontiguousarray(paths.T) + offsets)

    def to_table(self) -> pa.Table:
        root_of = np.full(len(self.feature), -1)
        root_of[self.roots] = np.arange(len(self.roots))
        columns = {
            "node": np.arange(len(root_of)),
            "root_of": root_of,
            "feature": self.feature,
        }
        list_columns = {
            "children": from_matrix(self.children),
            "value": from_matrix(self.value),
        }
        return pa.table(columns | {"threshold": self.threshold} | list_columns)

    @classmethod
    def from_table(cls, table: pa.Table) -> "Trees":
        table = table.sort_by("node")
        return cls(
            table.filter(table["root_of"].to_numpy() >= 0)
            .sort_by("root_of")["node"]
            .to_numpy(),
            table["feature"].to_numpy(),
            table["threshold"].to_numpy(),
            to_matrix(table["children"], 2),
            to_matrix(table["value"], len(table["value"][0])),
        )
