"""Distributed random forest training for large datasets, writing directly to a node table.

MLlib stores two numbers per row and tree, shuffles a histogram for every node however few rows it has, and holds the
whole forest on the driver. Here, as in Panda et al. (2009), only the large nodes at the top of the trees are split
using distributed histograms, in one pass over the data per level. The rows of each smaller node are then shuffled to a
task that builds its subtree. The driver holds only the top levels, and each task only a bounded subset of the rows.

A row's bootstrap count for each tree is derived from the row key, so it is never stored.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from coilwatch.functions.matrices import from_matrix
from coilwatch.models.base import TrainingSet
from coilwatch.models.forest_splits import SplitRule
from coilwatch.models.passes import build_training_blocks, sum_partitions
from coilwatch.models.row_sets import RowSets
from coilwatch.models.split_points import SplitPoints
from coilwatch.operators.frames import num_compute_partitions
from coilwatch.storage.scratch import materialize

# A single task builds a subtree once it has at most this fraction of the rows, clamped to the limits below.
SUBTREE_SHARE = 1 / 128
MIN_SUBTREE_ROWS = 16_384
MAX_SUBTREE_ROWS = 262_144
# A tree's subtrees are built in bundles of up to about this size, measured as rows times statistics per bin.
BUNDLE_SUMS = 131_072

# Recompute a node's histograms if its labels span less than this fraction of the assumed range.
_MIN_RANGE_SHARE = 2.0**-10
# The Poisson(1) CDF and its inverse lookup table, with 65,536 equally likely buckets.
_POISSON_CDF = (
    np.cumsum([2**16 / math.e / math.factorial(k) for k in range(9)])
    .round()
    .astype(int)
)
_POISSON_LOOKUP = np.arange(len(_POISSON_CDF), dtype=np.uint8).repeat(
    np.diff(_POISSON_CDF, prepend=0)
)


def grow_nodes(
    training: TrainingSet,
    num_rows: int,
    points: SplitPoints,
    rule: SplitRule,
    num_trees: int,
    seed: int,
) -> DataFrame:
    """Train a forest and return the materialized `ShardedForest` node table, including each split's `gain`.

    The same rows always produce the same trees.
    """
    subtree_rows = min(
        max(int(num_rows * SUBTREE_SHARE), MIN_SUBTREE_ROWS), MAX_SUBTREE_ROWS
    )
    grower = _TreeGrower(rule, points.points, subtree_rows, seed % 2**63)
    label_range_df = training.rows.selectExpr("min(label)", "max(label)")
    low, high = (0, rule.classes) if rule.classes else label_range_df.first()
    tops = [grower.root(tree, low, high) for tree in range(num_trees)]
    blocks = (
        build_training_blocks(training, num_rows, points.codes, np.uint8)
        .mapPartitions(_concat_blocks)
        .persist()
    )
    try:
        frontier = {tree: np.zeros(1, int) for tree in range(num_trees)}
        while frontier:
            frontier = grower.deepen(blocks, tops, frontier)
        return materialize(
            grower.finished(training.rows.sparkSession, blocks, tops), "forest"
        )
    finally:
        blocks.unpersist()


def bootstrap_counts(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return the number of times each row key appears in a tree's bootstrap sample."""
    return _poisson_counts(_bootstrap_hashes(keys, seed, tree))


@dataclass(frozen=True, eq=False)
class _TreeGrower:
    """Implements the stages of distributed tree training.

    A `top` is the array of `SplitRule` nodes in a tree's top levels. A `block` holds one partition's rows.
    """

    rule: SplitRule
    points: np.ndarray
    subtree_rows: int
    seed: int

    def root(self, tree: int, low: float, high: float) -> np.ndarray:
        """Create a root node, assumed large and given a neutral prediction until the first pass counts its rows."""
        top = self.rule.new_nodes(1, self._random(tree, 0))
        top["is_open"], top["rows"], top["low"], top["high"] = (
            True,
            self.subtree_rows + 1,
            low,
            high,
        )
        top["value"] = (
            1 / self.rule.classes if self.rule.classes else low / 2 + high / 2
        )
        return top

    def deepen(
        self, blocks: RDD, tops: list[np.ndarray], frontier: dict[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        """Process each tree's `frontier` nodes in one pass, update `tops` in place and return the next frontier."""
        pending = {tree: (tops[tree], node_ids) for tree, node_ids in frontier.items()}
        reducers = min(len(pending), blocks.context.defaultParallelism)
        stats = sum_partitions(blocks, partial(self._measure, pending)).partitionBy(
            reducers, int
        )
        next_frontier = {}
        for tree, nodes, children, retry_ids in sum_partitions(
            stats, partial(self._decide, pending)
        ).collect():
            child_ids = len(tops[tree]) + np.flatnonzero(children["is_open"])
            tops[tree] = np.concatenate([tops[tree], children])
            tops[tree][frontier[tree]] = nodes
            if self.rule.classes:
                # Small nodes need no further pass: their class counts already show that they are impure.
                child_ids = child_ids[tops[tree]["rows"][child_ids] > self.subtree_rows]
            next_frontier[tree] = np.append(retry_ids, child_ids)
        stats.cleanShuffleDependencies()
        return {
            tree: node_ids for tree, node_ids in next_frontier.items() if len(node_ids)
        }

    def finished(
        self, spark: SparkSession, blocks: RDD, tops: list[np.ndarray]
    ) -> DataFrame:
        """Build the subtrees under the open nodes in `tops` and union them with the closed nodes."""

        def build_trees(chunks: pa.Table) -> pa.Table:
            tree = chunks["tree"][0].as_py()
            bundle = chunks["bundle"][0].as_py()
            rows = np.frombuffer(b"".join(chunks["rows"].to_pylist()), self._row_fields)
            roots = self._bundles(tops[tree])[bundle]
            nodes = self.rule.finish(
                tops[tree][roots],
                rows,
                rows["root"].astype(int),
                self._random(tree, 0, bundle),
            )
            node_ids = np.append(
                roots, ((bundle + 1) << 32) + np.arange(len(roots), len(nodes))
            )
            return self._table(tree, nodes, node_ids)

        def emit_closed_nodes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree in (tree for batch in batches for tree in batch["id"].to_pylist()):
                table = self._table(tree, tops[tree], np.arange(len(tops[tree])))
                yield from table.filter(~tops[tree]["is_open"]).to_batches()

        schema = """tree INT, node BIGINT, feature INT, rows BIGINT, threshold DOUBLE, children ARRAY<BIGINT>,
            value ARRAY<DOUBLE>, gain DOUBLE"""
        df = spark.createDataFrame(
            blocks.flatMap(partial(self._deal, tops)),
            "tree INT, bundle INT, rows BINARY",
        )
        # A packed row is about a tenth the size of a regular table row.
        tasks = num_compute_partitions(
            df, sum(int(top["rows"][top["is_open"]].sum()) for top in tops) // 10
        )
        subtrees = (
            df.repartition(tasks, "tree", "bundle")
            .groupBy("tree", "bundle")
            .applyInArrow(build_trees, schema)
        )
        return subtrees.union(
            spark.range(len(tops), numPartitions=1).mapInArrow(
                emit_closed_nodes, schema
            )
        )

    @property
    def _row_fields(self) -> list[tuple]:
        return [
            ("label", "f8"),
            ("root", "u2"),
            ("weight", "u1"),
            ("codes", "u1", (self.rule.width,)),
        ]

    def _random(
        self, tree: int, top_size: int, bundle: int = -1
    ) -> np.random.Generator:
        return np.random.default_rng([self.seed, tree, top_size, bundle + 2])

    def _bundles(self, top: np.ndarray) -> list[np.ndarray]:
        roots = np.flatnonzero(top["is_open"])
        bundle_ids = (
            top["rows"][roots].cumsum() * (self.rule.classes or 2) // BUNDLE_SUMS
        )
        return (
            np.split(roots, np.flatnonzero(np.diff(bundle_ids)) + 1)
            if len(roots)
            else []
        )

    def _members(
        self,
        block: dict,
        row_sets: RowSets,
        tree: int,
        top: np.ndarray,
        leaf_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the block's sampled row indices and their bootstrap counts for each requested leaf of `top`."""
        hashes = _bootstrap_hashes(block["keys"], self.seed, tree)
        splits = [
            (node, *split)
            for node, split in enumerate(top[["feature", "cut", "child"]].tolist())
            if split[2]
        ]
        path_nodes = set(leaf_ids.tolist())
        bitmaps = {0: np.packbits(hashes >= np.uint64(int(_POISSON_CDF[0]) << 48))}
        for node, _, _, child in reversed(splits):
            if child in path_nodes or child + 1 in path_nodes:
                path_nodes.add(node)
        for node, feature, cut, child in splits:
            if node in path_nodes:
                bitmaps[child], bitmaps[child + 1] = row_sets.sides(
                    bitmaps.pop(node), feature, cut
                )
        for node in leaf_ids.tolist():
            row_indices = row_sets.rows(bitmaps[node])
            yield row_indices, _poisson_counts(hashes.take(row_indices))

    def _measure(
        self, pending: dict[int, tuple], blocks: Iterable[dict]
    ) -> Iterator[tuple]:
        """Yield partial statistics per tree: the label range of each pending node and histograms for large nodes."""
        rule = self.rule
        for block in blocks:
            row_sets = RowSets(block["columns"])
            all_labels = (
                block["labels"].astype(np.min_scalar_type(rule.classes))
                if rule.classes
                else block["labels"]
            )
            for tree, (top, node_ids) in pending.items():
                node_samples = self._members(block, row_sets, tree, top, node_ids)
                histograms = []
                low = np.full(len(node_ids), np.inf)
                high = np.full(len(node_ids), -np.inf)
                for index, (node, (row_indices, weights)) in enumerate(
                    zip(top[node_ids], node_samples)
                ):
                    if len(labels := all_labels.take(row_indices)):
                        low[index], high[index] = labels.min(), labels.max()
                    if node["rows"] > self.subtree_rows:
                        columns = [
                            block["columns"][feature].take(row_indices)
                            for feature in node["tried"]
                        ]
                        histograms.append(
                            rule.histograms(
                                columns, labels, weights, node["low"], node["high"]
                            )
                        )
                yield tree, (
                    low,
                    high,
                    np.array(histograms, np.int32 if rule.classes else int),
                )

    def _decide(
        self, pending: dict[int, tuple], partial_stats: Iterable[tuple]
    ) -> Iterator[tuple]:
        """Merge partial statistics and split nodes, yielding (tree, updated nodes, children, node IDs to retry)."""
        merged = {}
        for tree, (low, high, sums) in partial_stats:
            acc_low, acc_high, acc_sums = merged.get(tree, (low, high, 0))
            merged[tree] = (
                np.minimum(acc_low, low),
                np.maximum(acc_high, high),
                np.add(acc_sums, sums, dtype=int),
            )
        for tree, (low, high, sums) in merged.items():
            top, node_ids = pending[tree]
            nodes, children = top[node_ids], top[:0]
            is_large = nodes["rows"] > self.subtree_rows
            is_ready = is_large & (
                high - low > _MIN_RANGE_SHARE * (nodes["high"] - nodes["low"])
            )
            if is_ready.any():
                ready_nodes = nodes[is_ready]
                sparse_histograms = map(
                    _nonempty_cells, sums[is_ready[is_large]].transpose(1, 2, 0, 3)
                )
                children = self.rule.split(
                    ready_nodes,
                    sparse_histograms,
                    len(top),
                    self._random(tree, len(top)),
                )
                for field, bounds in (("low", low), ("high", high)):
                    children[field] = bounds[is_ready][ready_nodes["child"] > 0].repeat(
                        2
                    )
                ready_nodes["is_open"] = False
                nodes[is_ready] = ready_nodes
            self.rule.bound(nodes, low, high)
            yield tree, nodes, children, node_ids[is_large & nodes["is_open"]]

    def _deal(
        self, tops: list[np.ndarray], block: dict
    ) -> Iterator[tuple[int, int, bytes]]:
        """Serialize a block's rows for each subtree bundle, yielding (tree, bundle, packed rows)."""
        bins = np.ascontiguousarray(block["columns"].T)
        row_sets = RowSets(block["columns"])
        for tree, top in enumerate(tops):
            node_samples = self._members(
                block, row_sets, tree, top, np.flatnonzero(top["is_open"])
            )
            for bundle, roots in enumerate(self._bundles(top)):
                indices_by_root, weights = zip(*islice(node_samples, len(roots)))
                if len(row_indices := np.concatenate(indices_by_root)):
                    rows = np.empty(len(row_indices), self._row_fields)
                    rows["root"] = np.arange(len(roots)).repeat(
                        list(map(len, indices_by_root))
                    )
                    rows["label"], rows["weight"] = block["labels"].take(
                        row_indices
                    ), np.concatenate(weights)
                    rows["codes"] = bins.take(row_indices, axis=0)
                    yield tree, bundle, rows.tobytes()

    def _table(self, tree: int, nodes: np.ndarray, node_ids: np.ndarray) -> pa.Table:
        is_split = nodes["child"] > 0
        children = np.where(
            is_split[:, None],
            nodes["child"][:, None] + [0, 1],
            np.arange(len(nodes))[:, None],
        )
        return pa.table(
            {
                "tree": np.full(len(nodes), tree, np.int32),
                "node": node_ids,
                "feature": nodes["feature"] * is_split,
                "rows": nodes["rows"].copy(),
                "threshold": np.where(
                    is_split, self.points[nodes["feature"], nodes["cut"]], 0
                ),
                "children": from_matrix(node_ids[children]),
                "value": from_matrix(nodes["value"].copy()),
                "gain": nodes["gain"].copy(),
            }
        )


def _bootstrap_hashes(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return a per-tree pseudorandom hash of each row key. Higher hashes map to higher bootstrap counts."""
    return keys * (
        np.random.default_rng([seed, tree]).integers(2**64, dtype=np.uint64)
        | np.uint64(1)
    )


def _poisson_counts(hashes: np.ndarray) -> np.ndarray:
    return _POISSON_LOOKUP.take((hashes >> np.uint64(48)).view(int))


def _concat_blocks(
    blocks: Iterable[dict[str, np.ndarray]],
) -> Iterator[dict[str, np.ndarray]]:
    """Concatenate a partition's blocks into one, with the bin indices in columnar layout."""
    if blocks := list(blocks):
        keys, labels, bins = (
            np.concatenate([block[name] for block in blocks])
            for name in ("keys", "labels", "codes")
        )
        yield {"keys": keys, "labels": labels, "columns": np.ascontiguousarray(bins.T)}


def _nonempty_cells(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = histograms.reshape(len(histograms), -1)
    cells = np.flatnonzero(sums.any(axis=0))
    return cells, sums.take(cells, axis=1)
