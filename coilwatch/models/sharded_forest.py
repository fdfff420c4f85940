"""A random forest stored as a table of nodes and scored in shards.

Forest size grows with the training data, so no process loads more than one shard. Each task holds a size-bounded shard
of whole trees and scores a stream of row blocks; the shards' predictions are then summed per block. Trees and blocks
are serialized with one byte per threshold and input value. A forest that fits in one shard is broadcast instead.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.functions.literals import double
from coilwatch.functions.matrices import from_matrix, to_matrix
from coilwatch.models.base import Model, Task
from coilwatch.models.mllib import MllibModel
from coilwatch.models.row_sets import RowSets
from coilwatch.models.split_points import SplitPoints
from coilwatch.models.trees import Trees
from coilwatch.operators.frames import (
    aggregate,
    with_columns,
    num_compute_partitions,
    create_local_df,
    union_by_name,
)
from coilwatch.operators.joins import streaming_cogroup
from coilwatch.storage.filesystem import TemporaryFolder
from coilwatch.storage.scratch import materialize, get_checkpoint_dir
from coilwatch.storage.store import Store

SHARD_BYTES = 64 << 20

# In-memory size of a node in a task, excluding the eight bytes per class.
_NODE_BYTES = 20
_BLOCK_VOTES = 1 << 18
_BLOCKS_PER_STEP = 16
# Split a node using bitsets if it exceeds both this fraction of the tree's rows and this many of the rows being scored.
_LARGE_NODE_SHARE = 1 / 128
_LARGE_NODE_ROWS = 1024


class SubforestSpec(NamedTuple):
    """The first `trees` trees of a forest, pruned at `depth` and at nodes with fewer than `min_split` rows."""

    min_split: int
    depth: float
    trees: int


@dataclass(frozen=True)
class ShardedForest(Model):
    """A forest whose `nodes` table holds tree, node (root is 0), feature, threshold, children, row count and value."""

    nodes: DataFrame
    trees: int

    @classmethod
    def from_mllib(cls, spark: SparkSession, model: MllibModel) -> "ShardedForest":
        """Read the nodes from the saved MLlib model, converting thresholds from bin indices to raw feature values."""
        num_classes = model.task.classes
        temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), "coilwatch-forest")
        split_points_df = create_local_df(
            spark,
            list(enumerate(model.coding.points.tolist())),
            "feature INT, points ARRAY<DOUBLE>",
        )
        # With very few rows a tree's bootstrap sample can be empty; fall back to uniform class probabilities.
        probabilities_expr = f"transform(slice(impurityStats, 1, {num_classes}), n -> coalesce(try_divide(n, weight), 1 / {num_classes}))"
        try:
            model.fitted.save(f"{temp_dir.path}/model")
            mllib_nodes_df = with_columns(
                spark.read.parquet(f"{temp_dir.path}/model/data").selectExpr(
                    "treeID", "nodeData.*"
                ),
                feature="greatest(split.featureIndex, 0)",
                weight="aggregate(impurityStats, 0D, (sum, n) -> sum + n)",
            )
            nodes_df = mllib_nodes_df.join(split_points_df, "feature").selectExpr(
                *("treeID AS tree", "id AS node", "feature", "rawCount AS rows"),
                "coalesce(points[int(get(split.leftCategoriesOrThreshold, 0))], 0D) AS threshold",
                "IF(leftChild < 0, array(id, id), array(leftChild, rightChild)) AS children",
                f"{probabilities_expr if num_classes else 'array(prediction)'} AS value",
            )
            return cls(
                model.task,
                materialize(nodes_df, "forest"),
                model.fitted.getOrDefault("numTrees"),
            )
        finally:
            temp_dir.remove()

    def pruned(self, min_split: int) -> "ShardedForest":
        nodes_df = with_columns(
            self.nodes, children=f"IF(rows < {min_split}, array(node, node), children)"
        )
        return ShardedForest(self.task, nodes_df, self.trees)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions. With multiple shards, `df` is materialized for stable join keys and cannot be a stream."""
        if self._size * self._node_bytes <= SHARD_BYTES:
            return self._predict_in_place(df, output_col)
        keyed_df = materialize(
            df.selectExpr("struct(*) AS row", "monotonically_increasing_id() AS _key"),
            "asked",
        )
        features_df = keyed_df.selectExpr("_key", "row.*").selectExpr(
            "_key", f"{self.task.inputs} AS features"
        )
        scores_df = self.scores(features_df, [SubforestSpec(0, math.inf, self.trees)])
        # Clamp to 1, since rounding across shards can push the probability of a unanimous vote slightly above it.
        score_expr = (
            "transform(scores[0], share -> least(share, 1D))"
            if self.task.classes
            else "scores[0]"
        )
        scored_df = keyed_df.join(scores_df, "_key").selectExpr(
            "row.*", f"{score_expr} AS _score"
        )
        return with_columns(scored_df, **{output_col: "_score"}).drop("_score")

    def scores(
        self, features_df: DataFrame, parts: Sequence[SubforestSpec]
    ) -> DataFrame:
        """Replace `features` with `scores`, each subforest's probabilities or value. Other columns form the row key."""
        key_schema = features_df.drop("features").schema
        num_outputs = max(self.task.classes, 1)
        coding = self._coding
        [max_tree_nodes] = (
            aggregate(self.nodes, ["tree"], size="count(1)")
            .selectExpr("max(size)")
            .first()
        )
        trees_per_shard = max(1, SHARD_BYTES // (max_tree_nodes * self._node_bytes))
        num_shards = math.ceil(self.trees / trees_per_shard)
        num_rows = features_df.count()
        num_tasks = num_compute_partitions(features_df, num_rows)
        num_salts = math.ceil(2 * num_tasks / num_shards) if num_tasks > 1 else 1

        block_rows = max(
            1,
            min(
                _BLOCK_VOTES // (len(parts) * num_outputs),
                math.ceil(num_rows / num_salts),
            ),
        )
        blocks_df = features_df.mapInArrow(
            partial(_serialize_row_blocks, coding, block_rows),
            "keys BINARY, codes BINARY",
        )
        blocks_df = materialize(
            with_columns(blocks_df, block="monotonically_increasing_id()"), "blocks"
        )
        salted_trees_df = self._packed().selectExpr(
            "*",
            f"tree % {num_shards} AS shard",
            f"explode(sequence(1, {num_salts})) AS lane",
        )
        salt_expr = f"int(pmod(xxhash64(block), {num_salts})) + 1 AS lane"
        salted_blocks_df = blocks_df.selectExpr(
            "block",
            "codes",
            salt_expr,
            f"explode(sequence(0, {num_shards - 1})) AS shard",
        )
        scorer_factory = partial(_make_shard_scorer, self.task, parts)
        schema = "block BIGINT, shard INT, votes BINARY"
        votes_df = streaming_cogroup(
            salted_trees_df,
            salted_blocks_df,
            ["shard", "lane"],
            scorer_factory,
            schema,
            2 * num_shards * num_salts - 1,
        )

        by_block = (
            union_by_name([blocks_df.select("block", "keys"), votes_df])
            .repartition(num_tasks, "block")
            .groupBy("block")
        )
        shape, element_type = (
            ((len(parts), num_outputs), "ARRAY<DOUBLE>")
            if self.task.classes
            else ((len(parts),), "DOUBLE")
        )
        schema = f"{key_schema.toNullable().toDDL()}, scores ARRAY<{element_type}>"
        return by_block.applyInArrow(
            lambda block_group: _sum_shard_predictions(shape, block_group), schema
        )

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of a tree's total gain, averaged over trees. Requires a `gain` column."""
        [max_gain] = self.nodes.selectExpr("max(gain)").first()
        # Decimal addition is exact, which keeps the result reproducible across runs.
        total_gain_expr = (
            f"double(sum(CAST(gain / {double(max_gain or 1.0)} AS DECIMAL(24, 22))))"
        )
        gains = np.zeros((self.trees, self.task.width))
        for tree_id, feature, gain in aggregate(
            self.nodes.where("gain > 0"), ["tree", "feature"], gain=total_gain_expr
        ).collect():
            gains[tree_id, feature] = gain
        tree_importances = [
            tree_gains / tree_gains.sum() for tree_gains in gains if tree_gains.any()
        ]
        return np.mean(tree_importances or gains, axis=0)

    def save(self, store: Store) -> None:
        store.write_table("nodes", self.nodes)
        store.write_document(
            "model",
            {"kind": "ShardedForest", "task": asdict(self.task), "trees": self.trees},
        )

    def _predict_in_place(self, df: DataFrame, output_col: str) -> DataFrame:
        """Predict by broadcasting the whole forest, which avoids shuffling the input rows."""
        task = self.task
        coding = self._coding
        broadcast_shard = self._only_shard
        full_spec = SubforestSpec(0, math.inf, self.trees)

        @F.arrow_udf("ARRAY<DOUBLE>")
        def apply_forest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            trees = {
                tree_id: pickle.loads(nodes) for tree_id, nodes in broadcast_shard.value
            }
            for chunk in batched(
                (coding.codes(vectors).astype(np.uint8) for vectors in batches),
                _BLOCKS_PER_STEP,
            ):
                yield from_matrix(
                    _sum_tree_predictions(
                        task, [full_spec], trees, np.concatenate(chunk)
                    )[:, 0]
                )

        scored_df = df.withColumn(output_col, apply_forest(F.expr(task.inputs)))
        return (
            scored_df
            if task.classes
            else with_columns(scored_df, **{output_col: f"{output_col}[0]"})
        )

    def _packed(self) -> DataFrame:
        """Serialize the forest to one row per `tree`."""
        coding = self._coding
        by_tree = self.nodes.drop("gain")
        by_tree = by_tree.repartition(
            num_compute_partitions(by_tree, self._size // 8), "tree"
        ).groupBy("tree")
        return by_tree.applyInArrow(
            lambda nodes: _serialize_tree(coding, nodes), "tree INT, nodes BINARY"
        )

    @property
    def _node_bytes(self) -> int:
        return _NODE_BYTES + 8 * max(self.task.classes, 1)

    @cached_property
    def _size(self) -> int:
        return self.nodes.count()

    @cached_property
    def _only_shard(self) -> Broadcast:
        return self.nodes.sparkSession.sparkContext.broadcast(
            list(map(tuple, self._packed().collect()))
        )

    @cached_property
    def _coding(self) -> SplitPoints:
        """The thresholds in use. They are a subset of the training split points, so they are few enough to collect."""
        splits = (
            self.nodes.where("children[0] != node")
            .select("feature", "threshold")
            .distinct()
            .collect()
        )
        thresholds = [
            sorted(threshold for feature, threshold in splits if feature == index)
            for index in range(self.task.width)
        ]
        return SplitPoints.from_lists(thresholds)


def _serialize_row_blocks(
    coding: SplitPoints, block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            block = batch.slice(start, block_rows)
            key_stream = pa.BufferOutputStream()
            bin_indices = coding.codes(block["features"]).astype(np.uint8)
            block = block.drop_columns("features")
            with pa.ipc.new_stream(key_stream, block.schema) as writer:
                writer.write_batch(block)
            yield pa.record_batch(
                {
                    "keys": [key_stream.getvalue().to_pybytes()],
                    "codes": [bin_indices.tobytes()],
                }
            )


def _serialize_tree(coding: SplitPoints, nodes: pa.Table) -> pa.Table:
    """Pickle a tree's `Trees` fields, with thresholds as bin indices, along with each node's training row count."""
    nodes = nodes.sort_by("node")
    node_ids, features, thresholds, row_counts = (
        nodes[name].to_numpy() for name in ("node", "feature", "threshold", "rows")
    )
    threshold_bins = np.zeros(len(nodes), np.uint8)
    for feature, feature_points in enumerate(coding.points):
        threshold_bins[features == feature] = feature_points.searchsorted(
            thresholds[features == feature]
        )
    children = node_ids.searchsorted(to_matrix(nodes["children"], 2)).astype(np.int32)
    features, row_counts = (
        values.astype(np.min_scalar_type(values.max()))
        for values in (features, row_counts)
    )
    fields = (
        np.zeros(1, int),
        features,
        threshold_bins,
        children,
        to_matrix(nodes["value"], len(nodes["value"][0])),
    )
    return pa.table(
        {"tree": nodes["tree"][:1], "nodes": [pickle.dumps((fields, row_counts))]}
    )


def _make_shard_scorer(
    task: Task, parts: Sequence[SubforestSpec], shard: pa.Table
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    trees = dict(
        zip(
            shard["tree"].to_pylist(),
            (pickle.loads(nodes.as_py()) for nodes in shard["nodes"]),
        )
    )

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        blocks = [
            np.frombuffer(serialized.as_buffer(), np.uint8).reshape(-1, task.width)
            for serialized in batch["codes"]
        ]
        votes = []
        for chunk in batched(blocks, _BLOCKS_PER_STEP):
            end_offsets = np.cumsum(list(map(len, chunk)))
            votes += [
                block_votes.tobytes()
                for block_votes in np.split(
                    _sum_tree_predictions(task, parts, trees, np.concatenate(chunk)),
                    end_offsets[:-1],
                )
            ]
        return batch.select(["block", "shard"]).append_column(
            "votes", pa.array(votes, pa.binary())
        )

    return score_batch


def _sum_tree_predictions(
    task: Task,
    parts: Sequence[SubforestSpec],
    trees: dict[int, tuple],
    bin_indices: np.ndarray,
) -> np.ndarray:
    """Return votes with shape (rows, subforests, outputs). Trees are scored one at a time for CPU cache locality."""
    votes = np.zeros((len(parts), len(bin_indices), max(task.classes, 1)))
    pruning_limits = sorted({spec[:2] for spec in parts})
    row_sets = RowSets(np.ascontiguousarray(bin_indices.T))
    min_fraction = max(_LARGE_NODE_SHARE, _LARGE_NODE_ROWS / max(len(bin_indices), 1))
    for tree_id, (fields, row_counts) in sorted(trees.items()):
        tree = Trees(*fields)
        leaves = tree.descend_one(
            bin_indices,
            tree.descend_top(row_sets, row_counts > min_fraction * row_counts[0]),
        )
        for limit in pruning_limits:
            values = tree.value.take(
                _pruned_node_mapping(tree, row_counts, *limit), axis=0
            ).take(leaves, axis=0)
            for subforest_votes, spec in zip(votes, parts):
                if spec[:2] == limit and tree_id < spec.trees:
                    subforest_votes += values
    return votes.swapaxes(0, 1) / np.array([spec.trees for spec in parts])[:, None]


def _pruned_node_mapping(
    tree: Trees, row_counts: np.ndarray, min_split: int, max_depth: float
) -> np.ndarray:
    """Map each pruned node to the ancestor that becomes its leaf, and every other node to itself."""
    mapping = np.arange(len(row_counts))
    level_nodes = tree.roots
    depth = 0
    while len(level_nodes) and (min_split or max_depth < math.inf):
        level_nodes = level_nodes[tree.children[level_nodes, 0] != level_nodes]
        collapsed_nodes = level_nodes[
            (row_counts[level_nodes] < min_split) | (depth >= max_depth)
        ]
        mapping[tree.children[collapsed_nodes]] = mapping[collapsed_nodes, None]
        level_nodes = tree.children[level_nodes].ravel()
        depth = depth + 1
    return mapping


def _sum_shard_predictions(shape: Sequence[int], block_group: pa.Table) -> pa.Table:
    """Return a block's row keys and scores, summed in shard order so task completion order cannot affect rounding."""
    *shard_results, block = block_group.sort_by("shard").to_pylist()
    scores = pa.array(sum(np.frombuffer(result["votes"]) for result in shard_results))
    for size in reversed(shape):
        scores = pa.ListArray.from_arrays(
            np.arange(0, len(scores) + 1, size, dtype=np.int32), scores
        )
    return pa.ipc.open_stream(block["keys"]).read_all().append_column("scores", scores)
