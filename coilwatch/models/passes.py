"""Shared utilities for iterative learners that make hundreds of short passes over the same rows.

Rows are packed into blocks of NumPy arrays and cached as an RDD, so a pass needs no query planning or per-row work in
the JVM. Each row carries its fold ID, so one cached copy serves all folds and candidates of a hyperparameter search.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Row

from coilwatch.models.base import TrainingSet
from coilwatch.operators.frames import num_compute_partitions

BLOCK_ROWS = 8192
MERGE_FAN_IN = 8
# A worker with this many long-lived objects has just imported its libraries.
IMPORTED_OBJECTS = 20_000

# Integer arrays keyed by fit ID. Integer addition is exact, so totals do not depend on task completion order.
Sums = dict[int, np.ndarray]


def build_training_blocks(
    training: TrainingSet,
    rows: int,
    encode: Callable[[pa.Array], np.ndarray],
    kind: type,
) -> RDD:
    """Build an RDD of blocks with `keys`, `labels`, `folds` and encoded features (`codes`), in at least two partitions.

    Block assignment and row order within a block depend only on the row keys.
    """
    dtypes = {"keys": np.uint64, "labels": float, "folds": np.int16, "codes": kind}

    def serialize_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("row_key")
        arrays = [
            *(block[name].to_numpy() for name in ("row_key", "label", "fold")),
            encode(block["features"]),
        ]
        return pa.table(
            {
                name: [values.astype(dtypes[name]).tobytes()]
                for name, values in zip(dtypes, arrays)
            }
        )

    def deserialize_block(serialized: Row) -> dict[str, np.ndarray]:
        block = {name: np.frombuffer(serialized[name], dtypes[name]) for name in dtypes}
        return block | {"codes": block["codes"].reshape(len(block["keys"]), -1)}

    num_blocks = max(2, math.ceil(rows / BLOCK_ROWS))
    fold_expr = "fold" if training.folds else "0 AS fold"
    bucketed_df = training.rows.selectExpr(
        "row_key",
        "label",
        "features",
        fold_expr,
        f"int(pmod(row_key, {num_blocks})) AS block",
    )
    num_tasks = max(2, num_compute_partitions(bucketed_df, rows))
    num_cores = bucketed_df.sparkSession.sparkContext.defaultParallelism
    # Round up to a multiple of the core count: each pass waits for its last task, so a partial wave leaves cores idle.
    num_tasks += -num_tasks % num_cores if num_tasks > num_cores else 0
    bucketed_df = bucketed_df.repartitionById(min(num_blocks, num_tasks), "block")
    return (
        bucketed_df.groupBy("block")
        .applyInArrow(serialize_block, ", ".join(f"{name} BINARY" for name in dtypes))
        .rdd.map(deserialize_block)
    )


def sum_partitions(blocks: RDD, sum_fn: Callable[[Iterable], Iterator[Sums]]) -> RDD:
    """Compute the partial `Sums` of each partition.

    A Python worker runs a full garbage collection after every task, which takes longer than a short pass itself.
    Nearly all tracked objects belong to imported libraries, so they are frozen once and later collections skip them.
    """

    def process_partition(partition: Iterable) -> Iterator[Sums]:
        if len(gc.get_objects(generation=2)) > IMPORTED_OBJECTS:
            gc.collect()
            gc.freeze()
        return sum_fn(partition)

    return blocks.mapPartitions(process_partition)


def total(parts: RDD) -> Sums:
    """Merge the `Sums` of all partitions with a tree reduction. Their size is independent of the row count."""

    def merge_sums(left: Sums, right: Sums) -> Sums:
        return (
            left
            | right
            | {
                fit_id: add_int64(left[fit_id], right[fit_id])
                for fit_id in left.keys() & right.keys()
            }
        )

    return parts.treeReduce(
        merge_sums, max(1, math.ceil(math.log(parts.getNumPartitions(), MERGE_FAN_IN)))
    )


def add_int64(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.add(left, right, dtype=np.int64)
