"""Tests for partitioning training data across cores."""

from functools import partial

from coilwatch.functions.matrices import to_matrix
from coilwatch.models import passes
from coilwatch.models.base import Task, TrainingSet
from coilwatch.operators import frames


def test_training_partition_count_is_multiple_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_HEAVY_TASK_ROWS", 100)
    monkeypatch.setattr(passes, "BLOCK_ROWS", 25)
    num_cores = spark.sparkContext.defaultParallelism
    num_rows = 100 * (num_cores + 1)
    training_set = TrainingSet.of(
        spark.range(num_rows), "id", "id % 2", Task.over(["id"], 2)
    )
    blocks = passes.build_training_blocks(
        training_set, num_rows, partial(to_matrix, width=1), float
    )
    assert blocks.getNumPartitions() == 2 * num_cores
    assert sorted(
        blocks.flatMap(lambda block: block["codes"].ravel().tolist()).collect()
    ) == list(range(num_rows))
