"""Tests for model training at scale: rare cases, reproducible fits, recovery and bounded memory use."""

import gc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from coilwatch.functions.matrices import from_matrix
from coilwatch.models import network, passes
from coilwatch.models.split_points import SplitPoints

pytestmark = pytest.mark.models


def make_imbalanced_frame(spark, start_id: int, num_rows: int):
    """Build rows with oil at 20-60 degrees and a 30-day label; the first 30 are just over 60 with a 7-day label."""
    oil_temp_expr = f"IF(id < {start_id + 30}, 60.5D + id % 3, 20 + pmod(xxhash64(id), 40000) / 1000D) AS x0"
    days_expr = f"IF(id < {start_id + 30}, 7, 30) AS days"
    return spark.range(start_id, start_id + num_rows).selectExpr(
        "id", oil_temp_expr, "id % 2 AS x1", days_expr
    )


def test_split_points_cover_quantiles_and_tails_regardless_of_partitioning(spark):
    rng, num_rows = np.random.default_rng(0), 64_000
    narrow_with_outlier = np.append(rng.normal(-0.02, 1e-9, num_rows - 1), 250)
    rare_middle_value = np.append(2 * rng.integers(0, 2, num_rows - 3), [1, 1, 1])
    matrix = np.column_stack(
        [
            rng.standard_cauchy(num_rows),
            narrow_with_outlier,
            rare_middle_value,
            np.ones(num_rows),
        ]
    )
    df = spark.createDataFrame(pa.table({"features": from_matrix(matrix)}))
    points = SplitPoints.fit(df, 4).to_lists()
    assert (
        points[2:] == [[0.5, 1.5], []]
        and SplitPoints.fit(df.repartition(3), 4).to_lists() == points
    )

    tail_ranks = 2000 >> np.arange(11)
    for values, feature_points in zip(np.sort(matrix.T), points[:2]):
        for rank in [
            *tail_ranks,
            *range(2000, num_rows, 2000),
            *(num_rows - tail_ranks),
        ]:
            assert (
                np.abs(values.searchsorted(feature_points) - rank).min()
                <= min(rank, num_rows - rank, 2000) / 4
            )


def test_short_pass_limits_gc_tracked_objects_on_workers(spark):
    def count_unfrozen_objects(_):
        yield len(gc.get_objects(generation=2))

    blocks = spark.sparkContext.parallelize(range(2), 2)
    assert (
        max(passes.sum_partitions(blocks, count_unfrozen_objects).collect())
        <= passes.IMPORTED_OBJECTS
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    objective = network._Objective([3, 4, 2, 3], held_out=0, rows=6, penalty=0.3)
    block = {
        "codes": rng.normal(size=(9, 3)),
        "labels": np.arange(9.0) // 3,
        "folds": np.arange(9) % 3,
    }
    weights = network._init_weights(objective.sizes, 1)

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray]:
        return objective.penalised(objective.block_share(point, block), point)

    differences = [
        evaluate(weights + step)[0] - evaluate(weights - step)[0]
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        evaluate(weights)[1], np.array(differences) / 2e-6, atol=1e-8
    )
