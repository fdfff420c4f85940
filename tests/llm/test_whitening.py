"""Check whitening against a NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from coilwatch.errors import InputError
from coilwatch.llm import jobs
from coilwatch.llm.whitening import (
    BlockSettings,
    RowBlocks,
    Whitening,
    whitened_components,
)
from coilwatch.storage.store import Store
from tests.compare import rows
from tests.llm.made_up import with_clashing_columns


def vectors_frame(spark, vectors: list):
    columns = {
        "vec_id": np.arange(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(
        with_clashing_columns(pa.table(columns | {"Whitened": columns["vec_id"]}))
    )


def test_multi_panel_whitening_with_large_mean_matches_numpy_after_reload(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) + 1e7
    matrix[600:] = matrix[0]
    invalid_vectors = [None, [], [1.0, None] * 3, [math.nan] * 6, [1.0, -math.inf] * 3]
    df = vectors_frame(spark, [*matrix.tolist(), *invalid_vectors]).repartition(3)
    blocks = RowBlocks(df, blocking=BlockSettings(6 * 32, 4, 17))
    store = Store(spark, str(tmp_path))
    Whitening.fit(blocks, components=4).save(store)
    whitening = Whitening.load(store)
    actual = whitening.transform(blocks).toPandas().sort_values("vec_id")

    variances, eigenvectors = np.linalg.eigh(np.cov(matrix.T, ddof=0))
    eigenvectors *= np.sign(eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(6)])
    expected = (matrix - matrix.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    assert list(actual.vec_id) == list(range(900))
    assert list(actual) == [*df.columns[:2], "whitened", *df.columns[3:]]
    np.testing.assert_allclose(np.stack(actual.whitened), expected[:, :1:-1], atol=1e-6)
    np.testing.assert_allclose(
        [*whitening.variances, whitening.total_variance],
        [*variances[:1:-1], variances.sum()],
    )


def test_both_matrix_products_are_evenly_partitioned(spark):
    df = spark.range(0, 64 * 16, numPartitions=1).selectExpr(
        "array(id, id % 7) AS embedding"
    )
    [panel] = RowBlocks(df, blocking=BlockSettings(2 * 16, task_blocks=4)).panels(
        np.zeros(2)
    )
    num_tasks = panel.lanes**2
    assert num_tasks >= 16 and panel.partial_scatters().blocks.glom().map(
        len
    ).collect() == num_tasks * [1]
    assert max(panel.times(np.eye(2)).blocks.glom().map(len).collect()) <= 4
    panel.staggered().validate()


def test_drops_zero_variance_components(spark):
    low_rank_vectors = [[a, b, a + b, 0.1] for a, b in [(0, 0), (2, 0), (0, 2), (2, 2)]]
    actual = whitened_components(vectors_frame(spark, low_rank_vectors), 8).toPandas()
    assert (
        sorted(actual.component) == 4 * [1] + 4 * [2]
        and actual.identity_error.max() < 1e-12
    )
    assert sorted(set(actual.explained)) == pytest.approx([0.25, 0.75])


@pytest.mark.parametrize("vectors", [[], 3 * [[0.1, 0.7]]], ids=["none", "equal"])
def test_empty_or_zero_variance_input_returns_no_rows(spark, vectors):
    assert rows(whitened_components(vectors_frame(spark, vectors), 8)) == []


def test_rejects_mismatched_vector_dimensions(spark):
    with pytest.raises(InputError, match="from 1 to 2 entries"):
        RowBlocks(vectors_frame(spark, [[1.0], [1.0, 2.0]]))


def test_whitened_embeddings_have_identity_covariance(spark, corpus_dir, corpus):
    whitened = np.stack(jobs.whitened_embeddings(spark, corpus_dir).toPandas().whitened)
    assert len(whitened) == corpus["embeddings"].num_rows - 4
    np.testing.assert_allclose(np.cov(whitened.T, ddof=0), np.eye(64), atol=1e-10)
