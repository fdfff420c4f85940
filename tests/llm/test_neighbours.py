"""Test nearest-neighbour search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from coilwatch.functions.matrices import from_matrix
from coilwatch.llm import jobs, neighbours
from coilwatch.llm.binary_codes import Quantiser, unit_vectors
from coilwatch.llm.multi_index import MultiIndex
from coilwatch.llm.neighbours import CodeIndex, HashingSettings
from coilwatch.storage.scratch import Workspace
from tests.compare import rows


def brute_force_neighbours(
    vectors: dict[int, list[float]], queries: list[int], k: int
) -> dict[tuple[int, int], float]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    top_k_scores = {}
    for query in queries:
        scores = (
            (matrix * vectors[query]).sum(axis=1)
            / np.linalg.norm(matrix, axis=1)
            / np.linalg.norm(vectors[query])
        )
        order = [row for row in np.lexsort((ids, -scores)) if ids[row] != query]
        top_k_scores |= {(query, ids[row]): scores[row] for row in order[:k]}
    return top_k_scores


def recall(result: list[dict], expected: dict[tuple[int, int], float]) -> float:
    assert len(result) == len(expected)
    by_rank = sorted(result, key=lambda row: (row["query_id"], row["rank"]))
    assert by_rank == sorted(
        result, key=lambda row: (row["query_id"], -row["score"], row["vec_id"])
    )
    hits = [
        (row["score"], expected[pair])
        for row in result
        if (pair := (row["query_id"], row["vec_id"])) in expected
    ]
    np.testing.assert_allclose(*zip(*hits), atol=1e-14)
    return len(hits) / len(expected)


def test_recall_on_corpus_and_edge_case_vectors(spark, corpus_dir, corpus):
    valid = {
        row["vec_id"]: vector
        for row in corpus["embeddings"].to_pylist()
        if (vector := row["embedding"])
        and any(vector)
        and np.isfinite(np.array(vector, float)).all()
    }
    result = rows(jobs.nearest_embeddings(spark, corpus_dir))
    assert (
        recall(
            result,
            brute_force_neighbours(
                valid, [vec_id for vec_id in valid if vec_id % 50 == 0], 5
            ),
        )
        >= 0.95
    )
    assert sorted(row["vec_id"] for row in result if row["query_id"] == -300) == [
        -600,
        -550,
        -500,
        -450,
        -400,
    ]


def test_recall_across_pages_and_blocks_with_many_duplicates(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 1000)
    monkeypatch.setattr(neighbours, "TASK_CANDIDATES", 1000)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.1, 50, (3000, 1)) + 0.5
    matrix[2000:] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    records = [
        *vectors.items(),
        (None, vectors[0]),
        (10, vectors[10]),
        (20, [-1e9] * 24),
    ]
    records += [(4000, [1.0, 2.0]), (4010, [])]
    df = spark.createDataFrame(
        pa.table(list(map(list, zip(*records))), names=["vec_id", "embedding"])
    )
    index = CodeIndex(
        df, HashingSettings(bits=128, sample_rows=500, margin_bits=12, page_rows=250)
    )
    result = rows(index.search(df.where("vec_id % 10 = 0"), k=3))
    assert (
        recall(result, brute_force_neighbours(vectors, list(range(0, 3000, 10)), 3))
        >= 0.95
    )
    assert [row["vec_id"] for row in rows(index.misfits(df))] == [4000]
    assert (
        "1 vectors are left out" in caplog.text
        and "1 queries are left out" in caplog.text
    )


def test_search_on_clustered_vectors_scans_few_codes(spark, record_property):
    rng = np.random.default_rng(3)
    matrix = np.tile(rng.normal(size=(2000, 64)), (100, 1)) + rng.normal(
        0, 0.25, (200_000, 64)
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": from_matrix(matrix)})
    )
    index = CodeIndex(df)
    query_ids = np.arange(0, len(matrix), 997)
    normalised = unit_vectors(matrix)
    actual = {
        (row["query_id"], row["vec_id"])
        for row in rows(index.search(df.where("vec_id % 997 = 0")))
    }
    nearest = {
        query: np.argpartition(normalised @ -normalised[query], 6)[:6]
        for query in query_ids
    }
    expected = {
        (query, row) for query in query_ids for row in nearest[query] if row != query
    }
    scanned_fraction = index.examined / (len(query_ids) * len(matrix))
    record_property("share_examined", scanned_fraction)
    assert (
        len(actual & expected) >= 0.95 * len(expected) and 0 < scanned_fraction < 0.05
    )


def test_search_with_fewer_than_k_candidates_and_extreme_magnitudes(spark):
    df = spark.createDataFrame(
        pa.table({"vec_id": [1, 2], "embedding": [[1e300, 0.0], [-3e-300, 4e-300]]})
    )
    actual = sorted(tuple(row.values()) for row in rows(CodeIndex(df).search(df)))
    assert actual == [(1, 1, 2, pytest.approx(-0.6)), (2, 1, 1, pytest.approx(-0.6))]


@pytest.mark.parametrize(
    ("count", "margin"), [(1, 0), (1, 11), (4, 3), (30, 8), (5000, 0)]
)
def test_probing_finds_each_code_within_hamming_radius_once(spark, count, margin):
    rng = np.random.default_rng(1)
    bits = rng.random((2000, 128)) < rng.uniform(0, 0.6, (2000, 1))
    table = pa.table(
        {
            "id": np.arange(2000),
            "code": from_matrix(np.packbits(bits, axis=1).view(np.int64)),
        }
    )
    with Workspace(spark) as workspace:
        codes = workspace.table(spark.createDataFrame(table).coalesce(1), "codes")
        index = MultiIndex(codes, 128, workspace, page_rows=150)
        queries = index.with_radii(
            codes.where("id < 10").selectExpr("id AS query", "code", "id % 2 AS block"),
            count,
        )
        matches = index.within(queries.withColumn("radius", queries.radius + margin))
        matches = matches.selectExpr("id", "explode(queries) AS query").toPandas()
    for query in range(10):
        distances = (bits != bits[query]).sum(axis=1)
        radius = np.sort(distances)[:count].max() + margin
        assert sorted(matches.id[matches["query"] == query]) == list(
            np.flatnonzero(distances <= radius)
        )


def test_learned_rotation_has_lower_quantisation_error_than_random():
    rng = np.random.default_rng(2)
    rotation = np.linalg.qr(rng.normal(size=(8, 8))).Q
    vectors = (
        rng.choice([-1.0, 1.0], (1000, 8)) + rng.normal(0, 0.1, (1000, 8))
    ) @ rotation
    projected = unit_vectors(vectors) @ Quantiser.fit(vectors, 64, seed=0).projection
    assert np.abs(projected).mean() > 1.05 * np.abs(unit_vectors(vectors)).mean()
