"""Tests for batched computation of rolling features."""

import random
from datetime import datetime
from functools import partial

import pytest

from coilwatch.models.datasets import maintenance_features
from coilwatch.operators import ordered, telemetry
from coilwatch.operators.frames import records

SCHEMA = """reading_id BIGINT, dataset_name STRING, read_at TIMESTAMP_NTZ, hufl DOUBLE, hull DOUBLE, mufl DOUBLE,
    mull DOUBLE, lufl DOUBLE, lull DOUBLE, ot DOUBLE, anomaly_score DOUBLE"""


@pytest.fixture
def readings(spark):
    """Build long, short and null-named series, with scattered nulls, a constant run and an all-null run."""
    rng, rows = random.Random(0), []
    for key in range(900):
        measures = [None if rng.random() < 0.02 else rng.random() for _ in range(8)]
        measures = {3: [0.1] * 8, 5: [None] * 8}.get(key // 40, measures)
        name = "long" if key < 830 else "short" if key < 840 else None
        rows.append(
            (
                key,
                name,
                None if key % 97 == 0 else datetime(2020, 1, 1 + key // 50),
                *measures,
            )
        )
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize(("frame_rows", "block_rows"), [(1, None), (24, 200)])
def test_batched_features_exactly_match_window_functions(
    spark, readings, monkeypatch, frame_rows, block_rows
):
    def compute_features(batched: bool) -> list[dict]:
        return records(
            telemetry.with_rolling_features(readings, frame_rows, batched).orderBy(
                "reading_id"
            )
        )

    expected = compute_features(batched=False)
    monkeypatch.setattr(
        telemetry,
        "trailing_batches",
        partial(ordered.trailing_batches, block_rows=block_rows),
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        assert compute_features(batched=True) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_maintenance_features_plan_has_no_window_operator(readings, capsys):
    maintenance_features(readings, score_anomalies=False).explain()
    assert "Window" not in capsys.readouterr().out
