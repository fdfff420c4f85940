"""Check the invariants of sampling and approximation jobs, whose exact output is unspecified."""

import math

import numpy as np
import pandas as pd
import pytest

from coilwatch.operators import evaluation as metrics
from coilwatch.operators import telemetry as operators
from coilwatch.operators.frames import create_local_df
from coilwatch.operators.telemetry import MEASURES, USEFUL_LOADS
from coilwatch.plans import (
    captures,
    captures_sql,
    evaluation,
    evaluation_sql,
    telemetry,
    telemetry_sql,
)
from coilwatch.storage.store import Store
from tests.compare import assert_same, rows


@pytest.fixture(scope="module")
def readings(tables) -> pd.DataFrame:
    return (
        tables["telemetry_readings"]
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
        .set_index("reading_id")
    )


def is_near_quantile(estimate: float, values: np.ndarray, quantile: float) -> bool:
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    low = math.floor((quantile - 0.001) * last_index) - 1
    high = math.ceil((quantile + 0.001) * last_index) + 1
    return (
        sorted_values[max(low, 0)] <= estimate <= sorted_values[min(high, last_index)]
    )


def test_approx_load_thresholds_are_within_tolerance(spark, data_dir, readings):
    result = rows(telemetry.approx_load_thresholds(spark, data_dir))
    assert sorted(row["dataset_name"] for row in result) == sorted(
        {"", *readings.dataset_name}
    )
    for row in result:
        subset = (
            readings
            if row["scope"] == "all"
            else readings[readings.dataset_name == row["dataset_name"]]
        )
        loads = subset[list(USEFUL_LOADS)].melt().value.dropna().to_numpy()
        assert row["pooled_values"] == len(loads)
        for name, quantile in (("medium_load_min", 0.333), ("high_load_min", 0.667)):
            assert (
                is_near_quantile(row[name], loads, quantile)
                if len(loads)
                else row[name] is None
            )


def test_approx_median_imputation_fills_only_missing_values(
    spark, data_dir, readings, tmp_path
):
    result = telemetry.approx_median_imputation(spark, data_dir, str(tmp_path))
    fill_values = Store(spark, str(tmp_path)).read_document("fill_values")
    measures = readings[list(MEASURES)]
    assert all(
        is_near_quantile(fill_values[name], measures[name].dropna(), 0.5)
        for name in MEASURES
    )
    expected = measures.fillna(fill_values).assign(filled=measures.isna().sum(axis=1))
    assert_same(result, expected.reset_index().to_dict("records"), "reading_id")


def test_compact_roc_points_are_exact(spark, data_dir, sql):
    aucs = {
        r["model_name"]: r["roc_auc"]
        for r in sql(evaluation_sql.BINARY_METRICS)
        if r["roc_auc"] is not None
    }
    exact_points = {
        (row["model_name"], row["threshold"]): row
        for row in sql(evaluation_sql.SCORE_CURVES)
    }
    points = rows(evaluation.approx_roc_curve(spark, data_dir))
    assert {
        row["model_name"]
        for row in points
        if row["recall"] == row["false_positive_rate"] == 1
    } == set(aucs)
    for row in points:
        expected = exact_points[row["model_name"], row["threshold"]]
        assert (row["recall"], row["false_positive_rate"]) == (
            expected["recall"],
            expected["false_positive_rate"],
        )
        assert row["roc_auc"] == pytest.approx(aucs[row["model_name"]], abs=0.001)


def test_compact_roc_limits_points_and_preserves_auc_with_tied_scores(spark):
    scores_df = spark.range(30_000).selectExpr(
        "'m' AS model",
        "int(id % 2) AS label",
        "IF(id % 3 = 0, 0.5D, pmod(hash(id), 100000) / 150000 + id % 2 / 3) AS probability",
    )
    points = rows(metrics.compact_roc_curve(scores_df, ["model"]))
    scores_pdf = scores_df.toPandas()
    expected_auc = (
        scores_pdf.probability.rank()[scores_pdf.label == 1].mean() - 15_001 / 2
    ) / 15_000
    assert len(points) <= 1000 and points[0]["roc_auc"] == pytest.approx(
        expected_auc, abs=0.001
    )


def test_stratified_reading_split(spark, data_dir, sql):
    split = telemetry.stratified_reading_split(spark, data_dir).toPandas()
    labels = sql(
        f"SELECT reading_id, maintenance_needed FROM ({telemetry_sql.MAINTENANCE_LABELS})"
    )
    assert_same(split.drop(columns="split").to_dict("records"), labels, "reading_id")
    sizes = split.split.value_counts()
    test_size = math.ceil(len(split) / 5)
    assert (sizes["test"], sizes["validation"]) == (
        test_size,
        math.ceil((len(split) - test_size) / 4),
    )
    positive_counts = split.groupby("split").maintenance_needed.sum()
    assert (abs(positive_counts - sizes * split.maintenance_needed.mean()) <= 1).all()


@pytest.mark.parametrize("per_class", [6, None])
def test_balanced_sample(spark, data_dir, sql, per_class):
    sample = captures.balanced_capture_sample(spark, data_dir, per_class).toPandas()
    registry = pd.DataFrame(sql(captures_sql.REGISTRY))
    assert sorted(sample.file_path) == sorted(registry.file_path)
    for name, size in registry.fault_class.value_counts().items():
        class_rows = sample[sample.fault_class == name]
        assert set(class_rows.class_size) == {size} and class_rows.drawn.sum() == min(
            size, per_class or size
        )


def test_stratified_folds_are_balanced_per_class(spark, data_dir, sql):
    folds = captures.stratified_capture_folds(spark, data_dir).toPandas()
    expected = sql(
        f"{captures_sql.WITH_CAPTURES} SELECT file_path, fault_class FROM registry NATURAL JOIN usable"
    )
    assert_same(folds.drop(columns="fold").to_dict("records"), expected, "file_path")
    sizes = pd.crosstab(folds.fault_class, folds.fold)
    assert list(sizes.columns) == list(range(5)) and np.ptp(
        sizes.to_numpy(), axis=1
    ).max() <= 1 >= np.ptp(sizes.sum())


def test_maintenance_labels_at_threshold_boundaries(spark):
    cases = [
        (30.0, 0.0, "low"),
        (30.5, 0.0, "low"),
        (40.5, 0.0, "low"),
        (26.0, 0.0, "high"),
    ]
    cases += [(None, 0.96, "high"), (0.0, 0.92, "low")]
    readings_df = create_local_df(
        spark, cases, "ot DOUBLE, anomaly_score DOUBLE, load_pattern STRING"
    )
    labelled = rows(
        operators.with_maintenance_labels(
            readings_df, temperature_threshold=30, anomaly_threshold=0.95
        )
    )
    actual = [
        (row["urgency_level"], row["maintenance_needed"], row["predicted_failure_days"])
        for row in labelled
    ]
    assert actual == [
        (0, 0, 999),
        (2, 1, 69),
        (3, 1, 59),
        (1, 1, 999),
        (2, 1, 999),
        (2, 1, 999),
    ]


def test_rolling_window_size_is_configurable(spark):
    readings_df = spark.range(1, 6).selectExpr(
        "id AS reading_id",
        "'s' AS dataset_name",
        "CAST(NULL AS TIMESTAMP_NTZ) AS read_at",
        *(f"double(id) AS {measure}" for measure in MEASURES),
    )
    rolling = sorted(
        rows(operators.with_rolling_features(readings_df, frame_rows=3)),
        key=lambda row: row["reading_id"],
    )
    actual = [
        (row["ot_mean_24h"], row["ot_std_24h"], row["ot_trend_24h"]) for row in rolling
    ]
    assert actual == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (2, 1, 2), (3, 1, 2)]
