"""Tests for physical plan structure, which determines whether a job scales."""

import re

import pytest

from coilwatch.plans import captures, custom, evaluation, gas, telemetry, waveforms


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(job) -> str:
        job(spark, data_dir).explain()
        plan = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
        return plan

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_all_rolling_features_share_one_window_and_one_sort(plan_of):
    plan = plan_of(telemetry.operational_feature_table)
    assert plan.count("Window [") == plan.count("Sort [") == 1 and "Python" not in plan


def test_unused_rolling_features_and_their_columns_are_pruned(plan_of):
    assert "hufl" not in plan_of(telemetry.rolling_oil_temperature)


@pytest.mark.parametrize(
    "job",
    [
        telemetry.maintenance_labels,
        telemetry.stratified_reading_split,
        captures.capture_path_tags,
    ],
)
def test_labels_and_splits_do_not_shuffle(plan_of, job):
    plan = plan_of(job)
    assert count_shuffles(plan) == 0 and "content" not in plan


@pytest.mark.parametrize(
    "job",
    [
        waveforms.waveform_statistics,
        waveforms.waveform_time_domain,
        waveforms.waveform_cross_phase,
        custom.custom_declared_statistics,
        gas.gas_fault_profile,
        evaluation.fault_confusion_matrix,
    ],
)
def test_jobs_without_fourier_transforms_use_no_python_udfs(plan_of, job):
    assert not re.search("Python|InArrow|InPandas", plan_of(job))


def test_capture_features_use_one_parse_and_one_arrow_eval(plan_of):
    plan = plan_of(waveforms.capture_feature_table)
    assert (
        plan.count("regexp_extract_all(content") == plan.count("ArrowEvalPython") == 1
    )
