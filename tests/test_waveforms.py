import math

import numpy as np
import pandas as pd
import pytest

from coilwatch.operators import waveform
from coilwatch.operators.frames import create_local_df
from coilwatch.plans import captures_sql, waveforms
from coilwatch.storage.store import Store
from tests import brute_force
from tests.compare import assert_same, rows

FEATURE_NAMES = waveform.feature_names()
CAPTURE_SCHEMA = "id INT, a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, c ARRAY<DOUBLE>"


@pytest.fixture(scope="module")
def expected(tables) -> dict[str, dict]:
    features_by_path = {
        row["file_path"]: brute_force.file_features(row["content"])
        for row in tables["capture_files"].to_pylist()
    }
    return {path: features for path, features in features_by_path.items() if features}


@pytest.fixture(scope="module")
def expected_table(expected, sql) -> list[dict]:
    labels = sql(f"SELECT * EXCLUDE (file_size) FROM ({captures_sql.REGISTRY})")
    return [
        row | expected[row["file_path"]]
        for row in labels
        if row["file_path"] in expected
    ]


def to_nullable_records(pdf: pd.DataFrame) -> list[dict]:
    return pdf.astype(object).where(pdf.notna(), None).to_dict("records")


def test_feature_table_has_all_183_features(spark, data_dir, expected_table):
    assert len(FEATURE_NAMES) == 183
    assert_same(
        waveforms.capture_feature_table(spark, data_dir), expected_table, "file_path"
    )


@pytest.mark.parametrize(
    "job",
    [
        waveforms.waveform_envelope,
        waveforms.waveform_harmonics,
        waveforms.waveform_spectral_shape,
        waveforms.waveform_transient_indicators,
    ],
)
def test_per_phase_features_match_reference(spark, data_dir, expected, job):
    actual_df = job(spark, data_dir)
    expected_rows = [
        {"file_path": path, "phase": phase}
        | {name: features[f"{phase}_{name}"] for name in actual_df.columns[2:]}
        for path, features in expected.items()
        for phase in "abc"
    ]
    assert_same(actual_df, expected_rows, "file_path phase")


def test_spectrum_matches_reference_dft(spark, data_dir, tables, expected):
    spectra = (
        waveforms.waveform_spectrum(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("bin")
    )
    content_by_path = {
        row["file_path"]: row["content"] for row in tables["capture_files"].to_pylist()
    }
    assert set(spectra.file_path) == set(expected)
    for path, capture in spectra.groupby("file_path"):
        for phase, signal in zip(
            "abc", brute_force.parse_valid_samples(content_by_path[path])[:, 1:].T
        ):
            bins = np.arange(len(signal) // 2)
            magnitudes = abs(brute_force.fourier(signal)[: len(signal) // 2])
            actual = (
                capture.loc[
                    capture.phase == phase, ["bin", "frequency", "magnitude", "power"]
                ]
                .to_numpy()
                .T
            )
            np.testing.assert_allclose(
                actual,
                [
                    bins,
                    bins * 10_000 / len(signal),
                    magnitudes,
                    magnitudes**2 / len(signal),
                ],
                atol=1e-9,
            )


def test_features_match_closed_form_values_with_custom_settings(spark):
    angle = np.arange(200) * math.tau / 200
    balanced = [np.sin(angle - phase * math.tau / 3).tolist() for phase in range(3)]
    distorted = [
        (np.sin(angle) + 0.2 * np.sin(2 * angle)).tolist(),
        [0.0] * 200,
        [0.0] * 200,
    ]
    captures_df = create_local_df(
        spark, [(0, *balanced), (1, *distorted)], CAPTURE_SCHEMA
    )
    settings = waveform.FeatureSettings(statistical=False, bands=((0, 50), (50, 150)))
    balanced_row, distorted_row = sorted(
        rows(waveform.capture_features(captures_df, ["id"], settings=settings)),
        key=lambda r: r["id"],
    )
    assert len(balanced_row) - 1 == 183 - 45 - 12
    expected_values = {
        "a_td_envelope_mean": 1,
        "a_td_crest_factor": math.sqrt(2),
        "zero_seq_rms": 0.5,
        "negative_seq_ratio": 0,
    }
    assert {name: balanced_row[name] for name in expected_values} == pytest.approx(
        expected_values
    )
    expected_values = {
        "a_freq_fundamental_mag": 100,
        "a_freq_thd": 0.2,
        "a_freq_band_0_power": 50,
        "a_freq_band_1_power": 52,
    }
    expected_values |= {
        "b_freq_thd": 0,
        "ab_correlation": 0,
        "b_freq_spectral_rolloff": 0,
    }
    assert {name: distorted_row[name] for name in expected_values} == pytest.approx(
        expected_values
    )


def test_duplicate_captures_produce_identical_features(spark):
    phases = np.random.default_rng(0).normal(size=(3, 726)).tolist()
    duplicates_df = create_local_df(
        spark, [(capture_id, *phases) for capture_id in range(3)], CAPTURE_SCHEMA
    ).coalesce(1)
    assert (
        waveform.capture_features(duplicates_df, ["id"])
        .drop("id")
        .toPandas()
        .nunique()
        .max()
        == 1
    )


def test_fault_class_signatures(spark, data_dir, expected_table):
    group_cols = ["transformer_type", "fault_class"]
    melted_pdf = (
        pd.DataFrame(expected_table)
        .melt(group_cols, FEATURE_NAMES, "feature")
        .astype({"value": float})
    )
    stats = melted_pdf.groupby([*group_cols, "feature"]).value.agg(
        ["size", "count", "mean", "std", "min", "max"]
    )
    stats = stats.assign(captures=stats["size"], missing=stats["size"] - stats["count"])
    expected_rows = to_nullable_records(
        stats.drop(columns=["size", "count"]).reset_index()
    )
    assert_same(
        waveforms.fault_class_signatures(spark, data_dir),
        expected_rows,
        "transformer_type fault_class feature",
    )


def test_variance_filter(spark, data_dir, expected_table):
    features = pd.DataFrame(expected_table)[FEATURE_NAMES].astype(float)
    variance = features.fillna(features.mean()).var(ddof=0)
    verdict = np.select(
        [features.max() - features.min() < 1e-9, variance > 0.01],
        ["constant", "kept"],
        "low_variance",
    )
    expected_pdf = pd.DataFrame(
        {
            "feature": FEATURE_NAMES,
            "missing": features.isna().sum(),
            "variance": variance,
            "verdict": verdict,
        }
    )
    assert_same(
        waveforms.feature_variance_filter(spark, data_dir),
        to_nullable_records(expected_pdf),
        "feature",
    )


def test_anova_ranking(spark, data_dir, expected_table):
    pdf = pd.DataFrame(expected_table)
    features = pdf[FEATURE_NAMES].astype(float).pipe(lambda df: df.fillna(df.median()))
    class_means = features.groupby(pdf.fault_class).transform("mean")
    num_classes = pdf.fault_class.nunique()
    ss_between = ((class_means - features.mean()) ** 2).sum()
    ss_within = ((features - class_means) ** 2).sum()
    expected_scores = (ss_between / (num_classes - 1)) / (
        ss_within / (len(features) - num_classes)
    )

    ranking = (
        waveforms.feature_anova_ranking(spark, data_dir).toPandas().sort_values("rank")
    )
    np.testing.assert_allclose(
        ranking.f_score, expected_scores[ranking.feature], rtol=1e-8
    )
    assert (
        ranking.f_score.is_monotonic_decreasing
        and list(ranking.selected) == [True] * 50 + [False] * 133
    )


def test_mutual_information_ranking(spark, data_dir, expected_table, tmp_path):
    ranking = (
        waveforms.feature_mutual_information(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values("rank")
    )
    pdf = pd.DataFrame(expected_table)
    rng = np.random.default_rng(0)
    features = pdf[FEATURE_NAMES].astype(float).pipe(lambda df: df.fillna(df.mean()))
    assert set(ranking.feature) == set(features.columns[features.var(ddof=0) > 0.01])
    jittered = features / features.std() + 1e-10 * rng.normal(size=features.shape)
    expected_scores = [
        brute_force.mutual_information(jittered[name].values, pdf.fault_class.values)
        for name in ranking.feature
    ]
    np.testing.assert_allclose(
        ranking.score, expected_scores, atol=4 / math.sqrt(len(pdf))
    )
    top_ten = Store(spark, str(tmp_path)).read_document("selection")["top_ten"]
    assert [row["feature"] for row in top_ten] == list(ranking.feature[:10])
