"""Test quality metrics against brute force, filter decisions against labels, and the robust fit on known data."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from coilwatch.llm import jobs, robust_covariance
from coilwatch.llm.quality import evaluate_quality, filter_by_quality
from coilwatch.llm.robust_covariance import (
    blend_fits,
    chi_square_quantile,
    chi_square_cdf,
    fit_groups,
    with_distance,
)
from coilwatch.storage.scratch import Workspace
from tests.compare import assert_same, rows
from tests.llm.made_up import documents, generate_text, split_words


def counted(text: str) -> dict:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_counts_are_exact_and_filter_decisions_match_labels(
    spark, corpus_dir, corpus, texts
):
    result = jobs.quality_verdicts(spark, corpus_dir)
    expected = [
        {"doc_id": doc_id, **counted(text or "")} for doc_id, text in texts.items()
    ]
    assert_same(result.drop("kept", "distance"), expected, "doc_id")

    result_pdf = result.toPandas()
    assert not (result_pdf.kept & result_pdf.base_failed).any()
    labelled = result_pdf[~result_pdf.base_failed].merge(
        corpus["labels"].select(["doc_id", "quality"]).to_pandas()
    )
    assert (
        labelled.kept[labelled.quality == 1].mean() >= 0.99
        and labelled.kept[labelled.quality == 0].mean() <= 0.1
    )


def test_baseline_is_fitted_per_group_and_not_skewed_by_duplicates(spark):
    def generate_markup(seed: int) -> str:
        return generate_text(seed, 80 + seed % 100).upper().replace(" ", " ## ")

    inliers = [
        (index, generate_text(index, 80 + index), "en", None) for index in range(60)
    ]
    inliers += [
        (index, generate_markup(index), None, "markup") for index in range(100, 160)
    ]
    inliers += [
        (200, generate_text(200, 90), "en", "tiny"),
        (None, generate_text(201, 90), "en", None),
        (5, generate_text(5, 85), "en", None),
    ]
    outliers = [
        (300, generate_text(300, 80), None, "markup"),
        (301, generate_markup(301), "en", "tiny"),
        (5, generate_markup(5), "en", None),
    ]
    outliers += [
        (index, generate_markup(302), "en", None) for index in range(400, 600)
    ] + [(None, None, None, None)]
    df = documents(spark, inliers + outliers)
    filtered_df = filter_by_quality(df)
    assert filtered_df.columns == df.columns and Counter(
        tuple(row.values())[:4] for row in rows(filtered_df)
    ) == Counter(inliers)


@pytest.mark.parametrize("good", [8, 45])
def test_rejects_low_quality_document_in_small_corpus(spark, good):
    noisy_text = generate_text(0, 90).upper().replace(" ", " ## ")
    df = documents(
        spark,
        [(index, generate_text(index, 80 + index)) for index in range(good)]
        + [(-1, noisy_text)],
    )
    assert [row["doc_id"] for row in rows(evaluate_quality(df)) if not row["kept"]] == [
        -1
    ]


def test_blended_fits_match_sort_based_concentration_steps(spark, monkeypatch, caplog):
    monkeypatch.setattr(robust_covariance, "BINS_PER_LOG_UNIT", 10**9)
    monkeypatch.setattr(robust_covariance, "MAX_STEPS", 3)
    monkeypatch.setattr(robust_covariance, "TOLERANCE", -9)
    groups = np.random.default_rng(1).standard_t(3, (2, 50, 2)) * [5, 9] + [
        [[0, 0]],
        [[20, 7]],
    ]
    expected = []
    for points in groups:
        q1, centre, q3 = np.quantile(np.rint(points * 8) / 8, [0.25, 0.5, 0.75], axis=0)
        covariance = np.diag(((q3 - q1) / 1.349) ** 2 + 1)
        for _ in range(3):
            distances = (
                (points - centre) @ np.linalg.inv(covariance) * (points - centre)
            ).sum(axis=1)
            nearest = points[np.argsort(distances)[:30]]
            consistency_factor = 0.6 / chi_square_cdf(chi_square_quantile(0.6, 2), 4)
            centre = nearest.mean(axis=0)
            covariance = consistency_factor * np.cov(nearest.T, ddof=0) + np.eye(2)
        expected.append((centre, covariance))

    table = pa.table(
        {"group": np.arange(100) // 50, **dict(zip("ab", np.vstack(groups).T.copy()))}
    )
    with Workspace(spark) as workspace:
        fits = fit_groups(spark.createDataFrame(table), list("ab"), 0.6, workspace)
        [actual] = rows(
            blend_fits(
                fits.selectExpr(
                    "* EXCEPT (group)", "0 AS group", "0.25D + group / 2 AS share"
                ),
                2,
            )
        )
    (mean_0, cov_0), (mean_1, cov_1) = expected
    cholesky = np.array([[actual["l_0_0"], 0], [actual["l_1_0"], actual["l_1_1"]]])
    np.testing.assert_allclose(
        [actual["m_0"], actual["m_1"]], (mean_0 + 3 * mean_1) / 4
    )
    np.testing.assert_allclose(
        cholesky @ cholesky.T,
        (cov_0 + 3 * cov_1) / 4 + np.outer(*2 * [mean_0 - mean_1]) * 3 / 16,
    )
    assert "2 groups have not converged after 3 steps" in caplog.text


def test_robust_fit_ignores_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 270, 0], [270, 225, 0], [0, 0, 100]])
    points = rng.multivariate_normal([10, -20, 5], covariance, 6000)
    # The shift is only two standard deviations in each of two coordinates, but runs against their correlation.
    points[:700] += [40, -30, 0]
    table = pa.table(
        {"group": np.arange(6000) // 3000, **dict(zip("abc", points.T.copy()))}
    )
    with Workspace(spark) as workspace:
        df = workspace.table(spark.createDataFrame(table), "points")
        fits = fit_groups(df, list("abc"), 0.6, workspace)
        scored_pdf = (
            with_distance(df, fits, list("abc"))
            .toPandas()
            .merge(table.to_pandas(), how="right")
        )

    for group in (0, 1):
        group_pdf = scored_pdf[scored_pdf.group == group]
        fit = group_pdf.iloc[0]
        centre = np.array([fit[f"m_{i}"] for i in range(3)])
        cholesky = np.array(
            [[fit[f"l_{i}_{j}"] if j <= i else 0 for j in range(3)] for i in range(3)]
        )
        whitened = np.linalg.solve(
            cholesky, (group_pdf[list("abc")].to_numpy() - centre).T
        )
        np.testing.assert_allclose(
            group_pdf.squared_distance, (whitened**2).sum(axis=0)
        )
        np.testing.assert_allclose(centre, [10, -20, 5], atol=2.5)
    np.testing.assert_allclose(cholesky @ cholesky.T, covariance, rtol=0.2, atol=20)
    is_outlier = scored_pdf.squared_distance > chi_square_quantile(0.999, 3)
    assert is_outlier[:700].all() and is_outlier[700:].mean() < 0.01


def test_chi_square_quantiles_match_reference_tables():
    assert [
        chi_square_quantile(*args) for args in ((0.95, 1), (0.5, 6), (0.999, 7))
    ] == pytest.approx([3.841, 5.348, 24.322], abs=1e-3)
