"""Check cross-entropy differences against a brute-force reference and toxicity grades on held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from coilwatch.llm import jobs, ordinal
from coilwatch.llm.language_models import NgramSettings, cross_entropy_difference
from coilwatch.llm.ordinal import SparseRows, fit_ordinal
from coilwatch.llm.toxicity import SeverityModel, TrainingSettings, fit_severity_model
from coilwatch.operators.frames import create_local_df
from coilwatch.storage.store import Store
from tests.compare import rows
from tests.llm.made_up import documents, generate_text


def assign_fold(ids: list[int], settings: NgramSettings) -> int:
    return xxhash.xxh3_64_intdigest(np.array(ids, "<u4").tobytes()) % settings.folds


def make_ngram_loss_fn(
    corpus: list[list[int]], scale: float, settings: NgramSettings, vocabulary_size: int
):
    """Return a function that computes cross-entropy, in bits per token, under an n-gram model of the corpus."""

    def extract_ngrams(ids: list[int]) -> list[tuple]:
        padded = [None] * (settings.order - 1) + ids
        return [
            tuple(padded[start : start + settings.order]) for start in range(len(ids))
        ]

    suffixes = [
        ngram[start:]
        for ids in corpus
        for ngram in extract_ngrams(ids)
        for start in range(settings.order)
    ]
    counts = Counter(suffixes)
    context_counts = Counter(suffix[:-1] for suffix in suffixes)

    def estimate_probability(ngram: tuple) -> float:
        backoff = (
            estimate_probability(ngram[1:]) if len(ngram) > 1 else 1 / vocabulary_size
        )
        return (scale * counts[ngram] + settings.prior * backoff) / (
            scale * context_counts[ngram[:-1]] + settings.prior
        )

    return lambda ids: (
        -sum(math.log2(estimate_probability(ngram)) for ngram in extract_ngrams(ids))
        / len(ids)
        if ids
        else None
    )


@pytest.mark.parametrize(
    "settings",
    [NgramSettings(3, 5.0, 60, folds=3), NgramSettings(1, 50.0, 0), NgramSettings()],
)
def test_losses_match_brute_force_with_broadcast_or_join(
    spark, vocabulary, encode, settings
):
    docs = [(index, generate_text(index % 30, index)) for index in range(40)]
    docs += [
        (41, None),
        (None, "the cat sat"),
        (7, generate_text(7, 7)),
        (42, "the dog sat on the mat " * 50),
    ]
    target_texts = [
        "the cat sat on the mat",
        None,
        "words unknown to the corpus",
        generate_text(3, 20),
    ]
    target_df = documents(spark, [(None, text) for text in target_texts])
    result = rows(
        cross_entropy_difference(
            documents(spark, docs), target_df, vocabulary, settings
        )
    )

    corpora = [
        [encode(text) for text in texts]
        for texts in (target_texts, [text for _, text in docs])
    ]
    models = []
    for fold in range(settings.folds):
        train_sets = [
            [ids for ids in corpus if assign_fold(ids, settings) != fold]
            for corpus in corpora
        ]
        scales = [1, sum(map(len, train_sets[0])) / sum(map(len, train_sets[1]))]
        models.append(
            [
                make_ngram_loss_fn(corpus, scale, settings, vocabulary.size)
                for corpus, scale in zip(train_sets, scales)
            ]
        )
    assert Counter(row["doc_id"] for row in result) == Counter(
        doc_id for doc_id, _ in docs
    )
    for row in result:
        ids = encode(dict(docs)[row["doc_id"]])
        losses = [model(ids) for model in models[assign_fold(ids, settings)]]
        expected = [len(ids), *losses, losses[0] - losses[1] if ids else None]
        assert list(row.values())[1:] == pytest.approx(expected)


def test_low_quality_documents_are_least_similar_to_target(spark, corpus_dir, corpus):
    scored = jobs.target_likeness(spark, corpus_dir).toPandas()
    assert len(scored) == corpus["documents"].num_rows and list(
        scored.score.isna()
    ) == list(scored.n_tokens == 0)
    labelled = scored.merge(
        corpus["labels"].select(["doc_id", "quality"]).to_pandas(), how="left"
    )
    assert labelled.score[labelled.quality == 0].median() > labelled.score[
        labelled.quality.isna()
    ].quantile(0.75)


def test_target_membership_does_not_leak_into_scores(spark, supplied, vocabulary):
    df = spark.read.parquet(f"{supplied}/sf0.1/documents.parquet").repartition(4)
    high_quality_df = spark.read.parquet(f"{supplied}/sf0.1/labels.parquet").where(
        "quality = 1"
    )
    high_quality_df = high_quality_df.selectExpr(
        "doc_id", "xxhash64(doc_id) > 0 AS seen"
    )
    scored = cross_entropy_difference(
        df, df.join(high_quality_df.where("seen"), "doc_id"), vocabulary
    )
    scored = scored.join(high_quality_df, "doc_id").toPandas()
    assert (
        0.45
        < np.less.outer(
            *(scored.score[mask].to_numpy() for mask in (scored.seen, ~scored.seen))
        ).mean()
        < 0.55
    )


def test_empty_target_gives_zero_scores(spark, vocabulary):
    df = documents(spark, [(1, "a b c"), (2, generate_text(2, 30))])
    assert [
        row["score"]
        for row in rows(cross_entropy_difference(df, df.limit(0), vocabulary))
    ] == [0, 0]


def test_ordinal_fit_reaches_local_minimum_or_logs_non_convergence(monkeypatch, caplog):
    rng = np.random.default_rng(1)
    matrix = rng.random((400, 5)) * (rng.random((400, 5)) < 0.4)
    l1 = rng.random(5)
    l2 = rng.random(5)
    grades = np.searchsorted(
        [0.5, 1.5, 3], matrix @ [3, -2, 1, 0, 2] + rng.logistic(size=400)
    )

    def loss(params: np.ndarray) -> float:
        weights = params[:5]
        cutpoints = np.array([-np.inf, *params[5:], np.inf])
        upper_cdf, lower_cdf = (
            1 / (1 + np.exp(matrix @ weights - cutpoints[grades + shift]))
            for shift in (1, 0)
        )
        return -np.log(upper_cdf - lower_cdf).sum() + l1 @ weights + l2 @ weights**2 / 2

    features = SparseRows(len(matrix), *matrix.nonzero(), matrix[matrix.nonzero()])
    fitted = np.concatenate(fit_ordinal(features, grades, l1, l2))
    perturbed = [fitted + sign * step for step in 0.01 * np.eye(8) for sign in (1, -1)]
    assert (
        all(
            loss(params) > loss(fitted) for params in perturbed if params[:5].min() >= 0
        )
        and not caplog.text
    )
    monkeypatch.setattr(ordinal, "MAX_ITERATIONS", 3)
    fit_ordinal(features, grades, l1, l2)
    assert "not converged after 3" in caplog.text


def test_predictive_terms_are_not_truncated(spark):
    # Use hex numbers as synthetic toxic terms, since thousands are needed.
    toxic_terms = " ".join(f"{number:04x}" for number in range(5000))
    df = documents(
        spark,
        [
            (index, f"{generate_text(index, 30)} {toxic_terms * (index < 5)}")
            for index in range(40)
        ],
    )
    model = fit_severity_model(df, df.selectExpr("doc_id", "int(doc_id < 5) AS grade"))
    assert len(model.terms) >= 5000


@pytest.mark.parametrize(("grade", "expected"), [("NULL", 0), ("2", 2)])
def test_severity_is_constant_with_no_labels_or_single_grade(spark, grade, expected):
    df = documents(spark, [(index, generate_text(index, 30)) for index in range(3)])
    model = fit_severity_model(df, df.selectExpr("doc_id", f"{grade} AS grade"))
    assert {
        (row["severity"], row["expected_severity"]) for row in rows(model.score(df))
    } == {(expected, expected)}


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, 0.0, 1.0, 3.5])
    cutpoints = np.array([1.0, 2.5, 3.0])
    matrix = rng.random((20_000, 4)) * (rng.random((20_000, 4)) < 0.5)
    grades = np.searchsorted(
        cutpoints, matrix @ weights + rng.logistic(size=len(matrix))
    )
    features = SparseRows(len(matrix), *matrix.nonzero(), matrix[matrix.nonzero()])
    fitted = fit_ordinal(features, grades, np.zeros(4), np.zeros(4))
    np.testing.assert_allclose(
        np.concatenate(fitted), [*weights, *cutpoints], atol=0.15
    )


def test_severity_model_round_trips_and_classifies_four_grades(spark, tmp_path):
    # Synthetic toxic terms, keyed by severity grade.
    toxic_terms = {0: "", 1: "Dullard!", 2: "blockhead", 5: "VILLAIN,"}
    rng = random.Random(0)
    grades = {index: rng.choice([0, 0, 0, 1, 2, 5]) for index in range(600)}
    docs = [
        (
            i,
            f"{generate_text(i, 30)} {toxic_terms[grade]} {generate_text(-i, 20)} {toxic_terms[grade]}",
        )
        for i, grade in grades.items()
    ]
    df = documents(
        spark,
        [*docs, docs[0], (None, None), (700, ""), (701, generate_text(1, 30_000))],
    )
    inflected_df = documents(
        spark, [(0, f"{generate_text(0, 40)} villains, villainous villainy")]
    )
    labels = [
        *list(grades.items())[:450],
        (3, None),
        (None, 1),
        (999, 2),
        (4, -1),
        (5, 0),
    ]
    labels = create_local_df(spark, labels, "doc_id BIGINT, grade INT")

    model = fit_severity_model(df, labels, TrainingSettings(max_examples=400))
    store = Store(spark, str(tmp_path))
    model.save(store)
    assert (
        SeverityModel.load(store) == model
        and model.grades == [0, 1, 2, 5]
        and model.cuts == sorted(model.cuts)
    )
    scored = model.score(df).toPandas()
    held_out = scored[scored.doc_id.between(450, 599)]
    y_true = held_out.doc_id.map(grades)
    assert (held_out.severity == y_true).mean() > 0.95 and (
        held_out.expected_severity - y_true
    ).abs().mean() < 0.2
    assert len(scored) == 604 and not scored.toxic[~scored.doc_id.between(0, 599)].any()
    assert model.score(inflected_df).first().toxic


def test_detects_held_out_toxic_documents(spark, supplied, tmp_path):
    labels_df = spark.read.parquet(f"{supplied}/sf0.1/labels.parquet")
    labels_df.where("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        supplied / "sf0.1" / "documents.parquet"
    )
    ground_truth = (
        labels_df.where("doc_id % 3 = 0")
        .selectExpr("doc_id", "toxic = 1 AS truth")
        .toPandas()
    )
    scored = jobs.toxicity_severity(spark, str(tmp_path)).toPandas().merge(ground_truth)
    assert (
        scored.toxic[scored.truth].mean() > 0.9
        and scored.toxic[~scored.truth].mean() < 0.01
    )
    assert set(scored.severity) == {0, 1, 2, 3}


def test_toxicity_scoring_handles_edge_case_rows(spark, corpus_dir, texts):
    scored = jobs.toxicity_severity(spark, corpus_dir).toPandas()
    assert (
        sorted(scored.doc_id) == sorted(texts)
        and scored.expected_severity.between(0, 3).all()
    )
    assert (
        0.05 < scored.toxic.mean() < 0.2
        and not scored.toxic[scored.doc_id >= 10**12].any()
    )
