"""Document toxicity scoring with ordinal regression on term features.

Terms are lowercased alphanumeric words and their stems, so unseen variants of a known insult still match. Spark
computes each term's document frequency per class and selects the terms strongly associated with toxicity. The model is
fitted on sparse features for these terms from a bounded sample, and then scores any number of documents in one pass
without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.functions.literals import double
from coilwatch.llm.batches import (
    to_list_array,
    hash_values,
    map_chunks,
    run_starts,
    split_words,
)
from coilwatch.llm.corpus import bounded_sample
from coilwatch.llm.ordinal import SparseRows, exceedance_probabilities, fit_ordinal
from coilwatch.operators.frames import aggregate, with_columns
from coilwatch.storage.scratch import Workspace
from coilwatch.storage.store import Store

STEM_LETTERS = 4
# A feature is the square root of a term's count per this many words, which is also added to the length as smoothing.
SCALE_WORDS = 500
# A term is abusive if at least this fraction of the examples containing it are toxic.
ABUSIVE_SHARE = 0.9


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling, feature selection and regularization settings for the severity model.

    Training uses at most `max_examples` labelled documents, sampled by a hash of doc_id. A term is selected if it
    raises the odds of toxicity by a factor of at least `min_odds_ratio`, with a log-likelihood ratio (G statistic) of
    at least `min_evidence`. For binary labels, `grade_by_hits` lists thresholds for deriving grades: a toxic example
    gains one grade for each threshold that its abusive word count reaches.
    """

    max_examples: int = 50_000
    min_odds_ratio: float = 2.0
    min_evidence: float = 6.0
    l1: float = 0.2
    l2: float = 0.1
    grade_by_hits: Sequence[int] = ()
    seed: int = 42


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with `weights` per term hash, ascending training `grades`, and the cut points (`cuts`) between them."""

    terms: list[int]
    weights: list[float]
    grades: list[int]
    cuts: list[float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, `expected_severity`, `severity` (the median grade), `toxic_probability` and `toxic` per row.

        Toxic means a grade above 0. Null or empty text is scored like any text without predictive terms. Rows are
        scored independently, so duplicates get the same score, and doc_id is passed through. A median between two
        grades resolves to the lower one. Text is not truncated, other columns are ignored, and empty input returns
        no rows.
        """
        terms = pd.Index(self.terms, np.int64)
        weights, grades, cut_points = map(
            np.array, (self.weights, self.grades, self.cuts)
        )

        def score_batch(batch: pa.RecordBatch) -> dict:
            exceedance_probs = exceedance_probabilities(
                _build_features(*_term_indices(batch["text"], terms), len(terms)).times(
                    weights
                ),
                cut_points,
            )
            grade_probs = np.abs(
                np.diff(exceedance_probs, axis=1, prepend=1.0, append=0.0)
            )
            severity = grades[(exceedance_probs > 0.5).sum(axis=1)].astype(np.int32)
            return {
                "doc_id": batch["doc_id"],
                "expected_severity": (grade_probs * grades).sum(axis=1),
                "severity": severity,
                "toxic_probability": grade_probs[:, grades > 0].sum(axis=1),
                "toxic": severity > 0,
            }

        schema = "doc_id BIGINT, expected_severity DOUBLE, severity INT, toxic_probability DOUBLE, toxic BOOLEAN"
        return map_chunks(
            documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text"),
            score_batch,
            schema,
        )

    def save(self, store: Store, name: str = "severity") -> None:
        store.write_document(name, vars(self))

    @classmethod
    def load(cls, store: Store, name: str = "severity") -> "SeverityModel":
        return cls(**store.read_document(name))


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingSettings = TrainingSettings(),
) -> SeverityModel:
    """Fit a model on `labels`, which map doc_ids to an integer `grade`: 0 for clean, higher for more toxic.

    Labels with a null or negative grade, or with no matching document, are ignored. Identical texts are deduplicated,
    keeping the highest grade. With a single grade the model always predicts it, and with no examples it predicts 0.
    """
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(grade) AS grade")
        .dropna()
        .where("grade >= 0")
    )
    with Workspace(documents.sparkSession) as workspace:
        grades = workspace.table(
            aggregate(valid_labels, ["doc_id"], grade="max(grade)"), "grades"
        )
        grades = bounded_sample(
            grades, grades.count(), "doc_id", training.max_examples, training.seed
        )
        texts = documents.selectExpr(
            "doc_id", "coalesce(string(text), '') AS text"
        ).join(F.broadcast(grades), "doc_id")
        examples = aggregate(
            texts, ["md5(text)"], text="any_value(text)", grade="max(grade)"
        )
        examples = workspace.table(examples.select("text", "grade"), "examples")

        predictive_terms = (
            _select_predictive_terms(examples, training).toArrow().sort_by("term")
        )
        terms = pd.Index(predictive_terms["term"].to_numpy())
        evidence = predictive_terms["evidence"].to_numpy()
        is_abusive = predictive_terms["toxic_share"].to_numpy() >= ABUSIVE_SHARE
        feature_table = (
            _vectorise_examples(examples, terms, is_abusive, training.grade_by_hits)
            .toArrow()
            .sort_by("order")
        )

    entries = feature_table["entries"].combine_chunks()
    fields = (field.to_numpy() for field in entries.flatten().flatten())
    features = SparseRows(
        feature_table.num_rows, pc.list_parent_indices(entries).to_numpy(), *fields
    )
    levels, ranks = np.unique(feature_table["grade"].to_numpy(), return_inverse=True)
    # Regularize terms with weaker evidence more strongly.
    penalty_scale = max(training.min_evidence, 1) / evidence
    weights, cut_points = fit_ordinal(
        features, ranks, training.l1 * penalty_scale, training.l2 * penalty_scale
    )
    is_active = weights > 0
    return SeverityModel(
        terms[is_active].tolist(),
        weights[is_active].tolist(),
        levels.tolist() or [0],
        cut_points.tolist(),
    )


def _select_predictive_terms(
    examples: DataFrame, training: TrainingSettings
) -> DataFrame:
    """Return the terms significantly associated with toxicity, with their G statistic as `evidence`."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        hashes, codes, doc_indices, _ = _extract_terms(batch["text"])
        doc_indices, codes, _ = _count_pairs(doc_indices, codes, len(hashes))
        is_toxic = batch["grade"].to_numpy()[doc_indices] > 0
        counts = (
            np.bincount(subset, minlength=len(hashes))
            for subset in (codes, codes[is_toxic])
        )
        return dict(zip(("term", "examples", "toxic"), (hashes, *counts)))

    [base_rate] = examples.selectExpr("coalesce(avg(int(grade > 0)), 0D)").first()
    partial_counts = map_chunks(
        examples, count_doc_frequencies, "term BIGINT, examples BIGINT, toxic BIGINT"
    )
    term_stats = aggregate(
        partial_counts,
        ["term"],
        examples="sum(examples)",
        toxic_share="sum(toxic) / sum(examples)",
    )
    evidence_expr = f"""2 * examples * (toxic_share * ln(try_divide(toxic_share, {double(base_rate)}))
        + coalesce((1 - toxic_share) * ln(try_divide(1 - toxic_share, {double(1 - base_rate)})), 0))"""
    min_toxic_share = (
        training.min_odds_ratio
        * base_rate
        / (training.min_odds_ratio * base_rate + 1 - base_rate)
    )
    candidates = with_columns(
        term_stats.where(f"toxic_share >= {double(min_toxic_share)}"),
        evidence=evidence_expr,
    )
    return candidates.where(
        f"evidence > 0 AND evidence >= {double(training.min_evidence)}"
    )


def _vectorise_examples(
    examples: DataFrame,
    terms: pd.Index,
    is_abusive: np.ndarray,
    grade_by_hits: Sequence[int],
) -> DataFrame:
    def vectorise_batch(batch: pa.RecordBatch) -> dict:
        columns, doc_indices, doc_lengths = _term_indices(batch["text"], terms)
        features = _build_features(columns, doc_indices, doc_lengths, len(terms))
        abusive_counts = np.bincount(
            doc_indices,
            np.append(is_abusive, False)[columns].any(axis=0),
            features.size,
        )
        grades = batch["grade"].to_numpy()
        grades = grades + (grades > 0) * np.searchsorted(
            sorted(grade_by_hits), abusive_counts, side="right"
        )
        entries = pa.record_batch(
            {"term": features.columns.astype(np.int32), "value": features.values}
        )
        offsets = np.searchsorted(features.rows, np.arange(features.size + 1))
        return {
            "order": batch["order"],
            "grade": grades,
            "entries": to_list_array(entries.to_struct_array(), offsets),
        }

    schema = (
        "order BIGINT, grade BIGINT, entries ARRAY<STRUCT<term: INT, value: FLOAT>>"
    )
    return map_chunks(
        with_columns(examples, order="xxhash64(text)"), vectorise_batch, schema
    )


def _extract_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into word and stem terms.

    Returns the distinct term hashes, a two-row array of indices into them (words, then stems), the document index of
    each word, and the word count of each document.
    """
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    stems = pc.utf8_slice_codeunits(
        words.distinct.cast(pa.string()), 0, STEM_LETTERS
    ).dictionary_encode()
    # Invert stem hashes so that a stem doesn't collide with a short word of the same spelling.
    hashes = np.concatenate(
        [hash_values(words.distinct), ~hash_values(stems.dictionary.cast(pa.binary()))]
    )
    codes = np.stack(
        [words.codes, len(words.distinct) + stems.indices.to_numpy()[words.codes]]
    )
    doc_lengths = np.diff(words.offsets)
    return (
        hashes.view(np.int64),
        codes,
        np.repeat(np.arange(len(doc_lengths)), doc_lengths),
        doc_lengths,
    )


def _term_indices(
    texts: pa.Array, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run `_extract_terms` and map each word and stem to its index in `terms`, or -1 if out of vocabulary."""
    hashes, codes, doc_indices, doc_lengths = _extract_terms(texts)
    return terms.get_indexer(hashes)[codes], doc_indices, doc_lengths


def _count_pairs(
    rows: np.ndarray, columns: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, column) pairs and their counts."""
    flat_indices = np.sort(rows * width + columns, axis=None)
    starts = run_starts(flat_indices)
    return *np.divmod(flat_indices[starts], max(width, 1)), np.diff(
        starts, append=len(flat_indices)
    )


def _build_features(
    columns: np.ndarray, doc_indices: np.ndarray, doc_lengths: np.ndarray, width: int
) -> SparseRows:
    term_types, positions = np.nonzero(columns >= 0)
    rows, columns, counts = _count_pairs(
        doc_indices[positions], columns[term_types, positions], width
    )
    values = np.sqrt(counts * SCALE_WORDS / (doc_lengths[rows] + SCALE_WORDS)).astype(
        np.float32
    )
    return SparseRows(len(doc_lengths), rows, columns, values)
