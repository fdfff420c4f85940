"""Jobs that process dissolved-gas lab results."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coilwatch.errors import MissingInputError
from coilwatch.functions.literals import string, string_array
from coilwatch.functions.numeric import argmax
from coilwatch.models.base import Learner, Model, Task, TrainingSet
from coilwatch.models.forest import Forest
from coilwatch.models.saved import load_model
from coilwatch.operators import evaluation, gas
from coilwatch.operators.encoding import decode, encode
from coilwatch.operators.frames import aggregate, with_columns, union_by_name
from coilwatch.operators.gas import FAULT_LABELS, MEASURES
from coilwatch.operators.sampling import stratified_split
from coilwatch.session import run_concurrently
from coilwatch.sources import gas as lab_files
from coilwatch.sources import requests
from coilwatch.sources.folders import read_folder
from coilwatch.sources.tables import (
    FOLDER_PROJECTIONS,
    read_files,
    read_table,
    ensure_min_partitions,
)
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store

GAS_LEARNER = Forest(trees=50, depth=8, min_leaf=2)

_PROBABILITY_EXPRS = [
    f"probabilities[{class_index}] AS p_{label.lower()}"
    for class_index, label in enumerate(FAULT_LABELS)
]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GasModel:
    """A gas record classifier with its class names and the version reported in its responses."""

    model: Model
    classes: list[str]
    version: str

    def score(self, records: DataFrame) -> DataFrame:
        """Clean the nine measures and add `probabilities`, `prediction` and `model_version`."""
        scored = self.model.predict(gas.prepare_model_inputs(records), "probabilities")
        prediction_expr = decode(argmax("probabilities"), self.classes)
        return with_columns(
            scored, prediction=prediction_expr, model_version=string(self.version)
        )

    def responses(self, scored: DataFrame, key_col: str, order_col: str) -> DataFrame:
        """Build one response per request or file. Each group came from a single input row, so it fits in one row."""
        sorted_results_expr = (
            f"sort_array(collect_list(struct({order_col}, prediction, probabilities)))"
        )
        return aggregate(
            scored,
            [key_col, "model_version"],
            predictions=f"{sorted_results_expr}.prediction",
            probabilities=f"transform({sorted_results_expr}, a -> map_from_arrays({string_array(self.classes)}, a.probabilities))",
        )

    def save(self, store: Store) -> None:
        self.model.save(store)
        store.write_document(
            "release", {"classes": self.classes, "version": self.version}
        )

    @classmethod
    def load(cls, store: Store) -> "GasModel":
        return cls(load_model(store), **store.read_document("release"))


def ingest_lab_files(
    files: DataFrame, store: Store, lenient: bool = False
) -> DataFrame:
    """Write the twelve canonical columns of all *.csv files to the `gas_records` CSV and the row count to `report`."""
    if files.where(lab_files.IS_LAB_FILE).isEmpty():
        raise MissingInputError("There is no CSV file among the lab files")
    canonical = materialize(
        lab_files.canonical_records(ensure_min_partitions(files), lenient),
        "gas-records",
    )
    export = canonical.drop("row_no").toDF(*lab_files.CANONICAL_HEADERS, "source")
    row_count, _ = run_concurrently(
        store.spark, canonical.count, lambda: store.write_csv("gas_records", export)
    )
    store.write_document("report", {"rows_written": row_count})
    log.info("Wrote %d rows to %s", row_count, store.path("gas_records"))
    return canonical


def ingest_lab_folder(
    spark: SparkSession, raw_folder: str, output: str, lenient: bool = False
) -> DataFrame:
    """Run `ingest_lab_files` on the files in a landing directory, excluding subdirectories."""
    files = (
        read_folder(spark, raw_folder)
        .where("NOT contains(file_path, '/')")
        .selectExpr(*FOLDER_PROJECTIONS["gas_files"])
    )
    return ingest_lab_files(files, Store(spark, output), lenient)


def gas_folder_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None, lenient: bool = False
) -> DataFrame:
    """Normalise lab files with inconsistent headers into one canonical table and write it as CSV."""
    return ingest_lab_files(
        read_table(spark, data_dir, "gas_files"), Store(spark, output), lenient
    )


def gas_dataset_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gas concentration statistics, the three diagnostic ratios and total combustible gas per lab file."""
    return gas.compute_dataset_features(
        read_table(spark, data_dir, "gas_records"), ["source_file"]
    )


def gas_discharge_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gas record's training targets: fault type and acetylene-based discharge severity."""
    return read_table(spark, data_dir, "gas_records").selectExpr(
        "record_id",
        "fault_label AS dga_fault_type",
        f"{gas.DISCHARGE_SEVERITY} AS discharge_severity",
    )


def gas_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union new lab files with the gas history and aggregate diagnostic ratios by fault label and discharge severity."""
    history = read_table(spark, data_dir, "gas_records").withColumnRenamed(
        "source_file", "source"
    )
    return gas.fault_profile(
        union_by_name(
            [
                lab_files.canonical_records(read_files(spark, data_dir, "gas_files")),
                history,
            ]
        )
    )


def train_gas_model(
    history: DataFrame, store: Store, learner: Learner = GAS_LEARNER
) -> DataFrame:
    """Fit and save the gas model using records with a known label, and return them with their split assignment.

    The version is a hash of the learner settings and training rows, so identical runs produce identical responses.
    """
    labelled = with_columns(history, label=encode("fault_label", FAULT_LABELS)).where(
        "label >= 0"
    )
    split_records = stratified_split(
        gas.prepare_model_inputs(labelled), "record_id", "label", len(FAULT_LABELS)
    )
    task = Task.over(MEASURES, len(FAULT_LABELS))
    training_set = TrainingSet.of(
        split_records.where("split = 'train'"), "record_id", "label", task
    )
    fingerprint = aggregate(
        training_set.rows, [], digest="bit_xor(xxhash64(row_key, features, label))"
    )
    model, [(digest,)] = run_concurrently(
        store.spark, lambda: learner.fit(training_set), fingerprint.collect
    )
    version = "gas-" + hashlib.sha256(f"{learner} {digest}".encode()).hexdigest()[:12]
    GasModel(model, list(FAULT_LABELS), version).save(store)
    return split_records


def load_or_train_gas_model(
    spark: SparkSession, data_dir: str, store: Store, model_dir: str | None
) -> GasModel:
    """Load the model from `model_dir` if given. Otherwise load the store's `model`, training it first if missing."""
    model_store = Store(spark, model_dir) if model_dir else store.child("model")
    if not model_dir and not model_store.has("release.json"):
        train_gas_model(read_table(spark, data_dir, "gas_records"), model_store)
    return GasModel.load(model_store)


def gas_fault_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = GAS_LEARNER,
) -> DataFrame:
    """Train and save the five-class gas model, then reload it and return predictions for all labelled records."""
    store = Store(spark, output)
    split_records = train_gas_model(
        read_table(spark, data_dir, "gas_records"), store, learner
    )
    scored = GasModel.load(store).score(split_records)
    test_predictions = scored.where("split = 'test'").selectExpr(
        "fault_label AS label", "prediction"
    )
    store.write_summary("metrics", evaluation.multiclass_metrics(test_predictions))
    return scored.selectExpr(
        "record_id", "fault_label", "split", "prediction", *_PROBABILITY_EXPRS
    )


def gas_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a label and class probabilities for each gas record submitted as JSON.

    Writes the JSON `responses` and the `rejected` requests with their rejection reasons.
    """
    store = Store(spark, output)
    model, parsed = run_concurrently(
        spark,
        lambda: load_or_train_gas_model(spark, data_dir, store, model_dir),
        lambda: materialize(
            requests.predict_requests(read_table(spark, data_dir, "service_requests")),
            "requests",
        ),
    )
    accepted = requests.accepted(parsed)
    records = requests.gas_records(parsed)
    predictions, _ = run_concurrently(
        spark,
        lambda: _score_and_write_responses(
            model, accepted, records, "request_id", "record_no", store
        ),
        lambda: store.write_table("rejected", requests.rejected(parsed)),
    )
    return predictions


def gas_csv_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a label and class probabilities for each gas file row, and write one JSON response per file."""
    store = Store(spark, output)
    files = read_files(spark, data_dir, "gas_files")
    model, records = run_concurrently(
        spark,
        lambda: load_or_train_gas_model(spark, data_dir, store, model_dir),
        lambda: materialize(lab_files.read_canonical_measures(files), "gas-lines"),
    )
    return _score_and_write_responses(
        model, files, records, "file_name", "row_no", store
    )


def _score_and_write_responses(
    model: GasModel,
    submissions: DataFrame,
    records: DataFrame,
    key_col: str,
    order_col: str,
    store: Store,
) -> DataFrame:
    """Score the records and write one response per request or file. Those without records get an empty response."""
    scored = materialize(model.score(records), "gas-scores")
    responses = with_columns(
        submissions.select(key_col).join(
            model.responses(scored, key_col, order_col), key_col, "left"
        ),
        model_version=string(model.version),
        predictions="coalesce(predictions, array())",
        probabilities="coalesce(probabilities, array())",
    )
    store.write_json_lines("responses", responses)
    return scored.selectExpr(
        key_col,
        order_col,
        *MEASURES,
        *_PROBABILITY_EXPRS,
        "prediction",
        "model_version",
    )
