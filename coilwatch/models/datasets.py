"""Model-ready datasets: scaled features, labels and split assignments, along with their fitted preprocessing."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from coilwatch.errors import InputError
from coilwatch.models.base import Task, TrainingSet
from coilwatch.models.isolation import with_group_anomaly_scores
from coilwatch.operators import selection, telemetry
from coilwatch.operators.encoding import get_class_names, encode
from coilwatch.operators.frames import aggregate, with_columns, numeric_columns, records
from coilwatch.operators.sampling import SEED, stratified_split
from coilwatch.operators.scaling import Scaler
from coilwatch.session import run_concurrently
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store

SPLITS = ("train", "validation", "test")


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for building, splitting and preprocessing a dataset.

    `fit_on` is 'all' or 'train' and selects the rows used to compute medians, scales and mutual information.
    With 'all', held-out rows leak into the preprocessing, which makes evaluation metrics slightly optimistic.
    """

    test_share: float = 0.2
    validation_share: float = 0.2
    selected_features: int = selection.NUM_SELECTED_FEATURES
    frame_rows: int = telemetry.WINDOW_ROWS
    temperature_threshold: float = telemetry.TEMPERATURE_THRESHOLD
    anomaly_threshold: float = telemetry.ANOMALY_THRESHOLD
    fit_on: str = "all"
    seed: int = SEED

    def __post_init__(self):
        if self.fit_on not in ("all", "train"):
            raise ValueError("fit_on must be 'all' or 'train'")

    def split(self, df: DataFrame, key: str, label: str, classes: int) -> DataFrame:
        return stratified_split(
            df, key, label, classes, self.test_share, self.validation_share, self.seed
        )

    def fitting_rows(self, split_df: DataFrame) -> DataFrame:
        return split_df if self.fit_on == "all" else split_df.where("split = 'train'")


@dataclass(frozen=True)
class Dataset:
    """A preprocessed dataset and its fitted scaler.

    `rows` contains the `key`, labels, `split` and scaled features. `classes` maps label indices to class names.
    """

    rows: DataFrame
    key: str
    scaler: Scaler
    classes: Sequence[str]

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    def part(self, split: str) -> DataFrame:
        return self.rows.where(f"split = '{split}'")

    def task(self, classes: int = 0) -> Task:
        return Task.over(self.features, classes).in_single_precision()

    def training_set(self, label: str, classes: int = 0) -> TrainingSet:
        return TrainingSet.of(self.part("train"), self.key, label, self.task(classes))

    def sizes(self) -> dict[str, int]:
        count_exprs = {
            f"{split}_rows": f"count_if(split = '{split}')" for split in SPLITS
        }
        return records(aggregate(self.rows, [], samples="count(1)", **count_exprs))[0]

    def save(self, store: Store) -> "Dataset":
        """Write the `splits` table and `preprocessing` document, and return a dataset backed by the saved table."""
        saved_df = store.write_table("splits", self.rows, partition_by=["split"])
        self.save_preprocessing(store)
        return replace(self, rows=saved_df)

    def save_preprocessing(self, store: Store) -> None:
        store.write_document(
            "preprocessing",
            {
                "key": self.key,
                "classes": list(self.classes),
                "features": self.scaler.to_document(),
            },
        )

    @classmethod
    def load(cls, store: Store) -> "Dataset":
        return cls._described(store, store.read_table("splits"))

    @classmethod
    def prepare(cls, unscaled_df: DataFrame, store: Store) -> "Dataset":
        """Apply the saved preprocessing to new rows without refitting it."""
        dataset = cls._described(store, unscaled_df)
        return replace(dataset, rows=dataset.scaler.transform(unscaled_df))

    @classmethod
    def _described(cls, store: Store, df: DataFrame) -> "Dataset":
        metadata = store.read_document("preprocessing")
        return cls(
            df,
            metadata["key"],
            Scaler.from_document(metadata["features"]),
            metadata["classes"],
        )


def fault_dataset(
    df: DataFrame,
    select_by: str = "anova",
    settings: DatasetSettings = DatasetSettings(),
) -> Dataset:
    """Build a dataset from a stored table of capture features: encode labels, split, scale and select top features.

    `select_by` is 'anova', which uses only the train split, or 'mutual_information'.
    """
    key, columns = "file_path", numeric_columns(df)
    classes = get_class_names(df, "fault_class")
    if not classes:
        raise InputError("No capture gave features")
    split_df = settings.split(
        with_columns(df, label=encode("fault_class", classes)),
        key,
        "label",
        len(classes),
    )
    scaler = Scaler.fit(settings.fitting_rows(split_df), columns)
    if select_by == "anova":
        scores = selection.anova_scores(
            split_df.where("split = 'train'"), scaler.medians, "label"
        )
    elif select_by == "mutual_information":
        scores = selection.mutual_information(
            settings.fitting_rows(split_df), columns, key, "label", settings.seed
        )
    else:
        raise ValueError("select_by must be 'anova' or 'mutual_information'")
    best = {
        row["feature"]
        for row in records(
            selection.ranked(scores, settings.selected_features).where("selected")
        )
    }
    scaler = scaler.only([name for name in columns if name in best])
    label_cols = ("transformer_type", "fault_category", "fault_class", "label")
    selected_df = split_df.selectExpr(key, *label_cols, "split", *scaler.features)
    return Dataset(scaler.transform(selected_df), key, scaler, classes)


def with_series_anomaly_scores(readings: DataFrame, seed: int = SEED) -> DataFrame:
    """Add an anomaly score for each reading, based on its seven measures relative to its own series."""
    return with_group_anomaly_scores(
        readings, "dataset_name", "reading_id", telemetry.MEASURES, seed
    )


def maintenance_features(
    readings: DataFrame,
    score_anomalies: bool,
    max_readings: int | None = None,
    settings: DatasetSettings = DatasetSettings(),
) -> DataFrame:
    """Add unscaled operational features and maintenance labels to cleaned readings.

    `max_readings` keeps only the first N readings per series. Thresholds and anomaly scores still use all readings.
    """
    thresholds, scored_df = run_concurrently(
        readings.sparkSession,
        lambda: telemetry.fit_load_thresholds(readings),
        lambda: (
            with_series_anomaly_scores(readings, settings.seed)
            if score_anomalies
            else readings
        ),
    )
    if max_readings:
        scored_df = telemetry.get_first_readings(scored_df, max_readings)
    features_df = telemetry.with_operational_features(
        scored_df, thresholds, settings.frame_rows, batched=True
    )
    return telemetry.with_maintenance_labels(
        features_df, settings.temperature_threshold, settings.anomaly_threshold
    )


def maintenance_dataset(
    features_df: DataFrame, settings: DatasetSettings = DatasetSettings()
) -> Dataset:
    """Split the output of `maintenance_features`, stratified by `maintenance_needed`, and scale the features."""
    key = "reading_id"
    columns = telemetry.OPERATIONAL_FEATURES
    meta_cols = (key, "dataset_name", "read_at", "anomaly_score AS raw_anomaly_score")
    df = materialize(
        features_df.selectExpr(
            *meta_cols, "maintenance_needed", "urgency_level", *columns
        ),
        "readings",
    )
    split_df = settings.split(df, key, "maintenance_needed", classes=2)
    scaler = Scaler.fit(settings.fitting_rows(split_df), columns)
    unscaled_df = split_df.selectExpr(*split_df.drop(*columns).columns, *columns)
    return Dataset(scaler.transform(unscaled_df), key, scaler, telemetry.URGENCY_NAMES)
