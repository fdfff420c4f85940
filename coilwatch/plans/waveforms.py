"""Feature extraction jobs for waveform capture files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import selection, waveform
from coilwatch.operators.encoding import decode
from coilwatch.operators.frames import (
    aggregate,
    unpivot_by_position,
    with_columns,
    records,
)
from coilwatch.operators.joins import semi_join_keys
from coilwatch.operators.scaling import Scaler
from coilwatch.operators.waveform import FeatureSettings
from coilwatch.sources import registry
from coilwatch.sources.captures import get_usable_captures
from coilwatch.sources.tables import read_files, read_table, ensure_min_partitions
from coilwatch.storage.keyed_table import KeyedTable
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store

_KEY = ["file_path"]


def extract_labelled_features(
    files: DataFrame,
    class_folders: DataFrame,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Extract features from registered, usable capture files and add their labels."""
    captures = get_usable_captures(files.where(registry.IS_REGISTERED))
    return registry.with_labels(
        waveform.capture_features(captures, _KEY, settings=settings), class_folders
    )


def capture_feature_table(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return one row per registered, usable capture, with its labels and all 183 features."""
    files = read_files(spark, data_dir, "capture_files")
    return extract_labelled_features(
        files, registry.read_class_folders(spark, data_dir), settings
    )


def waveform_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute level, energy, shape and quartile statistics for each phase current of every usable capture."""
    return waveform.phase_features(
        _read_usable_captures(spark, data_dir), _KEY, waveform.statistics()
    )


def waveform_time_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-crossing, peak, first-difference and crest factor features for each phase current."""
    return waveform.phase_features(
        _read_usable_captures(spark, data_dir), _KEY, waveform.time_domain()
    )


def waveform_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and dispersion of the amplitude envelope of each phase current."""
    return waveform.phase_features(
        _read_usable_captures(spark, data_dir), _KEY, waveform.envelope()
    )


def waveform_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-sided magnitude and power spectrum of each phase current, in long format."""
    return waveform.spectrum(_read_usable_captures(spark, data_dir), _KEY)


def waveform_harmonics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50 Hz fundamental, harmonics 2 to 10 and total harmonic distortion of each phase current."""
    return waveform.phase_features(
        _read_usable_captures(spark, data_dir), _KEY, waveform.harmonic_exprs()
    )


def waveform_spectral_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the band powers, spectral centroid, roll-off and flux of each phase current."""
    return waveform.phase_features(
        _read_usable_captures(spark, data_dir), _KEY, waveform.spectral_shape_exprs()
    )


def waveform_transient_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate-of-change, sudden-change and inrush indicators for each phase current."""
    return waveform.phase_features(
        _read_usable_captures(spark, data_dir), _KEY, waveform.transient_indicators()
    )


def waveform_sequence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sequence-component RMS values, their ratios and the ground-fault indicator for each capture."""
    sequence_features = [name for name in waveform.feature_names() if "_seq_" in name]
    return waveform.capture_features(
        _read_usable_captures(spark, data_dir),
        _KEY,
        [*sequence_features, "ground_fault_indicator"],
    )


def waveform_cross_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phase-to-phase fault indicators for each phase pair: correlation, amplitude ratios and differences."""
    return waveform.pair_features(_read_usable_captures(spark, data_dir), _KEY)


def fault_class_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fault with summary statistics of every feature, grouped by transformer type and fault class."""
    group_columns = ["transformer_type", "fault_class"]
    feature_names = waveform.feature_names()
    profiles = aggregate(
        unpivot_by_position(
            capture_feature_table(spark, data_dir), feature_names, group_columns
        ),
        [*group_columns, "position AS feature"],
        captures="count(1)",
        missing="count(1) - count(value)",
        mean="avg(value)",
        std="stddev_samp(value)",
        min="min(value)",
        max="max(value)",
    )
    return with_columns(profiles, feature=decode("feature", feature_names))


def feature_variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are constant or have too little variance to keep."""
    return selection.variance_report(
        capture_feature_table(spark, data_dir), waveform.feature_names()
    ).drop("mean")


def feature_anova_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by ANOVA F-score across fault classes and mark the top 50 as selected."""
    features = materialize(capture_feature_table(spark, data_dir), "features")
    feature_names = waveform.feature_names()
    scores = selection.anova_scores(
        features, Scaler.fit(features, feature_names).medians, "fault_class"
    )
    return selection.ranked(scores).withColumnRenamed("score", "f_score")


def feature_mutual_information(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank non-constant features by mutual information with the fault class and mark the top 50 as selected.

    Writes the `ranking` table and a `selection` report listing the selected features and the top ten.
    """
    store = Store(spark, output)
    features = materialize(capture_feature_table(spark, data_dir), "features")
    scores = selection.mutual_information(
        features, waveform.feature_names(), "file_path", "fault_class"
    )
    ranking = store.write_table("ranking", selection.ranked(scores))
    selected = sorted(
        records(ranking.where("selected").drop("selected")), key=lambda row: row["rank"]
    )
    store.write_document("selection", {"selected": selected, "top_ten": selected[:10]})
    return ranking


def refresh_feature_store(
    files: DataFrame, class_folders: DataFrame, store: Store
) -> KeyedTable:
    """Extract and upsert features for registered files that are new or whose `modified_at` has changed.

    Unusable files are also stored, with null features and `usable` set to false. This clears their stale features and
    keeps later runs from reprocessing them. Nothing is written if there are no new or changed files.
    """
    table = KeyedTable(store, _KEY)
    existing = table.read()
    registered = files.where(registry.IS_REGISTERED)
    pending = registered.selectExpr("file_path", "modified_at")
    files = ensure_min_partitions(registered)
    if existing is not None:
        pending = materialize(
            pending.join(existing, pending.columns, "left_anti"), "pending-files"
        )
        [(min_modified_at,)] = aggregate(
            pending, [], oldest="string(min(modified_at))"
        ).collect()
        if min_modified_at is None:
            return table
        # Predicate pushdown lets the scan skip the content of most old files.
        files = semi_join_keys(
            files.where(f"modified_at >= TIMESTAMP_NTZ '{min_modified_at}'"),
            pending.select(_KEY),
        )

    run_no = (table.latest_version() or 0) + 1
    features = waveform.capture_features(get_usable_captures(files), _KEY).selectExpr(
        "*", "true AS usable"
    )
    updates = registry.with_labels(pending, class_folders).join(features, _KEY, "left")
    table.upsert(
        with_columns(updates, usable="usable IS NOT NULL", run_no=str(run_no)), run_no
    )
    return table


def capture_feature_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backfill_until: Sequence[str] = ("2023-07-01",),
) -> DataFrame:
    """Incrementally refresh the `features` table and return the main features with the run that computed them.

    The backfill runs in batches: one for the files modified before each cutoff in `backfill_until`, then one for all
    files. An interruption therefore loses at most one batch.
    """
    files = read_table(spark, data_dir, "capture_files")
    class_folders = registry.read_class_folders(spark, data_dir)
    store = Store(spark, output).child("features")
    for cutoff in map(datetime.fromisoformat, backfill_until):
        refresh_feature_store(
            files.where(f"modified_at < TIMESTAMP_NTZ '{cutoff}'"), class_folders, store
        )
    features = refresh_feature_store(files, class_folders, store).read().where("usable")
    phase_columns = (
        f"{phase}_{name}" for name in ("rms", "freq_thd") for phase in waveform.PHASES
    )
    return features.selectExpr(
        "file_path",
        "fault_class",
        "modified_at",
        "run_no",
        *phase_columns,
        "ground_fault_indicator",
    )


def _read_usable_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_usable_captures(read_files(spark, data_dir, "capture_files"))
