"""Jobs that inventory, validate and sample the capture files."""

import logging

from pyspark.sql import DataFrame, SparkSession

from coilwatch.operators import sampling
from coilwatch.operators.encoding import build_label_encodings
from coilwatch.operators.frames import aggregate, cross_join_summaries, create_local_df
from coilwatch.session import run_concurrently
from coilwatch.sources import captures, registry
from coilwatch.sources.tables import (
    SCHEMAS,
    has_table,
    read_files,
    read_table,
    find_source_errors,
)
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store

RAW_SOURCES = ("capture_files", "telemetry_readings")

log = logging.getLogger(__name__)


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts for the two raw sources. A missing or empty source is logged and counted as 0."""
    for error in find_source_errors(spark, data_dir, *RAW_SOURCES):
        log.warning(error)
    files, readings = (
        (
            read_table(spark, data_dir, name)
            if has_table(spark, data_dir, name)
            else create_local_df(spark, [], SCHEMAS[name])
        )
        for name in RAW_SOURCES
    )
    telemetry_counts = aggregate(
        readings, [], series="count(DISTINCT dataset_name)", readings="count(1)"
    )
    return cross_join_summaries(registry.registry_counts(files), telemetry_counts)


def capture_registry_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each capture file from its path and write the result to the `registry` CSV."""
    files = materialize(_load_registry(spark, data_dir), "registry")
    Store(spark, output).write_csv("registry", files)
    return files


def capture_registry_filter(
    spark: SparkSession,
    data_dir: str,
    fault_category: str | None = registry.INTERNAL,
    transformer_type: str | None = "power_transformer",
    fault_class: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return registered files matching all non-None filters. Defaults to power transformer internal faults."""
    return registry.select_files(
        _load_registry(spark, data_dir),
        limit,
        fault_category=fault_category,
        transformer_type=transformer_type,
        fault_class=fault_class,
    )


def capture_path_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer transformer type and fault category from each capture's path, even outside the expected folder layout."""
    return registry.infer_labels_from_path(read_table(spark, data_dir, "capture_files"))


def capture_load_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each capture's validation result. Writes valid files' `samples` and lists the rest in `quarantine`."""
    store = Store(spark, output)
    validated_df = materialize(
        captures.validate_captures(read_files(spark, data_dir, "capture_files")),
        "captures",
    )
    report = validated_df.selectExpr(
        "file_path", "samples", "verdict", "length_warning"
    )
    run_concurrently(
        spark,
        lambda: store.write_table(
            "samples",
            captures.sample_rows(validated_df.where("verdict = 'ok'"), "file_path"),
        ),
        lambda: store.write_table("quarantine", report.where("verdict != 'ok'")),
    )
    return report


def balanced_capture_sample(
    spark: SparkSession,
    data_dir: str,
    per_class: int | None = 100,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Flag at most `per_class` files of each fault class as sampled, to reduce class imbalance."""
    files = _load_registry(spark, data_dir).selectExpr("file_path", "fault_class")
    return sampling.balanced_sample(files, "file_path", "fault_class", per_class, seed)


def stratified_capture_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = sampling.SEED
) -> DataFrame:
    """Assign usable captures to shuffled cross-validation folds, stratified by fault class."""
    usable_captures = _load_usable_labels(spark, data_dir).selectExpr(
        "file_path", "fault_class"
    )
    return sampling.assign_stratified_folds(
        usable_captures, "file_path", "fault_class", folds, seed
    )


def capture_label_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label-encode the fault class, transformer type and fault category of usable captures. Writes `encodings`."""
    encodings = build_label_encodings(
        _load_usable_labels(spark, data_dir),
        ["fault_class", "transformer_type", "fault_category"],
    )
    return Store(spark, output).write_table(
        "encodings", encodings.withColumnRenamed("size", "captures")
    )


def _load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "capture_files")
    return registry.file_registry(files, registry.read_class_folders(spark, data_dir))


def _load_usable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    usable_captures = captures.get_usable_captures(
        read_files(spark, data_dir, "capture_files")
    )
    return registry.with_labels(
        usable_captures, registry.read_class_folders(spark, data_dir)
    )
