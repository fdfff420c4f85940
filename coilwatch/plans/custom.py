"""Jobs that process user-supplied datasets according to their descriptors."""

import logging

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from coilwatch.functions.literals import string
from coilwatch.operators import custom
from coilwatch.operators.assembly import assemble_datasets
from coilwatch.operators.described import Descriptor
from coilwatch.operators.frames import with_columns, records, union_by_name
from coilwatch.operators.plugins import DatasetProcessor, DriftProcessor, Processed
from coilwatch.operators.telemetry import USEFUL_LOADS
from coilwatch.session import run_concurrently
from coilwatch.sources.custom import explode_cells, parse_tables, read_dataset
from coilwatch.sources.exports import Exports
from coilwatch.sources.pieces import CHUNK_BYTES, read_chunks
from coilwatch.sources.tables import read_files, read_table
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store

log = logging.getLogger(__name__)

READINGS_DESCRIPTOR = Descriptor(
    feature_columns=USEFUL_LOADS,
    target_columns=["ot"],
    timestamp_column="read_at",
    statistical={name: name for name in USEFUL_LOADS},
    temporal=["taken"],
    key_columns=["reading_id"],
)


def mean_abs_step(table: pd.DataFrame, feature_columns: list[str]) -> float | None:
    """Return the mean absolute successive difference of the first feature column. A `custom_function_feature` rule."""
    if not feature_columns:
        return None
    values = pd.Series(
        [cell for cell in table[feature_columns[0]] if isinstance(cell, float)],
        dtype=float,
    ).dropna()
    return values.diff().abs().mean() if len(values) > 1 else None


def custom_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load user CSV and JSON files as typed cells in long format. Writes parse errors to `unread_files`."""
    tables = materialize(
        parse_tables(read_files(spark, data_dir, "custom_files")), "custom-tables"
    )
    Store(spark, output).write_table(
        "unread_files",
        tables.select("file_path", "problem").where("problem IS NOT NULL"),
    )
    return explode_cells(tables)


def custom_dataset_process(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load and validate every file against its descriptor, and return its status and size.

    Writes a `validation` report with the failing columns, and accepted files' `statistics`, `time_parts` and `targets`.
    """
    store = Store(spark, output)
    result = _run_processor(spark, data_dir, DatasetProcessor())
    report, *_ = run_concurrently(
        spark,
        lambda: store.write_table("validation", custom.file_report(result.files)),
        lambda: store.write_table("statistics", result.features),
        lambda: store.write_table(
            "time_parts",
            custom.extract_temporal_features(custom.accepted(result.files)),
        ),
        lambda: store.write_table("targets", result.targets),
    )
    return report.drop("absent_columns", "sparse_columns")


def custom_column_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column results of validating each file against its descriptor."""
    return custom.column_report(_load_validated_files(spark, data_dir))


def custom_declared_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the statistical features declared in each accepted file's descriptor."""
    return custom.compute_statistical_features(
        custom.accepted(_load_validated_files(spark, data_dir))
    )


def custom_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the per-row hour and weekday features declared in each accepted file's descriptor."""
    return custom.extract_temporal_features(
        custom.accepted(_load_validated_files(spark, data_dir))
    )


def custom_function_feature(
    spark: SparkSession,
    data_dir: str,
    rule: custom.TableRule = mean_abs_step,
    name: str | None = None,
) -> DataFrame:
    """Apply a user-defined rule to each accepted file's full table. The feature name defaults to the rule's name."""
    values = custom.apply_rule(
        custom.accepted(_load_validated_files(spark, data_dir)), rule
    )
    return values.selectExpr(
        "file_path", f"{string(name or rule.__name__)} AS feature", "value"
    )


def custom_processor_plugin(
    spark: SparkSession, data_dir: str, processor: DatasetProcessor = DriftProcessor()
) -> DataFrame:
    """Run a processor's load, feature and target steps with the standard validation. Defaults to drift monitoring.

    The `kind` column distinguishes each file's 'status' row from the processor's 'feature' and 'target' rows.
    """
    result = _run_processor(spark, data_dir, processor)
    statuses = result.files.selectExpr(
        "file_path", "'status' AS kind", "'validation' AS name", "status AS text_value"
    )
    return union_by_name(
        [
            statuses,
            with_columns(result.features, kind="'feature'"),
            with_columns(result.targets, kind="'target'"),
        ]
    )


def process_dataset(
    spark: SparkSession, path: str, descriptor: Descriptor, output: str | None = None
) -> DataFrame:
    """Validate one CSV, JSON or Parquet dataset of any size, and return its declared features and targets per row.

    Writes a `validation` report with the failing columns. Returns an empty DataFrame if the dataset is rejected.
    """
    dataset = read_dataset(spark, path)
    errors = descriptor.faults(dataset)
    is_valid = not any(errors.values())
    Store(spark, output).write_document("validation", {"accepted": is_valid, **errors})
    if not is_valid:
        log.warning("%s is rejected: %s", path, errors)
        dataset = with_columns(
            dataset.limit(0), **dict.fromkeys(errors["absent"], "double(NULL)")
        )
    return descriptor.features_and_targets(dataset)


def large_custom_dataset_process(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    descriptor: Descriptor = READINGS_DESCRIPTOR,
) -> DataFrame:
    """Validate all telemetry readings as a single custom dataset, and return its declared features and targets."""
    return process_dataset(
        spark, f"{data_dir}/telemetry_readings.parquet", descriptor, output
    )


def assemble_folder(
    spark: SparkSession,
    folder: str,
    descriptor: Descriptor,
    output: str | None = None,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Assemble one dataset, named after its folder, from exports of any size and name. See `assemble_datasets`."""
    name = folder.rstrip("/").rpartition("/")[2]
    exports = Exports.parse(
        with_columns(read_chunks(spark, folder, piece_bytes), dataset=string(name))
    )
    return assemble_datasets(exports, {name: descriptor}, Store(spark, output))


def custom_dataset_assembly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each custom dataset's CSV and JSON exports into one validated, scaled table and write it to the store.

    Columns are matched by name. Files that fail validation are recorded in `left_out`. Each dataset gets a directory
    containing its `table`, its medians and `scales`, and its declared `statistics`.
    """
    format_expr = r"nullif(regexp_extract(lower(file_path), '\\.(csv|json)\\z', 1), '')"
    exports = Exports.parse(
        with_columns(
            read_files(spark, data_dir, "custom_files"), format=format_expr, piece="0L"
        )
    )
    specs = records(read_table(spark, data_dir, "custom_specs"))
    descriptors = {spec["dataset"]: Descriptor.from_spec(spec) for spec in specs}
    return assemble_datasets(exports, descriptors, Store(spark, output))


def _run_processor(
    spark: SparkSession, data_dir: str, processor: DatasetProcessor
) -> Processed:
    return processor.process(
        read_files(spark, data_dir, "custom_files"),
        read_table(spark, data_dir, "custom_specs"),
    )


def _load_validated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = parse_tables(read_files(spark, data_dir, "custom_files"))
    return custom.validate(tables, read_table(spark, data_dir, "custom_specs"))
