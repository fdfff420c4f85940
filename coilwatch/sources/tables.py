"""Schemas and readers for the input tables in a data folder.

A table is stored at `<data_dir>/<name>.parquet`, as a single file or a folder of files. Whole-file tables (one row per
file) may instead be provided as raw files under `<data_dir>/<name>/`.
"""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.errors import MissingInputError
from coilwatch.functions.literals import identifier
from coilwatch.sources.folders import read_folder, stream_folder
from coilwatch.storage import filesystem
from coilwatch.storage.store import Store

SCHEMAS = {
    "capture_files": "file_path STRING, modified_at TIMESTAMP_NTZ, content STRING",
    "class_folders": "folder STRING, fault_category STRING, fault_class STRING",
    "custom_files": "file_path STRING, dataset STRING, content STRING",
    "custom_specs": """dataset STRING, category STRING, feature_columns ARRAY<STRING>, target_columns ARRAY<STRING>,
        timestamp_column STRING, sample_rate STRING, description STRING,
        feature_specs ARRAY<STRUCT<feature: STRING, kind: STRING, source_column: STRING>>""",
    "failure_labels": "reading_id BIGINT, assessed_at TIMESTAMP_NTZ, days_to_failure DOUBLE",
    "fault_scores": "case_id BIGINT, model_name STRING, true_label INT, probabilities ARRAY<DOUBLE>",
    "gas_files": "file_name STRING, content STRING",
    "gas_records": """record_id BIGINT, sample_time STRING, h2 DOUBLE, ch4 DOUBLE, c2h6 DOUBLE, c2h4 DOUBLE,
        c2h2 DOUBLE, co DOUBLE, co2 DOUBLE, oil_temp DOUBLE, load_pct DOUBLE, fault_label STRING, source_file STRING""",
    "maintenance_scores": """case_id BIGINT, model_name STRING, true_needed INT, true_urgency INT, true_days DOUBLE,
        needed_probability DOUBLE, predicted_urgency INT, predicted_days DOUBLE, decision_value DOUBLE""",
    "service_requests": "request_id BIGINT, received_at TIMESTAMP_NTZ, endpoint STRING, file_name STRING, body STRING",
    "telemetry_files": "file_path STRING, content STRING",
    "telemetry_readings": """reading_id BIGINT, dataset_name STRING, read_at TIMESTAMP_NTZ, hufl DOUBLE, hull DOUBLE,
        mufl DOUBLE, mull DOUBLE, lufl DOUBLE, lull DOUBLE, ot DOUBLE""",
}

# Columns selected when a whole-file table is read from a raw folder. A custom file's dataset is its top-level folder.
FOLDER_PROJECTIONS = {
    "capture_files": ["file_path", "modified_at", "content", "file_size"],
    "custom_files": [
        "file_path",
        "nullif(regexp_extract(file_path, '^([^/]*)/', 1), '') AS dataset",
        "content",
    ],
    "gas_files": ["file_path AS file_name", "content"],
    "telemetry_files": ["file_path", "content"],
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return _find_table_path(spark, data_dir, name) is not None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = _require_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return read_folder(spark, path).selectExpr(*FOLDER_PROJECTIONS[name])


def read_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole-file table with enough partitions to parse it in parallel."""
    return ensure_min_partitions(read_table(spark, data_dir, name))


def ensure_min_partitions(files: DataFrame) -> DataFrame:
    """Repartition by the first column to use all cores, unless there are already enough partitions.

    Text compresses so well that one small split can take minutes to parse. The split count of a single Parquet file
    is also unreliable: if it has only one row group, all but one of its splits may be empty.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = files.rdd.getNumPartitions()
    if num_partitions >= 2 * num_cores or (
        num_partitions >= num_cores and len(files.inputFiles()) > 1
    ):
        return files
    return files.repartition(num_cores, identifier(files.columns[0]))


def stream_table(
    data_dir: str, name: str, store: Store, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream, regardless of file age. `store` is the stream's output folder."""
    spark = store.spark
    path = _require_table_path(spark, data_dir, name)
    options = {"maxFileAge": "36500d"} | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    if not path.endswith(".parquet"):
        return stream_folder(spark, path, options, store).selectExpr(
            *FOLDER_PROJECTIONS[name]
        )
    # A file stream source requires a folder or a glob; using a glob lets the path be a single file too.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def find_source_errors(spark: SparkSession, data_dir: str, *names: str) -> list[str]:
    """Return an error message for each missing or empty table."""
    errors = []
    for name in names:
        if not has_table(spark, data_dir, name):
            errors.append(f"{name} is absent from {data_dir}")
        elif read_table(spark, data_dir, name).isEmpty():
            errors.append(f"{name} in {data_dir} is empty")
    return errors


def require_sources(spark: SparkSession, data_dir: str, *names: str) -> None:
    if errors := find_source_errors(spark, data_dir, *names):
        raise MissingInputError("; ".join(errors))


def _find_table_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    candidates = [
        f"{data_dir}/{name}.parquet",
        *([f"{data_dir}/{name}"] if name in FOLDER_PROJECTIONS else []),
    ]
    return next((path for path in candidates if filesystem.exists(spark, path)), None)


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = _find_table_path(spark, data_dir, name)
    if path is None:
        raise MissingInputError(f"{name} is absent from {data_dir}")
    return path
