"""Streaming diagnostics for incoming capture files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coilwatch.operators import waveform
from coilwatch.operators.frames import create_local_df
from coilwatch.sources.captures import HAS_FEATURES, validate_captures
from coilwatch.sources.tables import ensure_min_partitions, stream_table
from coilwatch.storage.store import Store
from coilwatch.streaming.runner import for_each_batch

DIAGNOSTIC_FEATURES = (
    *(
        f"{phase}_{name}"
        for name in ("rms", "freq_thd", "second_harmonic_ratio")
        for phase in waveform.PHASES
    ),
    *(f"{fault_type}_fault_indicator" for fault_type in ("ground", "ab", "ac", "bc")),
)

_SCHEMA = "file_path STRING, verdict STRING, samples BIGINT" + "".join(
    f", {f} DOUBLE" for f in DIAGNOSTIC_FEATURES
)


def start_capture_diagnostics(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each file's verdict and main features to `diagnoses`. A replayed batch overwrites its own partition."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = (
            validate_captures(ensure_min_partitions(batch_df)).drop("time").persist()
        )
        try:
            features = waveform.capture_features(
                validated.where(HAS_FEATURES), ["file_path"], DIAGNOSTIC_FEATURES
            )
            diagnoses = validated.select("file_path", "verdict", "samples").join(
                features, "file_path", "left"
            )
            store.child("diagnoses").write_table(f"batch={batch_id}", diagnoses)
        finally:
            validated.unpersist()

    return for_each_batch(files, write_batch, store, interval)


def stream_capture_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate and diagnose all available capture files. Invalid files get a verdict and do not fail the job."""
    store = Store(spark, output)
    start_capture_diagnostics(
        stream_table(data_dir, "capture_files", store, files_per_batch), store
    ).awaitTermination()
    if not store.has("diagnoses"):
        return create_local_df(spark, [], _SCHEMA)
    return spark.read.schema(_SCHEMA).parquet(store.path("diagnoses")).drop("batch")
