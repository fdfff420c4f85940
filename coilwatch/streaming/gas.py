"""Streaming jobs that ingest lab files and score gas requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coilwatch.operators.frames import with_columns
from coilwatch.operators.gas import DISCHARGE_SEVERITY
from coilwatch.plans.gas import GasModel, load_or_train_gas_model
from coilwatch.sources import requests
from coilwatch.sources.gas import canonical_records
from coilwatch.sources.tables import stream_table
from coilwatch.storage.store import Store
from coilwatch.streaming.runner import append_to_table


def start_gas_ingest(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each lab file's records to `gas_records`, graded by discharge severity."""
    return append_to_table(_grade_gas_records(files), store, "gas_records", interval)


def start_gas_request_scoring(
    request_stream: DataFrame,
    model: GasModel,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each request's results to `predictions` exactly once, even with duplicate or late delivery."""
    return append_to_table(
        _score_requests(request_stream, model), store, "predictions", interval
    )


def stream_gas_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest all available lab files into the canonical gas table and grade their discharge severity."""
    store = Store(spark, output)
    files = stream_table(data_dir, "gas_files", store, files_per_batch)
    start_gas_ingest(files, store).awaitTermination()
    return spark.read.schema(_grade_gas_records(files).schema).parquet(
        store.path("gas_records")
    )


def stream_gas_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each available gas request exactly once with the saved model."""
    store = Store(spark, output)
    request_stream = stream_table(data_dir, "service_requests", store, files_per_batch)
    model = load_or_train_gas_model(spark, data_dir, store, model_dir)
    start_gas_request_scoring(request_stream, model, store).awaitTermination()
    return spark.read.schema(_score_requests(request_stream, model).schema).parquet(
        store.path("predictions")
    )


def _grade_gas_records(files: DataFrame) -> DataFrame:
    return with_columns(canonical_records(files), discharge_severity=DISCHARGE_SEVERITY)


def _score_requests(request_stream: DataFrame, model: GasModel) -> DataFrame:
    scored = model.score(
        requests.gas_records(requests.predict_requests(request_stream))
    )
    confidence_expr = "array_max(probabilities) AS confidence"
    return scored.selectExpr(
        "request_id", "record_no", "received_at", "prediction", confidence_expr
    )
