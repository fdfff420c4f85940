"""Helpers for starting streaming queries, with the checkpoint stored alongside the output."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coilwatch.storage.store import Store


def append_to_table(
    df: DataFrame, store: Store, name: str, interval: str | None
) -> StreamingQuery:
    """Append the stream to a Parquet table. The sink's commit log hides uncommitted files from readers."""
    return _start(
        df.writeStream.format("parquet").option("path", store.path(name)),
        store,
        interval,
    )


def for_each_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    store: Store,
    interval: str | None,
) -> StreamingQuery:
    """Call `write_batch` with each micro-batch's new or updated rows. An interrupted batch is replayed."""
    return _start(
        df.writeStream.outputMode("update").foreachBatch(write_batch), store, interval
    )


def _start(
    writer: DataStreamWriter, store: Store, interval: str | None
) -> StreamingQuery:
    """Start a query that runs until stopped if given an interval (e.g. '1 minute'), or until caught up otherwise."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", store.path("checkpoint"))
        .trigger(**trigger)
        .start()
    )
