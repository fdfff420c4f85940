"""Create a Spark session and run independent actions on it concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8
DEFAULT_BUFFER_BYTES = 64 << 10

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Python task results larger than this buffer take several writes, and TCP often delays the last one by 40 ms.
    # That doubles the runtime of short training iterations. Arrow batches and file I/O keep the default size.
    "spark.buffer.size": str(4 << 20),
    "spark.sql.execution.pandas.udf.buffer.size": str(DEFAULT_BUFFER_BYTES),
    # The streams never drop late rows, so their state is unbounded. Keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with defaults tuned for the jobs. These defaults do not affect job results."""
    builder = SparkSession.builder.appName("coilwatch").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark.conf.set(
        "io.file.buffer.size",
        spark.conf.get("io.file.buffer.size", str(DEFAULT_BUFFER_BYTES)),
    )
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
