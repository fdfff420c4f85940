"""Streaming jobs that incrementally update tables from telemetry readings."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coilwatch.operators import telemetry
from coilwatch.operators.frames import aggregate, create_local_df, union_by_name
from coilwatch.operators.ordered import top_n_per_group
from coilwatch.operators.telemetry import WINDOW_ROWS, SERIES_KEY, LoadThresholds
from coilwatch.plans.telemetry import read_readings
from coilwatch.sources.tables import SCHEMAS, stream_table
from coilwatch.storage.keyed_table import KeyedTable
from coilwatch.storage.store import Store
from coilwatch.streaming.runner import for_each_batch


def series_condition(
    readings: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Return the latest reading, preceding rolling temperature statistics and count for each series in `readings`.

    The `recent` column holds the latest 25 readings of a series, which is enough for incremental updates: any older
    reading only affects the count, however late it arrives. `previous_state` is the result of earlier batches.
    """
    valid_df = telemetry.clean_readings(readings).where("read_at IS NOT NULL")
    candidates = valid_df.select("dataset_name", "read_at", "reading_id", "ot")
    counts = aggregate(valid_df, SERIES_KEY, readings="count(1)")
    if previous_state is not None:
        affected_state = previous_state.join(counts, SERIES_KEY, "left_semi")
        candidates = union_by_name(
            [candidates, affected_state.selectExpr("dataset_name", "inline(recent)")]
        )
        counts = union_by_name(
            [counts, affected_state.select("dataset_name", "readings")]
        )
    recent = top_n_per_group(
        candidates,
        SERIES_KEY,
        ["read_at DESC", "reading_id DESC"],
        "reading_id",
        WINDOW_ROWS + 1,
    )

    def value_at(position: int, column: str = "ot") -> str:
        return f"max(IF(position = {position}, {column}, NULL))"

    def if_window_full(expr: str, fallback: str) -> str:
        return f"IF(max(position) > {WINDOW_ROWS}, {expr}, {fallback})"

    ot_in_window = "IF(position > 1, ot, NULL)"
    return aggregate(
        union_by_name([recent, counts]),
        SERIES_KEY,
        readings="sum(readings)",
        reading_id=value_at(1, "reading_id"),
        read_at=value_at(1, "read_at"),
        oil_temperature=value_at(1),
        ot_mean_24h=if_window_full(f"avg({ot_in_window})", value_at(1)),
        ot_std_24h=if_window_full(f"stddev_samp({ot_in_window})", "0D"),
        ot_min_24h=if_window_full(f"min({ot_in_window})", value_at(1)),
        ot_max_24h=if_window_full(f"max({ot_in_window})", value_at(1)),
        ot_trend_24h=if_window_full(
            f"{value_at(2)} - {value_at(WINDOW_ROWS + 1)}", "0D"
        ),
        recent="collect_list(IF(position IS NULL, NULL, struct(read_at, reading_id, ot)))",
    )


def daily_alerts(readings: DataFrame, thresholds: LoadThresholds) -> DataFrame:
    """Return the reading count, alert counts by urgency and maximum oil temperature per series and day."""
    valid_df = telemetry.clean_readings(readings).where("read_at IS NOT NULL")
    labelled = telemetry.with_maintenance_labels(
        telemetry.with_load_pattern(valid_df, thresholds)
    )
    alerts = {
        name.lower(): f"count_if(urgency_name = '{name}')"
        for name in telemetry.URGENCY_NAMES[1:]
    }
    return aggregate(
        labelled,
        [*SERIES_KEY, "date(read_at) AS day"],
        readings="count(1)",
        **alerts,
        max_ot="max(ot)",
    )


def condition_table(store: Store) -> KeyedTable:
    return KeyedTable(store.child("condition"), SERIES_KEY)


def alert_table(store: Store) -> KeyedTable:
    return KeyedTable(store.child("alerts"), [*SERIES_KEY, "day"])


def start_series_condition(
    readings: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each micro-batch into `condition_table`.

    The table itself holds the state, so a high-volume series is aggregated in parallel, as in a batch job.
    """
    table = condition_table(store)
    return for_each_batch(
        readings,
        lambda batch, batch_id: table.upsert(
            series_condition(batch, table.read()), batch_id
        ),
        store,
        interval,
    )


def start_daily_alerts(
    readings: DataFrame,
    thresholds: LoadThresholds,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated daily aggregates into `alert_table`."""
    table = alert_table(store)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch, batch_id):
            # This batch was written just before a restart. Spark must still run it to update its aggregation state.
            batch.write.format("noop").mode("append").save()

    return for_each_batch(
        daily_alerts(readings, thresholds), upsert_batch, store, interval
    )


def stream_series_condition(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute the latest oil temperature and rolling statistics per series, accounting for late readings."""
    store = Store(spark, output)
    readings = stream_table(data_dir, "telemetry_readings", store, files_per_batch)
    start_series_condition(readings, store).awaitTermination()
    return (
        condition_table(store).read() or series_condition(_empty_readings(spark))
    ).drop("recent")


def stream_daily_maintenance_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count maintenance alerts by series, day and urgency.

    The load `thresholds` are fitted on all readings on the first run and persisted for consistency across restarts.
    """
    store = Store(spark, output)
    readings = stream_table(data_dir, "telemetry_readings", store, files_per_batch)
    if not store.has("thresholds.json"):
        store.write_document(
            "thresholds",
            asdict(telemetry.fit_load_thresholds(read_readings(spark, data_dir))),
        )
    thresholds = LoadThresholds(**store.read_document("thresholds"))
    start_daily_alerts(readings, thresholds, store).awaitTermination()
    return alert_table(store).read() or daily_alerts(_empty_readings(spark), thresholds)


def _empty_readings(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, [], SCHEMAS["telemetry_readings"])
