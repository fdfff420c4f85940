"""Jobs that process load and oil-temperature time series."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from coilwatch.functions.numeric import row_count
from coilwatch.operators import sampling, scaling, telemetry
from coilwatch.operators.feature_store import FeatureStore
from coilwatch.operators.frames import aggregate, create_local_df
from coilwatch.operators.quantiles import order_statistics
from coilwatch.operators.telemetry import MEASURES
from coilwatch.session import run_concurrently
from coilwatch.sources import telemetry as exports
from coilwatch.sources.tables import read_files, read_table
from coilwatch.storage.store import Store


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings, keeping duplicates and normalising missing measures to null."""
    return telemetry.clean_readings(read_table(spark, data_dir, "telemetry_readings"))


def read_labelled_readings(
    spark: SparkSession,
    data_dir: str,
    temperature_threshold: float = telemetry.TEMPERATURE_THRESHOLD,
) -> DataFrame:
    """Load all readings and add the load class and maintenance labels derived only from temperature and load."""
    readings = read_readings(spark, data_dir)
    classified_readings = telemetry.with_load_pattern(
        readings, telemetry.fit_load_thresholds(readings)
    )
    return telemetry.with_maintenance_labels(classified_readings, temperature_threshold)


def telemetry_folder_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    series_prefix: str = exports.SERIES_PREFIX,
) -> DataFrame:
    """Ingest raw station exports into one typed table.

    Writes `readings`, `unread_files` (with reasons) and `series` (file count, row count and time range per series).
    """
    store = Store(spark, output)
    files = read_files(spark, data_dir, "telemetry_files")
    unread_files = exports.export_status(files, series_prefix).where("status != 'read'")
    readings, _ = run_concurrently(
        spark,
        lambda: store.write_table(
            "readings", exports.export_readings(files, series_prefix)
        ),
        lambda: store.write_table("unread_files", unread_files),
    )
    series_summary = aggregate(
        readings,
        ["dataset_name"],
        files="count_if(row_no = 1)",
        rows="count(1)",
        first_read_at="min(read_at)",
        last_read_at="max(read_at)",
    )
    store.write_table("series", series_summary)
    return readings


def telemetry_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time range and reading count per series and for the whole fleet."""
    return telemetry.series_coverage(read_table(spark, data_dir, "telemetry_readings"))


def telemetry_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, range and null count of each measure across all series."""
    return scaling.profile_columns(
        read_readings(spark, data_dir), MEASURES
    ).withColumnRenamed("column_name", "measure")


def load_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact fleet-wide levels that divide readings into low, medium and high load."""
    thresholds = telemetry.fit_load_thresholds(read_readings(spark, data_dir))
    return create_local_df(
        spark,
        [
            (
                thresholds.pooled_values,
                thresholds.high,
                thresholds.medium,
                thresholds.medium,
            )
        ],
        "pooled_values BIGINT, high_load_min DOUBLE, medium_load_min DOUBLE, low_load_max DOUBLE",
    )


def approx_load_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate load thresholds per series and for the whole fleet."""
    return telemetry.estimate_load_thresholds(read_readings(spark, data_dir))


def approx_median_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing measures with approximate medians, which are saved as `fill_values` for reuse on new data."""
    readings = read_readings(spark, data_dir)
    medians = scaling.estimate_medians(readings, MEASURES)
    Store(spark, output).write_document("fill_values", medians)
    with_null_counts = readings.selectExpr(
        "reading_id", *MEASURES, f"{len(MEASURES)} - {row_count(MEASURES)} AS filled"
    )
    return scaling.fill_nulls(with_null_counts, medians)


def reading_load_and_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load totals, load efficiency, load class and calendar features for each reading."""
    return telemetry.with_reading_features(
        read_labelled_readings(spark, data_dir)
    ).selectExpr(
        "reading_id",
        *("total_useful_load", "total_useless_load", "load_efficiency", "load_pattern"),
        *("hour", "day_of_week", "month", "is_weekend", "season"),
    )


def rolling_oil_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling oil temperature statistics and trend over the preceding 24 readings."""
    return _compute_rolling_features(
        spark,
        data_dir,
        "ot_mean_24h",
        "ot_std_24h",
        "ot_min_24h",
        "ot_max_24h",
        "ot_trend_24h",
    )


def rolling_load_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean, imbalance and variability of the three useful loads over the preceding 24 readings."""
    return _compute_rolling_features(
        spark,
        data_dir,
        "useful_load_mean_24h",
        "useful_load_std_24h",
        "load_variability_24h",
    )


def rolling_temperature_load_correlation(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the rolling correlation between oil temperature and load over the preceding 24 readings."""
    return _compute_rolling_features(spark, data_dir, "temp_load_correlation_24h")


def operational_feature_table(
    spark: SparkSession,
    data_dir: str,
    frame_rows: int = telemetry.WINDOW_ROWS,
    batched: bool = False,
) -> DataFrame:
    """Compute all 21 unscaled operational features for each reading, with anomaly scoring disabled."""
    readings = read_readings(spark, data_dir)
    thresholds = telemetry.fit_load_thresholds(readings)
    features = telemetry.with_operational_features(
        readings, thresholds, frame_rows, batched
    )
    return features.selectExpr(
        "reading_id",
        "dataset_name",
        f"{telemetry.STATION_ID_EXPR} AS station_id",
        "read_at",
        "load_pattern",
        *telemetry.OPERATIONAL_FEATURES,
    )


def merge_delivery(spark: SparkSession, delivery_dir: str, output: str) -> int:
    """Merge a directory's `telemetry_readings` into the feature store at `output` and return the new reading count."""
    return FeatureStore(Store(spark, output)).merge(
        read_table(spark, delivery_dir, "telemetry_readings")
    )


def late_telemetry_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 4
) -> DataFrame:
    """Merge all readings into a feature store in arrival order, recomputing features affected by late-arriving data.

    Splits the readings into `deliveries` equal batches, one per run. Returns the stored features with each reading's
    arrival run and the run that last computed it. Rerunning with the same `output` resumes where the job stopped.
    """
    readings = read_table(spark, data_dir, "telemetry_readings")
    store = FeatureStore(Store(spark, output))

    def get_batch_offsets(num_readings: int) -> list[int]:
        return [-(-run * num_readings // deliveries) for run in range(deliveries + 1)]

    reading_ids = readings.selectExpr("0 AS position", "reading_id AS value")
    [num_readings], [id_by_offset] = order_statistics(
        reading_ids, 1, lambda counts: [set(get_batch_offsets(*counts)) - set(counts)]
    )
    boundary_conditions = [
        f"reading_id >= {id_by_offset[offset]}L" if offset < num_readings else "false"
        for offset in get_batch_offsets(num_readings)
    ]
    for run, (start_condition, end_condition) in enumerate(
        pairwise(boundary_conditions), start=1
    ):
        store.merge(readings.where(f"{start_condition} AND NOT {end_condition}"), run)
    return store.read()


def series_first_readings(
    spark: SparkSession, data_dir: str, limit: int = telemetry.QUICK_RUN_READINGS
) -> DataFrame:
    """Return the first `limit` readings per series for a quick run. Load thresholds are still fitted on all readings."""
    first_readings = telemetry.get_first_readings(
        read_labelled_readings(spark, data_dir), limit
    )
    return first_readings.selectExpr(
        "reading_id", "dataset_name", "position", "read_at", "load_pattern"
    )


def reading_sequences(
    spark: SparkSession, data_dir: str, length: int = telemetry.SEQUENCE_LENGTH
) -> DataFrame:
    """Build sliding windows over each series as sequence model input, each labelled by its last reading."""
    return telemetry.with_sequences(
        read_readings(spark, data_dir), MEASURES, length
    ).selectExpr(
        "reading_id",
        "first_reading_id",
        "dataset_name",
        "steps AS measures",
        f"{telemetry.failure_horizon_expr()} AS predicted_failure_days",
    )


def maintenance_labels(
    spark: SparkSession,
    data_dir: str,
    temperature_threshold: float = telemetry.TEMPERATURE_THRESHOLD,
) -> DataFrame:
    """Label each reading with maintenance need, urgency and failure horizon, with anomaly scoring disabled."""
    return read_labelled_readings(spark, data_dir, temperature_threshold).selectExpr(
        "reading_id",
        "dataset_name",
        "maintenance_needed",
        "urgency_level",
        "urgency_name",
        "predicted_failure_days",
    )


def urgency_summary_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reading counts and mean rolling oil temperature by series and maintenance urgency level."""
    return telemetry.urgency_summary(
        telemetry.with_rolling_features(read_labelled_readings(spark, data_dir))
    )


def failure_label_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a time-to-failure target: the assessed value if present, otherwise a default by urgency."""
    readings = read_labelled_readings(spark, data_dir)
    return telemetry.with_assessed_days(
        readings, read_table(spark, data_dir, "failure_labels")
    ).selectExpr(
        "reading_id",
        "dataset_name",
        "urgency_level",
        f"coalesce(days_to_failure, {telemetry.default_failure_days_expr()}) AS days_to_failure",
        "IF(days_to_failure IS NULL, 'default', 'supplied') AS label_source",
    )


def stratified_reading_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.SEED
) -> DataFrame:
    """Split all readings 60/20/20 into train, validation and test sets, stratified by `maintenance_needed`."""
    labels = read_labelled_readings(spark, data_dir).selectExpr(
        "reading_id", "maintenance_needed"
    )
    return sampling.stratified_split(
        labels, "reading_id", "maintenance_needed", classes=2, seed=seed
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and balanced weights for the maintenance and urgency labels, to offset class imbalance."""
    weights = sampling.class_weights(
        read_labelled_readings(spark, data_dir), ["maintenance_needed", "urgency_level"]
    )
    return weights.withColumnRenamed("size", "readings")


def _compute_rolling_features(
    spark: SparkSession, data_dir: str, *feature_names: str
) -> DataFrame:
    rolling_features = telemetry.with_rolling_features(read_readings(spark, data_dir))
    return rolling_features.selectExpr("reading_id", "dataset_name", *feature_names)
