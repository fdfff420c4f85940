"""Load and oil-temperature series: summaries, load classes, rolling features and maintenance labels.

A series is the rows of one `dataset_name`, ordered by `read_at` with nulls last and then by `reading_id`. The functions
expect missing measures to be null, as `clean_readings` leaves them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coilwatch.functions.calendar import calendar_parts
from coilwatch.functions.literals import array, double, string_array
from coilwatch.functions.numeric import correlation, is_finite, row_mean, row_std
from coilwatch.functions.trailing import Trailing
from coilwatch.operators.frames import (
    aggregate,
    with_columns,
    nullify_non_finite,
    union_by_name,
    vector,
)
from coilwatch.operators.ordered import (
    top_n_per_group,
    with_sliding_windows,
    trailing_batches,
)
from coilwatch.operators.quantiles import exact_quantiles

MEASURES = ("hufl", "hull", "mufl", "mull", "lufl", "lull", "ot")
USEFUL_LOADS = ("hufl", "mufl", "lufl")
USELESS_LOADS = ("hull", "mull", "lull")

SERIES_KEY = ["dataset_name"]
SERIES_ORDER = ["read_at IS NULL", "read_at", "reading_id"]
STATION_ID_EXPR = r"nullif(regexp_extract(dataset_name, '([0-9]+)\\z', 1), '')"

# The quantiles of the pooled useful loads at which medium and high load begin.
LOAD_QUANTILES = (0.333, 0.667)
WINDOW_ROWS = 24
SEQUENCE_LENGTH = 10
QUICK_RUN_READINGS = 500

# The label rules: degrees Celsius, anomaly scores and days.
TEMPERATURE_THRESHOLD = 40.0
CRITICAL_MARGIN = 10.0
HIGH_LOAD_MARGIN = 5.0
ANOMALY_THRESHOLD = 0.7
SEVERE_ANOMALY_THRESHOLD = 0.9
NO_FAILURE_DAYS = 999

# By urgency level: its name, and the days to failure assumed where nobody has assessed the reading.
URGENCY_NAMES = ("Normal", "Watch", "Action_Required", "Critical")
DEFAULT_FAILURE_DAYS = (180, 90, 30, 7)

OPERATIONAL_FEATURES = (
    "oil_temperature",
    "anomaly_score",
    "total_useful_load",
    "total_useless_load",
    "load_efficiency",
    "ot_mean_24h",
    "ot_std_24h",
    "ot_min_24h",
    "ot_max_24h",
    "ot_trend_24h",
    "useful_load_mean_24h",
    "useful_load_std_24h",
    "load_variability_24h",
    "anomaly_score_mean_24h",
    "anomaly_count_24h",
    "temp_load_correlation_24h",
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "season",
)


@dataclass(frozen=True)
class LoadThresholds:
    """Where medium and high load begin; None if there were no loads to pool."""

    pooled_values: int
    medium: float | None
    high: float | None


def clean_readings(readings: DataFrame) -> DataFrame:
    return nullify_non_finite(readings, MEASURES)


def series_coverage(readings: DataFrame) -> DataFrame:
    """Size, time range and stations of each series (`scope` 'series') and of all together (`scope` 'all')."""
    series = aggregate(
        readings,
        SERIES_KEY,
        readings="count(1)",
        first_read_at="min(read_at)",
        last_read_at="max(read_at)",
    )
    fleet = aggregate(
        series,
        [],
        readings="coalesce(sum(readings), 0)",
        first_read_at="min(first_read_at)",
        last_read_at="max(last_read_at)",
        series="count(1)",
        stations=f"count(DISTINCT {STATION_ID_EXPR})",
    )
    return _union_scopes(
        with_columns(
            series, series="1L", stations=f"bigint({STATION_ID_EXPR} IS NOT NULL)"
        ),
        fleet,
    )


def fit_load_thresholds(readings: DataFrame) -> LoadThresholds:
    """Exact thresholds from the single useful loads of all readings, pooled."""
    pool = readings.selectExpr(
        "0 AS position", f"explode({array(USEFUL_LOADS)}) AS value"
    )
    [size], [(medium, high)] = exact_quantiles(pool, 1, LOAD_QUANTILES)
    return LoadThresholds(size, medium, high)


def estimate_load_thresholds(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Thresholds of each series and of the fleet from mergeable sketches, off by about 1/`accuracy` in rank."""
    pool = readings.selectExpr(
        "dataset_name", f"explode({array(USEFUL_LOADS)}) AS value"
    )
    sketch = f"percentile_approx(value, {array(map(double, LOAD_QUANTILES))}, {int(accuracy)})"
    columns = {
        "pooled_values": "count(value)",
        "medium_load_min": f"{sketch}[0]",
        "high_load_min": f"{sketch}[1]",
    }
    return _union_scopes(
        aggregate(pool, SERIES_KEY, **columns), aggregate(pool, [], **columns)
    )


def with_load_pattern(readings: DataFrame, thresholds: LoadThresholds) -> DataFrame:
    """Add `load_pattern`. It is the sum of the three useful loads that is held against the thresholds."""
    total = " + ".join(USEFUL_LOADS)
    pattern = f"""CASE WHEN {total} >= {double(thresholds.high)} THEN 'high'
        WHEN {total} >= {double(thresholds.medium)} THEN 'medium' ELSE 'low' END"""
    return with_columns(readings, load_pattern=pattern)


def with_reading_features(readings: DataFrame) -> DataFrame:
    """Add the features that a reading has by itself: temperature, load totals, efficiency and calendar parts."""
    useful = f"({' + '.join(USEFUL_LOADS)})"
    useless = f"({' + '.join(USELESS_LOADS)})"
    return with_columns(
        readings,
        oil_temperature="ot",
        anomaly_score=_anomaly_score_expr(readings),
        total_useful_load=useful,
        total_useless_load=useless,
        load_efficiency=f"IF({useful} + {useless} > 0, try_divide({useful}, {useful} + {useless}), 0D)",
        **calendar_parts("read_at"),
    )


def with_rolling_features(
    readings: DataFrame, frame_rows: int = WINDOW_ROWS, batched: bool = False
) -> DataFrame:
    """Add the `_24h` features, over the `frame_rows` readings before each reading, whatever time they span.

    Until a series has filled a frame, levels are the reading's own, and spreads, trends and counts are 0. All features
    share one shuffle and one sort, and Catalyst drops those that the caller does not select.

    A window aggregates every frame anew, row by row. A caller that needs all features gets the same digits sooner if
    they are `batched`, that is computed on Arrow batches; then none is dropped.
    """
    if frame_rows < 1:
        raise ValueError("frame_rows must be at least 1")
    score = _anomaly_score_expr(readings)
    is_scored = "anomaly_score" in readings.columns
    aggregates = {
        "_ot_mean": "avg(ot)",
        "_ot_std": "stddev_samp(ot)",
        "_ot_min": "min(ot)",
        "_ot_max": "max(ot)",
        **{f"_{name}_mean": f"avg({name})" for name in USEFUL_LOADS},
        **{f"_{name}_std": f"stddev_samp({name})" for name in USEFUL_LOADS},
        "_complete": "count(ot + _load)",
        "_covariance": "covar_samp(ot, _load)",
        "_load_std": "stddev_samp(_load)",
        "_score_mean": f"avg({score})",
        "_anomalies": f"sum(int({score} > {double(ANOMALY_THRESHOLD)}))",
    }
    frame = f"OVER ({{window}} ROWS BETWEEN {frame_rows} PRECEDING AND 1 PRECEDING)"
    columns = {name: f"{sql} {frame}" for name, sql in aggregates.items()} | {
        "_frame_start": f"lag(reading_id, {frame_rows}) OVER ({{window}})",
        "_ot_trend": f"lag(ot, 1) OVER ({{window}}) - lag(ot, {frame_rows}) OVER ({{window}})",
    }
    means = [f"_{name}_mean" for name in USEFUL_LOADS]
    stds = [f"_{name}_std" for name in USEFUL_LOADS]
    related = correlation("_covariance", "_ot_std", "_load_std")
    framed_and_warm_up = {
        "ot_mean_24h": ("_ot_mean", "ot"),
        "ot_std_24h": ("_ot_std", "0D"),
        "ot_min_24h": ("_ot_min", "ot"),
        "ot_max_24h": ("_ot_max", "ot"),
        "ot_trend_24h": ("_ot_trend", "0D"),
        "useful_load_mean_24h": (row_mean(means), " + ".join(USEFUL_LOADS)),
        "useful_load_std_24h": (row_std(means), "0D"),
        "load_variability_24h": (row_mean(stds), "0D"),
        "anomaly_score_mean_24h": ("_score_mean" if is_scored else "0D", score),
        "anomaly_count_24h": ("int(_anomalies)" if is_scored else "0", "0"),
        "temp_load_correlation_24h": (
            f"IF(_complete = {frame_rows}, {related}, 0D)",
            "0D",
        ),
    }
    features = {
        name: f"IF(_frame_start IS NULL, {early}, {sql})"
        for name, (sql, early) in framed_and_warm_up.items()
    }
    loaded = with_columns(readings, _load=row_mean(USEFUL_LOADS))
    if batched:
        schema = ", ".join(f"{name} DOUBLE" for name in columns)
        compute = partial(_compute_window_aggregates, list(columns), frame_rows)
        framed = trailing_batches(
            loaded, SERIES_KEY, SERIES_ORDER, compute, schema, frame_rows
        )
    else:
        framed = with_sliding_windows(
            loaded, SERIES_KEY, SERIES_ORDER, columns, frame_rows
        )
    return with_columns(framed, **features).drop("_load", *columns)


def with_operational_features(
    readings: DataFrame,
    thresholds: LoadThresholds,
    frame_rows: int = WINDOW_ROWS,
    batched: bool = False,
) -> DataFrame:
    """Add `load_pattern` and all 21 operational features. Without an `anomaly_score` column the score is 0."""
    return with_reading_features(
        with_load_pattern(
            with_rolling_features(readings, frame_rows, batched), thresholds
        )
    )


def with_maintenance_labels(
    readings: DataFrame,
    temperature_threshold: float = TEMPERATURE_THRESHOLD,
    anomaly_threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """To readings with a `load_pattern`, add need, urgency and failure horizon. A missing value raises no alarm."""
    score = _anomaly_score_expr(readings)
    hot = f"ot > {double(temperature_threshold)}"
    strained = f"load_pattern = 'high' AND ot > {double(temperature_threshold - HIGH_LOAD_MARGIN)}"
    suspect = f"{score} > {double(anomaly_threshold)} OR ({strained})"
    urgency = f"""CASE WHEN ot > {double(temperature_threshold + CRITICAL_MARGIN)} THEN 3
        WHEN {hot} OR {score} > {double(SEVERE_ANOMALY_THRESHOLD)} THEN 2
        WHEN {suspect} THEN 1 ELSE 0 END"""
    return with_columns(
        readings,
        maintenance_needed=f"int({urgency} > 0)",
        urgency_level=urgency,
        urgency_name=f"{string_array(URGENCY_NAMES)}[{urgency}]",
        predicted_failure_days=failure_horizon_expr(temperature_threshold),
    )


def failure_horizon_expr(temperature_threshold: float = TEMPERATURE_THRESHOLD) -> str:
    """For hot oil, one day for each degree that it is short of 100, and at least one."""
    return f"IF(ot > {double(temperature_threshold)}, int(floor(greatest(1D, 100 - ot))), {NO_FAILURE_DAYS})"


def default_failure_days_expr(urgency: str = "urgency_level") -> str:
    return f"{array(map(double, DEFAULT_FAILURE_DAYS))}[{urgency}]"


def with_assessed_days(readings: DataFrame, assessments: DataFrame) -> DataFrame:
    """Add `days_to_failure` from each reading's latest assessment, the most cautious on ties; null without one.

    Assessments are reduced to one per reading before the join, so a reading assessed very often costs nothing extra.
    """
    latest = aggregate(
        assessments.where(is_finite("days_to_failure")),
        ["reading_id"],
        days_to_failure="max_by(days_to_failure, struct(assessed_at, -days_to_failure))",
    )
    return readings.join(latest, "reading_id", "left")


def get_first_readings(
    readings: DataFrame, limit: int = QUICK_RUN_READINGS
) -> DataFrame:
    """The first readings of every series, with their `position`."""
    return top_n_per_group(readings, SERIES_KEY, SERIES_ORDER, "reading_id", limit)


def with_sequences(
    readings: DataFrame, columns: Sequence[str], length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Keep the readings that end a run of `length` in their series, with the run's `steps` and `first_reading_id`.

    The steps are oldest first, each an array of the given columns.
    """
    run = {
        "steps": f"collect_list({vector(columns)}) OVER ({{window}} ROWS {length - 1} PRECEDING)",
        "first_reading_id": f"lag(reading_id, {length - 1}) OVER ({{window}})",
    }
    return with_sliding_windows(
        readings, SERIES_KEY, SERIES_ORDER, run, length - 1
    ).where("first_reading_id IS NOT NULL")


def urgency_summary(readings: DataFrame) -> DataFrame:
    """Labelled readings with rolling features, counted by series and urgency."""
    groups = aggregate(
        readings,
        [*SERIES_KEY, "urgency_level"],
        readings="count(1)",
        mean_ot_24h="avg(ot_mean_24h)",
    )
    series = "OVER (PARTITION BY dataset_name)"
    return groups.selectExpr(
        "dataset_name",
        "urgency_level",
        "readings",
        f"readings / sum(readings) {series} AS share",
        f"sum(IF(urgency_level > 0, readings, 0)) {series} / sum(readings) {series} AS maintenance_rate",
        "mean_ot_24h",
    )


def _compute_window_aggregates(
    names: Sequence[str], frame_rows: int, rows: pa.RecordBatch, is_framed: np.ndarray
) -> dict[str, pa.Array]:
    """The window columns of `with_rolling_features`, for a batch. They count only where `_frame_start` is not null."""
    scores = (
        rows["anomaly_score"]
        if "anomaly_score" in rows.column_names
        else pa.nulls(len(rows))
    )
    ot, load, score = (
        Trailing(column, frame_rows) for column in (rows["ot"], rows["_load"], scores)
    )
    useful = {name: Trailing(rows[name], frame_rows) for name in USEFUL_LOADS}
    has_start = is_framed & np.roll(
        rows["reading_id"].is_valid().to_numpy(False), frame_rows
    )
    found = {
        "_ot_mean": ot.avg(),
        "_ot_std": ot.stddev_samp(),
        "_ot_min": ot.min(),
        "_ot_max": ot.max(),
        **{f"_{name}_mean": own.avg() for name, own in useful.items()},
        **{f"_{name}_std": own.stddev_samp() for name, own in useful.items()},
        "_complete": pa.array(
            Trailing(pc.add(rows["ot"], rows["_load"]), frame_rows).count
        ),
        "_covariance": ot.covar_samp(load),
        "_load_std": load.stddev_samp(),
        "_score_mean": score.avg(),
        "_anomalies": score.count_above(ANOMALY_THRESHOLD),
        "_frame_start": pa.array(np.zeros(len(rows)), mask=~has_start),
        "_ot_trend": pc.subtract(ot.lag(1), ot.lag(frame_rows)),
    }
    return {name: found[name].cast(pa.float64()) for name in names}


def _anomaly_score_expr(readings: DataFrame) -> str:
    return "anomaly_score" if "anomaly_score" in readings.columns else "0D"


def _union_scopes(series: DataFrame, fleet: DataFrame) -> DataFrame:
    return union_by_name(
        [
            series.selectExpr("'series' AS scope", "*"),
            with_columns(fleet, scope="'all'", dataset_name="''"),
        ]
    )
