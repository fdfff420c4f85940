"""DuckDB reference queries for the telemetry jobs. Not designed to run at scale."""

_MEASURES = ("hufl", "hull", "mufl", "mull", "lufl", "lull", "ot")
_FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in _MEASURES
)

FEATURE_COLUMNS = """oil_temperature, anomaly_score, total_useful_load, total_useless_load, load_efficiency,
    ot_mean_24h, ot_std_24h, ot_min_24h, ot_max_24h, ot_trend_24h,
    useful_load_mean_24h, useful_load_std_24h, load_variability_24h, anomaly_score_mean_24h, anomaly_count_24h,
    temp_load_correlation_24h, hour, day_of_week, month, is_weekend, season"""

WITH_READINGS = f"""
WITH clean AS (SELECT reading_id, dataset_name, read_at, {_FINITE_MEASURES} FROM telemetry_readings),
thresholds AS (
    SELECT count(load) AS pooled_values, quantile_cont(load, 0.667::DOUBLE) AS high,
        quantile_cont(load, 0.333::DOUBLE) AS medium
    FROM (SELECT unnest([hufl, mufl, lufl]) AS load FROM clean)),
labelled AS (
    SELECT *, ot AS oil_temperature, list_avg([hufl, mufl, lufl]) AS mean_load,
        nullif(regexp_extract(dataset_name, '[0-9]+$'), '') AS station_id,
        hufl + mufl + lufl AS total_useful_load, hull + mull + lull AS total_useless_load,
        CASE WHEN total_useful_load + total_useless_load > 0
            THEN total_useful_load / (total_useful_load + total_useless_load) ELSE 0 END AS load_efficiency,
        CASE WHEN hufl + mufl + lufl >= (SELECT high FROM thresholds) THEN 'high'
            WHEN hufl + mufl + lufl >= (SELECT medium FROM thresholds) THEN 'medium' ELSE 'low' END AS load_pattern,
        CASE WHEN ot > 50 THEN 3 WHEN ot > 40 THEN 2
            WHEN ot > 35 AND hufl + mufl + lufl >= (SELECT high FROM thresholds) THEN 1 ELSE 0 END AS urgency_level,
        CASE WHEN ot > 40 THEN greatest(1, floor(100 - ot)) ELSE 999 END::INT AS predicted_failure_days,
        hour(read_at)::INT AS hour, (isodow(read_at) - 1)::INT AS day_of_week, month(read_at)::INT AS month,
        coalesce(isodow(read_at) > 5, false)::INT AS is_weekend,
        [1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4, 1][month(read_at)] AS season
    FROM clean),
framed AS (
    SELECT *, row_number() OVER series > 24 AS is_full, list(ot) OVER frame AS ots, list(mean_load) OVER frame AS loads,
        [list(hufl) OVER frame, list(mufl) OVER frame, list(lufl) OVER frame] AS channels
    FROM labelled
    WINDOW series AS (PARTITION BY dataset_name ORDER BY read_at NULLS LAST, reading_id),
        frame AS (series ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)),
features AS (
    SELECT *, 0::DOUBLE AS anomaly_score, 0::DOUBLE AS anomaly_score_mean_24h, 0 AS anomaly_count_24h,
        if(is_full, list_avg(ots), ot) AS ot_mean_24h, if(is_full, list_stddev_samp(ots), 0) AS ot_std_24h,
        if(is_full, list_min(ots), ot) AS ot_min_24h, if(is_full, list_max(ots), ot) AS ot_max_24h,
        if(is_full, ots[24] - ots[1], 0) AS ot_trend_24h,
        if(is_full, list_avg([list_avg(c) FOR c IN channels]), total_useful_load) AS useful_load_mean_24h,
        if(is_full, list_stddev_samp([list_avg(c) FOR c IN channels]), 0) AS useful_load_std_24h,
        if(is_full, list_avg([list_stddev_samp(c) FOR c IN channels]), 0) AS load_variability_24h,
        CASE WHEN list_count(ots) = 24 AND list_count(loads) = 24
                AND list_min(ots) < list_max(ots) AND list_min(loads) < list_max(loads)
            THEN list_avg([(ots[i] - list_avg(ots)) * (loads[i] - list_avg(loads)) FOR i IN range(1, 25)])
                / (list_stddev_pop(ots) * list_stddev_pop(loads))
            ELSE 0 END AS temp_load_correlation_24h
    FROM framed)
"""

SERIES_COVERAGE = """
SELECT if(grouping(name) = 1, 'all', 'series') AS scope, coalesce(name, '') AS dataset_name, count(*) AS readings,
    min(read_at) AS first_read_at, max(read_at) AS last_read_at, count(DISTINCT name) AS series,
    count(DISTINCT nullif(regexp_extract(name, '[0-9]+$'), '')) AS stations
FROM (SELECT dataset_name AS name, read_at FROM telemetry_readings) GROUP BY ROLLUP (name)"""

COLUMN_PROFILE = f"""{WITH_READINGS}
SELECT measure, count(value) AS present, count(*) - count(value) AS missing, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM clean UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(_MEASURES)})) GROUP BY measure"""

LOAD_THRESHOLDS = f"""{WITH_READINGS}
SELECT pooled_values, high AS high_load_min, medium AS medium_load_min, medium AS low_load_max FROM thresholds"""

LOAD_AND_CALENDAR = f"""{WITH_READINGS}
SELECT reading_id, total_useful_load, total_useless_load, load_efficiency, load_pattern,
    hour, day_of_week, month, is_weekend, season
FROM labelled"""

ROLLING_OIL_TEMPERATURE = f"""{WITH_READINGS}
SELECT reading_id, dataset_name, ot_mean_24h, ot_std_24h, ot_min_24h, ot_max_24h, ot_trend_24h FROM features"""

ROLLING_LOAD = f"""{WITH_READINGS}
SELECT reading_id, dataset_name, useful_load_mean_24h, useful_load_std_24h, load_variability_24h FROM features"""

ROLLING_CORRELATION = f"{WITH_READINGS} SELECT reading_id, dataset_name, temp_load_correlation_24h FROM features"

OPERATIONAL_FEATURES = f"""{WITH_READINGS}
SELECT reading_id, dataset_name, station_id, read_at, load_pattern, {FEATURE_COLUMNS} FROM features"""

MERGED_FEATURES = f"""{WITH_READINGS},
delivered AS (
    SELECT *, (4 * (row_number() OVER (ORDER BY reading_id) - 1) // count(*) OVER () + 1)::INT AS arrival_run
    FROM features),
computed AS (
    SELECT reading_id, dataset_name, read_at, arrival_run, max(arrival_run) OVER frame AS computed_run,
        {FEATURE_COLUMNS}
    FROM delivered
    WINDOW frame AS (PARTITION BY dataset_name ORDER BY read_at NULLS LAST, reading_id ROWS 24 PRECEDING))
SELECT * EXCLUDE (anomaly_score, anomaly_score_mean_24h, anomaly_count_24h) FROM computed"""

FIRST_READINGS = f"""{WITH_READINGS}
SELECT reading_id, dataset_name,
    row_number() OVER (PARTITION BY dataset_name ORDER BY read_at NULLS LAST, reading_id)::INT AS position,
    read_at, load_pattern
FROM labelled QUALIFY position <= 500"""

READING_SEQUENCES = f"""{WITH_READINGS}
SELECT reading_id, first(reading_id) OVER run AS first_reading_id, dataset_name,
    list([{", ".join(_MEASURES)}]) OVER run AS measures, predicted_failure_days
FROM labelled
WINDOW run AS (PARTITION BY dataset_name ORDER BY read_at NULLS LAST, reading_id ROWS 9 PRECEDING)
QUALIFY count(*) OVER run = 10"""

MAINTENANCE_LABELS = f"""{WITH_READINGS}
SELECT reading_id, dataset_name, (urgency_level > 0)::INT AS maintenance_needed, urgency_level,
    ['Normal', 'Watch', 'Action_Required', 'Critical'][urgency_level + 1] AS urgency_name, predicted_failure_days
FROM labelled"""

URGENCY_SUMMARY = f"""{WITH_READINGS}
SELECT dataset_name, urgency_level, count(*) AS readings, count(*) / sum(count(*)) OVER whole AS share,
    sum(if(urgency_level > 0, count(*), 0)) OVER whole / sum(count(*)) OVER whole AS maintenance_rate,
    avg(ot_mean_24h) AS mean_ot_24h
FROM features GROUP BY dataset_name, urgency_level WINDOW whole AS (PARTITION BY dataset_name)"""

FAILURE_LABELS = f"""{WITH_READINGS}
SELECT reading_id, dataset_name, urgency_level, coalesce(days, [180, 90, 30, 7][urgency_level + 1]) AS days_to_failure,
    if(days IS NULL, 'default', 'supplied') AS label_source
FROM labelled LEFT JOIN (
    SELECT reading_id, first(days_to_failure ORDER BY assessed_at DESC NULLS LAST, days_to_failure) AS days
    FROM failure_labels WHERE isfinite(days_to_failure) GROUP BY reading_id) USING (reading_id)"""

CLASS_WEIGHTS = f"""{WITH_READINGS}
SELECT target, label, count(*) AS readings, count(*) / sum(count(*)) OVER whole AS share,
    sum(count(*)) OVER whole / (count(*) OVER whole * count(*)) AS weight
FROM (SELECT 'urgency_level' AS target, urgency_level AS label FROM labelled
    UNION ALL SELECT 'maintenance_needed', (urgency_level > 0)::INT FROM labelled)
GROUP BY target, label WINDOW whole AS (PARTITION BY target)"""
