"""DuckDB reference queries for the final state of the streaming telemetry tables. Not designed to scale."""

from coilwatch.plans.telemetry_sql import WITH_READINGS

SERIES_CONDITION = f"""{WITH_READINGS}
SELECT dataset_name, count(*) OVER (PARTITION BY dataset_name) AS readings, reading_id, read_at, oil_temperature,
    ot_mean_24h, ot_std_24h, ot_min_24h, ot_max_24h, ot_trend_24h
FROM features WHERE read_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset_name ORDER BY read_at DESC, reading_id DESC) = 1"""

DAILY_ALERTS = f"""{WITH_READINGS}
SELECT dataset_name, read_at::DATE AS day, count(*) AS readings, count(*) FILTER (urgency_level = 1) AS watch,
    count(*) FILTER (urgency_level = 2) AS action_required, count(*) FILTER (urgency_level = 3) AS critical,
    max(ot) AS max_ot
FROM labelled WHERE read_at IS NOT NULL GROUP BY ALL"""
