"""DuckDB reference query for the z-score job. Not intended to run at scale."""

from coilwatch.plans.telemetry_sql import FEATURE_COLUMNS, WITH_READINGS

Z_SCORE_OUTLIERS = f"""{WITH_READINGS},
filled AS (
    SELECT reading_id, feature, coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS value
    FROM (SELECT reading_id, {FEATURE_COLUMNS} FROM features)
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURE_COLUMNS}))),
scales AS (SELECT feature, avg(value) AS mean, stddev_pop(value) AS std FROM filled GROUP BY feature HAVING std > 0)
SELECT reading_id, feature, value, (value - mean) / std AS z_score
FROM filled JOIN scales USING (feature) WHERE abs(z_score) > 3"""
