"""DuckDB reference queries for the waveform jobs that need no Fourier transform. Not optimized for scale."""

from coilwatch.plans.captures_sql import WITH_CAPTURES

_WITH_SAMPLES = f"""{WITH_CAPTURES},
currents AS (
    SELECT file_path, place, fields[2] AS a, fields[3] AS b, fields[4] AS c FROM samples JOIN usable USING (file_path)),
phases AS (FROM currents UNPIVOT (x FOR phase IN (a, b, c)))
"""

PHASE_STATISTICS = f"""{_WITH_SAMPLES}
SELECT file_path, phase, avg(x) AS mean, stddev_pop(x) AS std, var_pop(x) AS var, min(x) AS min, max(x) AS max,
    max(x) - min(x) AS range, sqrt(avg(x * x)) AS rms,
    if(min(x) < max(x), avg(gap ** 3) / avg(gap ** 2) ** 1.5, NULL) AS skewness,
    if(min(x) < max(x), avg(gap ** 4) / avg(gap ** 2) ** 2 - 3, NULL) AS kurtosis,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, q75 - q25 AS iqr,
    sum(x * x) AS energy, avg(x * x) AS power
FROM (SELECT *, x - avg(x) OVER (PARTITION BY file_path, phase) AS gap FROM phases) GROUP BY file_path, phase"""

TIME_DOMAIN = f"""{_WITH_SAMPLES},
steps AS (SELECT *, lag(x) OVER (PARTITION BY file_path, phase ORDER BY place) AS earlier FROM phases),
peaks AS (
    SELECT file_path, phase, place, abs(x) AS peak FROM steps WHERE abs(x) IS DISTINCT FROM abs(earlier)
    WINDOW levels AS (PARTITION BY file_path, phase ORDER BY place)
    QUALIFY abs(x) > lag(abs(x)) OVER levels AND abs(x) > lead(abs(x)) OVER levels)
SELECT file_path, phase, count(*) FILTER (signbit(x) != signbit(earlier)) AS td_zero_crossings,
    count(peak) AS td_peak_count, coalesce(avg(peak), 0) AS td_peak_mean, coalesce(max(peak), 0) AS td_peak_max,
    coalesce(stddev_pop(peak), 0) AS td_peak_std, avg(abs(x - earlier)) AS td_diff_mean,
    stddev_pop(x - earlier) AS td_diff_std, max(abs(x - earlier)) AS td_diff_max,
    if(sqrt(avg(x * x)) > 1e-10, max(abs(x)) / sqrt(avg(x * x)), 0) AS td_crest_factor
FROM steps LEFT JOIN peaks USING (file_path, phase, place) GROUP BY file_path, phase"""

SEQUENCE_COMPONENTS = f"""{_WITH_SAMPLES}
SELECT file_path, sqrt(avg(((a + b + c) / 3) ** 2)) AS positive_seq_rms,
    sqrt(avg(((a - b) ** 2 + (b - c) ** 2 + (a - c) ** 2) / 18)) AS negative_seq_rms, negative_seq_rms AS zero_seq_rms,
    if(positive_seq_rms > 1e-10, negative_seq_rms / positive_seq_rms, 0) AS negative_seq_ratio,
    negative_seq_ratio AS zero_seq_ratio, positive_seq_rms AS ground_fault_indicator
FROM currents GROUP BY file_path"""

CROSS_PHASE = f"""{_WITH_SAMPLES}
SELECT file_path, pair, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), 0) AS correlation,
    if(sqrt(avg(y * y)) > 1e-10, sqrt(avg(x * x) / avg(y * y)), 0) AS rms_ratio,
    if(max(abs(y)) > 1e-10, max(abs(x)) / max(abs(y)), 0) AS max_ratio,
    sqrt(avg((x - y) ** 2)) AS diff_rms, max(abs(x - y)) AS diff_max, diff_rms AS fault_indicator
FROM (
    SELECT file_path, unnest(['ab', 'ac', 'bc']) AS pair, unnest([a, a, b]) AS x, unnest([b, c, c]) AS y FROM currents)
GROUP BY file_path, pair"""
