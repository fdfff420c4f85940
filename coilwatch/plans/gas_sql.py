"""DuckDB reference queries for the gas history jobs. Not designed to run at scale."""

_GASES = ("h2", "ch4", "c2h6", "c2h4", "c2h2", "co", "co2")
_RATIOS = (("c2h2", "c2h4"), ("ch4", "h2"), ("c2h4", "c2h6"))
_GAS_STATS_TEMPLATE = "avg({0}) AS {0}_concentration, max({0}) AS {0}_max, stddev_samp({0}) AS {0}_variability"

DATASET_FEATURES = f"""
SELECT source_file, count(*) AS records,
    {", ".join(_GAS_STATS_TEMPLATE.format(gas) for gas in _GASES)},
    {", ".join(f"avg({a} / nullif({b}, 0)) AS {a}_{b}_ratio" for a, b in _RATIOS)},
    {", ".join(f"count(*) FILTER ({a} IS NULL OR coalesce({b}, 0) = 0) AS {a}_{b}_skipped" for a, b in _RATIOS)},
    avg(list_sum([0, h2, ch4, c2h6, c2h4, c2h2])) AS tdcg
FROM (SELECT source_file, {", ".join(f"if(isfinite({gas}), {gas}, NULL) AS {gas}" for gas in _GASES)} FROM gas_records)
GROUP BY source_file"""

DISCHARGE_TARGETS = """
SELECT record_id, fault_label AS dga_fault_type,
    CASE WHEN NOT isfinite(c2h2) OR c2h2 <= 0 THEN NULL WHEN c2h2 <= 35 THEN 'Normal' WHEN c2h2 <= 100 THEN 'Low'
        WHEN c2h2 > 100 THEN 'High' END AS discharge_severity
FROM gas_records"""
