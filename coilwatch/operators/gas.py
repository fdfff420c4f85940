"""Dissolved-gas analysis: concentrations, diagnostic ratios and discharge severity of lab records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coilwatch.functions.numeric import finite_or_null, is_finite, row_sum
from coilwatch.operators.frames import aggregate, with_columns, nullify_non_finite

# The seven gases in ppm, then oil temperature and load, spelled as in lab files and requests.
MEASURE_HEADERS = (
    "H2",
    "CH4",
    "C2H6",
    "C2H4",
    "C2H2",
    "CO",
    "CO2",
    "oil_temp",
    "load_pct",
)
MEASURES = tuple(header.lower() for header in MEASURE_HEADERS)
GASES = MEASURES[:7]
COMBUSTIBLE_GASES = MEASURES[:5]

# Diagnostic ratios as (numerator, denominator) pairs.
RATIOS = (("c2h2", "c2h4"), ("ch4", "h2"), ("c2h4", "c2h6"))

# Fault classes predicted by the gas model, in the order of its output probabilities.
FAULT_LABELS = ("healthy", "thermal_T1", "thermal_T2", "high_energy", "PD")

# Acetylene forms in electrical discharges, so severity is null when none is detected.
DISCHARGE_SEVERITY = f"""CASE WHEN {finite_or_null("c2h2")} > 100 THEN 'High'
    WHEN {finite_or_null("c2h2")} > 35 THEN 'Low'
    WHEN {finite_or_null("c2h2")} > 0 THEN 'Normal' END"""


def compute_dataset_features(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute per-gas statistics, mean ratios and mean total combustible gas from the available gas columns."""
    available_gases = [gas for gas in GASES if gas in map(str.lower, df.columns)]
    ratios = _ratio_exprs(available_gases)
    agg_exprs = {"records": "count(1)"}
    for gas in available_gases:
        agg_exprs[f"{gas}_concentration"] = f"avg({gas})"
        agg_exprs[f"{gas}_max"] = f"max({gas})"
        agg_exprs[f"{gas}_variability"] = f"stddev_samp({gas})"
    agg_exprs |= {f"{name}_ratio": f"avg({ratio})" for name, ratio in ratios.items()}
    agg_exprs |= {
        f"{name}_skipped": f"count(1) - count({ratio})"
        for name, ratio in ratios.items()
    }
    if combustible := [gas for gas in COMBUSTIBLE_GASES if gas in available_gases]:
        agg_exprs["tdcg"] = f"avg({row_sum(combustible)})"
    return aggregate(nullify_non_finite(df, available_gases), keys, **agg_exprs)


def fault_profile(df: DataFrame) -> DataFrame:
    """Average the ratios and total combustible gas by fault label and discharge severity. Requires a `source` column."""
    labelled_df = with_columns(
        nullify_non_finite(df, GASES),
        fault_label="coalesce(fault_label, 'unlabelled')",
        discharge_severity=f"coalesce({DISCHARGE_SEVERITY}, 'Ungraded')",
    )
    return aggregate(
        labelled_df,
        ["fault_label", "discharge_severity"],
        records="count(1)",
        sources="count(DISTINCT source)",
        **{
            f"{name}_ratio": f"avg({ratio})"
            for name, ratio in _ratio_exprs(GASES).items()
        },
        tdcg=f"avg({row_sum(COMBUSTIBLE_GASES)})",
    )


def prepare_model_inputs(df: DataFrame) -> DataFrame:
    """Cast all nine measures to double, using 0 for absent columns and for null, non-finite or negative values."""
    available_cols = set(map(str.lower, df.columns))
    cast_exprs = {
        name: f"try_cast({name} AS DOUBLE)" if name in available_cols else "0D"
        for name in MEASURES
    }
    return with_columns(
        df,
        **{
            name: f"IF({x} > 0 AND {is_finite(x)}, {x}, 0D)"
            for name, x in cast_exprs.items()
        },
    )


def _ratio_exprs(gases: Sequence[str]) -> dict[str, str]:
    """Build per-row ratio expressions, which are null where a gas is missing or the denominator is 0."""
    return {
        f"{num}_{denom}": f"try_divide({num}, {denom})"
        for num, denom in RATIOS
        if {num, denom} <= set(gases)
    }
