"""Feature extraction for three-phase current captures.

The input has one row per capture: its key columns and the arrays `a`, `b` and `c`, of equal length (at least 4). An
optional `sampling_frequency` column overrides the setting of the same name.

Each phase is exploded to one row per array index (`place`), with columns for the signal and the arrays derived from
it. Every feature is an aggregate over those rows. All rows of a phase come from one input row, so partial aggregation
reduces them in the task that read the file and only the features are shuffled.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coilwatch.functions import signal
from coilwatch.functions.literals import (
    array,
    bind,
    double,
    alias_expressions,
    string,
    string_array,
    struct,
)
from coilwatch.functions.numeric import correlation, finite_or_null, safe_divide
from coilwatch.operators.frames import (
    aggregate,
    with_columns,
    with_columns_no_inline,
    vector,
)

SAMPLING_FREQUENCY = 10_000
PHASES = ("a", "b", "c")
HARMONICS = range(2, 11)

# Each phase is zipped with the next one (wrapping around), so the three phases cover all three pairs.
_PAIR_TO_PHASE = {"ab": "a", "ac": "c", "bc": "b"}


@dataclass(frozen=True)
class FeatureSettings:
    """Feature settings (frequencies in Hz). Flags toggle feature groups; pair features and indicators are always on."""

    sampling_frequency: float = SAMPLING_FREQUENCY
    fundamental_frequency: float = 50.0
    bands: tuple[tuple[float, float], ...] = (
        (0, 50),
        (50, 150),
        (150, 250),
        (250, 500),
        (500, 1000),
        (1000, 5000),
    )
    rolloff_share: float = 0.85
    sudden_change_samples: int = 50
    statistical: bool = True
    time_domain: bool = True
    frequency: bool = True
    sequence_components: bool = True


def statistics() -> dict[str, str]:
    """Return SQL for population statistics: moments, range, quartiles and energy."""

    def quantile(fraction: float) -> str:
        low = f"max(IF(place <= {double(fraction)} * (n - 1), ranked, NULL))"
        high = f"min(IF(place >= {double(fraction)} * (n - 1), ranked, NULL))"
        return f"({low} + ({high} - {low}) * ({double(fraction)} * (count(1) - 1) % 1))"

    return {
        "mean": "sum(x) / count(1)",
        "std": "sqrt(var_pop(x))",
        "var": "var_pop(x)",
        "min": "min(x)",
        "max": "max(x)",
        "range": "max(x) - min(x)",
        "rms": _rms("x"),
        "skewness": "skewness(x)",
        "kurtosis": "kurtosis(x)",
        "q25": quantile(0.25),
        "q50": quantile(0.5),
        "q75": quantile(0.75),
        "iqr": f"{quantile(0.75)} - {quantile(0.25)}",
        "energy": "sum(x * x)",
        "power": "sum(x * x) / count(1)",
    }


def time_domain() -> dict[str, str]:
    """Return SQL for zero crossings, peaks of the absolute value, first differences and the crest factor."""

    def sign_bit(value: str) -> str:
        # Use the reciprocal to distinguish -0.0 from 0.0.
        return f"IF({value} = 0, pow({value}, -1), {value}) < 0"

    return {
        "td_zero_crossings": f"count_if(({sign_bit('x')}) != ({sign_bit('next_x')}))",
        "td_peak_count": "count(peak)",
        "td_peak_mean": "coalesce(avg(abs(peak)), 0D)",
        "td_peak_max": "coalesce(max(abs(peak)), 0D)",
        "td_peak_std": "coalesce(stddev_pop(abs(peak)), 0D)",
        "td_diff_mean": "avg(abs(next_x - x))",
        "td_diff_std": "stddev_pop(next_x - x)",
        "td_diff_max": "max(abs(next_x - x))",
        "td_crest_factor": safe_divide("max(abs(x))", _rms("x")),
    }


def envelope() -> dict[str, str]:
    return {
        "td_envelope_mean": "avg(envelope)",
        "td_envelope_std": "stddev_pop(envelope)",
    }


def harmonic_exprs() -> dict[str, str]:
    """Return SQL for the fundamental, harmonics and total harmonic distortion. Frequencies round down to a bin."""
    power = {
        order: f"(pow({_harmonic_magnitude(order)}, 2) / count(1))"
        for order in (1, *HARMONICS)
    }
    total = "(" + " + ".join(power[order] for order in HARMONICS) + ")"
    return {
        "freq_fundamental_mag": _harmonic_magnitude(1),
        "freq_fundamental_power": power[1],
        **{f"freq_harmonic_{order}_power": power[order] for order in HARMONICS},
        "freq_total_harmonic_power": total,
        "freq_thd": f"sqrt({safe_divide(total, power[1])})",
    }


def spectral_shape_exprs(
    settings: FeatureSettings = FeatureSettings(),
) -> dict[str, str]:
    """Return SQL for band power and spectral centroid, rolloff and flux. Both band edges are inclusive."""
    frequency = "place * df"
    power = "(magnitude * magnitude / n)"
    next_power = "(next_magnitude * next_magnitude / n)"

    def band_power(low: float, high: float) -> str:
        return f"coalesce(sum(IF({frequency} BETWEEN {double(low)} AND {double(high)}, {power}, NULL)), 0D)"

    band_exprs = {
        f"freq_band_{index}_power": band_power(*band)
        for index, band in enumerate(settings.bands)
    }
    return band_exprs | {
        "freq_spectral_centroid": f"coalesce(try_divide(sum({frequency} * {power}), sum({power})), 0D)",
        "freq_spectral_rolloff": f"min(IF(power_share >= {double(settings.rolloff_share)}, {frequency}, NULL))",
        "freq_spectral_flux": f"sum(({next_power} - {power}) * ({next_power} - {power}))",
    }


def transient_indicators() -> dict[str, str]:
    """Return SQL for indicators of switching (rapid, abrupt change) and inrush (DC offset, strong second harmonic)."""
    return {
        "max_rate_change": "max(abs(next_x - x))",
        "mean_rate_change": "avg(abs(next_x - x))",
        "std_variation": "stddev_pop(trailing_std)",
        "dc_component": "abs(sum(x) / count(1))",
        "second_harmonic_ratio": safe_divide(
            _harmonic_magnitude(2), _harmonic_magnitude(1)
        ),
    }


def feature_names(settings: FeatureSettings = FeatureSettings()) -> list[str]:
    """Return the feature column names produced by `capture_features` (183 by default)."""
    return list(_capture_feature_exprs(settings))


def phase_features(
    captures: DataFrame,
    keys: Sequence[str],
    features: dict[str, str],
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compute the given feature expressions per capture and `phase`. Only the arrays they reference are built."""
    exploded_df = _explode_signal_arrays(
        _explode_phases(captures, keys, settings),
        keys,
        " ".join(features.values()),
        settings,
    )
    return with_columns(
        aggregate(exploded_df, [*keys, "phase"], **features),
        phase=f"{string_array(PHASES)}[phase]",
    )


def capture_features(
    captures: DataFrame,
    keys: Sequence[str],
    names: Sequence[str] | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return one row per capture with all features, or only those in `names`. Values are finite doubles or null."""
    feature_exprs = _capture_feature_exprs(settings)
    feature_exprs = {name: feature_exprs[name] for name in names or feature_exprs}
    agg_exprs = _phase_feature_exprs(settings) | _cross_phase_aggregates()
    required_aggs = [
        name
        for name in agg_exprs
        if any(f"{{{name}}}" in sql for sql in feature_exprs.values())
    ]

    phases = phase_features(
        captures, keys, {name: agg_exprs[name] for name in required_aggs}, settings
    )
    packed_df = phases.selectExpr(
        *keys,
        "phase",
        f"transform({vector(required_aggs)}, v -> {finite_or_null('v')}) AS measured",
    )
    pivoted_df = aggregate(
        packed_df,
        keys,
        **{phase: f"max(IF(phase = '{phase}', measured, NULL))" for phase in PHASES},
    )
    agg_indices = {name: index for index, name in enumerate(required_aggs)}
    return pivoted_df.selectExpr(
        *keys,
        *alias_expressions(
            {name: sql.format_map(agg_indices) for name, sql in feature_exprs.items()}
        ),
    )


def pair_features(captures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per capture and phase `pair`, with correlation, ratio and difference metrics."""
    metrics = (
        "correlation",
        "rms_ratio",
        "max_ratio",
        "diff_rms",
        "diff_max",
        "fault_indicator",
    )
    wide_df = capture_features(
        captures,
        keys,
        [f"{pair}_{name}" for pair in _PAIR_TO_PHASE for name in metrics],
    )
    pair_structs = (
        struct({"pair": string(pair)} | {name: f"{pair}_{name}" for name in metrics})
        for pair in _PAIR_TO_PHASE
    )
    return wide_df.selectExpr(*keys, f"inline({array(pair_structs)})")


def spectrum(
    captures: DataFrame,
    keys: Sequence[str],
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return the spectrum as one row per capture, phase and frequency bin, with no window function or padding."""
    phases = _explode_phases(captures, keys, settings).withColumn(
        "fourier", signal.compute_transforms("x", ["magnitude"])
    )
    bins = phases.selectExpr(
        *keys,
        "phase",
        "n",
        "df",
        "posexplode_outer(fourier.magnitude) AS (bin, magnitude)",
    )
    return bins.selectExpr(
        *keys,
        f"{string_array(PHASES)}[phase] AS phase",
        "bin",
        "bin * df AS frequency",
        "magnitude",
        "magnitude * magnitude / n AS power",
    )


def _explode_phases(
    captures: DataFrame, keys: Sequence[str], settings: FeatureSettings
) -> DataFrame:
    """Explode to one row per phase, with signal `x`, the next two phases `y` and `z`, length `n` and bin width `df`."""
    rate = (
        "sampling_frequency"
        if "sampling_frequency" in captures.columns
        else double(settings.sampling_frequency)
    )
    packed_df = with_columns_no_inline(captures, signals="array(a, b, c)")
    phases = packed_df.selectExpr(
        *keys, f"{rate} AS rate", "signals", "explode(array(0, 1, 2)) AS phase"
    )
    return phases.selectExpr(
        *keys,
        "phase",
        *(
            f"signals[(phase + {shift}) % 3] AS {name}"
            for shift, name in enumerate("xyz")
        ),
        "size(signals[0]) AS n",
        # Do not simplify to rate / n: it rounds differently, which moves a harmonic to another bin for some lengths.
        "1 / (size(signals[0]) * (1D / rate)) AS df",
    )


def _explode_signal_arrays(
    phases: DataFrame, keys: Sequence[str], agg_sql: str, settings: FeatureSettings
) -> DataFrame:
    """Explode to one row per phase and `place`, with the arrays and harmonic bin indices that `agg_sql` references."""
    referenced_names = {"x", *re.findall(r"\w+", agg_sql)}
    builders = _signal_array_builders(settings)
    # Always request `magnitude`, since `next_magnitude` depends on it; Catalyst prunes the transform if it is unused.
    fourier_parts = [
        name
        for name in signal.FOURIER_PARTS
        if name in {"magnitude", *referenced_names}
    ]
    trailing_samples = (
        settings.sudden_change_samples if "trailing_std" in referenced_names else None
    )
    phases = phases.withColumn(
        "made", signal.compute_transforms("x", fourier_parts, trailing_samples)
    ).selectExpr("*", "made.*")
    phases = phases.withColumns(
        {name: build() for name, build in builders.items() if name in referenced_names}
    )
    bin_exprs = {
        f"bin_{order}": f"floor({double(order * settings.fundamental_frequency)} / df)"
        for order in (1, *HARMONICS)
        if f"bin_{order}" in referenced_names
    }
    array_columns = ", ".join(
        name
        for name in ("x", "y", "z", *fourier_parts, "trailing_std", *builders)
        if name in referenced_names
    )
    explode_expr = f"posexplode(arrays_zip({array_columns})) AS (place, lanes)"
    return (
        with_columns(phases, **bin_exprs)
        .selectExpr(*keys, "phase", "n", "df", *bin_exprs, explode_expr)
        .selectExpr("*", "lanes.*")
    )


def _signal_array_builders(
    settings: FeatureSettings,
) -> dict[str, Callable[[], Column]]:
    """Return column builders for arrays derived from a signal. Shorter arrays are padded with nulls when zipped."""
    levels = "filter(x, (v, i) -> NOT abs(v) <=> abs(get(x, i - 1)))"
    peaks = "filter(levels, (v, i) -> abs(v) > abs(get(levels, i - 1)) AND abs(v) > abs(get(levels, i + 1)))"
    return {
        "next_x": lambda: F.expr("slice(x, 2, n)"),
        "ranked": lambda: F.expr("sort_array(x)"),
        "peak": lambda: F.expr(bind("levels", levels, peaks)),
        "next_magnitude": lambda: F.expr("slice(magnitude, 2, n)"),
    }


def _phase_feature_exprs(settings: FeatureSettings) -> dict[str, str]:
    return {
        **(statistics() if settings.statistical else {}),
        **(time_domain() | envelope() if settings.time_domain else {}),
        **(
            harmonic_exprs() | spectral_shape_exprs(settings)
            if settings.frequency
            else {}
        ),
        **transient_indicators(),
    }


def _cross_phase_aggregates() -> dict[str, str]:
    """Return SQL for the aggregates required by cross-phase features."""
    return {
        "rms": _rms("x"),
        "amplitude": "max(abs(x))",
        "correlation": correlation(
            "covar_pop(x, y)", "sqrt(var_pop(x))", "sqrt(var_pop(y))"
        ),
        "diff_rms": _rms("(x - y)"),
        "diff_max": "max(abs(x - y))",
        "common_rms": _rms("((x + y + z) / 3)"),
    }


def _capture_feature_exprs(settings: FeatureSettings) -> dict[str, str]:
    """Return a SQL template per feature over the per-phase aggregate arrays; `{name}` is an aggregate's array index."""

    def agg_ref(phase: str, name: str) -> str:
        return f"{phase}[{{{name}}}]"

    feature_exprs = {
        f"{phase}_{name}": agg_ref(phase, name)
        for phase in PHASES
        for name in _phase_feature_exprs(settings)
    }
    for pair, source_phase in _PAIR_TO_PHASE.items():
        first, second = pair
        feature_exprs |= {
            f"{pair}_correlation": agg_ref(source_phase, "correlation"),
            f"{pair}_rms_ratio": safe_divide(
                agg_ref(first, "rms"), agg_ref(second, "rms")
            ),
            f"{pair}_max_ratio": safe_divide(
                agg_ref(first, "amplitude"), agg_ref(second, "amplitude")
            ),
            f"{pair}_diff_rms": agg_ref(source_phase, "diff_rms"),
            f"{pair}_diff_max": agg_ref(source_phase, "diff_max"),
            f"{pair}_fault_indicator": agg_ref(source_phase, "diff_rms"),
        }
    common_mode_rms = agg_ref("a", "common_rms")
    if settings.sequence_components:
        # Computed from samples, not phasors: "positive" is the common-mode RMS; the other two are the differential RMS.
        differential_rms = (
            "sqrt(("
            + " + ".join(f"pow({agg_ref(phase, 'diff_rms')}, 2)" for phase in PHASES)
            + ") / 18)"
        )
        feature_exprs |= {
            "positive_seq_rms": common_mode_rms,
            "negative_seq_rms": differential_rms,
            "zero_seq_rms": differential_rms,
            "negative_seq_ratio": safe_divide(differential_rms, common_mode_rms),
            "zero_seq_ratio": safe_divide(differential_rms, common_mode_rms),
        }
    return feature_exprs | {"ground_fault_indicator": common_mode_rms}


def _rms(value: str) -> str:
    return f"sqrt(sum({value} * {value}) / count(1))"


def _harmonic_magnitude(order: int) -> str:
    return f"coalesce(max(IF(place = bin_{order}, magnitude, NULL)), 0D)"
