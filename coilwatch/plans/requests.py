"""Batch jobs that process requests containing waveform captures."""

from pyspark.sql import DataFrame, SparkSession

from coilwatch.functions.literals import double, alias_expressions, string_array, struct
from coilwatch.operators import waveform
from coilwatch.operators.frames import (
    unpivot_by_name,
    with_columns,
    union_by_name,
    vector,
)
from coilwatch.operators.waveform import PHASES, FeatureSettings
from coilwatch.session import run_concurrently
from coilwatch.sources import requests
from coilwatch.sources.tables import read_files
from coilwatch.storage.scratch import materialize
from coilwatch.storage.store import Store

_KEY = ["request_id"]

# Diagnostic report features, grouped by report section.
_LEVEL_FEATURES = [
    f"{phase}_{name}" for name in ("rms", "freq_thd") for phase in PHASES
]
_TRANSIENT_FEATURES = [f"{phase}_max_rate_change" for phase in PHASES]
_IMBALANCE_FEATURES = ["ab_fault_indicator", "ac_fault_indicator", "bc_fault_indicator"]
_SEQUENCE_FEATURES = [
    "positive_seq_rms",
    "negative_seq_rms",
    "zero_seq_rms",
    "negative_seq_ratio",
    "zero_seq_ratio",
]
_REPORT_FEATURES = [
    *_LEVEL_FEATURES,
    *_TRANSIENT_FEATURES,
    "ground_fault_indicator",
    *_IMBALANCE_FEATURES,
    *_SEQUENCE_FEATURES,
]


def request_feature_extraction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract all features from named captures submitted as JSON, and write `rejected` requests with their reasons."""
    keys = ["request_id", "capture_name"]
    parsed = materialize(
        requests.feature_requests(read_files(spark, data_dir, "service_requests")),
        "requests",
    )
    Store(spark, output).write_table("rejected", requests.rejected(parsed))
    return unpivot_by_name(
        waveform.capture_features(requests.inline_captures(parsed), keys),
        waveform.feature_names(),
        keys,
    )


def request_diagnostic_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report data quality, signal levels, fault indicators and sequence components for each submitted capture.

    Writes nested JSON `reports`, including all features when requested, and the `rejected` requests.
    """
    store = Store(spark, output)
    parsed = materialize(
        requests.analyze_requests(read_files(spark, data_dir, "service_requests")),
        "requests",
    )
    duration_expr = "(array_max(`time`) - array_min(`time`))"
    quality_exprs = {
        "samples": "bigint(array_size(`time`))",
        "duration_ms": f"1000 * {duration_expr}",
        "sampling_rate": f"IF({duration_expr} = 0, 0D, try_divide(array_size(`time`), {duration_expr}))",
    }
    summaries = with_columns(
        parsed,
        status="IF(reason IS NULL, 'ok', 'rejected')",
        fundamental_frequency=f"IF(reason IS NULL, {double(FeatureSettings.fundamental_frequency)}, NULL)",
        **quality_exprs,
    )
    full_features = waveform.capture_features(
        requests.accepted(parsed).where("return_features"), _KEY
    )
    report_features = waveform.capture_features(
        requests.accepted(parsed).where("NOT return_features"), _KEY, _REPORT_FEATURES
    )
    enriched_summaries = _with_features(
        summaries, union_by_name([full_features, report_features])
    )

    def build_section(*names: str) -> dict[str, str]:
        return {name: name for name in names}

    indicators = {
        "phase_imbalance": build_section(*_IMBALANCE_FEATURES),
        "transient_indicators": build_section(*_TRANSIENT_FEATURES),
    }
    report_exprs = {
        "data_quality": struct(build_section(*quality_exprs)),
        "signal_characteristics": struct(
            build_section(*_LEVEL_FEATURES, "fundamental_frequency")
        ),
        "fault_indicators": struct(
            build_section("ground_fault_indicator") | indicators
        ),
        "symmetrical_components": struct(build_section(*_SEQUENCE_FEATURES)),
        "extracted_features": f"IF(return_features, {_feature_map_expr()}, NULL)",
    }
    reports = requests.accepted(enriched_summaries).selectExpr(
        "request_id", "received_at", *alias_expressions(report_exprs)
    )
    run_concurrently(
        spark,
        lambda: store.write_json_lines("reports", reports),
        lambda: store.write_table("rejected", requests.rejected(enriched_summaries)),
    )
    return enriched_summaries.selectExpr(
        "request_id",
        "status",
        *quality_exprs,
        "fundamental_frequency",
        *_REPORT_FEATURES,
    )


def upload_capture_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each uploaded capture file's status and, if accepted, its sample count, time range and phase ranges.

    Writes JSON `results` with the summary and all features of each accepted upload.
    """
    uploads = materialize(
        requests.upload_requests(read_files(spark, data_dir, "service_requests")),
        "requests",
    )
    is_completed = "status = 'completed'"
    summary_exprs = {
        "samples": "samples",
        "duration_seconds": "array_max(`time`) - array_min(`time`)",
    } | {
        f"{channel}_{stat}": f"array_{stat}(`{channel}`)"
        for channel in ("time", *PHASES)
        for stat in ("min", "max")
    }
    summaries = with_columns(
        uploads,
        **{
            name: f"IF({is_completed}, {expr}, NULL)"
            for name, expr in summary_exprs.items()
        },
    )
    feature_names = [
        name for name in waveform.feature_names() if name not in summary_exprs
    ]
    enriched_summaries = _with_features(
        summaries,
        waveform.capture_features(uploads.where(is_completed), _KEY, feature_names),
    )
    result_exprs = {
        "data_summary": struct({name: name for name in summary_exprs}),
        "extracted_features": _feature_map_expr(),
    }
    results = enriched_summaries.where(is_completed).selectExpr(
        "request_id",
        "received_at",
        "file_name",
        "status",
        *alias_expressions(result_exprs),
    )
    Store(spark, output).write_json_lines("results", results)
    return enriched_summaries.selectExpr(
        "request_id", "file_name", "status", *summary_exprs
    )


def _with_features(summaries: DataFrame, features: DataFrame) -> DataFrame:
    """Left join request summaries to their capture features. Features are null for rejected requests."""
    return materialize(
        summaries.drop("time", *PHASES).join(features, _KEY, "left"), "answers"
    )


def _feature_map_expr() -> str:
    feature_names = waveform.feature_names()
    return f"map_from_arrays({string_array(feature_names)}, {vector(feature_names)})"
