"""Parse and validate diagnostic service requests. Delivery is at-least-once; an invalid request is rejected in full.

Each reader returns one row per request. Readers of JSON bodies add a rejection `reason`, null for accepted requests.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coilwatch.functions import text
from coilwatch.functions.literals import array
from coilwatch.functions.numeric import all_finite
from coilwatch.operators.frames import with_columns, with_columns_no_inline
from coilwatch.operators.gas import MEASURE_HEADERS
from coilwatch.operators.waveform import SAMPLING_FREQUENCY
from coilwatch.sources.captures import CHANNELS, MIN_FEATURE_SAMPLES, parse_captures

MIN_UPLOAD_SAMPLES = 100

_SAMPLES = "ARRAY<ARRAY<DOUBLE>>"
BODY_SCHEMAS = {
    "analyze": f"STRUCT<time_series: {_SAMPLES}, sampling_frequency: BIGINT, return_features: STRING>",
    "features": f"STRUCT<file_data: MAP<STRING, {_SAMPLES}>>",
    "predict": f"STRUCT<records: ARRAY<STRUCT<{', '.join(f'{name}: DOUBLE' for name in MEASURE_HEADERS)}>>>",
}


def analyze_requests(requests: DataFrame) -> DataFrame:
    """Parse diagnostic report requests into capture channels, `sampling_frequency` and `return_features`."""
    reason_expr = f"""CASE WHEN payload IS NULL THEN 'malformed body'
        WHEN payload.sampling_frequency <= 0 THEN 'sampling_frequency is not positive'
        ELSE {_capture_error_expr("payload.time_series")} END"""
    validated = with_columns_no_inline(
        _with_payload(requests, "analyze"), reason=reason_expr
    )
    return validated.selectExpr(
        "request_id",
        "received_at",
        "reason",
        f"coalesce(payload.sampling_frequency, {SAMPLING_FREQUENCY}) AS sampling_frequency",
        "payload.return_features <=> 'true' AS return_features",
        *_channel_exprs("IF(reason IS NULL, payload.time_series, NULL)"),
    )


def feature_requests(requests: DataFrame) -> DataFrame:
    """Parse feature extraction requests into named `captures`, keeping the last value for a duplicate name."""
    entries_expr = (
        f"coalesce(map_entries(payload.file_data), {_fallback_captures_expr('body')})"
    )
    parsed = with_columns_no_inline(
        _with_payload(requests, "features"),
        captures=text.deduplicate_by_key(entries_expr),
    )
    errors_expr = f"array_compact(transform(captures, c -> concat(c.key, ': ', {_capture_error_expr('c.value')})))"
    validated = with_columns_no_inline(
        parsed, reason=f"IF(captures IS NULL, 'malformed body', get({errors_expr}, 0))"
    )
    return validated.select("request_id", "reason", "captures")


def inline_captures(requests: DataFrame) -> DataFrame:
    """Explode accepted `feature_requests` into one row per capture, with a column per channel."""
    captures = accepted(requests).selectExpr("request_id", "inline(captures)")
    return captures.selectExpr(
        "request_id", "key AS capture_name", *_channel_exprs("value")
    )


def predict_requests(requests: DataFrame) -> DataFrame:
    """Parse requests to score gas `records`. Also works on streams, where deduplication state grows without bound."""
    is_complete = all_finite(array(f"r.{name}" for name in MEASURE_HEADERS))
    reason_expr = f"""CASE WHEN payload.records IS NULL THEN 'malformed body'
        WHEN NOT forall(payload.records, r -> {is_complete}) THEN 'a record lacks one of the nine numbers' END"""
    validated = with_columns_no_inline(
        _with_payload(requests, "predict"), reason=reason_expr
    )
    return validated.selectExpr(
        "request_id", "received_at", "reason", "payload.records AS records"
    )


def gas_records(requests: DataFrame) -> DataFrame:
    """Explode accepted `predict_requests` into one row of measurements per record, with a 1-based `record_no`."""
    exploded = accepted(requests).selectExpr(
        "request_id", "received_at", "posexplode(records) AS (place, record)"
    )
    measure_exprs = (f"record.{name} AS {name.lower()}" for name in MEASURE_HEADERS)
    return exploded.selectExpr(
        "request_id", "place + 1L AS record_no", "received_at", *measure_exprs
    )


def upload_requests(requests: DataFrame) -> DataFrame:
    """Parse uploaded capture files into channels and a `status`, which is 'completed' if they can be analysed."""
    status_expr = f"""CASE WHEN defect IN ('empty', 'columns') THEN defect
        WHEN samples < {MIN_UPLOAD_SAMPLES} THEN 'too_short'
        WHEN defect IS NOT NULL THEN 'not_numeric'
        ELSE 'completed' END"""
    return with_columns(
        parse_captures(_deduplicate_requests(requests, "upload"), "body"),
        status=status_expr,
    ).drop("defect", "endpoint")


def accepted(requests: DataFrame) -> DataFrame:
    return requests.where("reason IS NULL")


def rejected(requests: DataFrame) -> DataFrame:
    return requests.where("reason IS NOT NULL").select("request_id", "reason")


def _deduplicate_requests(requests: DataFrame, endpoint: str) -> DataFrame:
    endpoint_requests = requests.where(f"endpoint = '{endpoint}'")
    if endpoint_requests.isStreaming:
        # Streaming deduplication runs only after the shuffle, so a retry storm would otherwise skew a single task.
        endpoint_requests = endpoint_requests.mapInArrow(
            _deduplicate_within_batches, endpoint_requests.schema
        )
    return endpoint_requests.dropDuplicates(["request_id"])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["request_id"], return_index=True)[1])


def _with_payload(requests: DataFrame, endpoint: str) -> DataFrame:
    return with_columns_no_inline(
        _deduplicate_requests(requests, endpoint),
        payload=text.parse_json_strict("body", BODY_SCHEMAS[endpoint]),
    )


def _fallback_captures_expr(body: str) -> str:
    """Build SQL for the entries of a body that failed to parse in full, with null for values that are not sample arrays.

    An invalid value is harmless if a later entry with the same key overrides it.
    """
    string_entries = f"map_entries({text.parse_json_strict(body, 'STRUCT<file_data: MAP<STRING, STRING>>')}.file_data)"
    variant_values = f"map_values({text.parse_json_strict(body, 'STRUCT<file_data: MAP<STRING, VARIANT>>')}.file_data)"
    samples = f"IF(startswith(schema_of_variant(typed), 'ARRAY'), {text.parse_json_strict('entry.value', _SAMPLES)}, NULL)"
    return f"zip_with({string_entries}, {variant_values}, (entry, typed) -> struct(entry.key AS key, {samples} AS value))"


def _capture_error_expr(samples: str) -> str:
    return f"""CASE WHEN {samples} IS NULL THEN 'no list of samples'
        WHEN size({samples}) < {MIN_FEATURE_SAMPLES} THEN 'fewer than {MIN_FEATURE_SAMPLES} samples'
        WHEN NOT forall({samples}, r -> {all_finite("r")} AND size(r) = {len(CHANNELS)})
        THEN 'a sample is not four numbers' END"""


def _channel_exprs(samples: str) -> list[str]:
    return [
        f"transform({samples}, r -> r[{index}]) AS `{name}`"
        for index, name in enumerate(CHANNELS)
    ]
