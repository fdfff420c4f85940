import json

import numpy as np

from coilwatch.plans import requests
from tests import brute_force
from tests.brute_force import json_field, get_endpoint_requests
from tests.compare import assert_same, rows


def is_capture(samples) -> bool:
    return (
        isinstance(samples, list)
        and len(samples) >= 4
        and all(isinstance(row, list) and len(row) == 4 for row in samples)
        and all(brute_force.is_json_number(value) for row in samples for value in row)
    )


def read_json_lines(folder) -> dict[int, dict]:
    documents = [
        json.loads(line)
        for part in folder.glob("*.json")
        for line in part.read_text().splitlines()
    ]
    return {document["request_id"]: document for document in documents}


def test_feature_extraction(spark, data_dir, tables, tmp_path):
    expected, rejected = [], set()
    for request in get_endpoint_requests(tables, "features"):
        captures = json_field(request["body"], "file_data")
        if not isinstance(captures, dict) or not all(
            map(is_capture, captures.values())
        ):
            rejected.add(request["request_id"])
            continue
        expected += [
            {
                "request_id": request["request_id"],
                "capture_name": name,
                "feature": feature,
                "value": value,
            }
            for name, samples in captures.items()
            for feature, value in brute_force.capture_features(samples).items()
        ]
    result = requests.request_feature_extraction(spark, data_dir, str(tmp_path))
    assert_same(result, expected, "request_id capture_name feature")
    assert {
        row["request_id"]
        for row in rows(spark.read.parquet(f"{tmp_path}/rejected"))
        if row["reason"]
    } == rejected


def test_diagnostic_report(spark, data_dir, tables, tmp_path):
    result = requests.request_diagnostic_report(spark, data_dir, str(tmp_path))
    expected, return_features = [], {}
    for request in get_endpoint_requests(tables, "analyze"):
        samples, rate = json_field(request["body"], "time_series"), json_field(
            request["body"], "sampling_frequency"
        )
        record = {"request_id": request["request_id"], "status": "rejected"}
        if is_capture(samples) and (rate is None or (type(rate) is int and rate > 0)):
            duration = np.ptp([row[0] for row in samples])
            record |= brute_force.capture_features(samples, rate or 10_000)
            record |= {
                "status": "ok",
                "samples": len(samples),
                "duration_ms": 1000 * duration,
            }
            record |= {
                "sampling_rate": duration and len(samples) / duration,
                "fundamental_frequency": 50,
            }
            return_features[request["request_id"]] = (
                json_field(request["body"], "return_features") is True
            )
        expected.append({name: record.get(name) for name in result.columns})
    assert_same(result, expected, "request_id")

    reports = read_json_lines(tmp_path / "reports")
    assert {
        key: len(report["extracted_features"] or {}) == 183
        for key, report in reports.items()
    } == return_features
    assert reports[-1]["data_quality"]["samples"] == 64
    assert len(reports[-1]["fault_indicators"]["phase_imbalance"]) == 3


def test_upload_summary(spark, data_dir, tables, tmp_path):
    result = requests.upload_capture_summary(spark, data_dir, str(tmp_path))
    expected, features = [], []
    for request in get_endpoint_requests(tables, "upload"):
        samples = [
            list(map(brute_force.number, line.split(",")))
            for line in brute_force.lines(request["body"])
        ]
        failures = {
            "empty": not samples,
            "columns": any(len(sample) != 4 for sample in samples),
            "too_short": len(samples) < 100,
            "not_numeric": any(None in sample for sample in samples),
        }
        record = request | {
            "status": next(
                (name for name, failed in failures.items() if failed), "completed"
            )
        }
        if record["status"] == "completed":
            for name, values in zip(("time", "a", "b", "c"), zip(*samples)):
                record |= {f"{name}_min": min(values), f"{name}_max": max(values)}
            record |= {
                "samples": len(samples),
                "duration_seconds": record["time_max"] - record["time_min"],
            }
            features.append(
                {"request_id": request["request_id"]}
                | brute_force.capture_features(samples)
            )
        expected.append({name: record.get(name) for name in result.columns})
    assert_same(result, expected, "request_id")
    responses = read_json_lines(tmp_path / "results")
    stored = [
        {"request_id": key} | response["extracted_features"]
        for key, response in responses.items()
    ]
    assert_same(stored, features, "request_id")
