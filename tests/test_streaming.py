"""Streaming tests that deliver input in two batches, simulating a failure just before the first commit."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coilwatch.operators.gas import FAULT_LABELS, MEASURE_HEADERS
from coilwatch.plans import captures_sql
from coilwatch.plans import gas as gas_jobs
from coilwatch.sources.tables import stream_table
from coilwatch.storage.store import Store
from coilwatch.streaming import captures, gas, telemetry, telemetry_sql
from tests import brute_force
from tests.compare import assert_same, rows
from tests.odd_rows import to_csv_text, make_sine_samples
from tests.test_ingest import canonical_gas_rows, write_files

PROBABILITIES = [f"p_{label.lower()}" for label in FAULT_LABELS]


def run_with_interruption(
    job, spark, table_name: str, table: pa.Table, folder: Path, **job_kwargs
):
    source_dir = folder / "in" / f"{table_name}.parquet"
    output_dir = folder / "out"
    source_dir.mkdir(parents=True)
    pq.write_table(
        table.take(list(range(len(table)))[::-2]), source_dir / "first.parquet"
    )
    job(spark, str(source_dir.parent), str(output_dir), **job_kwargs)
    for commit in (output_dir / "checkpoint" / "commits").iterdir():
        commit.unlink()
    pq.write_table(
        table.take(list(range(len(table)))[-2::-2]), source_dir / "second.parquet"
    )
    return job(spark, str(source_dir.parent), str(output_dir), **job_kwargs)


@pytest.mark.parametrize(
    ("job", "statement", "key"),
    [
        (
            telemetry.stream_series_condition,
            telemetry_sql.SERIES_CONDITION,
            "dataset_name",
        ),
        (
            telemetry.stream_daily_maintenance_alerts,
            telemetry_sql.DAILY_ALERTS,
            "dataset_name day",
        ),
    ],
    ids=["condition", "alerts"],
)
def test_telemetry_streams_match_reference_sql(
    spark, tables, sql, tmp_path, job, statement, key
):
    result = run_with_interruption(
        job, spark, "telemetry_readings", tables["telemetry_readings"], tmp_path
    )
    assert_same(result, sql(statement), key)


def test_gas_ingest(spark, tables, tmp_path):
    result = run_with_interruption(
        gas.stream_gas_ingest, spark, "gas_files", tables["gas_files"], tmp_path
    )
    severities = (None, "Normal", "Low", "High")
    expected = [
        row
        | {
            "discharge_severity": severities[
                sum((row["c2h2"] or 0) > bound for bound in (0, 35, 100))
            ]
        }
        for row in canonical_gas_rows(tables)
    ]
    assert_same(result, expected, "source row_no")


def test_capture_diagnostics(spark, tables, sql, tmp_path):
    files = tables["capture_files"]
    features = {
        row["file_path"]: brute_force.file_features(row["content"]) or {}
        for row in files.to_pylist()
    }
    expected = [
        row
        | {
            name: features[row["file_path"]].get(name)
            for name in captures.DIAGNOSTIC_FEATURES
        }
        for row in sql(
            f"SELECT file_path, verdict, samples FROM ({captures_sql.VERDICTS})"
        )
    ]
    result = run_with_interruption(
        captures.stream_capture_diagnostics, spark, "capture_files", files, tmp_path
    )
    assert_same(result, expected, "file_path")


def test_streams_from_raw_folder(spark, tmp_path):
    def run_diagnostics() -> list[tuple[str, str]]:
        result = rows(
            captures.stream_capture_diagnostics(
                spark, str(tmp_path), str(tmp_path / "out")
            )
        )
        return sorted((row["file_path"], row["verdict"]) for row in result)

    write_files(
        tmp_path / "capture_files",
        {
            "bay 1/a.txt": to_csv_text(make_sine_samples(8)),
            "_b.txt": "junk",
            "empty.txt": "",
        },
    )
    initial_verdicts = [
        ("_b.txt", "columns"),
        ("bay 1/a.txt", "ok"),
        ("empty.txt", "empty"),
    ]
    assert run_diagnostics() == initial_verdicts
    write_files(
        tmp_path / "capture_files",
        {".bay/c.txt": to_csv_text(make_sine_samples(8)), "_a=1/d.txt": "junk"},
    )
    assert run_diagnostics() == [
        (".bay/c.txt", "ok"),
        ("_a=1/d.txt", "columns"),
        *initial_verdicts,
    ]


def test_stream_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    write_files(tmp_path / "gas_files", {"a.csv": "hydrogen\n1"})
    store = Store(spark, str(tmp_path / "out"))
    query = gas.start_gas_ingest(
        stream_table(str(tmp_path), "gas_files", store),
        store,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path, {"b.csv": "label,H2\nPD,2"})
        (tmp_path / "b.csv").rename(tmp_path / "gas_files" / "b.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        row["h2"] for row in rows(spark.read.parquet(store.path("gas_records")))
    ) == [1, 2]


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("gas-model"))
    return (
        model_dir,
        gas_jobs.gas_fault_classifier(spark, data_dir, model_dir).toPandas(),
    )


@pytest.mark.models
class TestGasModel:
    def test_accuracy(self, trained, tables):
        scored = trained[1]
        assert len(scored) == sum(
            label in FAULT_LABELS
            for label in tables["gas_records"]["fault_label"].to_pylist()
        )
        assert (scored.prediction == scored.fault_label)[
            scored.split == "test"
        ].mean() >= 0.8
        predicted_indices = scored[PROBABILITIES].to_numpy().argmax(axis=1)
        assert list(scored.prediction) == [
            FAULT_LABELS[index] for index in predicted_indices
        ]

    def test_scores_every_csv_row(self, spark, data_dir, tables, trained, tmp_path):
        result = gas_jobs.gas_csv_scoring(
            spark, data_dir, str(tmp_path), model_dir=trained[0]
        )
        expected = [
            {"file_name": file["file_name"], "row_no": row_no}
            | {
                name.lower(): max(brute_force.number(cells.get(name)) or 0, 0)
                for name in MEASURE_HEADERS
            }
            for file in tables["gas_files"].to_pylist()
            for row_no, cells in enumerate(
                (brute_force.parse_csv(file["content"]) or ([], []))[1], start=1
            )
        ]
        assert_same(result.select(*expected[0]), expected, "file_name row_no")
        responses = "".join(
            part.read_text() for part in (tmp_path / "responses").glob("*.json")
        )
        assert responses.count("\n") == tables["gas_files"].num_rows

    def test_stream_scores_requests_exactly_once_and_matches_batch(
        self, spark, data_dir, tables, trained, tmp_path
    ):
        def is_complete(record) -> bool:
            return isinstance(record, dict) and all(
                brute_force.is_json_number(record.get(n)) for n in MEASURE_HEADERS
            )

        inputs = [
            {"request_id": request["request_id"], "record_no": record_no}
            | {name.lower(): max(record[name], 0) for name in MEASURE_HEADERS}
            for request in brute_force.get_endpoint_requests(tables, "predict")
            if (records := brute_force.json_field(request["body"], "records"))
            and all(map(is_complete, records))
            for record_no, record in enumerate(records, start=1)
        ]
        batch_df = gas_jobs.gas_request_scoring(spark, data_dir, model_dir=trained[0])
        assert_same(batch_df.select(*inputs[0]), inputs, "request_id record_no")

        job = gas.stream_gas_request_scoring
        requests = tables["service_requests"]
        streamed_df = run_with_interruption(
            job, spark, "service_requests", requests, tmp_path, model_dir=trained[0]
        )
        confidence_expr = f"greatest({', '.join(PROBABILITIES)}) AS confidence"
        expected_df = batch_df.selectExpr(
            "request_id", "record_no", "prediction", confidence_expr
        )
        assert_same(
            streamed_df.drop("received_at"), rows(expected_df), "request_id record_no"
        )
