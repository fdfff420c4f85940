import json
import statistics
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coilwatch.errors import InputError
from coilwatch.operators.described import Descriptor
from coilwatch.plans import custom
from coilwatch.sources.custom import read_dataset
from coilwatch.storage.store import Store
from tests import brute_force
from tests.compare import assert_same, rows


@dataclass
class File:
    path: str
    dataset: str | None
    spec: dict | None
    problem: str | None
    columns: list[str]
    rows: list[dict]

    def missing_share(self, column: str) -> float | None:
        has_data = column in self.columns and self.rows
        return (
            sum(row.get(column) is None for row in self.rows) / len(self.rows)
            if has_data
            else None
        )

    def numbers(self, column: str | None) -> list[float]:
        return [row[column] for row in self.rows if isinstance(row.get(column), float)]

    @property
    def status(self) -> str:
        if not self.spec or self.problem:
            return self.problem if self.spec else "unknown_dataset"
        if set(self.spec["feature_columns"]) - set(self.columns):
            return "missing_columns"
        return (
            "too_sparse"
            if any((self.missing_share(name) or 0) > 0.5 for name in self.columns)
            else "ok"
        )


def read_csv(content: str) -> tuple | None:
    table = brute_force.parse_csv(content)

    def cast_value(value: str | None):
        return value if brute_force.number(value) is None else float(value)

    return table and (
        table[0],
        [{name: cast_value(value) for name, value in row.items()} for row in table[1]],
    )


def read_json(content: str) -> tuple | None:
    def are_flat(objects) -> bool:
        return all(
            isinstance(o, dict)
            and not any(isinstance(v, list | dict) for v in o.values())
            for o in objects
        )

    def cast_value(value):
        if isinstance(value, bool):
            return json.dumps(value)
        return float(value) if brute_force.is_json_number(value) else value

    body = brute_force.parse_strict_json(content)
    if isinstance(body, list) and are_flat(body):
        columns, records = list({name: 0 for record in body for name in record}), body
    elif (
        isinstance(body, dict)
        and are_flat(body.values())
        and all(key.isdigit() for c in body.values() for key in c)
    ):
        row_keys = sorted({key for column in body.values() for key in column}, key=int)
        columns, records = list(body), [
            {name: body[name].get(key) for name in body} for key in row_keys
        ]
    else:
        return None
    return columns, [
        {name: cast_value(value) for name, value in record.items()}
        for record in records
    ]


def cell(value) -> dict:
    is_text = isinstance(value, str)
    return {
        "number_value": None if is_text else value,
        "text_value": value if is_text else None,
    }


@pytest.fixture(scope="module")
def files(tables) -> list[File]:
    specs = {spec["dataset"]: spec for spec in tables["custom_specs"].to_pylist()}
    parsed_files = []
    for path, dataset, content in zip(*tables["custom_files"].to_pydict().values()):
        reader = {"csv": read_csv, "json": read_json}.get(
            path.lower().rpartition(".")[2]
        )
        table = reader and reader(content)
        error = None if table else "unreadable" if reader else "unsupported"
        parsed_files.append(
            File(path, dataset, specs.get(dataset), error, *(table or ([], [])))
        )
    return parsed_files


@pytest.fixture(scope="module")
def accepted(files) -> list[File]:
    return [file for file in files if file.status == "ok"]


def test_file_load_infers_types_and_reports_unread_files(
    spark, data_dir, files, tmp_path
):
    expected = []
    for file in files:
        for name in file.columns:
            column_type = (
                "text"
                if any(isinstance(row.get(name), str) for row in file.rows)
                else "number"
            )
            column = {
                "file_path": file.path,
                "column_name": name,
                "column_type": column_type,
            }
            expected += [
                column | {"row_no": row_no} | cell(row.get(name))
                for row_no, row in enumerate(file.rows, start=1)
            ]
    assert_same(
        custom.custom_file_load(spark, data_dir, str(tmp_path)),
        expected,
        "file_path row_no column_name",
    )
    unread_files = [
        {"file_path": file.path, "problem": file.problem}
        for file in files
        if file.problem
    ]
    assert_same(
        Store(spark, str(tmp_path)).read_table("unread_files"),
        unread_files,
        "file_path",
    )


def test_dataset_process_reports_statuses_and_writes_targets(
    spark, data_dir, files, accepted, tmp_path
):
    expected = []
    for file in files:
        counts = (None,) * 3
        if file.spec and not file.problem:
            counts = (
                len(file.rows),
                len(file.columns),
                len(set(file.columns) & set(file.spec["target_columns"])),
            )
        metadata = {
            "file_path": file.path,
            "dataset": file.dataset,
            "status": file.status,
        }
        expected.append(
            metadata | dict(zip(("row_count", "column_count", "target_count"), counts))
        )
    assert_same(
        custom.custom_dataset_process(spark, data_dir, str(tmp_path)),
        expected,
        "file_path",
    )
    targets = [
        {"file_path": file.path, "row_no": row_no, "target": name} | cell(row.get(name))
        for file in accepted
        for name in set(file.columns) & set(file.spec["target_columns"])
        for row_no, row in enumerate(file.rows, start=1)
    ]
    assert_same(
        Store(spark, str(tmp_path)).read_table("targets"),
        targets,
        "file_path row_no target",
    )


def test_column_validation(spark, data_dir, files):
    def get_column_status(file: File, name: str) -> str:
        if name not in file.columns:
            return "absent"
        return "too_sparse" if (file.missing_share(name) or 0) > 0.5 else "ok"

    expected = [
        {
            "file_path": file.path,
            "column_name": name,
            "declared": name in file.spec["feature_columns"],
        }
        | {
            "missing_share": file.missing_share(name),
            "verdict": get_column_status(file, name),
        }
        for file in files
        if file.spec and not file.problem
        for name in {*file.columns, *file.spec["feature_columns"]}
    ]
    assert_same(
        custom.custom_column_validation(spark, data_dir),
        expected,
        "file_path column_name",
    )


def test_declared_statistics(spark, data_dir, accepted):
    expected = []
    for file in accepted:
        sources = {
            s["feature"]: s["source_column"]
            for s in file.spec["feature_specs"]
            if s["kind"] == "statistical"
        }
        for feature, source in sources.items():
            values = file.numbers(source)
            expected.append(
                {"file_path": file.path, "feature": feature, "value_count": len(values)}
                | {
                    "mean": statistics.fmean(values) if values else None,
                    "min": min(values, default=None),
                }
                | {
                    "std": statistics.stdev(values) if values[1:] else None,
                    "max": max(values, default=None),
                }
            )
    assert_same(
        custom.custom_declared_statistics(spark, data_dir),
        expected,
        "file_path feature",
    )


def test_extracts_hour_and_day_of_week(spark, data_dir, accepted):
    expected = [
        {"file_path": file.path, "row_no": row_no, "feature": name}
        | {"hour": ts and ts.hour, "day_of_week": ts and ts.weekday()}
        for file in accepted
        if file.spec["timestamp_column"] in file.columns
        for name in {
            spec["feature"]
            for spec in file.spec["feature_specs"]
            if spec["kind"] == "temporal"
        }
        for row_no, row in enumerate(file.rows, start=1)
        for ts in [
            brute_force.parse_timestamp(
                row.get(file.spec["timestamp_column"]), "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"
            )
        ]
    ]
    assert_same(
        custom.custom_time_parts(spark, data_dir), expected, "file_path row_no feature"
    )


def test_default_rule_computes_mean_abs_step(spark, data_dir, accepted):
    expected = []
    for file in accepted:
        abs_diffs = [
            abs(q - p)
            for p, q in pairwise(
                file.numbers(next(iter(file.spec["feature_columns"]), None))
            )
        ]
        value = statistics.fmean(abs_diffs) if abs_diffs else None
        expected.append(
            {"file_path": file.path, "feature": "mean_abs_step", "value": value}
        )
    assert_same(custom.custom_function_feature(spark, data_dir), expected, "file_path")


def test_user_defined_rule_receives_full_table(spark, data_dir, accepted):
    def filled_cells(table, _) -> float:
        return float(table.notna().to_numpy().sum())

    result = custom.custom_function_feature(spark, data_dir, filled_cells)
    counts = {
        file.path: sum(v is not None for row in file.rows for v in row.values())
        for file in accepted
    }
    expected = [
        {"file_path": path, "feature": "filled_cells", "value": count}
        for path, count in counts.items()
    ]
    assert_same(result, expected, "file_path")


def test_plugin_supports_custom_format_features_and_targets(spark, data_dir, files):
    result = rows(custom.custom_processor_plugin(spark, data_dir))
    tsv_values = {
        r["kind"]: r["text_value"] or r["number_value"]
        for r in result
        if r["file_path"] == "odd/6.tsv"
    }
    assert tsv_values == {
        "status": "ok",
        "feature": pytest.approx(2),
        "target": 'last, "one"',
    }
    statuses = {
        row["file_path"]: row["text_value"] for row in result if row["kind"] == "status"
    }
    assert all(
        statuses[file.path] == file.status
        for file in files
        if not file.path.endswith(".tsv")
    )


def test_descriptor_validates_dataset_and_extracts_features_and_targets(
    spark, tmp_path
):
    (tmp_path / "tank.CSV").write_text(
        "at,acid.no,grade,rare\n2023-03-26 02:30:00,1,A,\n2023-03-27 05:00:00,4,B,\n"
    )
    df = read_dataset(spark, str(tmp_path / "tank.CSV"))
    descriptor = Descriptor(
        ["acid.no"],
        ["grade", "gone"],
        "at",
        {"acid": "acid.no"},
        ["taken"],
        {"n": F.count("*")},
    )
    with pytest.raises(InputError, match="mostly missing.*rare"):
        descriptor.validate(df)
    with pytest.raises(InputError, match="absent.*acid.no"):
        descriptor.validate(df.select("grade"))
    with pytest.raises(InputError, match="neither"):
        read_dataset(spark, "tank.xlsx")

    valid_df = descriptor.validate(df.drop("rare"))
    summary = {
        "acid_mean": 2.5,
        "acid_std": 4.5**0.5,
        "acid_min": 1,
        "acid_max": 4,
        "n": 2,
    }
    assert_same(descriptor.summary_features(valid_df), [summary])
    time_features = rows(descriptor.with_time_parts(valid_df))
    assert [(row["taken_hour"], row["taken_day_of_week"]) for row in time_features] == [
        (2, 6),
        (5, 0),
    ]
    assert rows(descriptor.targets(valid_df)) == [{"grade": "A"}, {"grade": "B"}]


def test_processes_all_readings_as_single_dataset(spark, data_dir, tables):
    readings = (
        tables["telemetry_readings"]
        .to_pandas()
        .replace([np.inf, -np.inf], np.nan)
        .sort_values("reading_id")
    )
    summary = (
        readings[["hufl", "mufl", "lufl"]].agg(["mean", "std", "min", "max"]).unstack()
    )
    expected = readings[["reading_id"]].assign(
        **{"_".join(name): value for name, value in summary.items()},
        taken_hour=readings.read_at.dt.hour,
        taken_day_of_week=readings.read_at.dt.weekday,
        ot=readings.ot,
    )
    result = (
        custom.large_custom_dataset_process(spark, data_dir)
        .toPandas()
        .sort_values("reading_id")
    )
    assert list(result) == list(expected)
    np.testing.assert_allclose(
        result.to_numpy(float), expected.to_numpy(float), rtol=1e-9
    )


@pytest.mark.parametrize(
    "content", ['[\n{"a": 1, "t": "x"},\n{"a": 3}]', '{"a": 1, "t": "x"}\n{"a": 3}\n']
)
def test_json_dataset_is_processed_or_rejected_with_validation_report(
    spark, tmp_path, content
):
    (tmp_path / "set.json").write_text(content)
    path = str(tmp_path / "set.json")
    output_dir = str(tmp_path / "out")
    result = custom.process_dataset(
        spark, path, Descriptor(["a"], ["t"], statistical={"m": "a"})
    )
    assert [(row["m_mean"], row["t"]) for row in rows(result)] == [(2, "x"), (2, None)]
    assert not rows(
        custom.process_dataset(
            spark, path, Descriptor(["b"], ["t"], statistical={"m": "b"}), output_dir
        )
    )
    report = Store(spark, output_dir).read_document("validation")
    assert report == {"accepted": False, "absent": ["b"], "mostly_missing": []}
