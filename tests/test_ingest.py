"""Tests for ingesting telemetry exports, lab files and capture directories from tables and raw folders."""

import csv
import os
import re
from datetime import datetime
from pathlib import Path

import pytest

from coilwatch.errors import MissingInputError
from coilwatch.operators.frames import create_local_df
from coilwatch.operators.gas import MEASURE_HEADERS
from coilwatch.operators.telemetry import MEASURES
from coilwatch.plans import captures, gas, telemetry
from coilwatch.sources.folders import read_folder
from coilwatch.sources.gas import FORMULA_ALIASES, WORD_ALIASES, canonical_records
from coilwatch.storage.store import Store
from tests import brute_force
from tests.compare import assert_same, rows
from tests.odd_rows import (
    POWER,
    TELEMETRY_HEADER,
    TRANSIENTS,
    to_csv_text,
    make_sine_samples,
)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content, encoding="utf-8")
    return str(folder)


def csv_rows(folder: Path) -> list[dict]:
    parts = (
        part.read_text(encoding="utf-8").splitlines() for part in folder.glob("*.csv")
    )
    return [row for lines in parts for row in csv.DictReader(lines)]


def canonical_gas_rows(tables) -> list[dict]:
    def normalize_header(header: list[str]) -> list[str]:
        aliases = max(
            WORD_ALIASES,
            FORMULA_ALIASES,
            key=lambda style: len(style.keys() & set(map(str.lower, header))),
        )
        return [aliases.get(name.lower(), name) for name in header]

    return [
        {"timestamp": cells.get("timestamp"), "fault_label": cells.get("fault_label")}
        | {
            name.lower(): brute_force.number(cells.get(name))
            for name in MEASURE_HEADERS
        }
        | {"source": file["file_name"], "row_no": row_no}
        for file in tables["gas_files"].to_pylist()
        if file["file_name"].endswith(".csv")
        and (table := brute_force.parse_csv(file["content"], normalize_header))
        for row_no, cells in enumerate(table[1], start=1)
    ]


def test_telemetry_folder_ingest(spark, data_dir, tables, tmp_path):
    expected, unread = [], {}
    for path, content in zip(*tables["telemetry_files"].to_pydict().values()):
        name, suffix = Path(path).stem, Path(path).suffix
        header, lines = brute_force.parse_csv(content) or ([], [])
        if not (name[:3] in ("TXh", "TXm") and name[3:].isdigit() and suffix == ".csv"):
            unread[path] = "skipped"
        elif not set(TELEMETRY_HEADER.split(",")) <= set(header):
            unread[path] = "rejected"
        else:
            series = {
                "dataset_name": name,
                "station_id": name[3:],
                "cadence": "hourly" if "h" in name else "15-minute",
            }
            expected += [
                {
                    "file_path": path,
                    "row_no": row_no,
                    "read_at": brute_force.parse_timestamp(
                        cells["date"], "%Y-%m-%d %H:%M:%S"
                    ),
                }
                | series
                | {
                    measure: brute_force.number(cells[measure.upper()])
                    for measure in MEASURES
                }
                for row_no, cells in enumerate(lines, start=1)
            ]
    assert_same(
        telemetry.telemetry_folder_ingest(spark, data_dir, str(tmp_path)),
        expected,
        "file_path row_no",
    )
    store = Store(spark, str(tmp_path))
    assert {
        row["file_path"]: row["status"]
        for row in rows(store.read_table("unread_files"))
    } == unread
    assert sum(row["rows"] for row in rows(store.read_table("series"))) == len(expected)


def test_ingests_lab_files_and_exports_csv(spark, data_dir, tables, tmp_path):
    expected = canonical_gas_rows(tables)
    assert_same(
        gas.gas_folder_ingest(spark, data_dir, str(tmp_path)), expected, "source row_no"
    )
    exported = csv_rows(tmp_path / "gas_records")
    assert list(exported[0]) == ["timestamp", *MEASURE_HEADERS, "fault_label", "source"]
    assert sorted(row["timestamp"] for row in exported) == sorted(
        row["timestamp"] or "" for row in expected
    )
    assert Store(spark, str(tmp_path)).read_document("report") == {
        "rows_written": len(expected)
    }


def test_gas_fault_profile(spark, data_dir, tables):
    groups: dict[tuple, list[dict]] = {}
    for record in [*canonical_gas_rows(tables), *tables["gas_records"].to_pylist()]:
        gases = {
            name: brute_force.number(str(record[name]))
            for name in ("h2", "ch4", "c2h6", "c2h4", "c2h2")
        }
        severity = ("Ungraded", "Normal", "Low", "High")[
            sum((gases["c2h2"] or 0) > bound for bound in (0, 35, 100))
        ]
        label = "unlabelled" if record["fault_label"] is None else record["fault_label"]
        extras = {
            "total": sum(filter(None, gases.values())),
            "source": record.get("source") or record["source_file"],
        }
        groups.setdefault((label, severity), []).append(gases | extras)

    def mean(values: list[float]) -> float | None:
        return sum(values) / len(values) if values else None

    expected = [
        {"fault_label": label, "discharge_severity": severity, "records": len(group)}
        | {
            "sources": len({r["source"] for r in group}),
            "tdcg": mean([r["total"] for r in group]),
        }
        | {
            f"{a}_{b}_ratio": mean(
                [r[a] / r[b] for r in group if r[a] is not None and r[b]]
            )
            for a, b in (("c2h2", "c2h4"), ("ch4", "h2"), ("c2h4", "c2h6"))
        }
        for (label, severity), group in groups.items()
    ]
    assert_same(
        gas.gas_fault_profile(spark, data_dir),
        expected,
        "fault_label discharge_severity",
    )


def test_lenient_mode_accepts_mixed_header_styles(spark):
    files_df = create_local_df(
        spark,
        [("a.csv", "label, h2,METHANE,Oil_Temp\nPD,1,2,3")],
        "file_name STRING, content STRING",
    )
    [row] = rows(canonical_records(files_df, lenient=True))
    assert (row["fault_label"], row["h2"], row["ch4"], row["oil_temp"], row["co"]) == (
        "PD",
        1,
        2,
        3,
        None,
    )


def test_ingests_raw_lab_folder(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "drop folder",
        {"notes.txt": "hydrogen\n1", "old/a.csv": "hydrogen\n2"},
    )
    with pytest.raises(MissingInputError, match="no CSV file"):
        gas.ingest_lab_folder(spark, raw_dir, str(tmp_path / "out"))
    write_files(
        tmp_path / "drop folder",
        {"öl 5%.csv": "time,hydrogen,load_pct,fault\n2020-01-01,1,90,none"},
    )
    [row] = rows(gas.ingest_lab_folder(spark, raw_dir, str(tmp_path / "out")))
    assert (row["source"], row["timestamp"], row["h2"], row["load_pct"]) == (
        "öl 5%.csv",
        "2020-01-01",
        1,
        90,
    )


def test_ingests_raw_capture_folder(spark, tmp_path):
    valid = f"{POWER}/Class4/Süd 5%.txt"
    invalid = f"{TRANSIENTS}/ferroresonance/_b.txt"
    empty = f"{POWER}/tt/e m 1%+.txt"
    write_files(
        tmp_path / "capture_files",
        {valid: to_csv_text(make_sine_samples(6)), invalid: "1,2\n", empty: ""},
    )
    data_dir, output = str(tmp_path), tmp_path / "out"
    write_files(output, {"keep.me": "not the job's"})

    for _ in range(2):
        captures.capture_registry_export(spark, data_dir, str(output))
    exported = sorted(
        (row["file_path"], row["fault_class"]) for row in csv_rows(output / "registry")
    )
    assert exported == [
        (valid, "Phase_AB_to_Ground"),
        (empty, "Turn_to_Turn_Fault"),
        (invalid, "Ferroresonance"),
    ]
    assert (output / "keep.me").exists()

    captures.capture_load_validate(spark, data_dir, str(output))
    store = Store(spark, str(output))
    samples = sorted(list(row.values()) for row in rows(store.read_table("samples")))
    assert samples == [
        [valid, position, *sample]
        for position, sample in enumerate(make_sine_samples(6), start=1)
    ]
    quarantine = {
        row["file_path"]: row["verdict"] for row in rows(store.read_table("quarantine"))
    }
    assert quarantine == {invalid: "columns", empty: "empty"}

    first_two_df = captures.capture_registry_filter(
        spark, data_dir, None, None, limit=2
    )
    sizes = [(row["file_path"], row["file_size"]) for row in rows(first_two_df)]
    assert sizes == [(valid, len(to_csv_text(make_sine_samples(6)))), (empty, 0)]


def test_read_folder_lists_all_files_and_reads_content_only_when_selected(
    spark, tmp_path, capsys
):
    files = {"a.txt": "a", "_b.txt": "bb", ".hidden/_deep/c": "ü", "empty.txt": ""}
    folder = write_files(tmp_path / "raw ü 5%", files)
    (tmp_path / "raw ü 5%" / "no files").mkdir()
    os.utime(tmp_path / "raw ü 5%" / "empty.txt", (0, 86_400))
    files_df = read_folder(spark, folder)
    by_path = {row["file_path"]: row for row in rows(files_df)}
    assert {path: row["content"] for path, row in by_path.items()} == files
    assert by_path[".hidden/_deep/c"]["file_size"] == 2 and by_path["empty.txt"][
        "modified_at"
    ] == datetime(1970, 1, 2)
    files_df.drop("content").explain()
    assert not re.search("read_file|LocalTableScan", capsys.readouterr().out)


def test_inventory_logs_missing_sources(spark, tmp_path, caplog):
    assert set(rows(captures.source_inventory(spark, str(tmp_path)))[0].values()) == {0}
    assert (
        "capture_files is absent" in caplog.text
        and "telemetry_readings is absent" in caplog.text
    )
