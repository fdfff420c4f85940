"""Tests for reading files too large for one task, simulated with tiny chunk sizes. All data is synthetic."""

import bz2
import csv
import gzip
import io
import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from coilwatch.cli import main
from coilwatch.errors import InputError
from coilwatch.operators.assembly import get_dataset_store
from coilwatch.operators.described import Descriptor
from coilwatch.operators.scaling import Scaler
from coilwatch.plans import custom
from coilwatch.sources.custom import read_dataset
from coilwatch.sources.pieces import read_chunks
from coilwatch.storage.store import Store
from tests.compare import assert_same, rows

# Strings that would break naive record boundary detection.
EDGE_CASE_STRINGS = [
    'a "quoted" word',
    "},{",
    '"],["',
    "back\\",
    '\\"',
    "\\" * 150,
    "größe 😀",
    '{"0":1},"b":{',
]
COLUMNS = ["id", "acid.no", 'odd "name", }{', "passed"]
COMPRESSORS = {
    "gz": gzip.compress,
    "BZ2": bz2.compress,
    "zst": lambda data: pa.compress(data, "zstd", asbytes=True),
}


def make_synthetic_rows(start: int, count: int) -> list[dict]:
    return [
        dict(
            zip(
                COLUMNS,
                [
                    2**60 + i,
                    None if i % 7 == 3 else i / 8,
                    EDGE_CASE_STRINGS[i % len(EDGE_CASE_STRINGS)],
                    i % 3 == 0,
                ],
            )
        )
        for i in range(start, start + count)
    ]


def to_csv_text(records: list[dict], columns: list[str]) -> str:
    writer = csv.DictWriter(buffer := io.StringIO(), columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def to_columnar_json(records: list[dict], **json_options) -> str:
    """Serialize records as column-oriented JSON in reverse row order, omitting nulls."""
    indexed_rows = list(enumerate(records))[::-1]
    columns = {
        name: {i: row[name] for i, row in indexed_rows if row[name] is not None}
        for name in COLUMNS
    }
    return json.dumps(columns, **json_options)


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports") / "tank"
    (folder / "_older").mkdir(parents=True)
    contents = {
        "1.csv": to_csv_text(make_synthetic_rows(0, 40), COLUMNS),
        "_2.CSV": "\ufeff \n\n"
        + to_csv_text(make_synthetic_rows(40, 40), COLUMNS[::-1]).rstrip(),
        ".3.json": json.dumps(make_synthetic_rows(80, 40), indent=2),
        "_older/4 [100%].json": "\ufeff"
        + to_columnar_json(
            make_synthetic_rows(120, 40), ensure_ascii=False, separators=",:"
        ),
        "5.json": to_columnar_json(make_synthetic_rows(160, 40), indent=1),
        "6.json": "\n\n".join(map(json.dumps, make_synthetic_rows(200, 20))),
        "7.jsonl": "".join(
            json.dumps(row) + "\r\n" for row in make_synthetic_rows(220, 20)
        ),
        "_SUCCESS": "{}",
        ".1.csv.crc": "crc",
    }
    for name, content in contents.items():
        (folder / name).write_bytes(content.encode())
    return folder


@pytest.mark.parametrize("piece_bytes", [23, 1 << 20])
def test_rows_are_independent_of_file_layout_and_chunk_size(
    spark, exports, piece_bytes
):
    df = read_dataset(spark, str(exports), piece_bytes)
    assert df.dtypes == list(zip(COLUMNS, ["bigint", "double", "string", "boolean"]))
    assert_same(df, make_synthetic_rows(0, 240), "id", tolerance=0)


def test_chunk_size_is_bounded(spark, exports):
    chunks = read_chunks(spark, str(exports), 200).toPandas()
    assert (
        chunks.groupby("file_path").size().min() >= 8
        and chunks.content.str.len().max() < 700
    )


def test_reordered_and_missing_columns_are_resolved_by_name(spark, tmp_path):
    folder = tmp_path / "set.csv"
    folder.mkdir()
    contents = {
        "1.csv": "a,b\n1,100\n2,200\n",
        "_2.csv": "b,a\n300,3\n",
        "part-3": "a\n2",
        "4.csv": "",
    }
    for name, content in contents.items():
        (folder / name).write_text(content)
    result = rows(
        custom.process_dataset(
            spark, str(folder), Descriptor(["a"], ["b"], statistical={"a": "a"})
        )
    )
    assert {(row["a_mean"], row["b"]) for row in result} == {
        (2, 100),
        (2, 200),
        (2, 300),
        (2, None),
    }


def test_reads_default_pandas_json(spark, tmp_path):
    source_pdf = pd.DataFrame(
        {"a": [1, 3, 4], "b": [5.5, None, 6], "A": ["007", "x", None]}
    )
    source_pdf.to_json(tmp_path / "set.json")
    actual_pdf = (
        read_dataset(spark, str(tmp_path / "set.json"))
        .toPandas()
        .sort_values("a", ignore_index=True)
    )
    pd.testing.assert_frame_equal(actual_pdf, source_pdf.rename(columns={"A": "A_"}))


def test_reports_malformed_files_regardless_of_chunk_boundaries(spark, tmp_path):
    # Deliberately corrupted.
    record = '{"a": 1}'
    malformed = [
        f"[{record},]",
        f"[,{record}]",
        f"[{record},,{record}]",
        f"[{record},{record}",
        f"[{record}],[{record}]",
    ]
    malformed += [
        '{"a":{"0":1,}}',
        '{"a":{"0":1,"1":2} "b":{"0":1,"1":2}}',
        '{"a":{"0":"open,"1":2}}',
        '{"a":[1,2,3]}',
    ]
    for index, content in enumerate(malformed):
        (tmp_path / f"{index}.json").write_text(content)
    (tmp_path / "sheet.xlsx").write_text("PK")
    (tmp_path / "sound.json").write_text(f"[{record},{record}]")
    with pytest.raises(InputError) as exc_info:
        read_dataset(spark, str(tmp_path), piece_bytes=1)
    expected_errors = [f"{index}.json is unreadable" for index in range(len(malformed))]
    assert str(exc_info.value).split(", ")[1:] == [
        *expected_errors,
        "sheet.xlsx is unsupported",
    ]


def test_compressed_and_uncompressed_files_yield_identical_chunks(
    spark, exports, tmp_path
):
    (tmp_path / "_older").mkdir()
    uncompressed_chunks = rows(read_chunks(spark, str(exports), 200))
    files = sorted({chunk["file_path"] for chunk in uncompressed_chunks})
    suffixes = dict(zip(files, [*COMPRESSORS, *COMPRESSORS, None], strict=True))
    names = {
        name: f"{name}.{suffix}" if suffix else name
        for name, suffix in suffixes.items()
    }
    for name, suffix in suffixes.items():
        # Concatenate two streams, as parallel compressors do.
        data = (exports / name).read_bytes()
        compress = COMPRESSORS.get(suffix, bytes)
        (tmp_path / names[name]).write_bytes(
            compress(data[:500]) + compress(data[500:])
        )
    actual = rows(read_chunks(spark, str(tmp_path), 200))
    expected = [
        chunk | {"file_path": names[chunk["file_path"]]}
        for chunk in uncompressed_chunks
    ]
    assert sorted(tuple(chunk.values()) for chunk in actual) == sorted(
        tuple(chunk.values()) for chunk in expected
    )


def test_reads_compressed_file_and_compressed_spark_output(spark, tmp_path):
    expected = [{"id": i} for i in range(50)]
    pd.DataFrame(expected).to_json(tmp_path / "one.json.gz")
    assert_same(
        read_dataset(spark, str(tmp_path / "one.json.gz"), piece_bytes=64),
        expected,
        "id",
    )
    spark.range(50, numPartitions=3).write.csv(
        str(tmp_path / "many"), header=True, compression="gzip"
    )
    (tmp_path / "many" / "empty.csv.gz").write_bytes(gzip.compress(b""))
    assert_same(read_dataset(spark, str(tmp_path / "many")), expected, "id")


def test_reports_corrupt_compressed_files(spark, tmp_path):
    data = to_csv_text(make_synthetic_rows(0, 200), COLUMNS).encode()
    # Deliberately corrupted.
    for suffix, compress in COMPRESSORS.items():
        (tmp_path / f"cut.csv.{suffix}").write_bytes(compress(data)[:-20])
        (tmp_path / f"plain.csv.{suffix}").write_bytes(data)
    with pytest.raises(InputError) as exc_info:
        read_dataset(spark, str(tmp_path))
    assert str(exc_info.value).split(", ")[1:] == [
        f"{file.name} is unreadable" for file in sorted(tmp_path.iterdir())
    ]


@pytest.mark.parametrize("piece_bytes", [7, 90])
def test_nested_values_are_read_as_json_strings_in_every_layout(
    spark, tmp_path, piece_bytes
):
    # Nested objects that could be mistaken for additional columns.
    values = [{"0": 1, "1": {"2": 3}}, {"7": "},"}, [1, {"a": []}], {}, []]
    records = [
        {"detail": values[i % 5], "id": i, "more": values[i % 3]} for i in range(45)
    ]
    (tmp_path / "records.json").write_text(json.dumps(records[:15]))
    (tmp_path / "lines.json").write_text("\n".join(map(json.dumps, records[15:30])))
    pd.DataFrame(records[30:]).to_json(tmp_path / "columns.json")
    expected = [
        row
        | {name: json.dumps(row[name], separators=",:") for name in ("detail", "more")}
        for row in records
    ]
    assert_same(read_dataset(spark, str(tmp_path), piece_bytes), expected, "id")


def test_merges_parquet_schemas_and_reports_hidden_files(spark, tmp_path):
    folder = tmp_path / "set.parquet"
    folder.mkdir()
    pd.DataFrame({"a": [1]}).to_parquet(folder / "1.parquet")
    pd.DataFrame({"b": [5], "a": [2]}).to_parquet(folder / "2.parquet")
    assert_same(
        read_dataset(spark, str(folder)), [{"a": 1, "b": None}, {"a": 2, "b": 5}], "a"
    )
    pd.DataFrame({"a": [3]}).to_parquet(folder / "_3.parquet")
    with pytest.raises(InputError, match="_3.parquet"):
        read_dataset(spark, str(folder))


def test_assemble_folder_preserves_row_order_and_stores_outputs(
    spark, exports, tmp_path
):
    descriptor = Descriptor(
        ["acid.no"],
        ["passed", "gone"],
        statistical={"acid": "acid.no", "none": "absent"},
    )
    result = custom.assemble_folder(
        spark, str(exports), descriptor, str(tmp_path), piece_bytes=150
    ).toPandas()
    store = get_dataset_store(Store(spark, str(tmp_path)), "tank")
    table = store.read_table("table").toPandas().sort_values("id")
    expected = pd.DataFrame(make_synthetic_rows(0, 240))
    assert list(table.row_no) == 5 * list(range(1, 41)) + 2 * list(range(1, 21))
    assert list(table[COLUMNS[2]]) == list(expected[COLUMNS[2]])

    acid = expected["acid.no"]
    imputed = acid.fillna(acid.median())
    np.testing.assert_allclose(
        table["acid.no_scaled"], (imputed - imputed.mean()) / imputed.std(ddof=0)
    )
    np.testing.assert_array_equal(
        np.concatenate(table.merge(result).scaled), table["acid.no_scaled"]
    )
    assert Scaler.from_document(store.read_document("scales")).medians == {
        "acid.no": acid.median()
    }
    statistics = store.read_document("statistics")
    assert (
        statistics["acid_std"] == pytest.approx(acid.std())
        and statistics["none_mean"] is None
    )


def test_cli_reports_all_excluded_files(spark, tmp_path):
    contents = {
        "ok.csv": "a\n1\n",
        "missing_columns.csv": "A\n1\n",
        "too_sparse.json": '[{"a":1},{"a":2,"b":null}]',
    }
    (tmp_path / "in").mkdir()
    for name, content in (
        contents | {"unreadable.csv": "", "unsupported.txt": "a\n1\n"}
    ).items():
        (tmp_path / "in" / name).write_text(content)
    (tmp_path / "descriptor.json").write_text('{"feature_columns": ["a"]}')
    args = [
        str(tmp_path / "in"),
        str(tmp_path / "descriptor.json"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["assemble-dataset", *args], spark) == 0
    excluded = rows(Store(spark, str(tmp_path / "out")).read_table("left_out"))
    assert len(excluded) == 4 and all(
        row["file_path"].startswith(row["status"]) for row in excluded
    )
