"""Web archive round-trip tests and compatibility checks against `zipfile` and `gzip`. All pages are synthetic."""

import base64
import gzip
import hashlib
import json
import struct
import zipfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coilwatch.llm import archive_reader, jobs, zip_directory
from coilwatch.llm.archive_reader import Archives, resolve_revisits
from coilwatch.llm.archive_writer import (
    PackagingSettings,
    open_archives,
    write_archives,
)
from coilwatch.storage.store import Store
from tests.compare import assert_same, rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.llm.test_http_bodies import chunked

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
FAKE_ARCHIVE_MARKERS = (
    "x\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\nPK\x05\x06" * 3
)


def pages_table(pages: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in pages], SCHEMA)


def make_third_party_record(number: int, digest_input: bytes | None = None) -> bytes:
    """Build a record as third-party writers do, with WARC/1.0, a folded header and a base32 SHA-1 digest."""
    payload = f"page {number}".encode()
    block = b"HTTP/1.0 404 Gone\nServer: x\n\n" + payload
    digest = hashlib.sha1(digest_input or payload).digest()
    header = f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://site.test/{number}\r\n"
    header += f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}\r\n"
    header += f"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_index_lines(records: list[bytes], member: str) -> list[bytes]:
    ranges = (
        {"offset": str(sum(map(len, records[:i]))), "length": len(record)}
        for i, record in enumerate(records)
    )
    entries = (
        byte_range | {"url": f"http://site.test/{i}", "filename": member}
        for i, byte_range in enumerate(ranges)
    )
    return [f"test,site)/ 2020 {json.dumps(entry)}\n".encode() for entry in entries]


def write_zip(path, members: dict[str, bytes], deflated: tuple[str, ...] = ()) -> None:
    with zipfile.ZipFile(path, "w") as file:
        file.comment = (
            b"PK\x05\x06 in a comment is not the end record, whatever it looks like"
        )
        for name, content in members.items():
            file.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )


def test_every_page_round_trips_as_response_or_revisit(spark, supplied, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *2 * ["é" * 50, "e" * 99, FAKE_ARCHIVE_MARKERS],
        *150 * [generate_text(9, 40)],
    ]
    urls = [None, "", "https://www.site.test/a b\r\nWARC-Type: x", "!ü {x}"]
    edge_cases = pages_table(
        [(-7 * i - 1, urls[i % 4], text) for i, text in enumerate(texts)]
    )
    table = pa.concat_tables(
        [pq.read_table(supplied / "sf0.01" / "pages.parquet").cast(SCHEMA), edge_cases]
    )
    pq.write_table(with_clashing_columns(table), tmp_path / "pages.parquet")

    expected, first_id_by_payload = [], {}
    for page in table.sort_by("page_id").to_pylist():
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page["page_id"])
        payload_fields = {
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
        }
        record_fields = {
            "record_type": "response" if original_id is None else "revisit",
            "refers_to": original_id,
        }
        expected.append({"page_id": page["page_id"]} | payload_fields | record_fields)
    assert_same(jobs.archived_pages(spark, str(tmp_path)), expected, "page_id")


def test_preserves_payloads_on_rerun_with_small_packages_and_null_or_duplicate_ids(
    spark, tmp_path
):
    shared_text = generate_text(1, 50)
    long_text = generate_text(2, 500_000)
    pages = [
        *2 * [(5, "a", shared_text)],
        *2 * [(6, "b", shared_text)],
        (None, "c", shared_text),
        (5, "d", long_text),
        (None, "e", None),
    ]
    df = spark.createDataFrame(pages_table(pages)).coalesce(1)
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        write_archives(df, store, PackagingSettings(package_records=2))
    actual = rows(resolve_revisits(open_archives(store).records()))
    assert Counter(
        (row["page_id"], row["url"], row["payload"].decode()) for row in actual
    ) == Counter((page_id, url, html or "") for page_id, url, html in pages)
    assert {row["url"]: row["refers_to"] for row in actual} == {
        "a": None,
        "b": 5,
        "c": 5,
        "d": None,
        "e": None,
    }

    manifest = rows(store.read_table("manifest"))
    assert sorted(row["records"] for row in manifest) == [1, 2, 2, 2]
    for row in manifest:
        with zipfile.ZipFile(tmp_path / "packages" / row["archive"]) as file:
            assert (
                gzip.decompress(file.read("archive/data.warc.gz")).count(
                    b"WARC/1.1\r\n"
                )
                == row["records"]
            )
            for resource in json.loads(file.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(file.read(resource['path'])).hexdigest()}"
                )


def test_reads_third_party_packages_by_byte_range(spark, tmp_path, monkeypatch):
    plain = [make_third_party_record(number) for number in range(30)]
    gzipped = list(map(gzip.compress, plain))
    index = b"!meta 0 {}\n" + b"".join(make_index_lines(plain, "a.warc"))
    write_zip(
        tmp_path / "_plain.zip",
        {"notes.txt": b"x", "archive/a.warc": b"".join(plain), "indexes/a.cdxj": index},
    )
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    index = b"".join(map(gzip.compress, make_index_lines(gzipped, "ü.warc.gz")))
    write_zip(
        tmp_path / "64 bit.WACZ",
        {"i.cdx.gz": index, "archive/ü.warc.gz": b"".join(gzipped)},
        ("i.cdx.gz",),
    )
    assert b"PK\x06\x06" in (tmp_path / "64 bit.WACZ").read_bytes()

    archives = Archives.under(spark, str(tmp_path), span_bytes=97)
    actual = Counter(
        (row["payload"], row["status"], row["problem"])
        for row in rows(archives.records())
    )
    assert actual == {(f"page {number}".encode(), 404, None): 2 for number in range(30)}
    selected = archives.index().where("url LIKE '%/17'")
    assert archives.index().count() == 60
    assert [
        row["payload"] for row in rows(archives.records(selected.union(selected)))
    ] == 2 * [b"page 17"]


def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    # Deliberately corrupted.
    records = [
        gzip.compress(make_third_party_record(0)),
        gzip.compress(make_third_party_record(1))[:-9],
        make_third_party_record(2, b"other"),
    ]
    out_of_bounds = b'x 1 {"offset": 1, "length": 9999, "filename": "a.warc"}\n'
    index = b"".join(
        [
            *make_index_lines(records, "a.warc"),
            b"junk\n",
            out_of_bounds,
            *make_index_lines(records[:1], "b.warc"),
        ]
    )
    write_zip(tmp_path / "mixed.wacz", {"a.warc": b"".join(records), "i.cdxj": index})
    write_zip(
        tmp_path / "deflated.wacz",
        {"a.warc": records[0], "i.cdxj": make_index_lines(records, "a.warc")[0]},
        ("a.warc",),
    )
    write_zip(tmp_path / "bare.wacz", {"a.warc": records[0]})
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "mixed.wacz").read_bytes()[:-3])
    (tmp_path / "empty.wacz").touch()
    assert Counter(
        row["problem"] for row in rows(Archives.under(spark, str(tmp_path)).records())
    ) == {
        None: 1,
        "compressed data ends early": 1,
        "the payload does not have its digest": 1,
        "an index line names no range": 1,
        "a range lies beyond the end of a.warc": 1,
        "not exactly one member is named b.warc": 1,
        "a.warc is not stored as it is, so it has no ranges": 1,
        "the package has no index": 1,
        "no ZIP end record": 2,
    }


def test_decodes_text_and_propagates_text_and_errors_to_revisits(spark, tmp_path):
    def make_record(
        record_id: str, payload: bytes, refers_to: str | None = None
    ) -> bytes:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=koi8-r\r\nContent-Encoding: gzip\r\n"
        block += b"Transfer-Encoding: chunked\r\n\r\n" + payload
        warc_type = (
            f"revisit\r\nWARC-Refers-To: {refers_to}" if refers_to else "response"
        )
        header = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nContent-Type: application/http\r\n"
        return (
            f"{header}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    # Record b is deliberately truncated.
    body = chunked(gzip.compress("масло".encode("koi8-r")), 7)
    records = [
        make_record("a", body),
        make_record("b", body[:30]),
        make_record("c", b"", "a"),
        make_record("d", b"", "b"),
    ]
    write_zip(
        tmp_path / "crawl.wacz",
        {
            "a.warc": b"".join(records),
            "i.cdxj": b"".join(make_index_lines(records, "a.warc")),
        },
    )
    archives = Archives(
        str(tmp_path),
        spark.createDataFrame(pa.table({"archive": ["crawl.wacz", "lost.wacz"]})),
    )
    actual = rows(resolve_revisits(archives.records(texts=True)))
    assert {
        row["record_id"]: (row["payload"], row["text"], row["problem"])
        for row in actual
    } == {
        **dict.fromkeys("ac", (body, "масло", None)),
        **dict.fromkeys("bd", (body[:30], None, "the body lacks its last chunk")),
        None: (None, None, "the package is absent"),
    }


def test_large_records_are_batched_separately():
    records = [
        *3 * [{"payload": bytes(archive_reader.BATCH_BYTES)}],
        *5 * [{"payload": b"x"}],
    ]
    batches = archive_reader._batch_by_bytes(
        records, pa.schema({"payload": pa.binary()})
    )
    assert [batch.num_rows for batch in batches] == [1, 1, 1, 5]


def test_reads_zip64_directory_with_more_than_65535_members(tmp_path):
    write_zip(
        tmp_path / "many.zip",
        {f"{number}.warc": b"%d" % number for number in range(66_000)},
    )
    with pa.OSFile(str(tmp_path / "many.zip")) as file:
        *others, last = zip_directory.members(file)
        assert (
            len(others) == 65_999
            and file.read_at(last.stored_size, last.data_offset(file)) == b"65999"
        )


def test_reads_zip64_member_at_offset_beyond_4_gib(tmp_path):
    # The file is sparse, so the gap before the member uses no disk space.
    with open(tmp_path / "far.zip", "wb") as sparse_file:
        sparse_file.seek(2**32 + 5)
        write_zip(sparse_file, {"a.warc": b"far away"})
    with pa.OSFile(str(tmp_path / "far.zip")) as file:
        [member] = zip_directory.members(file)
        assert (
            member.header_offset == 2**32 + 5
            and file.read_at(8, member.data_offset(file)) == b"far away"
        )


def test_rejects_invalid_central_directory():
    end_record = struct.pack("<4s8xLLH", b"PK\x05\x06", 50, 0, 0)
    with pytest.raises(zip_directory.CorruptArchiveError, match="directory entry"):
        list(zip_directory.members(pa.BufferReader(bytes(50) + end_record)))


def test_empty_input_returns_no_records(spark, tmp_path):
    pq.write_table(pages_table([]), tmp_path / "pages.parquet")
    assert rows(jobs.archived_pages(spark, str(tmp_path))) == []
