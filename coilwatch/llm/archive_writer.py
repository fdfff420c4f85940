"""Write web pages as ZIP-packaged web archives (WACZ) with payload deduplication.

Only digests are shuffled to find duplicates. Each task then streams its pages into size-limited packages. Every task
attempt uses unique package names, and the `manifest` table lists only packages from committed attempts, so manifest
readers never see orphaned files from a lost executor or an earlier run.
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from coilwatch.llm.archive_reader import Archives
from coilwatch.llm.corpus import join_skewed
from coilwatch.llm.warc import Page, index_line, pack_record
from coilwatch.operators.frames import aggregate, with_columns, with_columns_no_inline
from coilwatch.operators.joins import broadcast_if_small
from coilwatch.storage import filesystem
from coilwatch.storage.scratch import Workspace
from coilwatch.storage.store import Store

_WARC_FILENAME = "data.warc.gz"
_PAGE_LIST_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
_UUID_GROUPS = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"


@dataclass(frozen=True)
class PackagingSettings:
    """Settings for writing WACZ packages.

    Payloads of at least `min_revisit_bytes` are deduplicated. The writer rolls over to a new package on reaching either
    `package_bytes` or `package_records`.
    """

    min_revisit_bytes: int = 100
    package_bytes: int = 1 << 30
    package_records: int = 100_000
    gzip_level: int = 3
    date: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages_df: DataFrame,
    store: Store,
    packaging: PackagingSettings = PackagingSettings(),
) -> Archives:
    """Write one record per (page_id, url, html) row to the store's `packages` folder and return a reader.

    The payload is the untruncated html in UTF-8, or empty if html is null. A null url becomes about:blank. Among pages
    with identical payloads of at least `min_revisit_bytes`, the one with the smallest page_id is written as a response
    and the rest as revisits. Null page_ids sort last, and ties are broken by record ID. Rows that match on all three
    columns produce duplicate records. Other columns are ignored, and empty input produces no packages.
    """
    select_exprs = (
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    hashed_df = with_columns_no_inline(
        pages_df.selectExpr(*select_exprs), payload_digest="sha2(payload, 256)"
    )
    record_hash = "sha2(to_json(struct(page_id, url, payload_digest)), 256)"
    keyed_df = with_columns(
        hashed_df,
        record_id=f"regexp_replace({record_hash}, '{_UUID_GROUPS}', '<urn:uuid:$1-$2-8$3-8$4-$5>')",
    )
    folder = filesystem.to_uri(store.spark, store.claim("packages"))
    with Workspace(store.spark) as workspace:
        revisits_df = _find_revisits(
            keyed_df.where(f"length(payload) >= {packaging.min_revisit_bytes}"),
            workspace,
        )
        records_df = keyed_df.join(
            broadcast_if_small(revisits_df), "record_id", "left"
        ).select(*Page._fields)
        manifest_df = records_df.mapInArrow(
            partial(_write_packages, folder, packaging),
            "archive STRING, records BIGINT",
        )
        store.write_table("manifest", manifest_df)
    return open_archives(store)


def open_archives(store: Store) -> Archives:
    """Open the packages most recently written to the store by `write_archives`."""
    return Archives(store.path("packages"), store.read_table("manifest"))


def _find_revisits(pages_df: DataFrame, workspace: Workspace) -> DataFrame:
    digests_df = workspace.table(
        pages_df.select("payload_digest", "page_id", "record_id"), "digests"
    )
    original_id_expr = "min(struct(page_id IS NULL, page_id, record_id)).record_id"
    duplicates_df = aggregate(
        digests_df, ["payload_digest"], refers_to_id=original_id_expr, copies="count(1)"
    ).where("copies > 1")
    revisits_df = join_skewed(
        digests_df, duplicates_df, ["payload_digest"], workspace
    ).where("record_id != refers_to_id")
    return workspace.table(
        revisits_df.select("record_id", "refers_to_id").distinct(), "revisits"
    )


def _write_packages(
    folder: str, packaging: PackagingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = filesystem.in_task(folder)
    chunks = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, batch.num_rows, 64)
    )
    pages = (Page(**row) for chunk in chunks for row in chunk.to_pylist())
    for first_page in pages:
        filename = f"pages-{uuid.uuid4().hex}.wacz"
        fs.create_dir(root)
        with fs.open_output_stream(
            root + filename, buffer_size=1 << 20
        ) as file, zipfile.ZipFile(file, "w") as package:
            record_count = _fill_package(package, chain([first_page], pages), packaging)
        yield pa.record_batch({"archive": [filename], "records": [record_count]})


def _fill_package(
    package: zipfile.ZipFile, pages: Iterator[Page], packaging: PackagingSettings
) -> int:
    """Write pages until the package is full, add its index, page list and metadata, and return the record count."""
    index_lines = []
    page_entries = [_PAGE_LIST_HEADER]
    warc_size = 0
    digest = hashlib.sha256()
    with package.open(
        zipfile.ZipInfo(f"archive/{_WARC_FILENAME}"), "w", force_zip64=True
    ) as warc:
        for page in pages:
            record = pack_record(page, packaging.date, packaging.gzip_level)
            index_lines.append(
                index_line(page, packaging.date, _WARC_FILENAME, warc_size, len(record))
            )
            page_entries.append({"url": page.target, "ts": packaging.date})
            digest.update(record)
            warc_size += warc.write(record)
            if (
                warc_size >= packaging.package_bytes
                or len(index_lines) >= packaging.package_records
            ):
                break

    resources = [
        _resource_entry(f"archive/{_WARC_FILENAME}", warc_size, digest.hexdigest())
    ]
    lines_by_path = {
        "indexes/index.cdxj": sorted(index_lines),
        "pages/pages.jsonl": (json.dumps(page) + "\n" for page in page_entries),
    }
    for path, lines in lines_by_path.items():
        content = "".join(lines).encode()
        package.writestr(
            zipfile.ZipInfo(path), content, zipfile.ZIP_DEFLATED, packaging.gzip_level
        )
        resources.append(
            _resource_entry(path, len(content), hashlib.sha256(content).hexdigest())
        )
    metadata = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr(
        zipfile.ZipInfo("datapackage.json"), json.dumps(metadata, indent=2)
    )
    return len(index_lines)


def _resource_entry(path: str, size: int, digest: str) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest}",
        "bytes": size,
    }
