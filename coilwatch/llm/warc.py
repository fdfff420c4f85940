"""Executor-side helpers to read and write WARC 1.1 records and build their CDXJ index lines."""

import base64
import hashlib
import json
import re
import string
import zlib
from typing import NamedTuple
from urllib.parse import quote

from coilwatch.llm.http_bodies import decode_body
from coilwatch.llm.zip_directory import CorruptArchiveError, inflated

HTML_CONTENT_TYPE = "text/html; charset=utf-8"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_URL_PATTERN = re.compile(r"(?:[a-z]+://(?:www\d*\.)?([^/?#:]*))?([^#]*)")


class Page(NamedTuple):
    """A page to archive. If `refers_to_id` points to another record, it is written as a revisit without a payload."""

    page_id: int | None
    url: str | None
    payload: bytes
    payload_digest: str
    record_id: str
    refers_to_id: str | None

    @property
    def target(self) -> str:
        """The header-safe target URI, with whitespace and non-ASCII characters percent-encoded."""
        return quote(self.url or "about:blank", safe=string.punctuation)


def pack_record(page: Page, date: str, compression_level: int) -> bytes:
    """Serialize a page as a WARC record in its own gzip member, so it can be read independently."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: {HTML_CONTENT_TYPE}\r\nContent-Length: {len(page.payload)}\r\n\r\n".encode()
    block += b"" if page.refers_to_id else page.payload
    headers = {
        "WARC-Type": "revisit" if page.refers_to_id else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": f"sha256:{page.payload_digest}",
        "WARC-Refers-To": page.refers_to_id,
        "WARC-Profile": page.refers_to_id and REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"WARC/1.1\r\n%s\r\n%s\r\n\r\n" % (header_text.encode(), block),
        compression_level,
        zlib.MAX_WBITS | 16,
    )


def index_line(
    page: Page, date: str, member_name: str, offset: int, length: int
) -> str:
    """Build a CDXJ line with a SURT-style key, which sorts by host (top-level domain first) and then by path."""
    host, path = _URL_PATTERN.match(page.target.lower()).groups()
    key = (
        f"{','.join(reversed(host.split('.')))}){path or '/'}" if host else path or "-"
    )
    fields = {
        "url": page.target,
        "mime": "warc/revisit" if page.refers_to_id else "text/html",
        "status": 200,
        "digest": f"sha256:{page.payload_digest}",
        "offset": offset,
        "length": length,
        "filename": member_name,
    }
    return (
        f"{key.lstrip('!')} {''.join(filter(str.isdigit, date))} {json.dumps(fields)}\n"
    )


def parse_record(data: bytes, with_text: bool = False) -> dict:
    """Parse one gzipped or uncompressed record. The payload is returned as received, and is omitted for revisits."""
    if data.startswith(_GZIP_MAGIC):
        data = b"".join(inflated([data], gzip=True))
    version, headers, block = _parse_message(data)
    length = _parse_int64(headers.get("content-length"))
    if (
        not version.startswith("WARC/")
        or length is None
        or not 0 <= length <= len(block)
    ):
        raise CorruptArchiveError("not a whole WARC record")

    record_type = headers.get("warc-type")
    status = None
    content_headers = headers
    payload = block[:length]
    if payload and headers.get("content-type", "").lower().startswith(
        "application/http"
    ):
        first_line, content_headers, payload = _parse_message(payload)
        status = _parse_int64(first_line.partition(" ")[2][:3])
    fields = {
        "record_type": record_type,
        "record_id": headers.get("warc-record-id"),
        "refers_to_id": headers.get("warc-refers-to"),
        "page_id": _parse_int64(headers.get("warc-page-id")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "status": status,
        "content_type": content_headers.get("content-type"),
    }
    if record_type == "revisit":
        return fields
    digest = hashlib.sha256(payload).hexdigest()
    if not _digest_matches(headers.get("warc-payload-digest", ""), payload, digest):
        fields["problem"] = "the payload does not have its digest"
    try:
        fields["text"] = decode_body(payload, content_headers) if with_text else None
    except CorruptArchiveError as error:
        fields.setdefault("problem", str(error))
    return fields | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its first line, headers keyed by lowercase name, and body."""
    separator = _END_OF_HEADERS.search(data)
    if not separator:
        raise CorruptArchiveError("headers without an end")
    first_line, *lines = _HEADER_FOLD.sub(
        " ", data[: separator.start()].decode(errors="replace")
    ).split("\n")
    headers = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return first_line.strip(), headers, data[separator.end() :]


def _parse_int64(text: str | None) -> int | None:
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def _digest_matches(declared_digest: str, payload: bytes, sha256: str) -> bool:
    """Check the payload against a hex or base32 digest. Unknown algorithms can't be verified and are accepted."""
    algorithm, _, value = declared_digest.lower().partition(":")
    if value == sha256 or algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
