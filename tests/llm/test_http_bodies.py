"""Round-trip tests for decoding HTTP response bodies across encodings and charsets. All pages are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pytest

from coilwatch.llm import http_bodies
from coilwatch.llm.http_bodies import decode_body
from coilwatch.llm.zip_directory import CorruptArchiveError

PAGE = "<p>Öl für 5 € – größer</p>\r\n0\r\n\r\n" * 300
CONTENT_ENCODERS = [
    ("identity", bytes),
    ("GZIP", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS)),
    ("br", lambda data: pa.compress(data, "brotli", asbytes=True)),
    ("gzip, zstd", lambda data: pa.compress(gzip.compress(data), "zstd", asbytes=True)),
]


def chunked(data: bytes, size: int = 29) -> bytes:
    chunks = [*(data[start : start + size] for start in range(0, len(data), size)), b""]
    return b"".join(b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)


@pytest.mark.parametrize("coding, pack", CONTENT_ENCODERS)
def test_decodes_content_encodings_with_and_without_chunking(coding, pack):
    encoded = pack(PAGE.encode())
    headers = {"content-encoding": coding}
    assert decode_body(encoded, headers) == PAGE and decode_body(b"", headers) == ""
    for payload in (chunked(encoded), encoded):
        assert decode_body(payload, headers | {"transfer-encoding": "chunked"}) == PAGE


@pytest.mark.parametrize(
    "text, charset, content_type",
    [
        ("5 € – é", "cp1252", 'text/html; Charset="ISO-8859-1"'),
        ("<META charset='koi8-r'>масло", "koi8-r", "text/html"),
        (
            "<meta charset=koi8-r>масло",
            "cp1251",
            "application/xhtml+xml;charset=windows-1251",
        ),
        ("<meta charset=utf-16>é", "utf-8", "text/html; charset=no-such-set"),
        ("é😀", "utf-16", "text/plain; charset=ascii"),
        ("é😀", "utf-8-sig", "text/plain; charset=ascii"),
        ("é😀", "utf-8", "text/plain; charset=base64"),
    ],
)
def test_charset_precedence_is_bom_then_header_then_meta_tag(
    text, charset, content_type
):
    assert decode_body(text.encode(charset), {"content-type": content_type}) == text


def test_replaces_invalid_bytes_and_returns_none_for_images():
    assert decode_body(b"a\xffb", {}) == "a�b"
    assert decode_body(b"+2AA-", {"content-type": "text/html; charset=utf-7"}).encode()
    assert decode_body(b"\x89PNG", {"content-type": "image/png"}) is None


def test_rejects_truncated_undecodable_or_oversized_bodies(monkeypatch):
    # The payloads below are deliberately invalid.
    monkeypatch.setattr(http_bodies, "MAX_BODY_BYTES", 1 << 20)
    for payload, headers, message in [
        (chunked(PAGE.encode())[:100], {"transfer-encoding": "chunked"}, "last chunk"),
        (
            gzip.compress(PAGE.encode())[:-20],
            {"content-encoding": "gzip"},
            "not whole gzip",
        ),
        (b"plain", {"content-encoding": "zstd"}, "not whole zstd"),
        (b"plain", {"content-encoding": "compress"}, "unknown coding"),
        (
            gzip.compress(bytes(3 << 20)),
            {"content-encoding": "gzip"},
            "unpacks to over",
        ),
    ]:
        with pytest.raises(CorruptArchiveError, match=message):
            decode_body(payload, headers)
