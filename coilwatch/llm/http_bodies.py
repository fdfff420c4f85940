"""Executor-side helpers that decode archived HTTP response bodies to text.

Crawlers store payloads as received, so a payload may be chunked, compressed and in any charset.
"""

import codecs
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa

from coilwatch.llm.zip_directory import CHUNK_BYTES, CorruptArchiveError, inflated

# Decompression bombs can exhaust executor memory. Larger bodies are reported, and their raw payload is left intact.
MAX_BODY_BYTES = 256 << 20

# Maps HTTP encodings to Arrow codecs. Arrow's gzip codec also reads zlib streams.
_CODECS = {
    "gzip": "gzip",
    "x-gzip": "gzip",
    "deflate": "gzip",
    "br": "brotli",
    "zstd": "zstd",
}
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Maps declared charsets to the supersets that pages use in practice.
_CHARSET_OVERRIDES = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
}
_META_BYTES = 1024

_TEXT_CONTENT_TYPE = re.compile(
    r"\s*(text/|application/([\w.-]+\+)?(xml|json|javascript)\b|\Z)", re.I
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I | re.A)
_META_CHARSET = re.compile(rf"<meta\b[^>]*?{_CHARSET.pattern}", re.I | re.A)
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


def decode_body(payload: bytes, headers: Mapping[str, str]) -> str | None:
    """Decode a payload to text, or return None if it declares a non-text content type. Header names must be lowercase.

    The charset is taken from the byte-order mark, the content type or a meta tag, in that order, and defaults to UTF-8.
    Undecodable bytes are replaced with U+FFFD.
    """
    content_type = headers.get("content-type", "")
    if not _TEXT_CONTENT_TYPE.match(content_type):
        return None
    encodings = (
        f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}"
    )
    for encoding in reversed(re.findall(r"[\w-]+", encodings.lower())):
        if payload and encoding != "identity":
            payload = (
                _decode_chunked(payload)
                if encoding == "chunked"
                else _decompress(payload, encoding)
            )
    for charset in _candidate_charsets(payload, content_type):
        try:
            # Round-trip through UTF-8 to replace lone surrogates, which string columns cannot store.
            text = payload.decode(
                _CHARSET_OVERRIDES.get(codecs.lookup(charset).name, charset), "replace"
            )
            return text.encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return payload.decode(errors="replace")


def _candidate_charsets(body: bytes, content_type: str) -> Iterator[str]:
    yield from (
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    yield from _CHARSET.findall(content_type)
    # If the meta tag is readable as ASCII, a UTF-16 or UTF-32 declaration must be wrong.
    meta_charsets = _META_CHARSET.findall(body[:_META_BYTES].decode("latin-1"))
    yield from (
        charset
        for charset in meta_charsets
        if not charset.lower().startswith(("utf-16", "utf-32"))
    )


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. Unchunked input passes through: some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(payload, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = header.end() + size
        chunks.append(payload[header.end() : offset])
    if chunks:
        raise CorruptArchiveError("the body lacks its last chunk")
    return payload


def _decompress(payload: bytes, encoding: str) -> bytes:
    if encoding not in _CODECS:
        raise CorruptArchiveError(f"the body has the unknown coding {encoding}")
    has_zlib_header = (
        payload[0] & 15 == zlib.DEFLATED and int.from_bytes(payload[:2]) % 31 == 0
    )
    if encoding == "deflate" and not has_zlib_header:
        chunks = inflated([payload], gzip=False)
    else:
        stream = pa.CompressedInputStream(pa.BufferReader(payload), _CODECS[encoding])
        chunks = iter(partial(stream.read, CHUNK_BYTES), b"")
    body = bytearray()
    try:
        for chunk in chunks:
            body += chunk
            if len(body) > MAX_BODY_BYTES:
                raise CorruptArchiveError(
                    f"the body unpacks to over {MAX_BODY_BYTES} bytes"
                )
    except (OSError, zlib.error) as error:
        raise CorruptArchiveError(f"the body is not whole {encoding} data") from error
    return bytes(body)
