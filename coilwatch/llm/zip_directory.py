"""Executor-side helpers to list ZIP members from the central directory without reading their data.

Record layouts follow the ZIP specification (APPNOTE). When a count, size or offset overflows its field, the field is
set to all ones and the value is stored in a ZIP64 record or the entry's ZIP64 extra field.
"""

import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED, ENCRYPTED = 0, 8, -1
CHUNK_BYTES = 1 << 20

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD = 1
_IS_ENCRYPTED, _IS_UTF8 = 1, 1 << 11


class CorruptArchiveError(ValueError):
    """Raised when archive data does not conform to its format."""


class _RecordLayout:
    """A ZIP record's signature and the struct format of the fields to parse."""

    def __init__(self, name: str, signature: bytes, field_format: str):
        self.name = name
        self.signature = signature
        self.format = f"<4x{field_format}"
        self.size = struct.calcsize(self.format)

    def parse(self, data: bytes) -> tuple:
        if len(data) < self.size or not data.startswith(self.signature):
            raise CorruptArchiveError(f"no ZIP {self.name} where one should be")
        return struct.unpack_from(self.format, data)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.parse(file.read_at(self.size, min(offset, file.size())))


_END = _RecordLayout("end record", b"PK\x05\x06", "H6xLLH")
_LOCATOR = _RecordLayout("locator", b"PK\x06\x07", "4xQ4x")
_END64 = _RecordLayout("64-bit end record", b"PK\x06\x06", "12xL20xQQ")
_ENTRY = _RecordLayout("directory entry", b"PK\x01\x02", "4xHH8xLLHHH8xL")
_LOCAL = _RecordLayout("member header", b"PK\x03\x04", "22xHH")


class Member(NamedTuple):
    """A ZIP entry: `stored_size` bytes compressed with `method`, following the local header at `header_offset`."""

    name: str
    method: int
    header_offset: int
    stored_size: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Compute the data offset from the local header, whose extra fields may differ from the central directory's."""
        offset = (
            self.header_offset
            + _LOCAL.size
            + sum(_LOCAL.read(file, self.header_offset))
        )
        if offset + self.stored_size > file.size():
            raise CorruptArchiveError(f"{self.name} reaches beyond the end of the file")
        return offset


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Stream the central directory entries without loading the whole directory into memory."""
    offset, size = _locate_central_directory(file)
    reader = io.BufferedReader(file.get_stream(offset, size), CHUNK_BYTES)
    while header := reader.read(_ENTRY.size):
        flags, method, stored_size, uncompressed_size, *lengths, header_offset = (
            _ENTRY.parse(header)
        )
        name, extra, _ = map(reader.read, lengths)
        _, stored_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, stored_size, header_offset], extra
        )
        name = name.decode("utf-8" if flags & _IS_UTF8 else "cp437", "replace")
        yield Member(
            name,
            ENCRYPTED if flags & _IS_ENCRYPTED else method,
            header_offset,
            stored_size,
        )


def inflated(chunks: Iterable[bytes], gzip: bool) -> Iterator[bytes]:
    """Decompress a raw deflate stream or concatenated gzip members, yielding chunks of bounded size."""
    decompressor = None
    for data in chunks:
        while data:
            decompressor = decompressor or zlib.decompressobj(
                zlib.MAX_WBITS | 16 if gzip else -zlib.MAX_WBITS
            )
            yield decompressor.decompress(data, CHUNK_BYTES)
            data, decompressor = (
                (decompressor.unused_data, None)
                if decompressor.eof
                else (decompressor.unconsumed_tail, decompressor)
            )
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("compressed data ends early")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's offset and size, using the end record whose comment ends exactly at EOF."""
    start = max(0, file.size() - _LOCATOR.size - _END.size - _MAX_COMMENT_BYTES)
    tail = file.read_at(file.size() - start, start)
    pos = max(0, len(tail) - _END.size + len(_END.signature))
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        disk_number, size, offset, comment_length = _END.parse(
            tail[pos : pos + _END.size]
        )
        if pos + _END.size + comment_length != len(tail):
            continue
        if pos >= _LOCATOR.size and (
            locator := tail[pos - _LOCATOR.size : pos]
        ).startswith(_LOCATOR.signature):
            disk_number, size, offset = _END64.read(file, *_LOCATOR.parse(locator))
        if disk_number or offset + size > file.size():
            raise CorruptArchiveError("the ZIP directory is not in this file")
        return offset, size
    raise CorruptArchiveError("no ZIP end record")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace sentinels with their 64-bit values from the ZIP64 extra field, which stores only those that overflowed."""
    num_sentinels = values.count(_ZIP64_SENTINEL)
    while num_sentinels and len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        content = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if field_id == _ZIP64_FIELD and len(content) >= 8 * num_sentinels:
            zip64_values = iter(struct.unpack_from(f"<{num_sentinels}Q", content))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
    return values
