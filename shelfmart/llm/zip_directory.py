"""Locate ZIP members with a few range reads and stream them without extracting the archive."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa

from shelfmart.errors import InputError

STORED, DEFLATED = 0, 8
READ_BYTES = 1 << 20

# Signature and layout of each ZIP record type parsed here. Unused fields are skipped.
_EOCD = b"PK\x05\x06", struct.Struct("<10xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<32xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")

_ENCRYPTED_FLAG, _UTF8_FLAG = 1 << 0, 1 << 11
_ZIP64_EXTRA_FIELD_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF


class Member(NamedTuple):
    """A ZIP member whose data, compressed with ``method``, is the ``size`` bytes at ``offset``."""

    name: str
    method: int
    offset: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the archive's members in central directory order."""
    count, size, offset = _locate_directory(file)
    directory = open_range(file, offset, size)
    for _ in range(count):
        entry = _unpack(_DIRECTORY_ENTRY, directory.read(_DIRECTORY_ENTRY[1].size))
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            entry
        )
        raw_name, extra, _ = map(directory.read, lengths)
        name = raw_name.decode("utf-8" if flags & _UTF8_FLAG else "cp437")
        if flags & _ENCRYPTED_FLAG:
            raise InputError(f"the member {name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            extra, uncompressed_size, compressed_size, header_offset
        )

        # The local header's name and extra field may differ in length from the directory's.
        header = file.read_at(_LOCAL_HEADER[1].size, header_offset)
        data_offset = header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))
        yield Member(name, method, data_offset, compressed_size)


def open_range(
    file: pa.NativeFile,
    offset: int,
    size: int,
    method: int = STORED,
    gzipped: bool = False,
) -> BinaryIO:
    """Stream a byte range, decompressed with the ZIP ``method`` and then gzip if ``gzipped``."""
    if method not in (STORED, DEFLATED):
        raise InputError(f"ZIP compression method {method} is not supported")
    stream = io.BufferedReader(file.get_stream(offset, size), min(size + 1, READ_BYTES))
    if method == DEFLATED:
        stream = io.BufferedReader(_InflatingReader(stream))
    if gzipped:
        stream = io.BufferedReader(pa.CompressedInputStream(stream, "gzip"), READ_BYTES)
    return stream


class _InflatingReader(io.RawIOBase):
    def __init__(self, deflated: BinaryIO) -> None:
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            pending = self._inflater.unconsumed_tail or self._deflated.read(len(buffer))
            content = self._inflater.decompress(pending, len(buffer))
            if not (pending or content or self._inflater.eof):
                raise InputError("a deflated member is cut off")
        buffer[: len(content)] = content
        return len(content)


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    (signature, layout), locator_size = _EOCD, _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)

    # The archive comment may also contain the signature. The real record's comment ends at EOF.
    limit = max(0, len(tail) - layout.size + len(signature))
    while (start := tail.rfind(signature, 0, limit)) >= 0:
        *directory, comment_length = layout.unpack_from(tail, start)
        if start + layout.size + comment_length == len(tail):
            locator = tail[max(0, start - locator_size) : start]
            if not locator.startswith(_ZIP64_LOCATOR[0]):
                return tuple(directory)
            (eocd_offset,) = _unpack(_ZIP64_LOCATOR, locator)
            return _unpack(_ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, eocd_offset))
        limit = start
    raise InputError("no ZIP directory found; the file is cut off or of another format")


def _unpack(record: tuple[bytes, struct.Struct], content: bytes) -> tuple[int, ...]:
    signature, layout = record
    if len(content) != layout.size or not content.startswith(signature):
        raise InputError(f"damaged ZIP directory: expected a record {signature!r}")
    return layout.unpack(content)


def _resolve_zip64_values(extra: bytes, *values: int) -> list[int]:
    """Return ``values``, reading any that did not fit in 32 bits from the ZIP64 extra field."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_EXTRA_FIELD_ID and 4 + length <= len(extra):
            zip64_values += struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length :]
    if len(zip64_values) < values.count(_ZIP64_SENTINEL):
        raise InputError("damaged ZIP directory: a ZIP64 field is missing")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]
