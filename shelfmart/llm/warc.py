"""Serialize and parse records in the WARC 1.1 format (ISO 28500)."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from shelfmart.errors import InputError

MAX_HEADER_LINE_BYTES = 1 << 24

_END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The raw HTTP message body, or the whole content block for non-HTTP records."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return self.block
        separator = _END_OF_HTTP_HEADERS.search(self.block)
        return self.block[separator.end() :] if separator else b""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"%b\r\n\r\n%b\r\n\r\n" % (header.encode(), block)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records from a stream that starts and ends on record boundaries."""
    while version := stream.readline(MAX_HEADER_LINE_BYTES):
        if not version.strip():
            continue
        fields = _parse_fields(stream) if version.startswith(b"WARC/") else {}
        length = fields.get("content-length", "")
        if not length.isdecimal():
            raise InputError(
                f"expected a WARC record with a length, found {version[:40]!r}"
            )
        block = stream.read(int(length))
        if len(block) < int(length):
            raise InputError(f"the record {fields.get('warc-record-id')} is cut off")
        yield Record(fields, block)


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := stream.readline(MAX_HEADER_LINE_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if name is not None and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields
