"""Write web pages as ZIP packages in the WACZ layout: a stored WARC archive and its CDXJ index.

Each record is a separate gzip member, so readers can seek to any offset in the index. Tasks write
to hidden staging paths, and only packages from task attempts that Spark accepted are renamed to
their final paths. Losing an executor therefore never commits partial packages or duplicate records.
"""

from __future__ import annotations

import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.archive_reader import resolve_arrow_path
from shelfmart.llm.expressions import utf8
from shelfmart.llm.warc import format_record
from shelfmart.llm.workers import Batches, map_batches, portions
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.scratch import materialize
from shelfmart.sources import files

RECORDS_PER_PACKAGE = 100_000
GZIP_LEVEL = 1

# Names defined by the WACZ and WARC specifications.
ARCHIVE_PATH = "archive/data.warc.gz"
INDEX_PATH = "indexes/index.cdxj"
MANIFEST_PATH = "datapackage.json"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_PACKAGE_SCHEMA = pa.schema({"package": pa.string(), "records": pa.int64()})


def write_packages(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` to a new directory; return each ``package`` path.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID is written as a response record and the others as revisit records that refer to it. The page
    ID is stored in the ``WARC-Page-ID`` field.

    Null HTML becomes an empty payload, and a missing URL is replaced with a URN. A page with a null
    ID is always a response. Duplicate rows produce identical records. Other columns are ignored,
    and empty input produces an empty directory.
    """
    spark = pages.sparkSession
    files.require_empty_folder(spark, location)
    file_system, folder = files.resolve(spark, location)
    file_system.mkdirs(folder)

    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        utf8("html").alias("payload"),
        F.sha2(utf8("html"), 256).alias("digest"),
    )
    by_digest = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    originals = materialize(
        originals.filter("first_id < last_id").drop("last_id"), "first-payloads"
    )
    records = join_lookups(payloads, Lookup(originals, ["digest"]), row_id="page_id")

    moment = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_fn = partial(
        _write_staged_packages,
        files.qualify_path(spark, location),
        package_bytes,
        moment,
    )
    staged = materialize(
        map_batches(records, write_fn, _PACKAGE_SCHEMA), "hidden-packages"
    )
    return materialize(
        map_batches(staged, _commit_packages, _PACKAGE_SCHEMA), "packages"
    )


def _staging_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/.{name}.pending"


def _write_staged_packages(
    folder: str, package_bytes: int, moment: datetime, batches: Batches
) -> Batches:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in portions(batches, "payload")
    )
    for first_page in pages:
        package = f"{folder}/{uuid.uuid4().hex}.wacz"
        file_system, path = resolve_arrow_path(package)
        with file_system.open_output_stream(
            _staging_path(path), buffer_size=1 << 20
        ) as stream:
            record_count = _write_package(
                stream, chain([first_page], pages), package_bytes, moment
            )
        yield pa.record_batch([[package], [record_count]], _PACKAGE_SCHEMA)


def _commit_packages(batches: Batches) -> Batches:
    for batch in batches:
        for package in batch["package"].to_pylist():
            file_system, path = resolve_arrow_path(package)
            if not file_system.get_file_info(path).is_file:
                file_system.move(_staging_path(path), path)
        yield batch


def _write_package(
    stream: BinaryIO, pages: Iterator[dict], package_bytes: int, moment: datetime
) -> int:
    """Write pages until the package is full or the input is exhausted; return the record count."""
    warc_date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    index_timestamp = f"{moment:%Y%m%d%H%M%S}"
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with zipfile.ZipFile(stream, "w") as package:
        with package.open(ARCHIVE_PATH, "w", force_zip64=True) as archive:
            for page in pages:
                fields, block = _build_record(page, warc_date)
                record = zlib.compress(
                    format_record(fields, block), GZIP_LEVEL, _GZIP_WINDOW
                )
                index_lines.append(
                    _format_index_line(fields, index_timestamp, size, len(record))
                )
                size += archive.write(record)
                checksum.update(record)
                if size >= package_bytes or len(index_lines) >= RECORDS_PER_PACKAGE:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(INDEX_PATH, index, zipfile.ZIP_DEFLATED, GZIP_LEVEL)
        resources = [
            _build_resource_entry(ARCHIVE_PATH, checksum.hexdigest(), size),
            _build_resource_entry(
                INDEX_PATH, hashlib.sha256(index).hexdigest(), len(index)
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(MANIFEST_PATH, json.dumps(manifest))
    return len(index_lines)


def _build_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    page_id = page["page_id"]
    first_id = page["first_id"]
    payload = page["payload"]
    is_revisit = None not in (page_id, first_id) and page_id != first_id

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id} {page['digest']}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(
            page["url"] or f"urn:page:{page_id}", safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Page-ID": page_id,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(first_id) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return fields, _HTTP_HEADERS % len(payload) + (b"" if is_revisit else payload)


def _format_index_line(fields: dict, timestamp: str, offset: int, length: int) -> str:
    """Format a CDXJ line with a SURT-style sort key (the URL with its host labels reversed)."""
    url = fields["WARC-Target-URI"]
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    sort_key = f"{quote(','.join(reversed(host.removeprefix('www.').split('.'))), safe=',:')})/{path}"
    entry = {
        "url": url,
        "mime": "warc/revisit" if fields["WARC-Type"] == "revisit" else "text/html",
        "status": "200",
        "digest": fields["WARC-Payload-Digest"],
        "offset": offset,
        "length": length,
        "filename": ARCHIVE_PATH.rpartition("/")[2],
    }
    return f"{sort_key} {timestamp} {json.dumps(entry)}\n"


def _build_resource_entry(path: str, digest: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{digest}", "bytes": size}
