"""Tests for ZIP directory parsing against ``zipfile`` and for lossless page round trips."""

from __future__ import annotations

import gzip
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.llm import queries
from shelfmart.llm.archive_reader import read_packages, resolve_revisits
from shelfmart.llm.archive_writer import ARCHIVE_PATH, write_packages
from shelfmart.llm.tables import PAGES
from shelfmart.llm.warc import format_record
from shelfmart.llm.zip_directory import list_members, open_range
from shelfmart.schemas import create_local_df
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.sql_comparison import assert_matches_sql

# Synthetic pages, including a body that mimics archive syntax and a URL with a header injection.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"https://a.example/{page_id}", random_text(page_id % 7, 40, "да"))
        for page_id in range(60, 0, -1)
    ),
    *((page_id, None, "x" * 99) for page_id in (61, 62)),
    *((page_id, "", "é" * 50) for page_id in (63, 64)),
    (
        65,
        "https://b.example/{a b}\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nPK\x05\x06",
    ),
    (66, "https://b.example/ü", None),
    (67, "https://b.example/", ""),
    (68, "https://b.example/long", random_text(8, 400_000)),
]


def record(url: str, text: str) -> bytes:
    return format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": url}, text.encode()
    )


def index_line(url: str, offset: int, length: int, filename: str) -> str:
    entry = {
        "url": url,
        "offset": str(offset),
        "length": str(length),
        "filename": filename,
    }
    return f"example)/ 20240101000000 {json.dumps(entry)}\n"


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_zip_and_zip64_members(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "a": b"stored" * 9,
        "ü/b": random_text(0, 9_000).encode(),
        "empty": b"",
        "c": b"c" * 99,
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = (
            b"PK\x05\x06 is only a comment here, though long enough for a record"
        )
        for index, (name, content) in enumerate(contents.items()):
            package.writestr(name, content, zipfile.ZIP_DEFLATED if index % 2 else None)
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == zip64
    with pa.OSFile(str(tmp_path / "a.zip")) as file:
        members = list_members(file)
        streams = {
            member.name: open_range(file, member.offset, member.size, member.method)
            for member in members
        }
        assert {name: stream.read() for name, stream in streams.items()} == contents


@pytest.mark.parametrize("content", [b"", b"not a ZIP file" * 9, b"PK\x05\x06"])
def test_rejects_invalid_zip_files(content):
    with pytest.raises(InputError, match="no ZIP directory"):
        list(list_members(pa.BufferReader(content)))


def test_pages_round_trip_across_packages_and_splits(shuffling_spark, tmp_path):
    rows = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[0],
        EDGE_CASE_PAGES[59],
        (None, None, EDGE_CASE_PAGES[0][2]),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(shuffling_spark, rows, PAGES.columns)
    )
    output_dir = tmp_path / "my crawl"
    package_stats = write_packages(
        pages_df, str(output_dir), package_bytes=6_000
    ).collect()
    assert sum(row.records for row in package_stats) == len(rows)
    assert len(list(output_dir.iterdir())) == len(package_stats) > 3
    with zipfile.ZipFile(next(output_dir.iterdir())) as package:
        assert package.testzip() is None
        assert package.getinfo(ARCHIVE_PATH).compress_type == zipfile.ZIP_STORED
        assert gzip.decompress(package.read(ARCHIVE_PATH)).startswith(b"WARC/1.1\r\n")

    (output_dir / ".of-a-lost-executor.wacz.pending").write_bytes(b"half a package")
    records_df = read_packages(shuffling_spark, str(output_dir), split_bytes=2_000)
    resolved_df = resolve_revisits(records_df, F.col("payload").cast("string"))
    actual = resolved_df.select(
        F.col("fields")["warc-page-id"].cast("long"), "content"
    ).collect()
    expected = [(page_id, html or "") for page_id, _, html in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_filtered_read_only_reads_matching_byte_ranges(spark, tmp_path):
    valid = gzip.compress(record("good", "wanted"))
    corrupt = b"made-up damage"
    index_lines = index_line("bad", 0, len(corrupt), "a.warc.gz")
    index_lines += index_line("good", len(corrupt), len(valid), "a.warc.gz")
    with zipfile.ZipFile(tmp_path / "a.wacz", "w") as package:
        package.writestr("archive/a.warc.gz", corrupt + valid)
        package.writestr(
            "indexes/index.cdx.gz",
            gzip.compress(f"!meta 0 {{}}\n{index_lines}".encode()),
        )
    filtered_df = read_packages(spark, str(tmp_path), F.col("url") == "good")
    assert [row.payload for row in filtered_df.collect()] == [b"wanted"]
    with pytest.raises(PythonException, match="a.wacz"):
        read_packages(spark, str(tmp_path)).collect()


def test_falls_back_to_full_scan_without_usable_index(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "CRAWL.ZIP", "w") as package:
        package.writestr("plain.warc", record("a", "1") + record("b", "2"))
        package.writestr(
            "packed.warc", record("c", "3") + record("d", "4"), zipfile.ZIP_DEFLATED
        )
        package.writestr(
            "index.cdxj", index_line("c", 0, len(record("c", "3")), "packed.warc")
        )
    actual = read_packages(spark, str(tmp_path)).select("url", "payload").collect()
    assert dict(actual) == {"a": b"1", "b": b"2", "c": b"3", "d": b"4"}


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_archived_pages_query_matches_sql(spark, tmp_path: Path, rows):
    pq.write_table(
        create_local_df(spark, rows, PAGES.columns).toArrow(),
        tmp_path / "pages.parquet",
    )
    result_df = queries.archived_pages(spark, str(tmp_path))
    assert_matches_sql(result_df, str(tmp_path), queries.ARCHIVED_PAGES_SQL)
