"""Tests for CSV deliveries, CSV datasets and JSON cache files. Edge-case strings are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import io
import json
import random
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.operators import deliveries
from shelfmart.operators.conform import conform_sales
from shelfmart.plans.screening import ingest_files
from shelfmart.schemas import SALE_FIELDS, SALE_FILES, VOLUME_CACHE, create_local_df
from shelfmart.sources import cache_files
from shelfmart.sources.cache_files import read_cache_files, write_cache_files
from shelfmart.sources.csv_datasets import read_csv, write_csv
from shelfmart.sources.deliveries import read_deliveries
from shelfmart.sources.sales import read_sales
from tests.awkward_tables import FILES
from tests.rows import HEADER, RECORD, make_df, sale, staged, collect_sorted, values


def edge_case_texts(count: int) -> list[str]:
    tokens = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "'",
        "x",
        "\N{BOOKS}",
        "nan",
    ]
    rng = random.Random(3)
    return ["".join(rng.choices(tokens, k=rng.randint(2, 8))) for _ in range(count)]


def parse(spark, text):
    archive_df = make_df(
        spark, SALE_FILES, [{"file_name": "till.csv", "file_text": text}]
    )
    return deliveries.parse_deliveries(deliveries.archived_records(archive_df))


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_archived_csv_round_trips_in_order(spark, monkeypatch, line_end):
    monkeypatch.setattr(deliveries, "RECORDS_PER_PIECE", 7)
    titles = [*edge_case_texts(300), '"long", ' * 20_000]
    buffer = io.StringIO(newline="")
    writer = csv.DictWriter(buffer, list(SALE_FIELDS), lineterminator=line_end)
    writer.writeheader()
    writer.writerows({"title": title, "ship_state": title} for title in titles)
    records = collect_sorted(
        parse(spark, buffer.getvalue()), "record_number", "title", "ship_state"
    )
    assert records == [
        (number, title, title) for number, title in enumerate(titles, start=1)
    ]


def test_unescaped_quote_does_not_corrupt_other_records(spark):
    unescaped_record = RECORD.replace("Dune Roads", 'The 5" Disk')
    records_df = parse(
        spark, f"{HEADER}\n{unescaped_record}\n{RECORD}\n{unescaped_record}\n"
    )
    assert values(records_df, "title") == ["Dune Roads", 'The 5" Disk', 'The 5" Disk']


def test_large_file_is_parsed_across_partitions(shuffling_spark):
    records_df = parse(shuffling_spark, "\n".join([HEADER, *[RECORD] * 30_000]))
    partition_sizes = values(
        records_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 15_000


def test_directory_ingestion_matches_archive_ingestion(spark, tmp_path, awkward_tables):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    input_paths = [str(tmp_path / "absent"), str(tmp_path)]
    directory_result = ingest_files(spark, input_paths, str(tmp_path / "_quarantine"))
    archive_result = ingest_files(
        spark, [f"{awkward_tables}/sale_files.parquet"], str(tmp_path / "_more")
    )
    assert collect_sorted(directory_result.accepted) == collect_sorted(
        archive_result.accepted
    )
    assert collect_sorted(directory_result.rejected) == collect_sorted(
        archive_result.rejected
    )
    assert collect_sorted(
        directory_result.rejected, "file_name", "record_number", "problem"
    ) == [
        ("blank.csv", 0, "missing_fields"),
        ("empty.csv", 0, "missing_fields"),
        ("ragged.csv", 1, "wrong_field_count"),
        ("ragged.csv", 3, "wrong_field_count"),
        ("ragged.csv", 4, "wrong_field_count"),
        ("short.csv", 0, "missing_fields"),
    ]


def test_read_deliveries_preserves_file_names_and_strips_bom(spark, tmp_path):
    input_dir = tmp_path / "in 1%"
    name = "till 1+2 100% [a]{b}.csv"
    input_dir.mkdir()
    (input_dir / name).write_text(f"{HEADER}\n{RECORD}", encoding="utf-8-sig")
    audit_df = deliveries.audit_deliveries(read_deliveries(spark, str(input_dir)))
    assert collect_sorted(audit_df) == [(name, "", True, 1, 0, None)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_streamed_csv_round_trips_in_order(spark, tmp_path, line_end):
    titles = [*edge_case_texts(300), '"long", ' * 200_000, 'The 5" Disk']
    with (tmp_path / "till.csv").open("w", newline="") as file:
        writer = csv.DictWriter(file, list(SALE_FIELDS), lineterminator=line_end)
        writer.writeheader()
        writer.writerows(
            {"title": title, "ship_state": f"{title}."} for title in titles[:-1]
        )
        file.write(
            RECORD.replace("Dune Roads", titles[-1]).replace("MH", f"{titles[-1]}.")
        )
    parsed_df = deliveries.parse_deliveries(read_deliveries(spark, str(tmp_path)))
    expected = [
        (number, title, f"{title}.") for number, title in enumerate(titles, start=1)
    ]
    assert collect_sorted(parsed_df, "record_number", "title", "ship_state") == expected


def test_all_files_in_directory_tree_are_read_or_reported(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    for name in ("a.csv", "a.csv.tmp", "B.CSV", "c.txt", "_d.csv", "sub/e.csv"):
        (tmp_path / name).write_text(f"{HEADER}\n{RECORD}\n")
    (tmp_path / "empty.csv").touch()
    (tmp_path / "f.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n{RECORD}\n".encode()))
    audit_df = deliveries.audit_deliveries(read_deliveries(spark, str(tmp_path)))
    assert collect_sorted(audit_df, "file_name", "accepted", "records", "unread") == [
        ("B.CSV", True, 1, None),
        ("_d.csv", False, 0, "hidden_name"),
        ("a.csv", True, 1, None),
        ("a.csv.tmp", False, 0, "not_named_csv"),
        ("c.txt", False, 0, "not_named_csv"),
        ("empty.csv", False, 0, None),
        ("f.csv.gz", True, 1, None),
        ("sub/e.csv", True, 1, None),
    ]


def test_file_with_cr_line_endings_is_quarantined(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(f"{HEADER}\r{RECORD}\r".encode())
    parsed_df = deliveries.parse_deliveries(read_deliveries(spark, str(tmp_path)))
    assert values(parsed_df, "problem") == ["wrong_field_count"]


def test_null_tokens_are_opt_in_for_string_columns(spark, tmp_path):
    (tmp_path / "sales.csv").write_text("Title,Quantity\nNA,NA\nnan,2\n")
    assert collect_sorted(read_sales(spark, str(tmp_path))) == [
        ("NA", None),
        ("nan", 2),
    ]
    assert values(read_sales(spark, str(tmp_path), null_tokens=["NA"]), "title") == [
        None,
        "nan",
    ]


def test_oversized_cache_file_raises_error_with_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cache_files, "LARGEST_FILE", 5)
    (tmp_path / "cache.json").write_text('{"A": null}')
    with pytest.raises(InputError, match="cache.json has over 5 bytes"):
        read_cache_files(spark, str(tmp_path))


@pytest.mark.parametrize("read", [read_deliveries, read_sales])
def test_reading_fails_without_input(spark, tmp_path, read):
    with pytest.raises(InputError, match="no input"):
        read(spark, str(tmp_path / "a"), str(tmp_path / "b"))


def test_csv_dataset_round_trips_with_spark_and_csv_module(spark, tmp_path):
    schema = {"text": "string", "id": "int", "money": "decimal(12,2)"}
    texts = [None, "", "nan", " ", *edge_case_texts(500)]
    rows = [
        (text, row_id, Decimal("9999999999.10")) for row_id, text in enumerate(texts)
    ]
    source_df = create_local_df(spark, [*rows, (None, None, None)], schema)
    write_csv(source_df, str(tmp_path))
    assert collect_sorted(read_csv(spark, str(tmp_path), schema)) == collect_sorted(
        source_df
    )

    text_by_id = {}
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            text_by_id.update((row["id"], row["text"]) for row in csv.DictReader(file))
    assert [text_by_id[str(row_id)] for row_id in range(len(texts))] == [
        text or "" for text in texts
    ]


def test_write_csv_overwrites_previous_export(spark, tmp_path):
    write_csv(spark.range(10), str(tmp_path))
    write_csv(spark.range(20, 21), str(tmp_path))
    assert values(read_csv(spark, str(tmp_path), {"id": "bigint"}), "id") == [20]


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.csv"
    notes_path.write_text("keep")
    for output_path in (tmp_path, notes_path):
        with pytest.raises(InputError, match="not a CSV data set"):
            write_csv(spark.range(1), str(output_path))
    assert notes_path.read_text() == "keep"


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    write_csv(spark.range(1), str(tmp_path))
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), {"quantity": "bigint"}).collect()


def test_read_sales_applies_staging_column_names_and_types(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(
        "Title,Profit (INR),Quantity,Book_Age,Till.No\n Dune ,1.005,two,4.0,07\n"
    )
    sales_df = read_sales(spark, str(path))
    assert sales_df.columns == ["title", "profit", "quantity", "book_age", "Till.No"]
    assert collect_sorted(sales_df) == [(" Dune ", Decimal("1.01"), None, 4, "07")]


def test_conform_sales_adds_optional_columns_and_reports_missing_required_columns(
    spark,
):
    created_at = dt.datetime(2026, 1, 1)
    sales_df = staged(spark, sale(1)).drop("processed", "created_at")
    conformed_df = conform_sales(
        sales_df.withColumn("quantity", F.lit("2")), created_at
    )
    expected = [(2, "India", False, created_at)]
    assert (
        collect_sorted(conformed_df, "quantity", "country", "processed", "created_at")
        == expected
    )
    with pytest.raises(InputError, match="title, profit"):
        conform_sales(sales_df.drop("title", "profit"), created_at)


def test_cache_files_are_plain_json_of_bounded_size(spark, tmp_path):
    entries = [
        {"title": text, "pages": 1, "description": text}
        for text in set(edge_case_texts(200))
    ]
    cache_df = make_df(spark, VOLUME_CACHE, entries)
    cache_dir = tmp_path / "cache"
    write_cache_files(cache_df, str(cache_dir), bytes_per_file=4_000)
    documents = [json.loads(path.read_bytes()) for path in cache_dir.glob("part-*")]
    assert len(documents) > 3
    saved = [
        (title, entry["desc"])
        for document in documents
        for title, entry in document.items()
    ]
    assert sorted(saved) == collect_sorted(cache_df, "title", "description")
    assert collect_sorted(read_cache_files(spark, str(cache_dir))) == collect_sorted(
        cache_df
    )


def test_missing_cache_is_empty_and_malformed_cache_raises(spark, tmp_path):
    path = tmp_path / "cache.json"
    assert read_cache_files(spark, str(path)).isEmpty()
    path.write_text('{"A": {"rating": 4, "count": 2},\n "B": null}')
    cache_df = read_cache_files(spark, str(path))
    assert collect_sorted(cache_df, "title", "rating", "ratings_count") == [
        ("A", 4, 2),
        ("B", None, None),
    ]
    path.write_text('{"A": {"rating": 4')
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        read_cache_files(spark, str(path)).collect()
