"""Tests for the enrichment jobs: API requests, caching and output datasets."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.operators.catalog import (
    build_catalog_requests,
    enrich_from_catalog,
    fill_catalog_defaults,
    parse_catalog_replies,
)
from shelfmart.operators.sampling import sample_keys
from shelfmart.operators.volumes import coverage, look_up_volumes, parse_volume_replies
from shelfmart.plans import enrichment
from shelfmart.plans.volume_cache import VolumeCache
from shelfmart.queries.catalog import CATALOG_ENRICHMENT_SQL, trial_enrichment_summary
from shelfmart.schemas import (
    CATALOG_COLUMNS,
    DIM_BOOK,
    LEGACY_BOOKS,
    SALE_FIELDS,
    STAGING,
    VOLUME_COLUMNS,
    create_local_df,
)
from shelfmart.sources.client import Response
from shelfmart.sources.csv_datasets import read_csv_header
from shelfmart.sources.sales import read_sales
from shelfmart.sources.tables import read_table
from tests.rows import (
    HEADER,
    RECORD,
    catalog_body,
    make_df,
    sale,
    staged,
    collect_sorted,
    values,
    volume_body,
)
from tests.services import catalog_service, volume_service
from tests.sql_comparison import run_sql


def make_sales_df(spark, *titles):
    return staged(
        spark,
        *(sale(staging_id, title=title) for staging_id, title in enumerate(titles)),
    )


def test_deduplicates_title_lookups_and_suffixes_conflicting_columns(spark):
    catalog = catalog_service(spark, ("A", 200, catalog_body(author_name=["Ann"])))
    sales = make_sales_df(spark, "A", " A ", "A", "a", "nan", None)
    enriched_df = enrich_from_catalog(
        sales.withColumn("api_author", F.lit("Old")), catalog
    )
    assert catalog.asked == ["A", "a"]
    authors = collect_sorted(enriched_df, "api_author", "api_author_api_dup")
    assert authors == [("Old", "Ann")] * 3 + [("Old", "Unknown Author")] * 3


def test_sales_without_title_column_pass_through(spark):
    sales = make_sales_df(spark, "A").drop("title")
    catalog = catalog_service(spark)
    assert enrich_from_catalog(sales, catalog) is sales
    assert catalog.asked == []


def test_unsampled_titles_get_default_values(spark):
    catalog = catalog_service(
        spark, *((title, 200, catalog_body()) for title in "ABCDE")
    )
    enriched_df = enrich_from_catalog(
        make_sales_df(spark, *"ABCDE"), catalog, sample_size=2
    )
    assert len(catalog.asked) == 2
    assert values(enriched_df, "api_found") == [False, False, False, True, True]


def test_trial_run_counts_all_sales_of_sampled_titles(spark, medium_tables):
    requests = build_catalog_requests(read_table(spark, medium_tables, STAGING))
    sampled_titles = set(values(sample_keys(requests, "request", 50), "request"))
    _, sales = run_sql(
        medium_tables, f"SELECT title, api_found FROM ({CATALOG_ENRICHMENT_SQL})"
    )
    found_count = sum(
        is_found and title.strip() in sampled_titles for title, is_found in sales
    )
    expected = (
        len(sales),
        25,
        50,
        found_count,
        pytest.approx(100 * found_count / len(sales)),
    )
    assert collect_sorted(trial_enrichment_summary(spark, medium_tables)) == [expected]


def test_defaults_fill_only_existing_columns(spark):
    books = make_df(spark, DIM_BOOK, [{"book_id": 1}]).select("title", "api_language")
    assert collect_sorted(fill_catalog_defaults(books)) == [(None, "en")]


def test_catalog_enrichment_from_csv_to_processed_dataset(spark, tmp_path):
    source = tmp_path / "sales.csv"
    output = str(tmp_path / "enriched")
    source.write_text(f"{HEADER}\n{RECORD}\n{RECORD.replace('Dune', 'Dusk')}\n")
    catalog = catalog_service(
        spark, ("Dune Roads", 200, catalog_body(first_publish_year=2000))
    )
    run = enrichment.enrich_with_catalog(spark, [str(source)], output, catalog)
    assert read_csv_header(spark, output) == [*SALE_FIELDS, *CATALOG_COLUMNS]
    assert collect_sorted(read_sales(spark, output)) == collect_sorted(run.rows)
    with pytest.raises(InputError, match="overwrite the input"):
        enrichment.enrich_with_catalog(spark, [output], output, catalog)

    run.write_summary(str(tmp_path / "summary.json"))
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert (summary["input"], summary["output"]) == (str(source), output)
    assert (summary["total_columns"], summary["enrichment_rate"]) == (25, 50)

    enrichment.write_processed_dataset(read_sales(spark, output), str(tmp_path))
    processed_df = read_sales(spark, str(tmp_path / "sales"))
    assert collect_sorted(processed_df, "book_age", "book_age_scaled") == [
        (5, "-1.0"),
        (25, "1.0"),
    ]
    profile = spark.read.csv(str(tmp_path / "columns"), header=True)
    assert len(processed_df.columns) == 38
    assert values(profile, "column_name") == sorted(processed_df.columns)


def test_falls_back_to_title_search_only_without_isbn_match(spark):
    service = volume_service(
        spark,
        ("isbn:1", 200, volume_body(pageCount=1)),
        ("isbn:2", 500, ""),
        ("intitle:B+inauthor:Bo", 200, "{}"),
        ("intitle:B", 200, volume_body(pageCount=2)),
        ("intitle:C", 200, "{}"),
    )
    rows = [
        {"book_id": 1, "title": "A", "api_isbn": "1"},
        {"book_id": 2, "title": "B", "api_isbn": "2", "api_author": "Bo"},
        {"book_id": 3, "title": "C"},
    ]
    books = make_df(spark, DIM_BOOK, rows)
    columns = ("book_id", "matched_by", "outcome")
    actual = collect_sorted(look_up_volumes(books, service, "book_id"), *columns)
    assert actual == [
        (1, "isbn", "found"),
        (2, "none", "failed"),
        (3, "none", "not_found"),
    ]
    assert service.asked == ["isbn:1", "isbn:2", "intitle:B+inauthor:Bo", "intitle:C"]
    retried_df = look_up_volumes(books, service, "book_id", retry_without_author=True)
    assert (2, "title_only", "found") in collect_sorted(retried_df, *columns)


def test_second_run_retries_only_failed_titles(spark, tmp_path):
    responses = [
        ("intitle:Hit", 200, volume_body(pageCount=5)),
        ("intitle:Miss", 200, "{}"),
    ]
    sales = make_sales_df(spark, "Hit", " Hit", "Miss", "Fail")
    service = volume_service(spark, *responses)
    first_cache = VolumeCache(spark, str(tmp_path))
    first_cache.top_up(sales, service)
    first_cache.top_up(sales, service)
    assert service.asked == ["intitle:Fail", "intitle:Hit", "intitle:Miss"]
    assert collect_sorted(first_cache.entries(), "title", "origin") == [
        ("Hit", "found"),
        ("Miss", "not_found"),
    ]

    second_cache = VolumeCache(spark, str(tmp_path))
    second_cache.top_up(sales, service)
    assert service.asked[3:] == ["intitle:Fail"]
    assert values(second_cache.entries(), "origin") == ["cached", "cached"]


def test_cache_resumes_from_saved_lookups_after_failure(spark, tmp_path):
    titles = list("ABCDEFGH")
    responses = [(f"intitle:{title}", 200, "{}") for title in titles]
    sales = make_sales_df(spark, *titles)
    service = volume_service(spark, *responses).saving_every(4)
    service.fetches_left = 1
    with pytest.raises(ConnectionError):
        VolumeCache(spark, str(tmp_path)).top_up(sales, service)
    reloaded_cache = VolumeCache(spark, str(tmp_path))
    assert 0 < reloaded_cache.entries().count() < len(titles)

    service.fetches_left = len(titles)
    reloaded_cache.top_up(sales, service)
    assert values(reloaded_cache.entries(), "title") == titles
    assert sorted(service.asked) == [request for request, _, _ in responses]


def test_lookup_uses_first_sale_of_each_title(spark, tmp_path):
    service = volume_service(spark, ("isbn:9", 200, volume_body()))
    sales = make_sales_df(spark, "A ", "A").withColumn(
        "api_isbn", F.expr("string(9 - id)")
    )
    VolumeCache(spark, str(tmp_path)).top_up(sales, service)
    assert service.asked == ["isbn:9"]


def test_skips_lookups_for_imported_cache_entries(spark, tmp_path):
    (tmp_path / "old.json").write_text(
        json.dumps({"Dune Roads": {"rating": 4, "desc": "a\nb"}})
    )
    (tmp_path / "sales.csv").write_text(f"{HEADER}\n{RECORD}\n")
    cache = VolumeCache(spark, str(tmp_path / "cache"))
    service = volume_service(spark)
    cache.import_files(str(tmp_path / "old.json"))
    cache.import_files(str(tmp_path / "old.json"))
    output = str(tmp_path / "enriched")
    enrichment.enrich_with_volumes(
        spark, [str(tmp_path / "sales.csv")], output, cache, service
    )
    output_df = read_sales(spark, output)
    assert (service.asked, output_df.columns) == ([], [*SALE_FIELDS, *VOLUME_COLUMNS])
    assert collect_sorted(output_df, *VOLUME_COLUMNS) == [(4, 0, 0, "Unknown", "a\nb")]


def test_extract_logs_row_count_and_skips_write_when_empty(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "shelfmart")
    books = make_df(spark, LEGACY_BOOKS, [{"title": "A", "book_age": 1}] * 2)
    enrichment.extract_sales(make_sales_df(spark, "A", "B"), books, str(tmp_path))
    enrichment.extract_sales(make_sales_df(spark), books, str(tmp_path))
    assert "extracted 3 rows" in caplog.text
    assert "nothing is written" in caplog.text
    assert values(read_sales(spark, str(tmp_path)), "book_age") == [None, 1, 1]
    with pytest.raises(InputError, match="book list: missing column.* author"):
        enrichment.extract_sales(
            make_sales_df(spark, "A"), books.drop("author"), str(tmp_path)
        )


def test_coverage_percentages_round_half_to_even(spark):
    enriched_df = spark.range(2000).selectExpr(
        "double(id < 5) AS google_rating",
        "int(id < 7) AS google_page_count",
        "'' AS google_description",
    )
    assert collect_sorted(coverage(enriched_df)) == [
        (2000, 5, Decimal("0.2"), 7, Decimal("0.4"), 0)
    ]


# Synthetic response bodies and their expected outcomes. Most are deliberately malformed.
OUTCOMES = {
    '{"docs":[{"title":"T"}]},"x":1': "failed",
    '{},"totalItems":3': "failed",
    '{},{"_end":1}]': "failed",
    "{},{}": "failed",
    "{}{}": "failed",
    "{}]": "failed",
    '{"docs":[': "failed",
    '{"docs":NaN}': "failed",
    "[{}]": "failed",
    "": "failed",
    ' {"docs":5,"items":{},"_end":[]}\n': "not_found",
    '{"docs":[{"title":"T"},5],"items":[{"volumeInfo":{}},"x"]}': "found",
}


@pytest.mark.parametrize("parse", [parse_catalog_replies, parse_volume_replies])
def test_parser_requires_single_json_object_and_uses_only_first_match(spark, parse):
    schema = {"sent": "string", "http_status": "int", "body": "string"}
    responses = create_local_df(spark, [(body, 200, body) for body in OUTCOMES], schema)
    assert dict(collect_sorted(parse(responses), "sent", "outcome")) == OUTCOMES
    assert all(
        Response(200, body).answered == (OUTCOMES[body] != "failed")
        for body in OUTCOMES
    )


def test_lookup_uses_first_csv_row_of_each_title(spark, tmp_path):
    source = tmp_path / "sales.csv"
    output = str(tmp_path / "enriched")
    source.write_text(f"{HEADER},api_isbn\n{RECORD},999\n{RECORD},0\n")
    service = volume_service(spark, ("isbn:999", 200, volume_body()))
    cache = VolumeCache(spark, str(tmp_path / "cache"))
    enrichment.enrich_with_volumes(spark, [str(source)], output, cache, service)
    assert service.asked == ["isbn:999"]


def test_coverage_logs_first_rows_in_file_order_regardless_of_file_size(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "shelfmart")
    for filename, row_ids in {
        "part-0.csv": range(2),
        "part-1.csv": range(2, 400),
    }.items():
        lines = "".join(f"T{row_id},4,100,x\n" for row_id in row_ids)
        header = "title,google_rating,google_page_count,google_description\n"
        (tmp_path / filename).write_text(header + lines)
    enrichment.report_coverage(read_sales(spark, str(tmp_path), in_order=True))
    assert caplog.messages == [
        f"title 'T{row_id}', rating 4.0, 100 pages" for row_id in range(3)
    ]


def test_resumed_catalog_run_skips_checkpointed_requests(spark, tmp_path, monkeypatch):
    titles, sent_batches = list("ABCDEFGH"), []
    catalog = catalog_service(
        spark, *((title, 200, catalog_body()) for title in titles)
    )
    catalog.policy = replace(catalog.policy, requests_per_second=5.0, save_every=3)
    catalog.journal, send_batch = str(tmp_path), catalog._ask

    def fail_on_second_batch(batch_df):
        sent_batches.append(values(batch_df, "request"))
        if len(sent_batches) == 2:
            raise ConnectionError("the service is down")
        return send_batch(batch_df)

    monkeypatch.setattr(catalog, "_ask", fail_on_second_batch)
    with pytest.raises(ConnectionError):
        enrich_from_catalog(make_sales_df(spark, *titles), catalog)
    assert (
        values(enrich_from_catalog(make_sales_df(spark, *titles), catalog), "api_found")
        == [True] * 8
    )
    assert sorted(sum(sent_batches[2:], sent_batches[0])) == titles
