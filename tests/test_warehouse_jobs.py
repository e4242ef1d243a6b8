"""Tests for warehouse job outputs, idempotency and failure recovery."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from shelfmart import star_schema
from shelfmart.errors import InputError
from shelfmart.functions.dates import Calendar
from shelfmart.operators.dimensions import DIMENSIONS
from shelfmart.plans import loading, screening, warehouse
from shelfmart.plans.etl import QUALITY_FINDINGS, EtlPipeline
from shelfmart.plans.publishing import PUBLISHED_TABLES, publish
from shelfmart.plans.volume_cache import VolumeCache
from shelfmart.schemas import DIM_BOOK, FACT_SALES, STAGING
from shelfmart.sources import files
from shelfmart.sources.sales import read_sales
from shelfmart.sources.store import Store, open_tables
from shelfmart.star_schema import (
    BOOKS,
    CUSTOMERS,
    FACTS,
    PROCESSED_SALES,
    REJECTED_SALES,
)
from shelfmart.streaming.loading import load_arriving_sales
from tests.rows import (
    HEADER,
    RECORD,
    catalog_body,
    make_fact,
    sale,
    staged,
    collect_sorted,
    values,
    volume_body,
    write_file,
)
from tests.services import catalog_service, volume_service


def stop(*arguments):
    raise RuntimeError("stopped")


def test_load_files_is_idempotent_and_preserves_book_metadata(spark, tmp_path):
    source = tmp_path / "enriched.csv"
    invalid_record = RECORD.replace("2024", "2019")
    source.write_text(
        f"{HEADER},api_author\n{RECORD},\n{RECORD},Bo\n{invalid_record},Al\nbroken\n"
    )
    store = Store(spark, tmp_path / "warehouse")
    for _ in range(2):
        metrics = warehouse.load_files(
            store, [str(source)], Calendar(2024, 2024)
        ).first()
        assert (metrics.total_sales, metrics.total_books, metrics.invalid_sales) == (
            2,
            1,
            1,
        )
    assert collect_sorted(store.read(BOOKS), "api_author", "category") == [
        ("Bo", "Fiction")
    ]
    facts = collect_sorted(
        store.read(FACTS), "sale_id", "date_id", "profit_range_id", "profit_margin"
    )
    assert facts == [(1, 138, 2, Decimal("24.90")), (2, 138, 2, Decimal("24.90"))]
    assert values(store.read(star_schema.REJECTED_RECORDS), "detail") == ["broken"]
    assert store.read(REJECTED_SALES).first().reasons == [
        ("purchase_date", "outside_calendar")
    ]


def test_append_loads_each_sale_exactly_once_across_failures_and_reruns(
    spark, tmp_path, awkward_tables, monkeypatch
):
    store = Store(spark, tmp_path, history=awkward_tables)
    first_batch = [
        sale(1),
        sale(2, customer_id="new"),
        sale(3, processed=True),
        sale(4, quantity=0),
    ]
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(loading, "add_facts", stop)
        warehouse.append_unprocessed(store, staged(spark, *first_batch))
    warehouse.append_unprocessed(store, staged(spark, *first_batch))
    warehouse.append_unprocessed(
        store, staged(spark, *first_batch, sale(5, customer_id="new"))
    )

    appended_df = store.read(FACTS).filter("staging_id IS NOT NULL")
    assert collect_sorted(
        appended_df, "staging_id", "sale_id", "book_id", "customer_id"
    ) == [
        (1, 2**40 + 1, 1, 1),
        (2, 2**40 + 2, 1, 2**35 + 1),
        (5, 2**40 + 3, 1, 2**35 + 1),
    ]
    assert values(store.read(CUSTOMERS), "customer_code") == ["C1", "idle", "new"]
    assert values(store.read(REJECTED_SALES), "id") == [4]
    processed_rows = collect_sorted(store.read(PROCESSED_SALES), "id", "loaded")
    assert processed_rows == [(1, True), (2, True), (4, False), (5, True)]


def test_merge_dimensions_is_idempotent(spark, tmp_path, awkward_tables):
    store = Store(spark, tmp_path, history=awkward_tables)
    existing_books = collect_sorted(store.read(BOOKS))
    sales_df = staged(spark, sale(1, title="New", customer_id="new", ship_city="Agra"))
    first_merge = warehouse.merge_dimensions(store, sales_df)
    books_df, customers_df, _, locations_df = (
        first_merge[dimension] for dimension in DIMENSIONS
    )
    assert (
        collect_sorted(books_df.filter("NOT is_new").drop("is_new")) == existing_books
    )
    assert collect_sorted(customers_df.filter("is_new"), "customer_type") == [
        ("Individual",)
    ]
    assert collect_sorted(locations_df.filter("is_new"), "country", "region") == [
        ("India", "Unknown")
    ]
    for dimension, dimension_df in warehouse.merge_dimensions(store, sales_df).items():
        assert collect_sorted(dimension_df.drop("is_new")) == collect_sorted(
            first_merge[dimension].drop("is_new")
        )


def test_book_upsert_timestamps_only_changed_rows_and_is_idempotent(spark, tmp_path):
    initial_time = dt.datetime(2020, 1, 1)
    timestamps = {"created_at": initial_time, "updated_at": initial_time}
    existing_books = [
        {"book_id": 1, "title": "Known", **timestamps},
        {"book_id": 2, "title": "Lost", **timestamps},
    ]
    write_file(tmp_path / "dim_book.parquet", DIM_BOOK, existing_books)
    store = Store(spark, tmp_path / "warehouse", history=str(tmp_path))
    catalog = catalog_service(spark, ("Known", 200, catalog_body(publisher=["Press"])))
    sales_df = staged(spark, sale(1, title="New"))

    outcomes = collect_sorted(
        warehouse.enrich_books(store, sales_df, catalog), "book_id", "outcome"
    )
    assert outcomes == [(1, "updated"), (2, "kept"), (3, "inserted")]
    updated, unchanged, inserted = books = (
        store.read(BOOKS).orderBy("book_id").collect()
    )
    assert [book.api_publisher for book in books] == [
        "Press",
        None,
        "Unknown Publisher",
    ]
    assert (
        updated.created_at
        == unchanged.created_at
        == unchanged.updated_at
        == initial_time
    )
    assert (
        updated.updated_at == inserted.created_at == inserted.updated_at > initial_time
    )

    assert (
        values(warehouse.enrich_books(store, sales_df, catalog), "outcome")
        == ["kept"] * 3
    )
    assert store.read(BOOKS).orderBy("book_id").collect() == books


def test_full_refresh_overwrites_previous_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    for category in ("First", "Second"):
        warehouse.refresh(
            store, staged(spark, sale(1, category=category), sale(2, title=None))
        )
        publish(store, "refreshed")
    report_df = spark.table("refreshed.vw_sales_by_category")
    assert collect_sorted(report_df, "category_name", "total_sales") == [("Second", 1)]
    assert spark.table("refreshed.staging_oltp_data").count() == 2
    assert spark.table("refreshed.dim_profit_range").count() == 5
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase("refreshed")
    metrics = dict(
        collect_sorted(reader_session.sql("SELECT * FROM get_data_quality_report()"))
    )
    assert (len(metrics), metrics["Total Revenue"]) == (9, "INR 120.00")
    for table in PUBLISHED_TABLES:
        assert (
            spark.catalog.getTable(f"refreshed.{table.name}").description
            == table.comment
        )
        assert (
            dict(spark.table(f"refreshed.{table.name}").drop("load").dtypes)
            == table.columns
        )

    warehouse.append_unprocessed(
        store, staged(spark, sale(3, purchase_date="2019-01-01"))
    )
    assert values(spark.table("refreshed.vw_sales_by_date"), "year") == [2019, 2024]


def test_publishing_never_drops_a_managed_table(spark, tmp_path):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.dim_book")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        publish(Store(spark, tmp_path), "occupied")
    assert spark.table("occupied.dim_book").count() == 3


def test_every_staged_row_is_either_valid_or_rejected(spark, tmp_path, awkward_tables):
    sales_df = read_sales(spark, f"{awkward_tables}/staging_oltp_data.parquet")
    valid_df, rejected_df = screening.split_valid_and_rejected(sales_df, str(tmp_path))
    assert sorted(values(valid_df, "id") + values(rejected_df, "id")) == values(
        sales_df, "id"
    )
    assert all(row.reasons for row in rejected_df.collect())


def test_unresolved_sales_are_written_with_their_natural_keys(
    spark, tmp_path, awkward_tables
):
    sales_df = staged(spark, sale(1), sale(2, title="Unheard"))
    rejects_path = str(tmp_path / "rejects")
    screening.resolve_dimension_ids(
        open_tables(spark, awkward_tables), sales_df, rejects_path
    )
    assert collect_sorted(
        spark.read.parquet(rejects_path), "id", "title", "book_id"
    ) == [(2, "Unheard", None)]


def test_pipeline_fails_after_one_retry_and_resumes_from_failed_step(
    spark, tmp_path, monkeypatch
):
    call_counts = Counter()

    def patch_step(name, failures=0):
        original_step = getattr(EtlPipeline, name)

        def wrapped_step(pipeline, load):
            call_counts[name] += 1
            original_step(pipeline, load)
            if call_counts[name] <= failures:
                stop()

        monkeypatch.setattr(EtlPipeline, name, wrapped_step)

    patch_step("stage")
    patch_step("build_facts", failures=1)
    patch_step("check_quality", failures=2)
    patch_step("enrich")
    source = tmp_path / "sales.csv"
    source.write_text(f"{HEADER}\n{RECORD}\n{RECORD}\n{RECORD.replace('C1', '')}\n")
    pipeline = EtlPipeline(
        source=str(source),
        warehouse=Store(spark, tmp_path / "warehouse"),
        cache=VolumeCache(spark, str(tmp_path / "cache")),
        volumes=volume_service(
            spark, ("intitle:Dune Roads", 200, volume_body(averageRating=4))
        ),
        export=str(tmp_path / "export"),
        retry_delay_seconds=0,
    )
    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.run()
    assert call_counts == {"stage": 1, "build_facts": 2, "check_quality": 2}

    row_counts = dict(collect_sorted(pipeline.run()))
    assert call_counts == {
        "stage": 1,
        "build_facts": 2,
        "check_quality": 3,
        "enrich": 1,
    }
    metric_names = (
        "staged",
        "rejected",
        "fact_sales",
        "duplicates",
        "rated",
        "ml_export",
    )
    assert [row_counts[name] for name in metric_names] == [3, 1, 2, 1, 2, 2]
    assert collect_sorted(
        pipeline.warehouse.read(QUALITY_FINDINGS).filter("row_count > 0")
    ) == [
        ("broken_rule", "customer_id", "null", 1),
        ("duplicates", None, None, 1),
        ("nulls", "customer_id", None, 1),
    ]

    monkeypatch.setattr(EtlPipeline, "stage", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        replace(pipeline, run_name="next day").run()


def test_same_named_files_each_load_once_and_unreadable_input_leaves_facts_unchanged(
    spark, tmp_path
):
    landing_dir = tmp_path / "inbox"
    store = Store(spark, tmp_path / "warehouse")
    for name in (
        "inbox/till=1/sales.csv",
        "inbox/till=2/sales.csv",
        "drafts/a.csv.tmp",
    ):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(f"{HEADER}\n{RECORD}\n")
    metrics = warehouse.load_files(store, [str(landing_dir)]).first()
    assert (metrics.total_sales, metrics.total_revenue) == (2, Decimal("241.00"))

    (tmp_path / "other.csv").write_text("name,age\nBo,3\n")
    for unreadable_source in ("drafts", "other.csv"):
        with pytest.raises(InputError, match="readable"):
            warehouse.load_files(store, [str(tmp_path / unreadable_source)])
    assert store.read(FACTS).count() == 2


def test_partitioned_input_is_staged_like_unpartitioned_input(spark, tmp_path):
    source = str(tmp_path / "staging")
    store = Store(spark, tmp_path / "warehouse")
    sales_df = staged(
        spark, sale(1), sale(2, category="Poetry"), sale(3, ship_state="GA")
    )
    sales_df.write.parquet(source, partitionBy=["category", "ship_state"])
    with store.load() as load:
        EtlPipeline(source, store, cache=None, volumes=None, export="").stage(load)
    assert collect_sorted(
        store.read(star_schema.STAGED_SALES), *STAGING.columns
    ) == collect_sorted(sales_df)


def test_flat_file_is_enriched_and_loaded_with_all_catalog_columns(spark, tmp_path):
    source = tmp_path / "SALES.CSV"
    store = Store(spark, tmp_path / "warehouse")
    untitled_record = RECORD.replace("Dune Roads", "?")
    later_record = RECORD.replace("Fiction", "Art")
    source.write_text(
        f"{HEADER}\n{RECORD}\n{untitled_record}\nbroken\n{later_record}\n"
    )
    catalog = catalog_service(
        spark, ("Dune Roads", 200, catalog_body(isbn=["007"], key="/w/1"))
    )
    output_path = str(tmp_path / "enriched")
    warehouse.enrich_and_load_files(
        store, [str(source)], catalog, output_path, null_tokens=["?"]
    )
    assert catalog.asked == ["Dune Roads"]
    books = collect_sorted(store.read(BOOKS), "category", "api_isbn", "api_search_url")
    assert books == [("Fiction", "007", "https://catalog.example/w/1")]
    assert values(store.read(star_schema.REJECTED_RECORDS), "detail") == ["broken"]
    assert (store.read(FACTS).count(), store.read(REJECTED_SALES).count()) == (2, 1)


def test_views_reflect_committed_loads_without_republishing(
    spark, tmp_path, monkeypatch, caplog
):
    write_file(tmp_path / "fact_sales.parquet", FACT_SALES, [make_fact(1, book_id=2)])
    write_file(
        tmp_path / "dim_book.parquet", DIM_BOOK, [{"book_id": 1, "title": "Unsold"}]
    )
    store = Store(spark, tmp_path / "warehouse", history=str(tmp_path))
    publish(store, "current")
    assert "end with this job" in caplog.text
    reader_session = spark.newSession()
    assert values(reader_session.table("current.vw_sales_by_date"), "year") == [2020]

    warehouse.append_unprocessed(store, staged(spark, sale(1)))
    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(files, "publish_json", stop)
        warehouse.append_unprocessed(
            store, staged(spark, sale(2, purchase_date="2019-01-01"))
        )
    write_file(
        tmp_path / "new" / "a.parquet", STAGING, [sale(3, purchase_date="2025-01-01")]
    )
    load_arriving_sales(str(tmp_path / "new"), store)
    assert values(reader_session.table("current.vw_sales_by_date"), "year") == [
        2020,
        2024,
        2025,
    ]

    store.compact(*PUBLISHED_TABLES)
    top_books_df = reader_session.table("current.vw_top_books")
    assert collect_sorted(top_books_df, "book_id", "title", "total_sales") == [
        (3, "Dune Roads", 2)
    ]
