"""Streaming results must match batch results regardless of batching, restarts or replays."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfmart.operators.dimensions import DIMENSIONS
from shelfmart.operators.facts import with_natural_keys
from shelfmart.plans.volume_cache import VolumeCache
from shelfmart.queries import streams
from shelfmart.queries.sql_parts import checked
from shelfmart.schemas import MEASURES, STAGING
from shelfmart.sources import files
from shelfmart.sources.sales import read_sales
from shelfmart.sources.store import Store, open_tables
from shelfmart.star_schema import FACTS, REJECTED_RECORDS, STAGED_SALES
from shelfmart.streaming.annotation import enrich_arriving_sales
from shelfmart.streaming.customer_lifetime import LIFETIMES, track_customer_lifetimes
from shelfmart.streaming.daily_sales import track_daily_sales
from shelfmart.streaming.loading import load_arriving_sales, stage_arriving_files
from shelfmart.streaming.quality_monitor import ARRIVALS, monitor_quality
from shelfmart.streaming.runner import Schedule
from tests.awkward_tables import STAGED, VOLUMES
from tests.rows import HEADER, RECORD, sale, collect_sorted, values, write_file
from tests.services import volume_service
from tests.sql_comparison import assert_matches_sql

ONE_FILE_PER_BATCH = Schedule(files_per_batch=1)

NATURAL_KEYS = [
    "purchase_date",
    "customer_code",
    "title",
    "category_name",
    "city",
    "state",
]
NEW_SALES_SQL = f"""
WITH {checked()}
SELECT id AS staging_id, day AS purchase_date, customer_id AS customer_code, title,
    category AS category_name, ship_city AS city, ship_state AS state, {", ".join(MEASURES)}
FROM valid WHERE processed IS NOT TRUE"""


@pytest.fixture
def troubled_run(spark, tmp_path, monkeypatch):
    """Run a job over three files, injecting two failures into its second micro-batch.

    The first failure occurs just before the batch is committed to the store. The second occurs
    just after, when Spark has not yet checkpointed the batch as complete and will replay it.
    """
    store = Store(spark, tmp_path / "store")
    staging_dir = tmp_path / "staging"
    original_publish = files.publish_json
    pending_failures = ["before", "after"]

    def flaky_publish(session, location, contents):
        if (
            not pending_failures
            or 1 not in contents["notes"].get("last_batches", {}).values()
        ):
            return original_publish(session, location, contents)
        if pending_failures.pop(0) == "after":
            original_publish(session, location, contents)
        raise RuntimeError("stopped")

    def run(job):
        monkeypatch.setattr(files, "publish_json", flaky_publish)
        for file_index in (0, 1):
            write_file(
                staging_dir / f"{file_index}.parquet", STAGING, STAGED[file_index::3]
            )
        while pending_failures:
            with pytest.raises(StreamingQueryException, match="stopped"):
                job(str(staging_dir), store)
        write_file(staging_dir / "2.parquet", STAGING, STAGED[2::3])
        return job(str(staging_dir), store)

    return run


def test_daily_sales(troubled_run, awkward_tables):
    report_df = troubled_run(
        lambda staging_dir, store: track_daily_sales(
            staging_dir, store, ONE_FILE_PER_BATCH
        )
    )
    assert_matches_sql(report_df, awkward_tables, streams.STREAM_SALES_BY_DATE_SQL)


def test_quality_monitor_detects_duplicates_across_batches(
    troubled_run, awkward_tables
):
    report_df = troubled_run(
        lambda staging_dir, store: monitor_quality(
            staging_dir, store, ONE_FILE_PER_BATCH
        )
    )
    assert_matches_sql(report_df, awkward_tables, streams.STREAM_QUALITY_MONITOR_SQL)
    assert sum(values(report_df, "duplicate_rows")) == 3


def test_customer_lifetimes(spark, troubled_run, awkward_tables):
    history = open_tables(spark, awkward_tables)
    report_df = troubled_run(
        lambda staging_dir, store: track_customer_lifetimes(
            staging_dir, history, store, ONE_FILE_PER_BATCH
        )
    )
    assert_matches_sql(report_df, awkward_tables, streams.STREAM_CUSTOMER_LIFETIME_SQL)


def test_enrichment_requests_each_title_at_most_once(
    spark, tmp_path, troubled_run, awkward_tables
):
    responses = [
        (row["search_query"], row["http_status"], row["body"]) for row in VOLUMES
    ]
    service = volume_service(spark, *responses)
    cache = VolumeCache(spark, str(tmp_path / "cache"), history=awkward_tables)
    enriched_df = troubled_run(
        lambda staging_dir, store: enrich_arriving_sales(
            staging_dir, store, cache, service, ONE_FILE_PER_BATCH
        )
    )
    actual_df = enriched_df.select("id", "title", "google_rating", "google_page_count")
    assert_matches_sql(actual_df, awkward_tables, streams.STREAM_TITLE_ENRICHMENT_SQL)
    assert len(service.asked) == len(set(service.asked)) > 0


def test_incremental_load_inserts_each_sale_and_key_exactly_once(
    troubled_run, awkward_tables
):
    def job(staging_dir, store):
        load_arriving_sales(staging_dir, store, ONE_FILE_PER_BATCH)
        return store.snapshot()

    snapshot = troubled_run(job)
    dimension_dfs = {
        dimension: snapshot.read(dimension.table) for dimension in DIMENSIONS
    }
    loaded_df = with_natural_keys(snapshot.read(FACTS), dimension_dfs)
    actual_df = loaded_df.select("staging_id", *NATURAL_KEYS, *MEASURES)
    assert_matches_sql(actual_df, awkward_tables, NEW_SALES_SQL)
    assert values(loaded_df, "sale_id") == list(range(1, actual_df.count() + 1))
    for dimension, dimension_df in dimension_dfs.items():
        keys = collect_sorted(dimension_df, *dimension.keys.values())
        assert values(dimension_df, dimension.id_column) == list(
            range(1, len(set(keys)) + 1)
        )


def test_incremental_load_preserves_existing_surrogate_keys(spark, small_tables):
    loaded_df = streams.incremental_load(spark, small_tables)
    actual_df = loaded_df.select("staging_id", *NATURAL_KEYS, *MEASURES)
    assert_matches_sql(actual_df, small_tables, NEW_SALES_SQL)
    history = open_tables(spark, small_tables)
    assert min(values(loaded_df, "sale_id")) > max(
        values(history.read(FACTS), "sale_id")
    )
    for dimension in DIMENSIONS:
        columns = [dimension.id_column, *dimension.keys.values()]
        existing_rows = collect_sorted(history.read(dimension.table), *columns)
        min_id_by_key = {row[1:]: row[0] for row in reversed(existing_rows)}
        for row in set(collect_sorted(loaded_df, *columns)):
            assert (
                row[0] == min_id_by_key[row[1:]]
                if row[1:] in min_id_by_key
                else row[0] > existing_rows[-1][0]
            )


def test_restart_stages_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    store = Store(spark, tmp_path / "store")
    landing_dir.mkdir()
    for name, text in {
        "b.csv": f"{HEADER}\n{RECORD}\nbroken\n{RECORD}",
        "c.csv": "x\n1",
    }.items():
        Path(landing_dir, name).write_text(text)
    stage_arriving_files(str(landing_dir), store)
    Path(landing_dir, "a.csv").write_text(f"{HEADER}\n{RECORD}")
    stage_arriving_files(str(landing_dir), store)

    rows = collect_sorted(store.read(STAGED_SALES), "id", "file_name", "processed")
    assert [row[1:] for row in rows] == [
        ("b.csv", False),
        ("b.csv", False),
        ("a.csv", False),
    ]
    assert len({row[0] for row in rows}) == 3
    assert values(store.read(REJECTED_RECORDS), "file_name") == ["b.csv", "c.csv"]


def test_streamed_files_are_identified_by_path_and_either_staged_or_rejected(
    spark, tmp_path
):
    landing_dir = tmp_path / "inbox"
    store = Store(spark, tmp_path / "store")
    for name in ("till=1/sales.csv", "till=2/sales.csv", "a.csv.tmp", "_b.csv"):
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(f"{HEADER}\n{RECORD}")
    (landing_dir / "empty.csv").touch()
    stage_arriving_files(str(landing_dir), store)
    (landing_dir / "OLD.CSV").write_text(f"{HEADER}\n{RECORD}")
    os.utime(landing_dir / "OLD.CSV", (1e9, 1e9))
    stage_arriving_files(str(landing_dir), store)
    staged_names = values(store.read(STAGED_SALES), "file_name")
    assert staged_names == ["OLD.CSV", "till=1/sales.csv", "till=2/sales.csv"]
    assert values(store.read(REJECTED_RECORDS), "file_name") == [
        "_b.csv",
        "a.csv.tmp",
        "empty.csv",
    ]


def test_downstream_job_ignores_failed_loads_and_compaction(
    spark, tmp_path, monkeypatch
):
    def fail_publish(*args):
        raise RuntimeError("stopped")

    landing_dir = tmp_path / "inbox"
    store = Store(spark, tmp_path / "store")
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(f"{HEADER}\n{RECORD}")
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(files, "publish_json", fail_publish)
        stage_arriving_files(str(landing_dir), store)
    stage_arriving_files(str(landing_dir), store)
    staging_dir = store.snapshot().home(STAGED_SALES)
    load_arriving_sales(staging_dir, store)
    assert store.read(FACTS).count() == read_sales(spark, staging_dir).count() == 1

    (landing_dir / "b.csv").write_text(f"{HEADER}\n{RECORD}")
    stage_arriving_files(str(landing_dir), store)
    store.compact(STAGED_SALES)
    assert values(
        track_daily_sales(staging_dir, Store(spark, tmp_path / "days")), "total_sales"
    ) == [2]


def test_batch_upsert_commits_once_and_rewrites_only_affected_buckets(
    spark, tmp_path, small_tables
):
    staging_dir = tmp_path / "staging"
    store = Store(spark, tmp_path / "store")
    write_file(staging_dir / "0.parquet", STAGING, [sale(1, customer_id="new")])
    track_customer_lifetimes(
        str(staging_dir), open_tables(spark, small_tables), store, buckets=4
    )
    snapshot = store.snapshot()
    assert (snapshot.contents.number, snapshot.notes["last_batches"]) == (
        2,
        {"customer_lifetime": 0},
    )
    assert values(
        snapshot.read(LIFETIMES).filter("customer_code = 'new'"), "total_purchases"
    ) == [1]
    assert ["load=00000002" in folder for folder in snapshot.folders(LIFETIMES)] == [
        0,
        0,
        0,
        1,
    ]
    (replaced_folder,) = store.unused_folders()
    assert "load=00000001" in replaced_folder and "/bucket=" in replaced_folder


def test_quality_monitor_prunes_date_partitions_outside_the_batch(spark, tmp_path):
    staging_dir = tmp_path / "staging"
    store = Store(spark, tmp_path / "store")
    other_day_sale = sale(2, created_at=dt.datetime(2023, 1, 1))
    write_file(
        staging_dir / "0.parquet",
        STAGING,
        [sale(1), other_day_sale, sale(3, created_at=None)],
    )
    monitor_quality(str(staging_dir), store)
    (pruned_file,) = (tmp_path / "store" / ARRIVALS.name).glob(
        "*/arrival_date=2023-01-01/*.parquet"
    )
    pruned_file.write_text("made-up damage that fails any reader")
    write_file(staging_dir / "1.parquet", STAGING, [sale(4), sale(5, created_at=None)])
    report_df = monitor_quality(str(staging_dir), store)
    assert [
        row[1] for row in collect_sorted(report_df, "arrival_date", "duplicate_rows")
    ] == [1, 0, 1]
