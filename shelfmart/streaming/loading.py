"""Streaming ingestion from delivered files to staging, and from staging to the warehouse."""

from __future__ import annotations

from shelfmart.operators.deliveries import parse_deliveries, filter_quarantined_records
from shelfmart.plans.loading import stage_deliveries
from shelfmart.plans.warehouse import add_unprocessed
from shelfmart.sources import files
from shelfmart.sources.deliveries import read_named_files
from shelfmart.sources.store import Store
from shelfmart.star_schema import REJECTED_RECORDS
from shelfmart.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    open_delivery_source,
    run_stream,
    open_staging_source,
)


def stage_arriving_files(
    deliveries_path: str, warehouse: Store, schedule: Schedule = AVAILABLE_NOW
) -> None:
    """Stage each delivered CSV file once; skipped files and malformed records are quarantined.

    Spark's file source ignores empty and hidden files, so they are quarantined at job startup.
    """
    source = open_delivery_source(warehouse.spark, deliveries_path, schedule)
    if not files.contains_parquet(warehouse.spark, deliveries_path):
        _quarantine_unlisted_files(deliveries_path, warehouse)
    run_stream("stage_files", source, warehouse, stage_deliveries, schedule)


def load_arriving_sales(
    staging_path: str, warehouse: Store, schedule: Schedule = AVAILABLE_NOW
) -> None:
    """Load each unprocessed staged sale once, including late data, and add new dimension members."""
    source = open_staging_source(warehouse.spark, staging_path, schedule)
    run_stream("load_sales", source, warehouse, add_unprocessed, schedule)


def _quarantine_unlisted_files(deliveries_path: str, warehouse: Store) -> None:
    listing = files.walk(warehouse.spark, deliveries_path)
    ignored_files = [
        name for name, size in listing if not size or files.is_hidden(name)
    ]
    records_df = parse_deliveries(
        read_named_files(warehouse.spark, deliveries_path, ignored_files)
    )
    new_rejects_df = filter_quarantined_records(records_df).join(
        warehouse.read(REJECTED_RECORDS), "file_name", "anti"
    )
    if not new_rejects_df.isEmpty():
        with warehouse.load() as load:
            load.append(REJECTED_RECORDS, new_rejects_df)
