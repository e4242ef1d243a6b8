"""Incrementally update customer lifetime metrics from streaming sales.

The table is partitioned into buckets by a hash of the customer code. Each micro-batch is upserted
immediately by rewriting only the buckets that contain its customers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.dates import Calendar
from shelfmart.operators.constraints import is_unprocessed, filter_valid_sales
from shelfmart.operators.lifetime import (
    compute_lifetime_metrics,
    merge_lifetime_metrics,
    with_lifetime_metrics,
)
from shelfmart.operators.partitions import shuffle_partitions
from shelfmart.plans.loading import get_calendar
from shelfmart.schemas import DIM_CUSTOMER, FACT_SALES, Table
from shelfmart.scratch import materialize
from shelfmart.sources.store import LoadTransaction, Snapshot, Store
from shelfmart.star_schema import LIFETIME_COLUMNS
from shelfmart.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    run_stream,
    open_staging_source,
)

LIFETIMES = Table(
    "customer_lifetime",
    "Lifetime figures, one row per customer code",
    {"customer_code": "string", **LIFETIME_COLUMNS, "bucket": "int"},
    partition_by=("bucket",),
)


def track_customer_lifetimes(
    staging_path: str,
    history: Snapshot,
    reports: Store,
    schedule: Schedule = AVAILABLE_NOW,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert valid unprocessed sales into ``customer_lifetime`` and return that table.

    The first run bootstraps from the customers and facts in the warehouse snapshot ``history``.
    It also fixes the number of ``buckets``, which defaults to the shuffle partition count.
    """
    if "lifetime_buckets" not in reports.snapshot().notes:
        with reports.load() as load:
            load.notes["lifetime_buckets"] = buckets or shuffle_partitions(
                reports.spark
            )
            initial_df = with_lifetime_metrics(
                history.require(DIM_CUSTOMER), history.require(FACT_SALES)
            )
            _write_buckets(load, initial_df)
    source = open_staging_source(reports.spark, staging_path, schedule)
    run_stream(
        "customer_lifetime",
        source,
        reports,
        partial(_upsert_lifetimes, get_calendar(history)),
        schedule,
    )
    return reports.read(LIFETIMES).drop("bucket")


def _upsert_lifetimes(
    calendar: Calendar, load: LoadTransaction, staged: DataFrame
) -> None:
    sales_df = filter_valid_sales(staged.filter(is_unprocessed()), calendar)
    updates_df = materialize(
        _with_bucket(load, compute_lifetime_metrics(sales_df, "customer_code")),
        "changes",
    )
    affected_buckets = [
        bucket for (bucket,) in updates_df.select("bucket").distinct().collect()
    ]
    existing_df = load.read(LIFETIMES).filter(F.col("bucket").isin(affected_buckets))
    _write_buckets(load, existing_df.unionByName(updates_df))


def _write_buckets(load: LoadTransaction, metrics_df: DataFrame) -> None:
    merged_df = _with_bucket(load, merge_lifetime_metrics(metrics_df, "customer_code"))
    load.replace_partitions(LIFETIMES, merged_df.hint("rebalance", "bucket"))


def _with_bucket(load: LoadTransaction, customers_df: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64("customer_code"), load.notes["lifetime_buckets"])
    return customers_df.withColumn("bucket", bucket)
