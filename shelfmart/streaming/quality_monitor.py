"""Count nulls, rejects and duplicates in streaming sales by arrival date.

Duplicates can arrive out of order at any time, so each date's distinct sales must be retained
indefinitely. That is too large for a state store, so they are kept in a date-partitioned table.
Each micro-batch scans only the partitions for its dates and shuffles only the matching sales.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.operators.constraints import is_valid_sale
from shelfmart.operators.joins import Lookup, prune_lookup
from shelfmart.operators.partitions import shuffle_partitions
from shelfmart.schemas import SALE_FIELDS, Table
from shelfmart.scratch import materialize
from shelfmart.sources.store import LoadTransaction, Store
from shelfmart.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    run_stream,
    open_staging_source,
)

_ARRIVAL_COLUMNS = {"arrival_date": "date", **SALE_FIELDS}
_COUNT_COLUMNS = ("total_rows", "rows_with_nulls", "rejected_rows", "duplicate_rows")

DAILY_QUALITY = Table(
    "daily_quality",
    "Staged rows per arrival day and what is wrong with them",
    {"arrival_date": "date", **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
)
ARRIVALS = Table(
    "arrivals",
    "The distinct sales of each arrival day",
    _ARRIVAL_COLUMNS,
    partition_by=("arrival_date",),
)


def monitor_quality(
    staging_path: str,
    reports: Store,
    schedule: Schedule = AVAILABLE_NOW,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Maintain one row of counts per arrival date in ``daily_quality`` and return that table."""
    source = open_staging_source(reports.spark, staging_path, schedule)
    run_stream(
        "daily_quality",
        source,
        reports,
        partial(_update_daily_quality, calendar),
        schedule,
    )
    return reports.read(DAILY_QUALITY)


def _update_daily_quality(
    calendar: Calendar, load: LoadTransaction, staged: DataFrame
) -> None:
    batch_df = staged.select(
        F.col("created_at").cast("date").alias("arrival_date"), *SALE_FIELDS
    )
    arrivals_df = materialize(_flag_first_arrivals(load, batch_df), "arrivals")
    # Range partitioning writes few files per date while still splitting a skewed date.
    num_partitions = shuffle_partitions(load.spark)
    range_keys = ["arrival_date", F.xxhash64(*SALE_FIELDS)]
    load.append(
        ARRIVALS,
        arrivals_df.filter("is_first").repartitionByRange(num_partitions, *range_keys),
    )

    def row_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("copies")).otherwise(0)

    has_null = F.greatest(*(F.col(name).isNull() for name in SALE_FIELDS))
    batch_counts_df = arrivals_df.select(
        "arrival_date",
        F.col("copies").alias("total_rows"),
        row_count_if(has_null).alias("rows_with_nulls"),
        row_count_if(~is_valid_sale(calendar)).alias("rejected_rows"),
        (F.col("copies") - F.col("is_first").cast("int")).alias("duplicate_rows"),
    )
    counts_by_date = (
        load.read(DAILY_QUALITY).unionByName(batch_counts_df).groupBy("arrival_date")
    )
    load.replace(
        DAILY_QUALITY,
        counts_by_date.agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS)),
    )


def _flag_first_arrivals(load: LoadTransaction, batch_df: DataFrame) -> DataFrame:
    """Count each distinct sale's occurrences in the batch and flag sales new to their arrival date."""
    occurrences_df = batch_df.withColumn("copies", F.lit(1))
    if load.has(ARRIVALS):
        sale_hash = F.xxhash64(*_ARRIVAL_COLUMNS)
        existing_df = (
            load.read(ARRIVALS)
            .filter(_arrival_date_filter(batch_df))
            .withColumn("sale", sale_hash)
        )
        pruned_df = prune_lookup(
            batch_df.withColumn("sale", sale_hash), Lookup(existing_df, ["sale"])
        ).table
        occurrences_df = occurrences_df.unionByName(
            pruned_df.select(*_ARRIVAL_COLUMNS, F.lit(0).alias("copies"))
        )
    sales_df = occurrences_df.groupBy(*_ARRIVAL_COLUMNS).agg(
        F.sum("copies").alias("copies"), (F.min("copies") > 0).alias("is_first")
    )
    return sales_df.filter(F.col("copies") > 0)


def _arrival_date_filter(batch_df: DataFrame) -> Column:
    """Build a predicate with the batch's arrival dates as literals to enable partition pruning."""
    dates = [date for (date,) in batch_df.select("arrival_date").distinct().collect()]
    date_filter = F.col("arrival_date").isin(
        [date for date in dates if date is not None]
    )
    return (
        date_filter | F.col("arrival_date").isNull() if None in dates else date_filter
    )
