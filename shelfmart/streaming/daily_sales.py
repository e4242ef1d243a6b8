"""Incrementally update the daily sales report from streaming sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.operators.constraints import filter_valid_sales
from shelfmart.operators.reports import rolled_up_totals, sales_totals
from shelfmart.schemas import MONEY_TOTAL, Table
from shelfmart.sources.store import LoadTransaction, Store
from shelfmart.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    run_stream,
    open_staging_source,
)

DAILY_SALES = Table(
    "daily_sales",
    "Valid staged sales per purchase date",
    {
        "full_date": "date",
        "total_sales": "bigint",
        "total_revenue": MONEY_TOTAL,
        "total_profit": MONEY_TOTAL,
    },
)


def track_daily_sales(
    staging_path: str,
    reports: Store,
    schedule: Schedule = AVAILABLE_NOW,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Maintain one row of totals per purchase date in ``daily_sales`` and return that table.

    There is no watermark, as sales must count even if they arrive years late. The report is still
    bounded: it has one row per day, and valid sales fall within the calendar's date range.
    """

    def merge_batch(load: LoadTransaction, staged: DataFrame) -> None:
        sales_by_date = filter_valid_sales(staged, calendar).groupBy(
            F.col("purchase_date").alias("full_date")
        )
        combined_df = load.read(DAILY_SALES).unionByName(
            sales_by_date.agg(*sales_totals())
        )
        load.replace(
            DAILY_SALES, combined_df.groupBy("full_date").agg(*rolled_up_totals())
        )

    source = open_staging_source(reports.spark, staging_path, schedule)
    run_stream("daily_sales", source, reports, merge_batch, schedule)
    return reports.read(DAILY_SALES)
