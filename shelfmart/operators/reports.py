"""Sales reports over the star schema.

Every report aggregates the facts by join key before joining a dimension. Map-side aggregation
handles key skew, and the join processes one row per key instead of one per sale.

Reports that are also published as views are defined once, as Spark SQL templates with table
placeholders. :func:`run_report` binds DataFrames and the publishing job substitutes table names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    fiscal_quarter,
    fiscal_year,
)
from shelfmart.functions.profit import PROFIT_RANGES, ProfitRange, profit_range_id
from shelfmart.schemas import MONEY_TOTAL

SALES_BY_CATEGORY = """
SELECT category_name,
       sum(sales) AS total_sales,
       sum(quantity) AS total_quantity,
       CAST(sum(revenue) AS decimal(22,2)) AS total_revenue,
       CAST(sum(profit) AS decimal(22,2)) AS total_profit,
       try_divide(CAST(sum(margin_sum) AS double), sum(margins)) AS avg_profit_margin
FROM (SELECT category_id, count(*) AS sales, sum(quantity) AS quantity,
             sum(total_amount) AS revenue, sum(profit) AS profit,
             sum(profit_margin) AS margin_sum, count(profit_margin) AS margins
      FROM {fact_sales} GROUP BY category_id)
JOIN {dim_category} USING (category_id)
GROUP BY category_name
ORDER BY total_revenue DESC
"""

SALES_BY_DATE = """
SELECT full_date, year, month, month_name, quarter, total_sales, total_revenue, total_profit
FROM (SELECT purchase_date AS full_date, count(*) AS total_sales,
             sum(total_amount) AS total_revenue, CAST(sum(profit) AS decimal(22,2)) AS total_profit
      FROM {fact_sales} GROUP BY purchase_date)
JOIN {dim_date} USING (full_date)
ORDER BY full_date
"""

SALES_BY_LOCATION = """
SELECT state, city,
       sum(sales) AS total_sales,
       CAST(sum(revenue) AS decimal(22,2)) AS total_revenue,
       CAST(sum(profit) AS decimal(22,2)) AS total_profit
FROM (SELECT location_id, count(*) AS sales, sum(total_amount) AS revenue, sum(profit) AS profit
      FROM {fact_sales} GROUP BY location_id)
JOIN {dim_location} USING (location_id)
GROUP BY state, city
ORDER BY total_revenue DESC
"""

TOP_BOOKS = """
SELECT book_id, title, api_author, total_sales, total_revenue, total_profit
FROM (SELECT book_id, count(*) AS total_sales,
             sum(total_amount) AS total_revenue, CAST(sum(profit) AS decimal(22,2)) AS total_profit
      FROM {fact_sales} GROUP BY book_id)
JOIN {dim_book} USING (book_id)
ORDER BY total_revenue DESC, book_id
LIMIT 10
"""

QUALITY_REPORT = """
SELECT stack(3, 'Total Sales Records', string(sales),
                'Total Revenue', concat('INR ', nvl(string(revenue), '0')),
                'Total Profit', concat('INR ', nvl(string(profit), '0')))
       AS (metric_name, metric_value)
FROM (SELECT count(*) AS sales, sum(total_amount) AS revenue, sum(profit) AS profit
      FROM {fact_sales})
UNION ALL
SELECT stack(2, 'Total Books', string(books), 'Books with API Data', string(found))
FROM (SELECT count(*) AS books, count_if(api_found) AS found FROM {dim_book})
UNION ALL SELECT 'Total Customers', string(count(*)) FROM {dim_customer}
UNION ALL SELECT 'Total Categories', string(count(*)) FROM {dim_category}
UNION ALL SELECT 'Total Locations', string(count(*)) FROM {dim_location}
UNION ALL
SELECT 'Date Range', nvl(concat(min(full_date), ' to ', max(full_date)), 'No data') FROM {dim_date}
"""

REPORT_VIEWS = {
    "vw_sales_by_category": SALES_BY_CATEGORY,
    "vw_sales_by_date": SALES_BY_DATE,
    "vw_sales_by_location": SALES_BY_LOCATION,
    "vw_top_books": TOP_BOOKS,
}


def run_report(query: str, fact_sales: DataFrame, **dimensions: DataFrame) -> DataFrame:
    """Run a report query, binding each DataFrame to the table placeholder of the same name."""
    return fact_sales.sparkSession.sql(query, fact_sales=fact_sales, **dimensions)


def money_sum(column: str) -> Column:
    """Return the exact sum of a monetary column, cast to the type shared by all reports."""
    return F.sum(column).cast(MONEY_TOTAL)


def sales_totals() -> list[Column]:
    """Return aggregate expressions for sales count, revenue and profit."""
    return [
        F.count("*").alias("total_sales"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    ]


def rolled_up_totals() -> list[Column]:
    """Return aggregate expressions that roll up the output of :func:`sales_totals`."""
    return [
        F.sum("total_sales").alias("total_sales"),
        money_sum("total_revenue").alias("total_revenue"),
        money_sum("total_profit").alias("total_profit"),
    ]


def sales_by_profit_range(
    facts: DataFrame, ranges: Sequence[ProfitRange] = PROFIT_RANGES
) -> DataFrame:
    """Aggregate sales by profit range; sales outside every range get a null ``range_name``."""
    range_names = F.lit([profit_range.name for profit_range in ranges])
    range_name = F.get(
        range_names, profit_range_id(F.col("profit"), ranges).cast("int") - 1
    )
    return facts.groupBy(range_name.alias("range_name")).agg(*sales_totals())


def sales_by_fiscal_quarter(
    facts: DataFrame, categories: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate sales within the calendar's date range by fiscal quarter and known category."""
    purchase_date = F.col("purchase_date")
    period = {
        "fiscal_year": fiscal_year(purchase_date),
        "fiscal_quarter": fiscal_quarter(purchase_date),
    }
    return (
        facts.filter(calendar.contains(purchase_date))
        .withColumns(period)
        .groupBy(*period, "category_id")
        .agg(*sales_totals())
        .join(categories, "category_id")
        .groupBy(*period, "category_name")
        .agg(*rolled_up_totals())
    )
