"""Sales reports over the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators import reports
from shelfmart.operators.dimensions import date_dimension
from shelfmart.queries.sql_parts import IN_CALENDAR, TOTALS
from shelfmart.schemas import (
    DIM_BOOK,
    DIM_CATEGORY,
    DIM_CUSTOMER,
    DIM_LOCATION,
    FACT_SALES,
    Table,
)
from shelfmart.sources.tables import read_table


def _read_star_tables(
    spark: SparkSession, folder: str, *dimensions: Table
) -> dict[str, DataFrame]:
    return {
        table.name: read_table(spark, folder, table)
        for table in (FACT_SALES, *dimensions)
    }


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals and average margin per category, ordered by revenue descending."""
    return reports.run_report(
        reports.SALES_BY_CATEGORY, **_read_star_tables(spark, folder, DIM_CATEGORY)
    )


SALES_BY_CATEGORY_SQL = """
SELECT category_name, count(*) AS total_sales, sum(quantity)::BIGINT AS total_quantity,
    sum(total_amount)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit,
    avg(profit_margin)::DOUBLE AS avg_profit_margin
FROM fact_sales JOIN dim_category USING (category_id) GROUP BY 1 ORDER BY total_revenue DESC"""


def sales_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales count, revenue and profit per calendar date with sales, ordered by date."""
    tables = {**_read_star_tables(spark, folder), "dim_date": date_dimension(spark)}
    return reports.run_report(reports.SALES_BY_DATE, **tables)


SALES_BY_DATE_SQL = f"""
SELECT purchase_date AS full_date, year(purchase_date)::INT AS year,
    month(purchase_date)::INT AS month, monthname(purchase_date) AS month_name,
    quarter(purchase_date)::INT AS quarter, {TOTALS}
FROM fact_sales WHERE purchase_date {IN_CALENDAR} GROUP BY purchase_date ORDER BY 1"""


def sales_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales count, revenue and profit per state and city, ordered by revenue descending."""
    return reports.run_report(
        reports.SALES_BY_LOCATION, **_read_star_tables(spark, folder, DIM_LOCATION)
    )


SALES_BY_LOCATION_SQL = f"""
SELECT state, city, {TOTALS}
FROM fact_sales JOIN dim_location USING (location_id) GROUP BY 1, 2 ORDER BY total_revenue DESC"""


def top_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten books by revenue, breaking ties by lowest book ID."""
    return reports.run_report(
        reports.TOP_BOOKS, **_read_star_tables(spark, folder, DIM_BOOK)
    )


TOP_BOOKS_SQL = f"""
SELECT book_id, title, api_author, {TOTALS}
FROM fact_sales JOIN dim_book USING (book_id)
GROUP BY 1, 2, 3 ORDER BY total_revenue DESC, book_id LIMIT 10"""


def sales_by_profit_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales count, revenue and profit per profit range."""
    return reports.sales_by_profit_range(read_table(spark, folder, FACT_SALES))


SALES_BY_PROFIT_RANGE_SQL = f"""
SELECT range_name, {TOTALS}
FROM fact_sales
LEFT JOIN (VALUES ('Very Low', 0, 20), ('Low', 20, 50), ('Medium', 50, 100), ('High', 100, 200),
                  ('Very High', 200, 999999)) ranges(range_name, low, high)
       ON profit >= low AND profit < high
GROUP BY range_name"""


def sales_by_fiscal_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales totals per category and fiscal quarter (April to March fiscal year)."""
    return reports.sales_by_fiscal_quarter(
        *_read_star_tables(spark, folder, DIM_CATEGORY).values()
    )


SALES_BY_FISCAL_QUARTER_SQL = f"""
SELECT (year(purchase_date) - (month(purchase_date) < 4)::INT)::INT AS fiscal_year,
    [4, 1, 2, 3][quarter(purchase_date)] AS fiscal_quarter, category_name, {TOTALS}
FROM fact_sales JOIN dim_category USING (category_id)
WHERE purchase_date {IN_CALENDAR} GROUP BY 1, 2, 3"""


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nine warehouse summary metrics as strings."""
    tables = _read_star_tables(
        spark, folder, DIM_BOOK, DIM_CUSTOMER, DIM_CATEGORY, DIM_LOCATION
    )
    return reports.run_report(
        reports.QUALITY_REPORT, **tables, dim_date=date_dimension(spark)
    )


QUALITY_REPORT_SQL = """
UNPIVOT (
    SELECT count(*)::TEXT AS "Total Sales Records",
        (SELECT count(*) FROM dim_book)::TEXT AS "Total Books",
        (SELECT count(*) FROM dim_book WHERE api_found)::TEXT AS "Books with API Data",
        (SELECT count(*) FROM dim_customer)::TEXT AS "Total Customers",
        (SELECT count(*) FROM dim_category)::TEXT AS "Total Categories",
        (SELECT count(*) FROM dim_location)::TEXT AS "Total Locations",
        '2018-01-01 to 2025-12-31' AS "Date Range",
        concat('INR ', ifnull(sum(total_amount)::TEXT, '0')) AS "Total Revenue",
        concat('INR ', ifnull(sum(profit)::TEXT, '0')) AS "Total Profit"
    FROM fact_sales)
ON COLUMNS(*) INTO NAME metric_name VALUE metric_value"""
