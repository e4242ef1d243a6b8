"""Warehouse table definitions: six dimensions, the fact table, staging and quarantine tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart import schemas
from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.functions.profit import profit_range_id
from shelfmart.functions.text import trimmed
from shelfmart.schemas import MONEY_TOTAL, Table


def computed_fact_keys(calendar: Calendar = DEFAULT_CALENDAR) -> dict[str, Column]:
    """Return expressions for the fact keys derived from purchase date and profit."""
    return {
        "date_id": calendar.date_id(F.col("purchase_date")),
        "profit_range_id": profit_range_id(F.col("profit")),
        "purchase_year": F.year("purchase_date"),
    }


DATES = Table(
    "dim_date",
    "Days with calendar, ISO week and fiscal attributes",
    {
        "date_id": "bigint",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "month_name": "string",
        "day": "int",
        "day_of_week": "int",
        "day_name": "string",
        "is_weekend": "boolean",
        "week_of_year": "int",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
        "created_at": "timestamp_ntz",
    },
)

PROFIT_RANGES = Table(
    "dim_profit_range",
    "Bands of profit per sale",
    {
        "profit_range_id": "bigint",
        "range_name": "string",
        "min_profit": "decimal(10,2)",
        "max_profit": "decimal(10,2)",
        "description": "string",
        "created_at": "timestamp_ntz",
    },
)

BOOKS = schemas.DIM_BOOK.extended(
    {"title_clean": "string", "category": "string"},
    derive=lambda: {"title_clean": trimmed(F.col("title"))},
)

LIFETIME_COLUMNS = {
    "first_purchase_date": "date",
    "total_purchases": "bigint",
    "total_amount_spent": MONEY_TOTAL,
}

CUSTOMERS = schemas.DIM_CUSTOMER.extended(
    {**LIFETIME_COLUMNS, "updated_at": "timestamp_ntz"},
    defaults={
        **schemas.DIM_CUSTOMER.defaults,
        "total_purchases": 0,
        "total_amount_spent": 0,
    },
)

CATEGORIES = schemas.DIM_CATEGORY
LOCATIONS = schemas.DIM_LOCATION

FACTS = schemas.FACT_SALES.extended(
    {
        "staging_id": "bigint",
        "date_id": "bigint",
        "profit_range_id": "bigint",
        "purchase_year": "int",
    },
    partition_by=("purchase_year",),
    sort_by=("purchase_date",),
    derive=computed_fact_keys,
)

STAGED_SALES = schemas.STAGING.extended(
    {"is_valid": "boolean", "file_name": "string", **schemas.CATALOG_COLUMNS}
)

REJECTED_SALES = Table(
    "rejected_sales",
    "Staged sales that break a warehouse rule, with every reason",
    {
        "id": "bigint",
        **schemas.SALE_FIELDS,
        "file_name": "string",
        "reasons": "array<struct<column_name:string,broken_rule:string>>",
    },
)

REJECTED_RECORDS = Table(
    "rejected_records",
    "Delivered files and records that could not be staged",
    {
        "file_name": "string",
        "record_number": "bigint",
        "problem": "string",
        "detail": "string",
        "created_at": "timestamp_ntz",
    },
)

PROCESSED_SALES = Table(
    "processed_sales",
    "Staging ids that a load has dealt with",
    {"id": "bigint", "loaded": "boolean", "created_at": "timestamp_ntz"},
)

ENRICHED_SALES = Table(
    "enriched_sales",
    "Staged sales with their book's rating, pages and categories; descriptions stay in the cache",
    {
        "id": "bigint",
        **schemas.TYPED_SALE_FIELDS,
        "google_rating": "double",
        "google_ratings_count": "int",
        "google_page_count": "int",
        "google_categories": "string",
    },
)

STAR_TABLES = (DATES, PROFIT_RANGES, BOOKS, CUSTOMERS, CATEGORIES, LOCATIONS, FACTS)
