"""Data quality checks: constraint violations, duplicates, orphan keys and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators import integrity, profiling
from shelfmart.operators.combine import union_with_label
from shelfmart.operators.dimensions import DIMENSIONS
from shelfmart.plans.screening import split_valid_and_rejected
from shelfmart.queries.inputs import delivered_sales
from shelfmart.queries.sql_parts import IN_CALENDAR, checked
from shelfmart.schemas import (
    FACT_SALES,
    LEGACY_BOOKS,
    MODEL_SCORES,
    SALE_FIELDS,
    STAGING,
)
from shelfmart.scratch import new_scratch_path
from shelfmart.sources.tables import read_table


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid and rejected staged sales, and return one row per constraint violation."""
    validation = split_valid_and_rejected(
        delivered_sales(spark, folder), new_scratch_path(spark, "screened")
    )
    return validation.rejected.select("id", F.inline("reasons"))


CHECK_CONSTRAINTS_SQL = f"""
WITH {checked()}
UNPIVOT (
    SELECT id,
        CASE WHEN purchase_date IS NULL THEN 'null' WHEN day IS NULL THEN 'bad_date'
             WHEN day NOT {IN_CALENDAR} THEN 'outside_calendar' END AS purchase_date,
        if(customer_id IS NULL, 'null', if(len(customer_id) > 50, 'too_long', NULL)) AS customer_id,
        if(title IS NULL, 'null', if(len(title) > 500, 'too_long', NULL)) AS title,
        if(quantity IS NULL, 'null', if(quantity < 1, 'not_positive', NULL)) AS quantity,
        if(item_price IS NULL, 'null', if(item_price < 0, 'negative', NULL)) AS item_price,
        if(total_amount IS NULL, 'null', if(total_amount < 0, 'negative', NULL)) AS total_amount,
        if(profit IS NULL, 'null', if(profit < 0, 'negative', NULL)) AS profit,
        if(category IS NULL, 'null', if(len(category) > 100, 'too_long', NULL)) AS category,
        if(ship_city IS NULL, 'null', if(len(ship_city) > 100, 'too_long', NULL)) AS ship_city,
        if(ship_state IS NULL, 'null', if(len(ship_state) > 100, 'too_long', NULL)) AS ship_state
    FROM checked)
ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE broken_rule"""


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate natural keys within the legacy books table and each dimension."""
    natural_keys = {
        dimension.table: list(dimension.keys.values()) for dimension in DIMENSIONS
    }
    duplicates_by_table = {}
    for table, key_columns in {LEGACY_BOOKS: ["title"], **natural_keys}.items():
        duplicates = integrity.find_duplicate_keys(
            read_table(spark, folder, table), key_columns
        )
        state = F.col("state") if "state" in key_columns else F.lit("").alias("state")
        duplicates_by_table[table.name] = duplicates.select(
            F.col(key_columns[0]).alias("natural_key"), state, "copies"
        )
    return union_with_label(duplicates_by_table, "table_name")


DUPLICATE_KEYS_SQL = """
SELECT *, count(*) AS copies
FROM (SELECT 'legacy_books' AS table_name, title AS natural_key, '' AS state FROM legacy_books
      UNION ALL SELECT 'dim_book', title, '' FROM dim_book
      UNION ALL SELECT 'dim_customer', customer_code, '' FROM dim_customer
      UNION ALL SELECT 'dim_category', category_name, '' FROM dim_category
      UNION ALL SELECT 'dim_location', city, state FROM dim_location)
WHERE natural_key IS NOT NULL GROUP BY 1, 2, 3 HAVING copies > 1"""


def duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sales in staging."""
    duplicates = integrity.find_duplicate_sales(read_table(spark, folder, STAGING))
    return duplicates.select("first_id", "last_id", "copies", "title", "total_amount")


DUPLICATE_SALES_SQL = f"""
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS copies, title, total_amount
FROM staging_oltp_data GROUP BY {", ".join(SALE_FIELDS)} HAVING copies > 1"""


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact foreign keys with no dimension row, and the revenue this excludes from reports."""
    dimensions = {
        dim.id_column: read_table(spark, folder, dim.table) for dim in DIMENSIONS
    }
    return integrity.find_orphan_keys(read_table(spark, folder, FACT_SALES), dimensions)


ORPHAN_KEYS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{name}_id' AS foreign_key, {name}_id AS missing_id, count(*) AS total_sales,
    sum(total_amount)::DECIMAL(22,2) AS total_revenue
FROM fact_sales ANTI JOIN dim_{name} USING ({name}_id) GROUP BY {name}_id"""
    for name in ("book", "customer", "category", "location")
)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per column in the staging and model scores tables."""
    counts = {
        table.name: profiling.missing_counts(read_table(spark, folder, table))
        for table in (STAGING, MODEL_SCORES)
    }
    return union_with_label(counts, "table_name")


NULL_COUNTS_SQL = "\nUNION ALL".join(f"""
SELECT '{table.name}' AS table_name, '{name}' AS column_name,
    count(*) FILTER ({name} IS NULL OR typeof({name}) = 'DOUBLE' AND {name}::TEXT LIKE '%nan')
    AS missing_count
FROM {table.name}""" for table in (STAGING, MODEL_SCORES) for name in table.columns)


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of each sale field."""
    return profiling.column_profile(
        read_table(spark, folder, STAGING).select(*SALE_FIELDS)
    )


COLUMN_PROFILE_SQL = "\nUNION ALL".join(f"""
SELECT '{name}' AS column_name, '{data_type}' AS data_type, count({name}) AS non_null_count,
    count(*) - count({name}) AS null_count,
    100 * null_count / nullif(count(*), 0) AS null_percent, count(DISTINCT {name}) AS distinct_count
FROM staging_oltp_data""" for name, data_type in SALE_FIELDS.items())


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact null count and approximate distinct count of each sale field."""
    return profiling.approximate_profile(
        read_table(spark, folder, STAGING).select(*SALE_FIELDS)
    )
