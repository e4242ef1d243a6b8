"""Queries that run end-to-end warehouse loads and report on the output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.combine import union_with_label
from shelfmart.operators.dimensions import DIMENSIONS
from shelfmart.operators.reports import (
    REPORT_VIEWS,
    money_sum,
    rolled_up_totals,
    sales_totals,
)
from shelfmart.plans.etl import EtlPipeline
from shelfmart.plans.publishing import publish
from shelfmart.plans.screening import resolve_dimension_ids
from shelfmart.plans.warehouse import (
    append_unprocessed,
    enrich_and_load_files,
    load_files,
    rebuild,
    refresh,
    verify,
)
from shelfmart.queries.inputs import (
    delivered_sales,
    empty_store,
    recorded_catalog,
    recorded_volumes,
    stored_warehouse,
    working_cache,
)
from shelfmart.queries.sql_parts import (
    API_COLUMNS,
    CATALOG_DOCS,
    FILE_RECORDS,
    IN_CALENDAR,
    SALE_COLUMNS,
    TOTALS,
    UPDATED_CACHE,
    checked,
    trim,
)
from shelfmart.schemas import MEASURES, SALE_FILES, STAGING
from shelfmart.scratch import new_scratch_path
from shelfmart.sources.store import Store, open_tables
from shelfmart.sources.tables import table_path
from shelfmart.star_schema import BOOKS, FACTS

MEMBER_IDS = tuple(dimension.id_column for dimension in DIMENSIONS)
BOOK_ATTRIBUTES = (
    "category",
    "api_found",
    "api_author",
    "api_first_publish_year",
    "api_isbn",
    "api_publisher",
    "api_number_of_pages",
    "api_subject",
)


def _publish_to_new_database(warehouse: Store) -> str:
    """Publish to a new database to avoid replacing other queries' views, and return its name."""
    database = f"shelfmart_trial_{uuid.uuid4().hex}"
    publish(warehouse, database)
    return database


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the input CSV files into an empty warehouse and verify the output tables."""
    return load_files(empty_store(spark), [table_path(folder, SALE_FILES)])


WAREHOUSE_LOAD_SQL = f"""
WITH {FILE_RECORDS}, {checked("file_records")}
SELECT count(*) AS total_sales, count(DISTINCT title) AS total_books,
    count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT (ship_city, ship_state)) AS total_locations,
    DATE '2018-01-01' AS first_date, DATE '2025-12-31' AS last_date,
    count(*) - count(total_amount) AS null_amounts,
    sum(total_amount)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit,
    (SELECT count(*) FROM checked WHERE NOT is_valid) AS invalid_sales
FROM valid"""


def enriched_sales_load(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the input files from the catalog, load them, and aggregate sales by book."""
    warehouse = empty_store(spark)
    catalog = recorded_catalog(spark, folder)
    input_paths = [table_path(folder, SALE_FILES)]
    enriched_path = new_scratch_path(spark, "enriched")
    enrich_and_load_files(warehouse, input_paths, catalog, enriched_path)
    totals = warehouse.read(FACTS).groupBy("book_id").agg(*sales_totals())
    books = warehouse.read(BOOKS).join(totals, "book_id")
    return books.select(
        "title", "book_id", *BOOK_ATTRIBUTES, "total_sales", "total_revenue"
    )


_FIRST_NON_NULL_ATTRIBUTES = ", ".join(
    f"arg_min({name}, place) "
    f"FILTER ({name}::VARCHAR NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan')) AS {name}"
    for name in BOOK_ATTRIBUTES
)

ENRICHED_SALES_LOAD_SQL = f"""
WITH {FILE_RECORDS}, {checked("file_records")}, {CATALOG_DOCS},
enriched AS (
    SELECT row_number() OVER (ORDER BY file_name, number) AS place, title, category, total_amount,
        {API_COLUMNS}
    FROM valid LEFT JOIN catalog_docs ON search_title = {trim("title")})
SELECT title, row_number() OVER (ORDER BY min(place)) AS book_id, {_FIRST_NON_NULL_ATTRIBUTES},
    count(*) AS total_sales, sum(total_amount)::DECIMAL(22,2) AS total_revenue
FROM enriched GROUP BY title"""


def load_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post-load verification metrics for the stored warehouse."""
    return verify(open_tables(spark, folder))


LOAD_VERIFICATION_SQL = """
SELECT count(*) AS total_sales, (SELECT count(*) FROM dim_book) AS total_books,
    (SELECT count(*) FROM dim_customer) AS total_customers,
    (SELECT count(*) FROM dim_location) AS total_locations,
    DATE '2018-01-01' AS first_date, DATE '2025-12-31' AS last_date,
    count(*) - count(total_amount) AS null_amounts,
    sum(total_amount)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit
FROM fact_sales"""


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh the warehouse from staging, publish it, and return totals per report view."""
    warehouse = empty_store(spark)
    refresh(warehouse, delivered_sales(spark, folder))
    database = _publish_to_new_database(warehouse)
    row_count = F.count("*").alias("row_count")
    totals = {
        view: spark.table(f"{database}.{view}").agg(row_count, *rolled_up_totals())
        for view in REPORT_VIEWS
    }
    return union_with_label(totals, "view_name").fillna(0)


WAREHOUSE_REFRESH_SQL = f"""
WITH {checked()},
view_rows AS (
    SELECT 'vw_sales_by_category' AS view_name, {TOTALS} FROM valid GROUP BY category
    UNION ALL SELECT 'vw_sales_by_date', {TOTALS} FROM valid GROUP BY day
    UNION ALL SELECT 'vw_sales_by_location', {TOTALS} FROM valid GROUP BY ship_city, ship_state
    UNION ALL (SELECT 'vw_top_books', {TOTALS} FROM valid GROUP BY title
               ORDER BY total_revenue DESC, min(id) LIMIT 10))
SELECT view_name, count(total_sales) AS row_count,
    coalesce(sum(total_sales), 0)::BIGINT AS total_sales,
    coalesce(sum(total_revenue), 0)::DECIMAL(22,2) AS total_revenue,
    coalesce(sum(total_profit), 0)::DECIMAL(22,2) AS total_profit
FROM (VALUES ('vw_sales_by_category'), ('vw_sales_by_date'), ('vw_sales_by_location'),
             ('vw_top_books')) names(view_name)
LEFT JOIN view_rows USING (view_name) GROUP BY view_name"""


def current_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four report views, run an incremental load, and return all their rows."""
    warehouse = stored_warehouse(spark, folder)
    database = _publish_to_new_database(warehouse)
    append_unprocessed(warehouse, delivered_sales(spark, folder))
    key_exprs_by_view = {
        "vw_sales_by_category": ["category_name AS member"],
        "vw_sales_by_date": ["string(full_date) AS member"],
        "vw_sales_by_location": ["city AS member", "state"],
        "vw_top_books": ["title AS member"],
    }
    measures = ["total_sales", "total_revenue", "total_profit"]
    view_dfs = {
        view: spark.table(f"{database}.{view}").selectExpr(*key_exprs, *measures)
        for view, key_exprs in key_exprs_by_view.items()
    }
    return union_with_label(view_dfs, "view_name").select(
        "view_name", "member", "state", *measures
    )


CURRENT_REPORT_VIEWS_SQL = f"""
WITH {checked()},
sales AS (
    SELECT category_name AS category, purchase_date AS day, city, state, b.book_id, title,
        NULL AS id, total_amount, profit
    FROM fact_sales f LEFT JOIN dim_category USING (category_id)
    LEFT JOIN dim_location USING (location_id) LEFT JOIN dim_book b ON b.book_id = f.book_id
    UNION ALL
    SELECT category, day, ship_city, ship_state,
        (SELECT min(book_id) FROM dim_book b WHERE b.title = v.title), title,
        id, total_amount, profit
    FROM valid v WHERE processed IS NOT TRUE)
SELECT 'vw_sales_by_category' AS view_name, category AS member, NULL::VARCHAR AS state, {TOTALS}
FROM sales WHERE category IS NOT NULL GROUP BY category
UNION ALL SELECT 'vw_sales_by_date', day::VARCHAR, NULL, {TOTALS}
FROM sales WHERE day {IN_CALENDAR} GROUP BY day
UNION ALL SELECT 'vw_sales_by_location', city, state, {TOTALS}
FROM sales WHERE city IS NOT NULL GROUP BY city, state
UNION ALL (SELECT 'vw_top_books', title, NULL, {TOTALS}
           FROM sales WHERE title IS NOT NULL GROUP BY book_id, title
           ORDER BY total_revenue DESC, book_id NULLS LAST, min(id) LIMIT 10)"""


def fact_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table in an empty warehouse from the valid staged sales."""
    facts = rebuild(empty_store(spark), delivered_sales(spark, folder))
    id_columns = ["staging_id", "sale_id", "date_id", *MEMBER_IDS, "profit_range_id"]
    return facts.select(*id_columns, *MEASURES, "profit_margin", "purchase_date")


FACT_BUILD_SQL = f"""
WITH {checked()},
firsts AS (
    SELECT *, min(id) OVER (PARTITION BY title) AS book_seen,
        min(id) OVER (PARTITION BY customer_id) AS customer_seen,
        min(id) OVER (PARTITION BY category) AS category_seen,
        min(id) OVER (PARTITION BY ship_city, ship_state) AS location_seen,
        round_even(profit::DOUBLE / nullif(total_amount, 0)::DOUBLE * 100 * 100, 0) / 100 AS margin
    FROM valid)
SELECT id AS staging_id, row_number() OVER (ORDER BY id) AS sale_id,
    day - DATE '2017-12-31' AS date_id, dense_rank() OVER (ORDER BY book_seen) AS book_id,
    dense_rank() OVER (ORDER BY customer_seen) AS customer_id,
    dense_rank() OVER (ORDER BY category_seen) AS category_id,
    dense_rank() OVER (ORDER BY location_seen) AS location_id,
    CASE WHEN profit < 20 THEN 1 WHEN profit < 50 THEN 2 WHEN profit < 100 THEN 3
         WHEN profit < 200 THEN 4 WHEN profit < 999999 THEN 5 END::BIGINT AS profit_range_id,
    quantity, item_price, total_amount, profit, TRY_CAST(margin AS DECIMAL(5,2)) AS profit_margin,
    day AS purchase_date
FROM firsts"""


def fact_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append unprocessed staged sales to the stored warehouse and aggregate its facts by year."""
    warehouse = stored_warehouse(spark, folder)
    append_unprocessed(warehouse, delivered_sales(spark, folder))
    per_year = warehouse.read(FACTS).groupBy("purchase_year")
    return per_year.agg(
        F.count_if(F.col("staging_id").isNull()).alias("stored_sales"),
        F.count("staging_id").alias("added_sales"),
        money_sum("total_amount").alias("total_revenue"),
        money_sum("profit").alias("total_profit"),
    )


FACT_APPEND_SQL = f"""
WITH {checked()}
SELECT year(day)::INT AS purchase_year, count(*) FILTER (stored) AS stored_sales,
    count(*) FILTER (NOT stored) AS added_sales,
    sum(total_amount)::DECIMAL(22,2) AS total_revenue, sum(profit)::DECIMAL(22,2) AS total_profit
FROM (SELECT day, total_amount, profit, false AS stored FROM valid WHERE processed IS NOT TRUE
      UNION ALL SELECT purchase_date, total_amount, profit, true FROM fact_sales)
GROUP BY 1"""


def resolve_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged row's dimension IDs, also quarantining rows with an unresolved key."""
    resolved = resolve_dimension_ids(
        open_tables(spark, folder),
        delivered_sales(spark, folder),
        new_scratch_path(spark, "rejects"),
    )
    return resolved.select("id", "date_id", *MEMBER_IDS, "rejected")


RESOLVE_FOREIGN_KEYS_SQL = f"""
WITH {checked()},
resolved AS (
    SELECT id, CASE WHEN day {IN_CALENDAR} THEN day - DATE '2017-12-31' END AS date_id,
        (SELECT min(book_id) FROM dim_book d WHERE d.title = s.title) AS book_id,
        (SELECT min(d.customer_id) FROM dim_customer d
         WHERE customer_code = s.customer_id) AS customer_id,
        (SELECT min(category_id) FROM dim_category WHERE category_name = category) AS category_id,
        (SELECT min(location_id) FROM dim_location
         WHERE city = ship_city AND state = ship_state) AS location_id
    FROM checked s)
SELECT *, date_id + book_id + customer_id + category_id + location_id IS NULL AS rejected
FROM resolved"""


def etl_six_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ETL pipeline from staging to the training export and return row counts per output."""
    pipeline = EtlPipeline(
        source=table_path(folder, STAGING),
        warehouse=empty_store(spark),
        cache=working_cache(spark, folder),
        volumes=recorded_volumes(spark, folder),
        export=new_scratch_path(spark, "training-export"),
        retry_delay_seconds=0,
    )
    return pipeline.run()


ETL_SIX_STEPS_SQL = f"""
WITH {checked()}, {UPDATED_CACHE}
SELECT 'staged' AS output_name, count(*) AS row_count FROM checked
UNION ALL SELECT 'rejected', count(*) FROM checked WHERE NOT is_valid
UNION ALL SELECT 'dim_date', DATE '2026-01-01' - DATE '2018-01-01'
UNION ALL SELECT 'dim_category', count(DISTINCT category) FROM valid
UNION ALL SELECT 'dim_location', count(DISTINCT (ship_city, ship_state)) FROM valid
UNION ALL SELECT 'dim_book', count(DISTINCT title) FROM valid
UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM valid
UNION ALL SELECT 'fact_sales', count(*) FROM valid
UNION ALL SELECT 'ml_export', count(*) FROM valid
UNION ALL SELECT 'duplicates', count(*) - count(DISTINCT ({SALE_COLUMNS})) FROM valid
UNION ALL SELECT 'rated', count(*) FROM valid s JOIN updated_cache c ON c.title = {trim("s.title")}
          WHERE rating > 0 AND NOT isnan(rating)"""
