"""Queries that build the star schema dimensions from staging or merge staging into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.catalog import enrich_from_catalog
from shelfmart.operators.combine import union_with_label
from shelfmart.operators.conform import cast_sales
from shelfmart.operators.dimensions import (
    BOOK,
    CATEGORY,
    CUSTOMER,
    LOCATION,
    Dimension,
    extend_calendar,
    date_dimension,
    new_members,
)
from shelfmart.plans.warehouse import (
    enrich_books,
    merge_dimensions,
    update_customer_lifetimes,
)
from shelfmart.queries.inputs import recorded_catalog, stored_warehouse
from shelfmart.queries.sql_parts import API_COLUMNS, CATALOG_DOCS, trim
from shelfmart.schemas import FACT_SALES, STAGING
from shelfmart.sources.tables import read_table
from shelfmart.star_schema import LIFETIME_COLUMNS


def _build_dimension(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    return new_members(cast_sales(read_table(spark, folder, STAGING)), dimension).rows


def calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day from 2018 to 2025, adding years as needed to cover the facts."""
    return date_dimension(spark, extend_calendar(read_table(spark, folder, FACT_SALES)))


CALENDAR_DIMENSION_SQL = """
WITH days AS (
    SELECT unnest(generate_series(make_date(least(min(year(purchase_date)), 2018), 1, 1),
        make_date(greatest(max(year(purchase_date)), 2025), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM fact_sales)
SELECT d AS full_date, row_number() OVER (ORDER BY d) AS date_id, year(d)::INT AS year,
    quarter(d)::INT AS quarter, month(d)::INT AS month, monthname(d) AS month_name,
    day(d)::INT AS day, (isodow(d) - 1)::INT AS day_of_week, dayname(d) AS day_name,
    isodow(d) > 5 AS is_weekend, week(d)::INT AS week_of_year,
    (year(d) - (month(d) < 4)::INT)::INT AS fiscal_year,
    [4, 1, 2, 3][quarter(d)] AS fiscal_quarter
FROM days"""


def category_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct staged categories with surrogate keys in first-seen order."""
    return _build_dimension(spark, folder, CATEGORY)


CATEGORY_DIMENSION_SQL = """
SELECT category AS category_name, row_number() OVER (ORDER BY min(id)) AS category_id
FROM staging_oltp_data WHERE category IS NOT NULL GROUP BY category"""


def location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct staged (city, state) pairs with surrogate keys in first-seen order."""
    return _build_dimension(spark, folder, LOCATION)


LOCATION_DIMENSION_SQL = """
SELECT ship_city AS city, ship_state AS state, row_number() OVER (ORDER BY min(id)) AS location_id,
    'India' AS country, 'Unknown' AS region
FROM staging_oltp_data WHERE ship_city IS NOT NULL AND ship_state IS NOT NULL
GROUP BY ship_city, ship_state"""


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct staged customer codes with surrogate keys in first-seen order."""
    members = _build_dimension(spark, folder, CUSTOMER)
    return members.select(
        "customer_code", "customer_id", "customer_name", "customer_type"
    )


CUSTOMER_DIMENSION_SQL = """
SELECT code AS customer_code, row_number() OVER (ORDER BY min(id)) AS customer_id,
    'Unknown' AS customer_name, 'Individual' AS customer_type
FROM (SELECT id, customer_id AS code FROM staging_oltp_data) WHERE code IS NOT NULL GROUP BY code"""


def book_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct staged titles with their first non-null category and catalog data."""
    titles = _build_dimension(spark, folder, BOOK).drop("api_found")
    books = enrich_from_catalog(titles, recorded_catalog(spark, folder))
    catalog_columns = ["api_found", "api_author", "api_first_publish_year"]
    return books.select("title", "book_id", "title_clean", "category", *catalog_columns)


BOOK_DIMENSION_SQL = f"""
WITH {CATALOG_DOCS},
books AS (
    SELECT title, row_number() OVER (ORDER BY min(id)) AS book_id, {trim("title")} AS title_clean,
        first(category ORDER BY id) FILTER (category IS NOT NULL) AS category
    FROM staging_oltp_data WHERE title IS NOT NULL GROUP BY title)
SELECT title, book_id, title_clean, category, api_found, api_author, api_first_publish_year
FROM (SELECT books.*, {API_COLUMNS}
      FROM books LEFT JOIN catalog_docs ON search_title = title_clean)"""


def dimension_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new natural keys from staging into the four dimensions and return all members."""
    merged = merge_dimensions(
        stored_warehouse(spark, folder), read_table(spark, folder, STAGING)
    )
    members_by_dimension = {}
    for dimension, members in merged.items():
        key_aliases = zip(dimension.keys.values(), ("natural_key", "state"))
        members_by_dimension[dimension.name] = members.select(
            F.col(dimension.id_column).alias("member_id"),
            *(F.col(key).alias(name) for key, name in key_aliases),
            "is_new",
        )
    all_members = union_with_label(members_by_dimension, "dimension")
    return all_members.select(
        "dimension", "member_id", "natural_key", "state", "is_new"
    )


DIMENSION_INSERT_NEW_SQL = """
WITH stored AS (
    SELECT 'book' AS dimension, book_id AS member_id, title AS natural_key, NULL::TEXT AS state
    FROM dim_book
    UNION ALL SELECT 'customer', customer_id, customer_code, NULL FROM dim_customer
    UNION ALL SELECT 'category', category_id, category_name, NULL FROM dim_category
    UNION ALL SELECT 'location', location_id, city, state FROM dim_location),
staged AS (
    SELECT 'book' AS dimension, id, title AS natural_key, NULL::TEXT AS state FROM staging_oltp_data
    UNION ALL SELECT 'customer', id, customer_id, NULL FROM staging_oltp_data
    UNION ALL SELECT 'category', id, category, NULL FROM staging_oltp_data
    UNION ALL SELECT 'location', id, ship_city, ship_state FROM staging_oltp_data
    WHERE ship_state IS NOT NULL),
unseen AS (
    SELECT s.dimension, s.natural_key, s.state,
        row_number() OVER (PARTITION BY s.dimension ORDER BY min(id)) AS number
    FROM staged s ANTI JOIN stored o
      ON s.dimension = o.dimension AND s.natural_key = o.natural_key
     AND s.state IS NOT DISTINCT FROM o.state
    WHERE s.natural_key IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT dimension, number + coalesce(highest, 0), natural_key, state, true
FROM unseen
LEFT JOIN (SELECT dimension, max(member_id) AS highest FROM stored GROUP BY 1) USING (dimension)"""


def book_enrichment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the book dimension: backfill previously unmatched books and insert new titles."""
    staged = read_table(spark, folder, STAGING)
    catalog = recorded_catalog(spark, folder)
    books = enrich_books(stored_warehouse(spark, folder), staged, catalog)
    catalog_columns = [
        "api_found",
        "api_author",
        "api_first_publish_year",
        "api_edition_count",
    ]
    return books.select("book_id", "title", "outcome", *catalog_columns)


BOOK_ENRICHMENT_UPSERT_SQL = f"""
WITH {CATALOG_DOCS},
wanted AS (
    SELECT book_id, title, 'updated' AS outcome FROM dim_book WHERE api_found IS NOT TRUE
    UNION ALL
    SELECT (SELECT coalesce(max(book_id), 0) FROM dim_book) + row_number() OVER (ORDER BY min(id)),
        title, 'inserted'
    FROM staging_oltp_data ANTI JOIN dim_book USING (title) WHERE title IS NOT NULL GROUP BY title),
changed AS (
    SELECT wanted.*, {API_COLUMNS}
    FROM wanted LEFT JOIN catalog_docs ON search_title = {trim("title")}
    WHERE outcome = 'inserted' OR doc IS NOT NULL)
SELECT book_id, title, outcome, api_found, api_author, api_first_publish_year, api_edition_count
FROM changed
UNION ALL
SELECT book_id, title, 'kept', api_found, api_author, api_first_publish_year, api_edition_count
FROM dim_book ANTI JOIN changed USING (book_id)"""


def customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored customer's first purchase date, purchase count and total spend."""
    customers = update_customer_lifetimes(stored_warehouse(spark, folder))
    return customers.select("customer_id", "customer_code", *LIFETIME_COLUMNS)


CUSTOMER_LIFETIME_SQL = """
SELECT customer_id, customer_code, min(purchase_date) AS first_purchase_date,
    count(sale_id) AS total_purchases,
    coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS total_amount_spent
FROM dim_customer LEFT JOIN fact_sales USING (customer_id) GROUP BY 1, 2"""
