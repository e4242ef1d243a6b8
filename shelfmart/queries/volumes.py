"""Enrichment from the volume search API and its cache, replaying recorded API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.operators import volumes
from shelfmart.operators.catalog import enrich_from_catalog
from shelfmart.plans.enrichment import enrich_with_volumes, extract_enrich_and_check
from shelfmart.queries.inputs import (
    delivered_sales,
    recorded_catalog,
    recorded_volumes,
    working_cache,
)
from shelfmart.queries.sql_parts import (
    CATALOG_SALES,
    GOOGLE_COLUMNS,
    UPDATED_CACHE,
    VOLUME_REPLIES,
    trim,
    null_if_placeholder,
)
from shelfmart.schemas import (
    DIM_BOOK,
    LEGACY_BOOKS,
    STAGING,
    VOLUME_CACHE,
    VOLUME_COLUMNS,
    VOLUME_RESPONSES,
)
from shelfmart.scratch import new_scratch_path
from shelfmart.sources.tables import read_table, table_path

_KEYS = f"""{null_if_placeholder(trim("title"), "nan")} AS catalog_title,
    {null_if_placeholder(trim("title"), "unknown")} AS volume_title,
    {null_if_placeholder(trim("replace(api_isbn, '-', '')"), "0", "nan", "unknown")} AS isbn,
    {null_if_placeholder("api_author", "unknown", "unknown author")} AS author"""

_TITLE_REQUEST = "'intitle:' || volume_title || coalesce('+inauthor:' || author, '')"

_BEST_MATCH_JOINS = f"""
    LEFT JOIN first_replies i ON i.outcome = 'found' AND i.search_query = 'isbn:' || isbn
    LEFT JOIN first_replies t ON t.outcome = 'found' AND t.search_query = {_TITLE_REQUEST}"""


def _percent_sql(count_expr: str) -> str:
    return f"(round_even(1000 * {count_expr} / nullif(total_rows, 0), 0) / 10)::DECIMAL(4,1)"


def volume_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Add rating, page count, categories and description to staged sales and write them as CSV."""
    input_paths = [table_path(folder, STAGING)]
    output_path = new_scratch_path(spark, "volume-enriched")
    cache = working_cache(spark, folder)
    service = recorded_volumes(spark, folder)
    enriched = enrich_with_volumes(spark, input_paths, output_path, cache, service)
    return enriched.select("id", "title", *VOLUME_COLUMNS)


VOLUME_ENRICHMENT_SQL = f"""
WITH {UPDATED_CACHE}
SELECT id, s.title, {GOOGLE_COLUMNS}
FROM staging_oltp_data s LEFT JOIN updated_cache c ON c.title = {trim("s.title")}"""


def catalog_guided_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich staged sales with volume metadata, looked up by the catalog's ISBN and author."""
    sales = enrich_from_catalog(
        read_table(spark, folder, STAGING), recorded_catalog(spark, folder)
    )
    cache = working_cache(spark, folder)
    cache.top_up(sales, recorded_volumes(spark, folder))
    enriched = volumes.attach_volumes(sales, cache.entries())
    return enriched.select("id", "title", "api_isbn", "api_author", *VOLUME_COLUMNS)


CATALOG_GUIDED_ENRICHMENT_SQL = f"""
WITH {CATALOG_SALES}, {VOLUME_REPLIES},
sales AS (
    SELECT id, title, api_isbn, api_author, {trim("title")} AS key, {_KEYS} FROM catalog_sales),
hits AS (
    SELECT DISTINCT key, coalesce(i.response_id, t.response_id) AS response_id
    FROM sales {_BEST_MATCH_JOINS}
    WHERE volume_title IS NOT NULL AND key NOT IN (SELECT title FROM volume_cache)),
entries AS (
    SELECT * RENAME (title AS key) FROM volume_cache
    UNION ALL BY NAME FROM hits JOIN first_replies USING (response_id))
SELECT id, title, api_isbn, api_author, {GOOGLE_COLUMNS} FROM sales LEFT JOIN entries USING (key)"""


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and enrich sales, then report rating, page count and description coverage."""
    return extract_enrich_and_check(
        delivered_sales(spark, folder),
        read_table(spark, folder, LEGACY_BOOKS),
        new_scratch_path(spark, "coverage"),
        working_cache(spark, folder),
        recorded_volumes(spark, folder),
    )


ENRICHMENT_COVERAGE_SQL = f"""
WITH {UPDATED_CACHE}
SELECT count(*) AS total_rows, count(*) FILTER (rating > 0 AND NOT isnan(rating)) AS with_rating,
    {_percent_sql("with_rating")} AS rating_percent,
    count(*) FILTER (pages > 0) AS with_pages,
    {_percent_sql("with_pages")} AS pages_percent,
    count(*) FILTER (description <> '') AS with_description
FROM staging_oltp_data s LEFT JOIN legacy_books b ON b.title = s.title
LEFT JOIN updated_cache c ON c.title = {trim("s.title")}"""


def cache_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Look up uncached staged titles and return the updated cache. Failures are not cached."""
    cache = working_cache(spark, folder)
    cache.top_up(read_table(spark, folder, STAGING), recorded_volumes(spark, folder))
    cache.compact()
    return cache.entries()


CACHE_UPSERT_SQL = f"WITH {UPDATED_CACHE} SELECT * FROM updated_cache"


def fallback_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each stored book's volume metadata by ISBN, falling back to title and author."""
    books = read_table(spark, folder, DIM_BOOK)
    results = volumes.look_up_volumes(
        books, recorded_volumes(spark, folder), row_id="book_id"
    )
    return volumes.to_enriched_columns(results).drop("outcome")


FALLBACK_LOOKUP_SQL = f"""
WITH {VOLUME_REPLIES},
hits AS (
    SELECT book_id, coalesce(i.response_id, t.response_id) AS response_id,
        CASE WHEN i.response_id IS NOT NULL THEN 'isbn' WHEN t.response_id IS NOT NULL THEN 'title'
             ELSE 'none' END AS matched_by
    FROM (SELECT book_id, {_KEYS} FROM dim_book) {_BEST_MATCH_JOINS})
SELECT book_id, matched_by, {GOOGLE_COLUMNS}
FROM hits LEFT JOIN first_replies USING (response_id)"""


def parse_volume_info(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each recorded volume response into its outcome and five metadata columns."""
    parsed = volumes.parse_volume_replies(read_table(spark, folder, VOLUME_RESPONSES))
    return volumes.to_enriched_columns(parsed).select(
        "response_id", "outcome", *VOLUME_COLUMNS
    )


PARSE_VOLUME_INFO_SQL = f"""
WITH {VOLUME_REPLIES} SELECT response_id, outcome, {GOOGLE_COLUMNS} FROM volume_replies"""


def clean_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize stored book titles, ISBNs and authors into lookup keys, or null if unusable."""
    keys = volumes.clean_keys(read_table(spark, folder, DIM_BOOK))
    return keys.select("book_id", "catalog_title", "volume_title", "isbn", "author")


CLEAN_LOOKUP_KEYS_SQL = f"SELECT book_id, {_KEYS} FROM dim_book"


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct catalog and volume API requests that enriching stored books may send."""
    return volumes.possible_requests(read_table(spark, folder, DIM_BOOK))


LOOKUP_REQUESTS_SQL = f"""
SELECT kind, request, count(*) AS books
FROM (UNPIVOT (SELECT 'isbn:' || isbn AS isbn, {_TITLE_REQUEST} AS title,
                   'title=' || catalog_title AS catalog
               FROM (SELECT {_KEYS} FROM dim_book))
      ON COLUMNS(*) INTO NAME kind VALUE request)
GROUP BY 1, 2"""


def sales_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged sales whose book has a valid rating, page count and description."""
    cache = read_table(spark, folder, VOLUME_CACHE)
    sales = volumes.filter_complete_metadata(read_table(spark, folder, STAGING), cache)
    return sales.select("id", "title", "rating", "pages")


SALES_WITH_METADATA_SQL = f"""
SELECT id, s.title, rating, pages
FROM staging_oltp_data s JOIN volume_cache c ON c.title = {trim("s.title")}
WHERE rating > 0 AND NOT isnan(rating) AND pages > 0 AND description <> ''"""
