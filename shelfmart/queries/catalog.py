"""Catalog enrichment queries that replay recorded search service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.catalog import (
    build_catalog_requests,
    fill_catalog_defaults,
    parse_catalog_replies,
)
from shelfmart.operators.sampling import flag_sample
from shelfmart.plans.enrichment import CatalogRun, enrich_with_catalog
from shelfmart.queries.inputs import recorded_catalog
from shelfmart.queries.sql_parts import (
    API_COLUMNS,
    CATALOG_REPLIES,
    CATALOG_SALES,
    trim,
    null_if_placeholder,
)
from shelfmart.schemas import CATALOG_COLUMNS, CATALOG_RESPONSES, DIM_BOOK, STAGING
from shelfmart.scratch import new_scratch_path
from shelfmart.sources.tables import read_table, table_path

TRIAL_TITLES = 50


def _enrich_staging(
    spark: SparkSession, folder: str, sample_size: int | None = None
) -> CatalogRun:
    input_paths = [table_path(folder, STAGING)]
    output_path = new_scratch_path(spark, "catalog-enriched")
    return enrich_with_catalog(
        spark, input_paths, output_path, recorded_catalog(spark, folder), sample_size
    )


def catalog_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich staged sales with the 15 catalog columns and write them as a CSV dataset."""
    return _enrich_staging(spark, folder).rows.select("id", "title", *CATALOG_COLUMNS)


CATALOG_ENRICHMENT_SQL = f"""
WITH {CATALOG_SALES} SELECT id, title, COLUMNS('^api_') FROM catalog_sales"""


def enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the catalog match rate of staged sales and write the summary as JSON."""
    return _enrich_staging(spark, folder).write_summary(
        f"{new_scratch_path(spark, 'summary')}.json"
    )


ENRICHMENT_SUMMARY_SQL = f"""
WITH {CATALOG_SALES}
SELECT count(*) AS total_rows, 25 AS total_columns, count(DISTINCT title) AS sample_size,
    count(*) FILTER (api_found) AS api_found_count,
    100 * api_found_count / nullif(total_rows, 0) AS enrichment_rate
FROM catalog_sales"""


def trial_enrichment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise a trial run that enriches all sales but looks up only 50 random titles."""
    run = _enrich_staging(spark, folder, sample_size=TRIAL_TITLES)
    return run.write_summary(f"{new_scratch_path(spark, 'summary')}.json")


def catalog_fetch_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final response for each distinct staged title, after up to three attempts."""
    requests = build_catalog_requests(read_table(spark, folder, STAGING))
    responses = recorded_catalog(spark, folder).fetch(requests)
    return responses.withColumnRenamed("request", "search_title")


CATALOG_FETCH_RETRIES_SQL = f"""
WITH {CATALOG_REPLIES},
tries AS (
    SELECT search_title, unnest([1, 2, 3]) AS attempt
    FROM (SELECT DISTINCT {null_if_placeholder(trim("title"), "nan")} AS search_title FROM staging_oltp_data)
    WHERE search_title IS NOT NULL)
SELECT search_title, attempt::INT AS attempts, sound_body IS NOT NULL AS answered, http_status, body
FROM tries LEFT JOIN catalog_replies USING (search_title, attempt)
WHERE sound_body IS NOT NULL OR attempt = 3
QUALIFY row_number() OVER (PARTITION BY search_title ORDER BY attempt) = 1"""


def parse_catalog_search(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each recorded catalog response into an outcome and the 15 catalog columns."""
    parsed = parse_catalog_replies(read_table(spark, folder, CATALOG_RESPONSES))
    return parsed.select("response_id", "outcome", *CATALOG_COLUMNS)


PARSE_CATALOG_SEARCH_SQL = f"""
WITH {CATALOG_REPLIES}
SELECT response_id,
    CASE WHEN doc IS NOT NULL THEN 'found' WHEN sound_body IS NOT NULL THEN 'not_found'
         ELSE 'failed' END AS outcome, {API_COLUMNS}
FROM catalog_replies"""


def fill_book_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls in the book dimension's catalog columns with the not-found defaults."""
    books = read_table(spark, folder, DIM_BOOK)
    return fill_catalog_defaults(books.select("book_id", *CATALOG_COLUMNS))


FILL_BOOK_DEFAULTS_SQL = f"""
WITH not_found AS (
    SELECT book_id, {API_COLUMNS} FROM (SELECT book_id, NULL::JSON AS doc FROM dim_book))
SELECT book_id, {", ".join(f"coalesce(b.{name}, d.{name}) AS {name}" for name in CATALOG_COLUMNS)}
FROM dim_book b JOIN not_found d USING (book_id)"""


def sample_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Count staged sales per title and flag a random sample of 50 titles."""
    sales = read_table(spark, folder, STAGING).dropna(subset=["title"])
    titles = sales.groupBy("title").agg(F.count("*").alias("total_sales"))
    return flag_sample(titles, "title", TRIAL_TITLES)
