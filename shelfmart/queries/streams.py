"""Queries that run the streaming jobs over all available input and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.dimensions import DIMENSIONS
from shelfmart.operators.facts import with_natural_keys
from shelfmart.operators.reports import money_sum
from shelfmart.plans.classification import train
from shelfmart.queries.inputs import (
    empty_store,
    recorded_volumes,
    stored_warehouse,
    working_cache,
)
from shelfmart.queries.sql_parts import (
    FILE_RECORDS,
    SALE_COLUMNS,
    TOTALS,
    UPDATED_CACHE,
    checked,
    trim,
)
from shelfmart.schemas import MEASURES, SALE_FIELDS, SALE_FILES, STAGING
from shelfmart.scratch import new_scratch_path
from shelfmart.sources.store import open_tables
from shelfmart.sources.tables import table_path
from shelfmart.star_schema import FACTS, STAGED_SALES
from shelfmart.streaming.annotation import enrich_arriving_sales, score_arriving_sales
from shelfmart.streaming.customer_lifetime import track_customer_lifetimes
from shelfmart.streaming.daily_sales import track_daily_sales
from shelfmart.streaming.loading import load_arriving_sales, stage_arriving_files
from shelfmart.streaming.quality_monitor import monitor_quality


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream staged sales into the warehouse and return the new facts with their natural keys."""
    warehouse = stored_warehouse(spark, folder)
    load_arriving_sales(table_path(folder, STAGING), warehouse)
    snapshot = warehouse.snapshot()
    new_facts = snapshot.read(FACTS).filter(F.col("staging_id").isNotNull())
    dimension_dfs = {
        dimension: snapshot.read(dimension.table) for dimension in DIMENSIONS
    }
    id_columns = [
        "staging_id",
        "sale_id",
        *(dimension.id_column for dimension in DIMENSIONS),
    ]
    natural_keys = [
        "purchase_date",
        "customer_code",
        "title",
        "category_name",
        "city",
        "state",
    ]
    return with_natural_keys(new_facts, dimension_dfs).select(
        *id_columns, *natural_keys, *MEASURES
    )


def stream_file_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the input files into the staging table and summarize the staged rows per file."""
    warehouse = empty_store(spark)
    stage_arriving_files(table_path(folder, SALE_FILES), warehouse)
    per_file = warehouse.read(STAGED_SALES).groupBy("file_name")
    return per_file.agg(
        F.count("*").alias("staged_rows"),
        F.count_if(F.col("total_amount").isNull()).alias("null_amounts"),
        money_sum("total_amount").alias("total_revenue"),
    )


STREAM_FILE_STAGING_SQL = f"""
WITH {FILE_RECORDS}
SELECT file_name, count(*) AS staged_rows, count(*) - count(total_amount) AS null_amounts,
    sum(total_amount)::DECIMAL(22,2) AS total_revenue
FROM file_records GROUP BY 1"""


def stream_sales_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all valid staged sales by day, including late-arriving records."""
    return track_daily_sales(table_path(folder, STAGING), empty_store(spark))


STREAM_SALES_BY_DATE_SQL = f"""
WITH {checked()} SELECT day AS full_date, {TOTALS} FROM valid GROUP BY day"""


def stream_customer_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer lifetime metrics over historical and newly staged sales."""
    staging_path = table_path(folder, STAGING)
    history = open_tables(spark, folder)
    return track_customer_lifetimes(staging_path, history, empty_store(spark))


STREAM_CUSTOMER_LIFETIME_SQL = f"""
WITH {checked()}
SELECT customer_code, min(day) AS first_purchase_date, count(day) AS total_purchases,
    coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS total_amount_spent
FROM (SELECT customer_code, purchase_date AS day, total_amount
      FROM dim_customer LEFT JOIN fact_sales USING (customer_id)
      UNION ALL SELECT customer_id, day, total_amount FROM valid WHERE processed IS NOT TRUE)
GROUP BY 1"""


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count total rows, rows with nulls, rejected rows and duplicates per arrival date."""
    return monitor_quality(table_path(folder, STAGING), empty_store(spark))


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {checked()}
SELECT created_at::DATE AS arrival_date, count(*) AS total_rows,
    count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in SALE_FIELDS)}) AS rows_with_nulls,
    count(*) FILTER (NOT is_valid) AS rejected_rows,
    count(*) - count(DISTINCT struct_pack({SALE_COLUMNS})) AS duplicate_rows
FROM checked GROUP BY 1"""


def stream_title_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each staged sale with its book's rating and page count as of ingestion."""
    cache = working_cache(spark, folder)
    service = recorded_volumes(spark, folder)
    staging_path = table_path(folder, STAGING)
    enriched = enrich_arriving_sales(staging_path, empty_store(spark), cache, service)
    return enriched.select("id", "title", "google_rating", "google_page_count")


STREAM_TITLE_ENRICHMENT_SQL = f"""
WITH {UPDATED_CACHE}
SELECT id, s.title, coalesce(rating, 0) AS google_rating, coalesce(pages, 0) AS google_page_count
FROM staging_oltp_data s LEFT JOIN updated_cache c ON c.title = {trim("s.title")}"""


def stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a classifier, then score the stream of valid, unprocessed sales."""
    model_path = new_scratch_path(spark, "classifier")
    train(open_tables(spark, folder), model_path)
    return score_arriving_sales(
        table_path(folder, STAGING), model_path, empty_store(spark)
    )
