"""Jobs that extract sales, enrich them from the catalog and volume services and export them as CSV.

Sales are read from the first existing path in ``inputs``, as Parquet or CSV. CSV values that match
one of the ``null_tokens`` are read as null.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.errors import require_columns
from shelfmart.functions.dates import utc_now
from shelfmart.functions.replies import CATALOG_SITE
from shelfmart.models.feature_sets import PROCESSED_COLUMNS, process_enriched_sales
from shelfmart.operators.catalog import enrich_from_catalog, summarize_enrichment
from shelfmart.operators.facts import with_legacy_books
from shelfmart.operators.profiling import column_profile
from shelfmart.operators.volumes import attach_volumes, coverage
from shelfmart.plans.volume_cache import VolumeCache
from shelfmart.schemas import CATALOG_COLUMNS, SALE_FIELDS, STAGING
from shelfmart.scratch import materialize
from shelfmart.sources import files
from shelfmart.sources.csv_datasets import read_csv, resolve_input_path, write_csv
from shelfmart.sources.sales import ARRIVAL, arrival_order, read_sales
from shelfmart.sources.services import LookupService

log = logging.getLogger(__name__)

EXTRACT_FIELDS = (
    "purchase_date",
    "customer_id",
    "title",
    "item_price",
    "total_amount",
    "quantity",
    "category",
)
STAGING_METADATA_COLUMNS = tuple(
    name for name in STAGING.columns if name not in SALE_FIELDS
)
PREVIEW_ROWS = 3


def extract_sales(
    sales: DataFrame, books: DataFrame, output: str, compression: str | None = None
) -> DataFrame:
    """Add the age and author of each matching legacy book, then write and return the sales.

    If ``sales`` is empty, log a warning and leave the dataset at ``output`` unchanged.
    """
    require_columns(sales, EXTRACT_FIELDS, "sales")
    extract = with_legacy_books(sales, books).select(
        *EXTRACT_FIELDS, "book_age", "author"
    )
    if sales.isEmpty():
        log.warning("there are no sales to extract; nothing is written to %s", output)
        return extract
    observation = Observation()
    write_csv(
        extract.observe(observation, F.count("*").alias("rows")), output, compression
    )
    log.info("extracted %d rows to %s", observation.get["rows"], output)
    return read_csv(sales.sparkSession, output, dict(extract.dtypes))


@dataclass(frozen=True)
class CatalogRun:
    """Result of a catalog enrichment run: the enriched rows and the input and output paths."""

    rows: DataFrame
    source: str
    output: str
    sample_size: int | None

    def write_summary(self, path: str) -> DataFrame:
        """Write the catalog match statistics as JSON and return them as a single row."""
        require_columns(self.rows, ["title", "api_found"], "enriched sales")
        metrics = summarize_enrichment(
            self.rows.drop(*STAGING_METADATA_COLUMNS), self.sample_size
        )
        summary = materialize(metrics, "summary")
        metadata = {
            "timestamp": f"{utc_now():%F %T}",
            "input": self.source,
            "output": self.output,
        }
        files.write_json(
            summary.sparkSession, path, {**metadata, **summary.first().asDict()}
        )
        return summary


def enrich_with_catalog(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    catalog_service: LookupService,
    sample_size: int | None = None,
    site: str = CATALOG_SITE,
    null_tokens: Sequence[str] = (),
) -> CatalogRun:
    """Write the sales with the 15 catalog columns, excluding the staging metadata columns.

    If ``sample_size`` is set, only that many titles are looked up and the rest get default values.
    """
    source = resolve_input_path(spark, inputs, output)
    sales = read_sales(spark, source, null_tokens=null_tokens)
    enriched = enrich_from_catalog(
        sales, catalog_service, sample_size=sample_size, site=site
    )
    write_csv(enriched.drop(*STAGING_METADATA_COLUMNS), output)
    return CatalogRun(enriched, source, output, sample_size)


def enrich_with_volumes(
    spark: SparkSession,
    inputs: Sequence[str],
    output: str,
    cache: VolumeCache,
    volume_service: LookupService,
    null_tokens: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Add the five ``google_`` columns, then write and return the sales.

    Only uncached titles are looked up, so a rerun does not repeat saved lookups.
    """
    source = resolve_input_path(spark, inputs, output)
    sales = read_sales(spark, source, null_tokens=null_tokens, in_order=True)
    require_columns(sales, ["title"], "sales")
    cache.top_up(sales, volume_service)
    enriched = attach_volumes(sales.drop(ARRIVAL), cache.entries())
    write_csv(enriched, output, compression)
    return read_csv(spark, output, dict(enriched.dtypes))


def report_coverage(enriched: DataFrame) -> DataFrame:
    """Log the first rows of volume-enriched sales and return their coverage."""
    columns = ["title", "google_rating", "google_page_count"]
    require_columns(enriched, [*columns, "google_description"], "enriched sales")
    preview = enriched.select(
        *columns, arrival_order(enriched).alias("arrival")
    ).orderBy("arrival")
    for *row, _ in preview.take(PREVIEW_ROWS):
        log.info("title %r, rating %s, %s pages", *row)
    return coverage(enriched)


def extract_enrich_and_check(
    sales: DataFrame,
    books: DataFrame,
    output: str,
    cache: VolumeCache,
    volume_service: LookupService,
    compression: str | None = "gzip",
) -> DataFrame:
    """Write ``<output>/extract``, enrich it into ``<output>/enriched`` and return its coverage.

    The book description is repeated on every sale, so uncompressed CSV is many times larger than
    the input. Both datasets are therefore compressed unless ``compression`` is None.
    """
    spark = sales.sparkSession
    extract_path = f"{output}/extract"
    enriched_path = f"{output}/enriched"
    extract = extract_sales(sales, books, extract_path, compression)
    if sales.isEmpty():
        return coverage(attach_volumes(extract, cache.entries()))
    enrich_with_volumes(
        spark,
        [extract_path],
        enriched_path,
        cache,
        volume_service,
        compression=compression,
    )
    return report_coverage(read_sales(spark, enriched_path, in_order=True))


def write_processed_dataset(enriched: DataFrame, output: str) -> DataFrame:
    """Add the 13 model columns to catalog-enriched sales and return the result.

    Writes the 38-column dataset to ``<output>/sales`` and its column profile to
    ``<output>/columns``, both as CSV.
    """
    require_columns(enriched, [*SALE_FIELDS, *CATALOG_COLUMNS], "enriched sales")
    processed = process_enriched_sales(materialize(enriched, "enriched"))
    dataset = processed.select(*SALE_FIELDS, *CATALOG_COLUMNS, *PROCESSED_COLUMNS)
    run_actions_concurrently(
        enriched.sparkSession,
        [
            partial(write_csv, dataset, f"{output}/sales"),
            partial(write_csv, profile_processed(dataset), f"{output}/columns"),
        ],
    )
    return processed


def profile_processed(dataset: DataFrame) -> DataFrame:
    """Return the column profile of the processed dataset.

    Most columns are book-level attributes. They are pre-aggregated to distinct combinations,
    weighted by row count, to avoid processing the same values once per sale.
    """
    sale_columns = [
        *SALE_FIELDS,
        "category_encoded",
        "quantity_scaled",
        "total_amount_scaled",
    ]
    books = dataset.drop(*sale_columns)
    book_profile = column_profile(books.groupBy(*books.columns).count(), weight="count")
    return column_profile(dataset.select(*sale_columns)).union(book_profile)
