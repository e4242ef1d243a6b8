"""Jobs that build, extend and maintain the warehouse.

Each job runs as one load transaction on a :class:`~shelfmart.sources.store.Store`. Loads are
atomic and idempotent: rerunning a job, even after an interruption, creates no duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.errors import require_columns
from shelfmart.functions.csv_text import NULL_TOKENS
from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar, timestamp_literal
from shelfmart.functions.replies import CATALOG_SITE
from shelfmart.operators.catalog import enrich_from_catalog, upsert_books
from shelfmart.operators.combine import combine_aggregates
from shelfmart.operators.conform import conform_to_table, cast_sales
from shelfmart.operators.constraints import is_unprocessed
from shelfmart.operators.deliveries import (
    parse_deliveries,
    filter_quarantined_records,
    filter_valid_records,
)
from shelfmart.operators.dimensions import BOOK, DIMENSIONS, NaturalKeyStats, Dimension
from shelfmart.operators.lifetime import with_lifetime_metrics
from shelfmart.operators.reports import sales_totals
from shelfmart.plans import loading
from shelfmart.schemas import SALE_FIELDS
from shelfmart.scratch import materialize
from shelfmart.sources.csv_datasets import resolve_input_path, write_csv
from shelfmart.sources.deliveries import read_deliveries
from shelfmart.sources.services import LookupService
from shelfmart.sources.store import LoadTransaction, Snapshot, Store
from shelfmart.star_schema import (
    BOOKS,
    CUSTOMERS,
    FACTS,
    LOCATIONS,
    REJECTED_RECORDS,
    REJECTED_SALES,
)


def load_files(
    warehouse: Store,
    input_paths: Sequence[str],
    calendar: Calendar = DEFAULT_CALENDAR,
    null_tokens: Sequence[str] = NULL_TOKENS,
    upstream_rejects: DataFrame | None = None,
) -> DataFrame:
    """Build the warehouse from the CSV files at the first existing path in ``input_paths``.

    Any catalog columns in the files are loaded into the book dimension. ``upstream_rejects``
    holds records that an earlier step failed to parse, which are appended to the quarantine table.
    Returns the :func:`verify` summary of the written tables, with an ``invalid_sales`` count.
    """
    deliveries = read_deliveries(warehouse.spark, *input_paths)
    with warehouse.load() as load:
        loading.truncate_star_schema(load, calendar)
        staged = loading.stage_deliveries(load, deliveries, null_tokens)
        loading.guard_against_empty_load(warehouse.snapshot(), staged)
        loading.add_sales(load, staged)
        if upstream_rejects is not None:
            load.append(REJECTED_RECORDS, upstream_rejects)
    snapshot = warehouse.snapshot()
    invalid_count = snapshot.read(REJECTED_SALES).agg(
        F.count("*").alias("invalid_sales")
    )
    return combine_aggregates(verify(snapshot), invalid_count)


def enrich_and_load_files(
    warehouse: Store,
    input_paths: Sequence[str],
    catalog: LookupService,
    enriched_path: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    null_tokens: Sequence[str] = NULL_TOKENS,
    processed_path: str | None = None,
) -> DataFrame:
    """Write catalog-enriched sales to ``enriched_path``, then run :func:`load_files`.

    The output preserves file and record order. The first dataset that exists is loaded, in this
    order of precedence: ``processed_path`` (if given), ``enriched_path``, then the raw files.
    """
    source_path = resolve_input_path(warehouse.spark, input_paths, enriched_path)
    parsed = parse_deliveries(
        read_deliveries(warehouse.spark, source_path), null_tokens
    )
    records = materialize(parsed, "records")
    sort_keys = ["file_name", "record_number"]
    sales = enrich_from_catalog(
        filter_valid_records(records).select(*sort_keys, *SALE_FIELDS), catalog
    )
    write_csv(sales.orderBy(*sort_keys).drop(*sort_keys), enriched_path)
    candidate_paths = [
        path for path in (processed_path, enriched_path, source_path) if path
    ]
    return load_files(
        warehouse,
        candidate_paths,
        calendar,
        null_tokens,
        filter_quarantined_records(records),
    )


def rebuild(
    warehouse: Store, staged: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Rebuild the star schema from all valid staged sales, processed or not; return the facts.

    Sale ids are assigned in staging id order, so the result is deterministic.
    """
    require_columns(staged, ["id", *SALE_FIELDS], "staging")
    with warehouse.load() as load:
        loading.truncate_star_schema(load, calendar, staging_too=False)
        return loading.add_sales(load, staged, by_arrival=True)


def refresh(
    warehouse: Store, staged: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> None:
    """Overwrite the warehouse's staging table and star schema in a single transaction."""
    require_columns(staged, ["id", *SALE_FIELDS], "staging")
    with warehouse.load() as load:
        loading.truncate_star_schema(load, calendar)
        run_actions_concurrently(
            warehouse.spark,
            [
                partial(loading.stage, load, staged),
                partial(loading.add_sales, load, staged),
            ],
        )


def append_unprocessed(warehouse: Store, staged: DataFrame) -> DataFrame:
    """Incrementally load unprocessed staged sales and return the appended facts."""
    with warehouse.load() as load:
        return add_unprocessed(load, staged)


def add_unprocessed(load: LoadTransaction, staged: DataFrame) -> DataFrame:
    """Like :func:`append_unprocessed`, but within the caller's open transaction."""
    require_columns(staged, ["id", *SALE_FIELDS, "processed"], "staging")
    return loading.add_sales(
        load, loading.filter_unprocessed(load, staged.filter(is_unprocessed()))
    )


def merge_dimensions(warehouse: Store, staged: DataFrame) -> dict[Dimension, DataFrame]:
    """Rewrite the four dimensions, adding new natural keys from all staged rows, valid or not.

    Returns each written dimension with an added ``is_new`` flag.
    """

    def merge(
        load: LoadTransaction, dimension: Dimension, max_id: int, new_rows: DataFrame
    ) -> DataFrame:
        table = dimension.table
        merged = load.read(table).unionByName(
            conform_to_table(new_rows, table, load.started_at)
        )
        is_new = F.col(dimension.id_column) > max_id
        return load.replace(table, merged).withColumn("is_new", is_new)

    with warehouse.load() as load:
        max_ids = {
            dim: loading.get_id_high_water_mark(load, dim.table, dim.id_column)
            for dim in DIMENSIONS
        }
        new_members = loading.allocate_new_members(
            load, NaturalKeyStats(cast_sales(staged))
        )
        merges = [
            partial(merge, load, dim, max_ids[dim], new_members[dim])
            for dim in DIMENSIONS
        ]
        return dict(zip(DIMENSIONS, run_actions_concurrently(warehouse.spark, merges)))


def enrich_books(
    warehouse: Store,
    staged: DataFrame,
    catalog: LookupService,
    site: str = CATALOG_SITE,
) -> DataFrame:
    """Upsert the book dimension: backfill newly matched books and insert new staged titles.

    Returns all books, each with its ``outcome``.
    """
    require_columns(staged, ["id", "title"], "staging")
    with warehouse.load() as load:
        new_books = loading.allocate_new_members(load, NaturalKeyStats(staged, [BOOK]))[
            BOOK
        ]
        books = upsert_books(
            load.read(BOOKS), new_books, catalog, load.started_at, site
        )
        load.replace(BOOKS, books)
    return books


def update_customer_lifetimes(warehouse: Store) -> DataFrame:
    """Overwrite and return the customer dimension, with lifetime metrics from all facts."""
    with warehouse.load() as load:
        customers = with_lifetime_metrics(load.require(CUSTOMERS), load.require(FACTS))
        now = timestamp_literal(load.started_at)
        return load.replace(CUSTOMERS, customers.withColumn("updated_at", now))


def verify(snapshot: Snapshot) -> DataFrame:
    """Return one row of counts, totals and the calendar's date range, scanning each table once."""
    null_amounts = F.count_if(F.col("total_amount").isNull()).alias("null_amounts")
    metrics = combine_aggregates(
        snapshot.require(FACTS).agg(*sales_totals(), null_amounts),
        snapshot.read(BOOKS).agg(F.count("*").alias("total_books")),
        snapshot.read(CUSTOMERS).agg(F.count("*").alias("total_customers")),
        snapshot.read(LOCATIONS).agg(F.count("*").alias("total_locations")),
        loading.get_date_dimension(snapshot).agg(
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        ),
    )
    count_columns = ["total_sales", "total_books", "total_customers", "total_locations"]
    amount_columns = ["null_amounts", "total_revenue", "total_profit"]
    return metrics.select(*count_columns, "first_date", "last_date", *amount_columns)
