"""Enrich sales and books with the fifteen ``api_`` columns from the catalog search service."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import replies
from shelfmart.functions.dates import timestamp_literal
from shelfmart.functions.lookup_keys import catalog_title
from shelfmart.functions.replies import CATALOG_SITE
from shelfmart.functions.sql_text import literal, quoted
from shelfmart.functions.text import trimmed
from shelfmart.operators.conform import with_defaults
from shelfmart.operators.joins import Lookup, distinct_keys, join_lookups
from shelfmart.operators.sampling import SEED, sample_keys
from shelfmart.schemas import CATALOG_COLUMNS
from shelfmart.scratch import materialize
from shelfmart.sources.services import LookupService, with_answered_flag

log = logging.getLogger(__name__)

COLLISION_SUFFIX = "_api_dup"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

_JOIN_KEY = "_catalog_key"
_BOOK = "_catalog_book"


def parse_catalog_replies(responses: DataFrame, site: str = CATALOG_SITE) -> DataFrame:
    """Replace ``http_status`` and ``body`` with ``outcome`` and the parsed catalog columns."""
    answered, doc = F.col("answered"), F.col("_doc")
    columns = {
        "outcome": replies.outcome(answered, doc),
        **replies.extract_catalog_columns(doc, site),
    }
    first_doc = replies.parse_first_doc(answered, F.col("body"))
    parsed = with_answered_flag(responses).withColumn("_doc", first_doc)
    return parsed.withColumns(columns).drop("http_status", "body", "answered", "_doc")


def fill_catalog_defaults(df: DataFrame, site: str = CATALOG_SITE) -> DataFrame:
    """Fill nulls in the ``api_`` columns present in ``df`` with their not-found defaults."""
    defaults = replies.catalog_defaults(site)
    return with_defaults(
        df, {name: defaults[name] for name in df.columns if name in defaults}
    )


def build_catalog_requests(df: DataFrame, title_column: str = "title") -> DataFrame:
    """Return the distinct titles eligible for lookup in a ``request`` column."""
    return distinct_keys(df, title_column, catalog_title).toDF("request")


@dataclass(frozen=True)
class CatalogMatches:
    """Lookup results keyed by trimmed title, materialized so that reuse sends no new requests."""

    books: DataFrame
    site: str

    @classmethod
    def look_up(
        cls,
        df: DataFrame,
        service: LookupService,
        title_column: str = "title",
        sample_size: int | None = None,
        seed: int = SEED,
        site: str = CATALOG_SITE,
    ) -> CatalogMatches:
        """Query the catalog once per distinct title, optionally limited to a sample of titles."""
        requests = sample_keys(
            build_catalog_requests(df, title_column), "request", sample_size, seed
        )
        parsed = parse_catalog_replies(service.fetch(requests).filter("answered"), site)
        book = F.struct(*CATALOG_COLUMNS).alias(_BOOK)
        return cls(
            materialize(
                parsed.select(F.col("request").alias(_JOIN_KEY), book), "books"
            ),
            site,
        )

    def attach(
        self, df: DataFrame, title_column: str = "title", row_id: str = "id"
    ) -> DataFrame:
        """Join the catalog columns, with defaults for nulls. Colliding names get ``_api_dup``."""
        keyed = df.withColumn(_JOIN_KEY, trimmed(F.col(title_column)))
        joined = join_lookups(keyed, Lookup(self.books, [_JOIN_KEY]), row_id=row_id)
        select_exprs = list(map(quoted, df.columns))
        for name, default in replies.catalog_defaults(self.site).items():
            alias = name + COLLISION_SUFFIX if name in df.columns else name
            select_exprs.append(
                f"coalesce({_BOOK}.{name}, {literal(default)}) AS {alias}"
            )
        return joined.selectExpr(*select_exprs)


def enrich_from_catalog(
    sales: DataFrame,
    service: LookupService,
    title_column: str = "title",
    sample_size: int | None = None,
    site: str = CATALOG_SITE,
) -> DataFrame:
    """Add catalog columns to the sales, or return them unchanged if the title column is missing."""
    if title_column not in sales.columns:
        log.warning("the sales have no column %r and stay as they are", title_column)
        return sales
    matches = CatalogMatches.look_up(
        sales, service, title_column, sample_size, site=site
    )
    return matches.attach(sales, title_column)


def summarize_enrichment(
    enriched: DataFrame, sample_size: int | None = None
) -> DataFrame:
    """Return a single-row summary of the catalog match rate for the enriched sales.

    The ``sample_size`` column is the distinct title count, capped at the sample size if given.
    """
    title_count = F.count_distinct("title")
    found_count = F.count_if("api_found")
    return enriched.agg(
        F.count("*").alias("total_rows"),
        F.lit(len(enriched.columns)).alias("total_columns"),
        (
            F.least(title_count, F.lit(sample_size)) if sample_size else title_count
        ).alias("sample_size"),
        found_count.alias("api_found_count"),
        F.try_divide(100 * found_count, F.count("*")).alias("enrichment_rate"),
    )


def upsert_books(
    existing_books: DataFrame,
    new_books: DataFrame,
    service: LookupService,
    load_time: dt.datetime,
    site: str = CATALOG_SITE,
) -> DataFrame:
    """Upsert catalog data for new and previously unmatched books, and return all books.

    ``outcome`` is ``inserted``, ``updated`` or ``kept``. Inserted and updated rows get the lookup
    values and ``load_time`` as ``updated_at``; kept rows are unchanged.
    """
    load_timestamp = timestamp_literal(load_time)
    books = existing_books.withColumn("_new", F.lit(False)).unionByName(
        new_books.withColumns({"_new": F.lit(True), "created_at": load_timestamp}),
        allowMissingColumns=True,
    )
    needs_lookup = F.col("_new") | ~F.col("api_found").eqNullSafe(True)
    matches = CatalogMatches.look_up(books.filter(needs_lookup), service, site=site)
    enriched = matches.attach(books, row_id="book_id")

    updates = {name: F.col(name + COLLISION_SUFFIX) for name in CATALOG_COLUMNS}
    outcome = F.when(F.col("_new"), INSERTED).when(
        needs_lookup & updates["api_found"], UPDATED
    )
    merged_columns = {
        name: F.when(outcome.isNotNull(), value).otherwise(F.col(name))
        for name, value in {**updates, "updated_at": load_timestamp}.items()
    }
    merged_columns["outcome"] = F.coalesce(outcome, F.lit(KEPT))
    return enriched.withColumns(merged_columns).select(
        *existing_books.columns, "outcome"
    )
