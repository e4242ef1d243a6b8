"""Look up books in the volume search service and enrich sales with the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions import lookup_keys, replies
from shelfmart.functions.presence import has_text, is_positive
from shelfmart.functions.replies import FAILED, FOUND, NOT_FOUND, VOLUME_DEFAULTS
from shelfmart.functions.sql_text import literal, quoted
from shelfmart.functions.text import trimmed
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.schemas import VOLUME_COLUMNS
from shelfmart.scratch import materialize
from shelfmart.sources.services import LookupService, with_answered_flag

# Maps each cache column to its name in the enriched sales schema.
ENRICHED_NAMES = dict(zip(VOLUME_DEFAULTS, VOLUME_COLUMNS))

_KEY = "_volume_key"


def clean_keys(books: DataFrame) -> DataFrame:
    """Add ``catalog_title``, ``volume_title``, ``isbn`` and ``author``, null where invalid."""
    return books.withColumns(
        {
            "catalog_title": lookup_keys.catalog_title(F.col("title")),
            "volume_title": lookup_keys.volume_title(F.col("title")),
            "isbn": lookup_keys.usable_isbn(F.col("api_isbn")),
            "author": lookup_keys.usable_author(F.col("api_author")),
        }
    )


def possible_requests(books: DataFrame) -> DataFrame:
    """Return the distinct candidate requests by ``kind``, with the book count for each."""
    by_kind = F.create_map(
        F.lit("isbn"),
        lookup_keys.isbn_request(F.col("isbn")),
        F.lit("title"),
        lookup_keys.title_request(F.col("volume_title"), F.col("author")),
        F.lit("catalog"),
        lookup_keys.catalog_request(F.col("catalog_title")),
    )
    requests_df = (
        clean_keys(books).select(F.explode(by_kind).alias("kind", "request")).dropna()
    )
    return requests_df.groupBy("kind", "request").agg(F.count("*").alias("books"))


def _parse_volume_responses(responses: DataFrame) -> DataFrame:
    """Replace ``http_status`` and ``body`` with ``outcome`` and the matched ``volume``."""
    is_answered = F.col("answered")
    return (
        with_answered_flag(responses)
        .withColumn("volume", replies.parse_first_volume(is_answered, F.col("body")))
        .withColumn("outcome", replies.outcome(is_answered, F.col("volume")))
        .drop("http_status", "body", "answered")
    )


def parse_volume_replies(responses: DataFrame) -> DataFrame:
    """Replace ``http_status`` and ``body`` with ``outcome`` and the five metadata columns."""
    parsed_df = _parse_volume_responses(responses)
    return parsed_df.withColumns(replies.extract_volume_columns(F.col("volume"))).drop(
        "volume"
    )


def look_up_volumes(
    books: DataFrame,
    service: LookupService,
    row_id: str,
    retry_without_author: bool = False,
) -> DataFrame:
    """Look up each book by ISBN, falling back to title and author.

    ``books`` needs ``title`` and a unique ``row_id``; ``api_isbn`` and ``api_author`` are used if
    present. The result has ``row_id``, ``matched_by``, the five metadata columns and ``outcome``,
    which is ``not_found`` only if none of the book's requests failed.
    """
    title = lookup_keys.volume_title(F.col("title"))
    author = None
    if "api_author" in books.columns:
        author = lookup_keys.usable_author(F.col("api_author"))
    attempts = {"title": lookup_keys.title_request(title, author)}
    if "api_isbn" in books.columns:
        isbn = lookup_keys.usable_isbn(F.col("api_isbn"))
        attempts = {"isbn": lookup_keys.isbn_request(isbn), **attempts}
    if retry_without_author and author is not None:
        attempts["title_only"] = F.when(
            author.isNotNull(), lookup_keys.title_request(title)
        )

    state_df = books.withColumns(
        {"_match": F.lit(None), "_failed": F.lit(False), "matched_by": F.lit("none")}
    )
    for kind, request in attempts.items():
        state_df = _look_up_unmatched(state_df, kind, request, service, row_id)
    outcome = F.when(F.col("_match").isNotNull(), FOUND).when(F.col("_failed"), FAILED)
    output_cols = {
        "outcome": outcome.otherwise(NOT_FOUND),
        **replies.extract_volume_columns(F.col("_match")),
    }
    return state_df.withColumns(output_cols).select(row_id, "matched_by", *output_cols)


def _look_up_unmatched(
    books: DataFrame, kind: str, request: Column, service: LookupService, row_id: str
) -> DataFrame:
    requests_df = books.withColumn("request", F.when(F.col("_match").isNull(), request))
    parsed_df = _parse_volume_responses(service.fetch(requests_df)).select(
        "request", "outcome", "volume"
    )
    response_lookup = Lookup(materialize(parsed_df, "volumes"), ["request"])
    joined_df = join_lookups(requests_df, response_lookup, row_id=row_id)
    state_updates = {
        "_match": F.coalesce("_match", "volume"),
        "_failed": F.col("_failed") | F.col("outcome").eqNullSafe(FAILED),
        "matched_by": F.when(F.col("volume").isNotNull(), kind).otherwise(
            F.col("matched_by")
        ),
    }
    return joined_df.withColumns(state_updates).drop("request", "outcome", "volume")


def join_cache(
    df: DataFrame, cache: DataFrame, how: str = "left", row_id: str = "id"
) -> DataFrame:
    """Join the cache's metadata columns onto ``df``, using the trimmed title as the join key."""
    keyed_df = df.withColumn(_KEY, trimmed(F.col("title")))
    cache_lookup = Lookup(cache.withColumnRenamed("title", _KEY), [_KEY])
    return join_lookups(keyed_df, cache_lookup, how=how, row_id=row_id).drop(_KEY)


def to_enriched_columns(df: DataFrame) -> DataFrame:
    """Fill nulls in the five metadata columns with defaults and rename them to ``google_*``."""
    filled = {
        name: F.coalesce(name, F.lit(default))
        for name, default in VOLUME_DEFAULTS.items()
    }
    return df.withColumns(filled).withColumnsRenamed(ENRICHED_NAMES)


def attach_volumes(sales: DataFrame, cache: DataFrame) -> DataFrame:
    """Enrich sales with a non-null ``google_*`` column for each metadata column in ``cache``."""
    metadata_cols = [name for name in VOLUME_DEFAULTS if name in cache.columns]
    entries = cache.select("title", F.struct(*metadata_cols).alias("_entry"))
    passthrough_cols = [
        quoted(name) for name in sales.columns if name not in VOLUME_COLUMNS
    ]
    enrichment_exprs = [
        f"coalesce(_entry.{name}, {literal(VOLUME_DEFAULTS[name])}) AS {ENRICHED_NAMES[name]}"
        for name in metadata_cols
    ]
    return join_cache(sales, entries).selectExpr(*passthrough_cols, *enrichment_exprs)


def filter_complete_metadata(sales: DataFrame, cache: DataFrame) -> DataFrame:
    """Keep sales with complete book metadata, adding the ``rating`` and ``pages`` columns.

    Complete metadata has a positive rating, a positive page count and a non-empty description.
    """
    complete_df = cache.filter(
        is_positive(F.col("rating"))
        & is_positive(F.col("pages"))
        & has_text(F.col("description"))
    )
    return join_cache(
        sales, complete_df.select("title", "rating", "pages"), how="inner"
    )


def coverage(enriched_df: DataFrame) -> DataFrame:
    """Return a one-row summary of rating, page count and description coverage."""
    counts = enriched_df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_positive(F.col("google_rating"))).alias("with_rating"),
        F.count_if(is_positive(F.col("google_page_count"))).alias("with_pages"),
        F.count_if(has_text(F.col("google_description"))).alias("with_description"),
    )

    def to_percent(count_col: str) -> Column:
        percent = F.try_divide(
            (100 * F.col(count_col)).cast("decimal(18,0)"), F.col("total_rows")
        )
        return F.bround(percent, 1).cast("decimal(4,1)")

    return counts.select(
        "total_rows",
        "with_rating",
        to_percent("with_rating").alias("rating_percent"),
        "with_pages",
        to_percent("with_pages").alias("pages_percent"),
        "with_description",
    )
