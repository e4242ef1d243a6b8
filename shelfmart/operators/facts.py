"""Build fact rows from typed sales, and denormalize facts back into flat rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.errors import require_columns
from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.functions.profit import profit_margin
from shelfmart.operators.dimensions import NaturalKeyStats, Dimension, get_member_ids
from shelfmart.operators.joins import Lookup, join_all_matches, join_lookups
from shelfmart.schemas import LEGACY_BOOKS
from shelfmart.star_schema import computed_fact_keys

Members = Mapping[Dimension, DataFrame]


def resolve_keys(
    sales: DataFrame, members: Members, key_stats: NaturalKeyStats | None = None
) -> DataFrame:
    """Add each dimension's surrogate key, or null if the natural key is null or unmatched.

    The joins never duplicate a sale. Passing ``key_stats`` avoids the scan that detects hot keys.
    """
    lookups = [
        Lookup(
            get_member_ids(df, dim),
            list(dim.keys),
            key_stats.key_counts(dim) if key_stats else None,
        )
        for dim, df in members.items()
    ]
    return join_lookups(sales, *lookups, row_id="id")


def flag_unresolved(
    sales: DataFrame, members: Members, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Apply :func:`resolve_keys`, add ``date_id`` and set ``rejected`` where any id is null."""
    with_date_id = sales.withColumn("date_id", calendar.date_id(F.col("purchase_date")))
    rejected = F.col("date_id").isNull()
    for dim in members:
        rejected |= F.col(dim.id_column).isNull()
    return resolve_keys(with_date_id, members).withColumn("rejected", rejected)


def build_facts(
    sales: DataFrame,
    members: Members,
    calendar: Calendar = DEFAULT_CALENDAR,
    key_stats: NaturalKeyStats | None = None,
) -> DataFrame:
    """Add all six dimension ids and the margin to valid sales; rename ``id`` to ``staging_id``."""
    margin = profit_margin(F.col("profit"), F.col("total_amount"))
    computed = {**computed_fact_keys(calendar), "profit_margin": margin}
    resolved = resolve_keys(sales, members, key_stats)
    return resolved.withColumns(computed).withColumnRenamed("id", "staging_id")


def with_natural_keys(facts: DataFrame, members: Members) -> DataFrame:
    """Add the given dimensions' natural keys, dropping facts with any unmatched id."""
    lookups = [
        Lookup(df.select(dim.id_column, *dim.keys.values()), [dim.id_column])
        for dim, df in members.items()
    ]
    return join_lookups(facts, *lookups, how="inner", row_id="sale_id")


def with_legacy_books(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Left join sales to legacy books on exact title. A sale repeats for each matching book row."""
    require_columns(sales, ["title"], "sales")
    require_columns(books, LEGACY_BOOKS.columns, "book list")
    by_title = Lookup(books.select(*LEGACY_BOOKS.columns), ["title"])
    return join_all_matches(sales, by_title, row_id="id")
