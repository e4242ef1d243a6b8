"""Handle missing values and sentinel values that mean "unknown"."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.errors import require_columns
from shelfmart.functions.presence import positive_or_null
from shelfmart.functions.sql_text import quoted
from shelfmart.operators.order_statistics import medians
from shelfmart.operators.volumes import join_cache
from shelfmart.scratch import materialize

# Maps each cache column to its cleaned output column.
CLEAN_NAMES = {"rating": "google_rating_clean", "pages": "google_page_count_clean"}


def drop_incomplete_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any required column."""
    require_columns(df, required_cols, "rows")
    # Per-column predicates can be pushed down below joins and into the scan.
    not_null = " AND ".join(f"{quoted(name)} IS NOT NULL" for name in required_cols)
    return df.filter(not_null or "true").dropna(subset=list(required_cols))


def compute_fill_medians(
    df: DataFrame, weight: Column | None = None, fallback: float | None = None
) -> dict[str, float | None]:
    """Return exact medians of positive ``rating`` and ``pages`` values, or ``fallback`` if none."""
    values = medians(df, {name: _known(name) for name in CLEAN_NAMES}, weight)
    return {
        name: fallback if values[name] is None else values[name] for name in CLEAN_NAMES
    }


def imputed_columns(fills: Mapping[str, float | None]) -> dict[str, Column]:
    """Build expressions that keep positive ratings and page counts and impute the rest."""
    return {
        CLEAN_NAMES[name]: F.coalesce(_known(name), F.lit(fills[name]))
        for name in fills
    }


def _known(name: str) -> Column:
    return positive_or_null(F.col(name)).cast("double")


def impute_volume_values(sales: DataFrame, cache: DataFrame) -> DataFrame:
    """Add median-imputed ratings and page counts. The medians are over sales, not titles.

    They are computed from sales counts per (rating, pages) pair, a far smaller table than sales.
    """
    values = cache.select("title", *CLEAN_NAMES)
    titles = join_cache(sales.groupBy("title").count(), values, row_id="title")
    pairs = materialize(
        titles.groupBy(*CLEAN_NAMES).agg(F.sum("count").alias("sales")), "values"
    )
    return join_cache(sales, values).withColumns(
        imputed_columns(compute_fill_medians(pairs, F.col("sales")))
    )
