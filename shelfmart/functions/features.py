"""Row-level model features."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions.presence import positive_or_null
from shelfmart.functions.replies import CATALOG_DEFAULTS
from shelfmart.functions.sql_text import format_literals

AS_OF_YEAR = 2025
BULK_QUANTITY = 3
NEW_RELEASE_AGE = 2
RECENT_AGE = 5
CLASSIC_AGE = 20
PAGE_CUTS = (150, 300, 500)
RATING_CUTS = (3, 4, 4.5)

_MONTH_ANGLES = [math.tau * month / 12 for month in range(1, 13)]
_CYCLICAL_DECIMALS = 9


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_unknown(value: Column) -> Column:
    """Cast to double, replacing null, NaN and negative values with 0."""
    return F.coalesce(positive_or_null(value).cast("double"), F.lit(0.0))


def bucketize(value: Column, cuts: Sequence[float]) -> Column:
    """Return the bucket index (the number of cut points <= ``value``), or null for null input."""
    return sum(
        ((value >= cut).cast("int") for cut in cuts), F.when(value.isNotNull(), 0)
    )


def quantity_features(quantity: Column) -> dict[str, Column]:
    """Build ``quantity_log`` (null for a negative quantity) and ``is_bulk_order``."""
    return {
        "quantity_log": F.log1p(quantity),
        "is_bulk_order": to_flag(quantity >= BULK_QUANTITY),
    }


def month_features(month: Column) -> dict[str, Column]:
    """Encode the month cyclically as sine and cosine, so December is adjacent to January.

    The twelve values are looked up instead of computed per row. Rounding to nine decimals gives
    symmetric months identical values, so tree models cannot split on floating-point noise.
    """
    features = {}
    for name, trig_fn in (("month_sin", math.sin), ("month_cos", math.cos)):
        values = [
            round(trig_fn(angle), _CYCLICAL_DECIMALS) + 0.0 for angle in _MONTH_ANGLES
        ]
        features[name] = F.get(F.expr(f"array({format_literals(values)})"), month - 1)
    return features


def book_age(publish_year: Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """Return years since first publication, clamped at 0. A null year uses the catalog default."""
    year = F.coalesce(publish_year, F.lit(CATALOG_DEFAULTS["api_first_publish_year"]))
    return F.greatest(F.lit(0), as_of_year - year)


def age_features(age: Column) -> dict[str, Column]:
    """Build the book age, its log transform and three age flags, which may overlap."""
    return {
        "book_age": age,
        "book_age_log": F.log1p(age),
        "is_new_release": to_flag(age <= NEW_RELEASE_AGE),
        "is_recent": to_flag(age <= RECENT_AGE),
        "is_classic": to_flag(age >= CLASSIC_AGE),
    }


def tier_features(
    pages: Column,
    rating: Column,
    page_cuts: Sequence[float] = PAGE_CUTS,
    rating_cuts: Sequence[float] = RATING_CUTS,
) -> dict[str, Column]:
    """Build the length category, rating tier and log page count. Lower bounds are inclusive."""
    return {
        "book_length_category": bucketize(pages, page_cuts),
        "rating_tier": bucketize(rating, rating_cuts),
        "page_count_log": F.log1p(pages),
    }


def interaction_features(
    category_code: Column, rating: Column, ratings_count: Column, age: Column
) -> dict[str, Column]:
    """Build the quality score (rating weighted by log count) and category interaction terms."""
    quality = rating * F.log1p(zero_if_unknown(ratings_count))
    code = category_code.cast("double")
    return {
        "quality_score": quality,
        "category_quality": code * quality,
        "category_age": code * age,
        "category_rating": code * rating,
    }


def price_per_page(price: Column, pages: Column) -> Column:
    """Return the price per page, or null if the page count is unknown."""
    return price.cast("double") / positive_or_null(pages)
