"""Null-safe checks for missing values. The predicates never return null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_positive(value: Column) -> Column:
    """Return true if above 0. NaN is excluded explicitly, as Spark orders it above all numbers."""
    return value.isNotNull() & (value > 0) & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def has_text(text: Column) -> Column:
    """Return true unless the text is null or empty. Whitespace counts as text."""
    return text.isNotNull() & (text != "")


def positive_or_null(value: Column) -> Column:
    """Return the value if positive, else null. Zero, negatives and NaN are treated as unknown."""
    return F.when(is_positive(value), value)
