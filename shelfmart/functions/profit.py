"""Profit margin and profit ranges."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class ProfitRange(NamedTuple):
    """A named profit range: ``minimum <= profit < maximum``."""

    name: str
    minimum: int | Decimal
    maximum: int | Decimal


# The shop's profit ranges, in INR.
PROFIT_RANGES = (
    ProfitRange("Very Low", 0, 20),
    ProfitRange("Low", 20, 50),
    ProfitRange("Medium", 50, 100),
    ProfitRange("High", 100, 200),
    ProfitRange("Very High", 200, 999999),
)


def profit_range_id(
    profit: Column, ranges: Sequence[ProfitRange] = PROFIT_RANGES
) -> Column:
    """Return the 1-based index of the first range containing the profit, or null if none does."""
    matches = [
        F.when(
            (profit >= profit_range.minimum) & (profit < profit_range.maximum), range_id
        )
        for range_id, profit_range in enumerate(ranges, start=1)
    ]
    return F.coalesce(*matches, F.lit(None)).cast("bigint")


def profit_margin(profit: Column, amount: Column) -> Column:
    """Return profit as a percentage of the amount, rounded half-even to two decimal places.

    Returns null if the amount is zero or the margin overflows ``decimal(5,2)``.
    """
    percent = F.try_divide(profit.cast("double"), amount.cast("double")) * 100
    return (F.rint(percent * 100) / 100).try_cast("decimal(5,2)")
