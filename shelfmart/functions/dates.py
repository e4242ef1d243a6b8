"""Helpers for sale dates, the warehouse calendar and fiscal periods."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_FISCAL_MONTH = 4


@dataclass(frozen=True)
class Calendar:
    """The inclusive range of calendar years covered by the warehouse."""

    first_year: int = 2018
    last_year: int = 2025

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError("a calendar cannot end before it starts")

    @property
    def first_day(self) -> dt.date:
        return dt.date(self.first_year, 1, 1)

    @property
    def last_day(self) -> dt.date:
        return dt.date(self.last_year, 12, 31)

    @property
    def days(self) -> int:
        return (self.last_day - self.first_day).days + 1

    def contains(self, date: Column) -> Column:
        """Check whether the date is in the calendar, using a predicate Parquet can push down."""
        return date.between(self.first_day, self.last_day)

    def date_id(self, date: Column) -> Column:
        """Compute the 1-based date key, or null if out of range. Avoids a date dimension join."""
        day_number = F.datediff(date, F.lit(self.first_day)) + 1
        return F.when(self.contains(date), day_number.cast("bigint"))


DEFAULT_CALENDAR = Calendar()


def parse_date_prefix_sql(text: str) -> str:
    """Build SQL that parses a ``yyyy-MM-dd`` prefix, regardless of time zone; null if invalid."""
    has_date_prefix = f"{text} RLIKE '^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
    return f"if({has_date_prefix}, try_cast(left({text}, 10) AS date), NULL)"


def fiscal_year(date: Column) -> Column:
    """Return the fiscal year, labeled by the calendar year in which it starts."""
    return F.year(F.add_months(date, 1 - FIRST_FISCAL_MONTH))


def fiscal_quarter(date: Column) -> Column:
    """Return the fiscal quarter, 1 to 4."""
    return F.quarter(F.add_months(date, 1 - FIRST_FISCAL_MONTH))


def timestamp_literal(timestamp: dt.datetime) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz`` literal, ignoring the session time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def utc_now() -> dt.datetime:
    """Return the current UTC time as a naive datetime, as stored in audit columns."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
