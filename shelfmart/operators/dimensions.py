"""Build and extend the dimensions of the star schema from typed sales."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart import star_schema
from shelfmart.functions.dates import (
    DEFAULT_CALENDAR,
    Calendar,
    fiscal_quarter,
    fiscal_year,
)
from shelfmart.functions.profit import PROFIT_RANGES, ProfitRange
from shelfmart.operators.combine import union_with_label
from shelfmart.operators.conform import with_defaults
from shelfmart.operators.joins import Lookup, prune_lookup, exclude_existing_keys
from shelfmart.operators.numbering import number_rows
from shelfmart.schemas import CATALOG_COLUMNS, Table, create_local_df
from shelfmart.scratch import materialize


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension whose members are derived from sales.

    ``keys`` maps the natural key's sales columns to its dimension columns. A new member takes the
    first non-null value of each of the ``attributes`` present in the sales.
    """

    name: str
    table: Table
    keys: Mapping[str, str]
    attributes: Sequence[str] = ()

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"


BOOK = Dimension(
    "book", star_schema.BOOKS, {"title": "title"}, ("category", *CATALOG_COLUMNS)
)
CUSTOMER = Dimension(
    "customer", star_schema.CUSTOMERS, {"customer_code": "customer_code"}
)
CATEGORY = Dimension("category", star_schema.CATEGORIES, {"category": "category_name"})
LOCATION = Dimension(
    "location", star_schema.LOCATIONS, {"ship_city": "city", "ship_state": "state"}
)
DIMENSIONS = (BOOK, CUSTOMER, CATEGORY, LOCATION)


class NewMembers(NamedTuple):
    """New dimension rows and their row count."""

    rows: DataFrame
    size: int


class NaturalKeyStats:
    """Statistics on each dimension's natural keys in the sales, computed in one aggregation."""

    def __init__(
        self, sales: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> None:
        self.dimensions = dimensions
        self._sales = sales
        self._columns = {
            dimension: [
                *dimension.keys,
                *filter(sales.columns.__contains__, dimension.attributes),
            ]
            for dimension in dimensions
        }
        self._grouped = list(dict.fromkeys(chain(*self._columns.values())))
        groups = sales.groupingSets(list(self._columns.values()), *self._grouped).agg(
            F.grouping_id().alias("absent"),
            F.min("id").alias("first_id"),
            F.count("*").alias("count"),
        )
        self._groups = materialize(groups, "census")

    def key_counts(self, dimension: Dimension) -> DataFrame:
        """Return the sales ``count`` and ``first_id`` per key and attribute combination."""
        columns = self._columns[dimension]
        bitmask = int(
            "".join("0" if name in columns else "1" for name in self._grouped), 2
        )
        return self._groups.filter(F.col("absent") == bitmask).select(
            *columns, "first_id", "count"
        )

    def first_appearances(self, dimension: Dimension) -> DataFrame:
        """Return each fully non-null key with its ``first_id`` and first non-null attributes."""
        groups = (
            self.key_counts(dimension).dropna(subset=list(dimension.keys)).drop("count")
        )
        attr_aggs = [
            F.min_by(name, F.when(F.col(name).isNotNull(), F.col("first_id"))).alias(
                name
            )
            for name in self._columns[dimension][len(dimension.keys) :]
        ]
        if not attr_aggs:
            return groups
        return groups.groupBy(*dimension.keys).agg(
            F.min("first_id").alias("first_id"), *attr_aggs
        )

    def new_members(
        self, stored: Mapping[Dimension, DataFrame], max_ids: Mapping[Dimension, int]
    ) -> dict[Dimension, NewMembers]:
        """Return members missing from ``stored``, with surrogate keys, attributes and defaults.

        Surrogate keys continue from each dimension's max id without gaps, in first-seen order.
        """
        new_keys = {}
        for dimension in self.dimensions:
            members = self.first_appearances(dimension)
            if dimension in stored:
                existing = (
                    stored[dimension]
                    .select(*dimension.keys.values())
                    .toDF(*dimension.keys)
                )
                members = exclude_existing_keys(
                    members,
                    prune_lookup(self._sales, Lookup(existing, existing.columns)),
                )
            new_keys[dimension.name] = members
        all_new_keys = union_with_label(new_keys, "dimension")
        numbered = number_rows(all_new_keys, ["first_id"], "number", within="dimension")

        def build_members(dimension: Dimension) -> NewMembers:
            new_id = (F.col("number") + max_ids.get(dimension, 0)).alias(
                dimension.id_column
            )
            dim_df = numbered.rows.filter(F.col("dimension") == dimension.name)
            df = dim_df.select(*self._columns[dimension], new_id).withColumnsRenamed(
                dimension.keys
            )
            table = dimension.table
            df = with_defaults(df, table.defaults).withColumns(table.derive())
            return NewMembers(df, numbered.sizes[dimension.name])

        return {dimension: build_members(dimension) for dimension in self.dimensions}


def new_members(sales: DataFrame, dimension: Dimension) -> NewMembers:
    """Build the members for the initial load of an empty dimension."""
    return NaturalKeyStats(sales, [dimension]).new_members({}, {})[dimension]


def get_member_ids(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each natural key's id, using sales column names. Duplicate keys get the lowest id."""
    ids = members.groupBy(*dimension.keys.values()).agg(F.min(dimension.id_column))
    return ids.toDF(*dimension.keys, dimension.id_column)


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 if the table is empty."""
    return df.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]


def extend_calendar(
    facts: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> Calendar:
    """Extend the calendar by whole years to cover every ``purchase_date``."""
    year = F.year("purchase_date")
    first_year = F.least(F.min(year), F.lit(calendar.first_year))
    last_year = F.greatest(F.max(year), F.lit(calendar.last_year))
    return Calendar(*facts.agg(first_year, last_year).first())


def date_dimension(
    spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build one row per day with calendar, ISO week and fiscal attributes. Monday is weekday 0."""
    days = spark.range(0, calendar.days, numPartitions=1).select(
        F.date_add(F.lit(calendar.first_day), F.col("id").cast("int")).alias(
            "full_date"
        ),
        (F.col("id") + 1).alias("date_id"),
    )
    day = F.col("full_date")
    return days.withColumns(
        {
            "year": F.year(day),
            "quarter": F.quarter(day),
            "month": F.month(day),
            "month_name": F.date_format(day, "MMMM"),
            "day": F.dayofmonth(day),
            "day_of_week": F.weekday(day),
            "day_name": F.date_format(day, "EEEE"),
            "is_weekend": F.weekday(day) >= 5,
            "week_of_year": F.weekofyear(day),
            "fiscal_year": fiscal_year(day),
            "fiscal_quarter": fiscal_quarter(day),
        }
    )


def profit_range_dimension(
    spark: SparkSession, ranges: Sequence[ProfitRange] = PROFIT_RANGES
) -> DataFrame:
    """Build one row per profit range, with ids matching those assigned to facts."""
    rows = [
        (range_id, name, Decimal(low), Decimal(high), f"From {low} up to {high} INR")
        for range_id, (name, low, high) in enumerate(ranges, start=1)
    ]
    columns = dict(star_schema.PROFIT_RANGES.columns)
    del columns["created_at"]
    return create_local_df(spark, rows, columns)
