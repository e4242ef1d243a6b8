"""Detect unique and foreign key constraint violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.combine import union_by_name
from shelfmart.operators.joins import Lookup, exclude_existing_keys
from shelfmart.operators.reports import money_sum
from shelfmart.schemas import SALE_FIELDS


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count as ``copies``. Null keys are ignored."""
    counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("copies"))
    )
    return counts.filter(F.col("copies") > 1)


def find_duplicate_sales(staged: DataFrame) -> DataFrame:
    """Return groups of staged rows that match on all ten sale fields, treating nulls as equal."""
    groups = staged.groupBy(*SALE_FIELDS).agg(
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("copies"),
    )
    return groups.filter(F.col("copies") > 1)


def find_orphan_keys(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values missing from their dimension, with sales count and revenue.

    ``dimensions`` maps each foreign key to the table that has the same column. The facts are
    scanned once for all keys and aggregated per id before the join.
    """
    key_cols = ["foreign_key", "missing_id"]
    ids = F.create_map(
        *(expr for name in dimensions for expr in (F.lit(name), F.col(name)))
    )
    referenced = (
        facts.select(F.explode(ids).alias(*key_cols), "total_amount")
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("total_sales"),
            money_sum("total_amount").alias("total_revenue"),
        )
    )
    existing = union_by_name(
        df.select(F.lit(name), name).toDF(*key_cols) for name, df in dimensions.items()
    )
    return exclude_existing_keys(referenced, Lookup(existing, key_cols))
