"""Assign unique document keys, and filter by id without shuffling the excluded texts."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.numbering import number_rows
from shelfmart.scratch import materialize

MAX_BROADCAST_IDS = 1_000_000


def with_unique_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a unique ``key`` that increases with its id.

    The key is the id itself unless any id is null or duplicated. In that case all rows are numbered
    in id order, with nulls first and ties broken by text.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("row")
    )
    if keyed.groupBy("key").count().filter("count > 1 OR key IS NULL").isEmpty():
        return keyed.filter("key IS NOT NULL")
    return number_rows(keyed.drop("key"), ["row.doc_id", "row.text"], "key").rows


def filter_by_id(
    df: DataFrame, column: str, ids: DataFrame, how: Literal["semi", "anti"] = "semi"
) -> DataFrame:
    """Keep rows whose ``column`` matches an integer in ``ids``, or drop them with ``anti``.

    The ids are counted first to choose the join strategy: broadcast for up to
    :data:`MAX_BROADCAST_IDS` ids, sort-merge otherwise.
    """
    ids = materialize(ids.toDF(column), "ids")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return df.join(ids.hint("broadcast" if can_broadcast else "merge"), column, how)
