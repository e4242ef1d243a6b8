"""Combine multiple DataFrames into one."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from shelfmart.functions.sql_text import literal, quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, prepending a ``label_col`` that names each row's source."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} {label_col}", "*") for name, df in dfs.items()
    )


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row without a join."""
    unioned = union_by_name(aggregates)
    return unioned.selectExpr(
        *(f"max({name}) AS {name}" for name in map(quoted, unioned.columns))
    )
