"""Column profiling. Each profile scans the table once and returns one row per column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.sql_text import literal, format_literals, quoted
from shelfmart.operators.partitions import with_bounded_partitions

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15


def missing_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``missing_count``, counting nulls and floating-point NaNs."""

    def build_missing_count_sql(column: str, data_type: str) -> str:
        value = f"nanvl({column}, NULL)" if data_type in ("double", "float") else column
        return f"count_if({value} IS NULL) AS missing_count"

    return _aggregate_per_column(df, build_missing_count_sql)


def approximate_profile(df: DataFrame) -> DataFrame:
    """Return exact null and approximate distinct counts, shuffling only fixed-size sketches."""

    def build_profile_sql(column: str, data_type: str) -> str:
        sketch = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        # Union the sketch with itself: a merged sketch estimates from its registers alone, so
        # the result does not depend on row order.
        return f"""count({column}) AS non_null_count, count(*) - count({column}) AS null_count,
            hll_sketch_estimate(hll_union({sketch}, {sketch})) AS approx_distinct"""

    return _aggregate_per_column(with_bounded_partitions(df), build_profile_sql)


def column_profile(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each column's type, non-null and null counts, null percent and exact distinct count.

    Grouping by column and value pre-aggregates frequent values before the shuffle and spreads
    each column's distinct values across all tasks. ``weight`` names an optional column of
    frequency weights.
    """
    dtypes = {name: data_type for name, data_type in df.dtypes if name != weight}
    casts = ", ".join(f"string({quoted(name)})" for name in dtypes)
    unpivoted_df = df.selectExpr(
        f"posexplode(array({casts})) AS (position, value)", f"{weight or 1} n"
    )
    # Add a zero-weight row per column so that an empty table still reports every column.
    placeholder_df = df.sparkSession.range(0, len(dtypes), 1, 1).selectExpr(
        "int(id)", "NULL", "0"
    )
    value_counts = (
        unpivoted_df.union(placeholder_df)
        .groupBy("position", "value")
        .agg(F.sum("n").alias("n"))
    )
    column_stats = value_counts.groupBy("position").agg(
        F.expr("sum(if(value IS NULL, 0, n)) AS non_null_count"),
        F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
        F.expr("count(value) AS distinct_count"),
    )
    return column_stats.selectExpr(
        f"array({format_literals(dtypes)})[position] AS column_name",
        f"array({format_literals(dtypes.values())})[position] AS data_type",
        "non_null_count",
        "null_count",
        "try_divide(100 * null_count, non_null_count + null_count) AS null_percent",
        "distinct_count",
    )


def _aggregate_per_column(
    df: DataFrame, build_agg_sql: Callable[[str, str], str]
) -> DataFrame:
    """Return one row per column with the aliased SQL aggregates built from its name and type."""
    structs = [
        f"struct({literal(name)} AS column_name, {build_agg_sql(quoted(name), data_type)})"
        for name, data_type in df.dtypes
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS lines").select(
        F.inline("lines")
    )
