"""Run DuckDB SQL over a directory of Parquet tables and compare the result with a DataFrame."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the query in DuckDB and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                # Read via Arrow: DuckDB's Parquet reader relies on column statistics that omit NaN.
                connection.register(path.stem, pq.read_table(path))
        result = connection.sql(sql)
        types = [str(data_type).lower() for data_type in result.types]
        schema = list(
            zip(result.columns, (_SPARK_TYPES.get(name, name) for name in types))
        )
        return schema, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that schema and rows match the SQL result, in any row order, with float tolerance."""
    expected_schema, expected_rows = run_sql(data_dir, sql)
    assert actual_df.dtypes == expected_schema
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, ignoring order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            map(_values_match, left, right)
        ), f"{tuple(left)} differs from {tuple(right)}"


def _row_sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
