"""Read a flat sales table from Parquet or CSV, normalized to the staging column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.functions.csv_text import cast_field
from shelfmart.functions.sql_text import quoted
from shelfmart.operators.conform import normalize_column_names
from shelfmart.schemas import (
    CATALOG_COLUMNS,
    LEGACY_BOOKS,
    STAGING,
    VOLUME_COLUMNS,
    Table,
)
from shelfmart.sources import files
from shelfmart.sources.csv_datasets import read_csv_header, read_csv
from shelfmart.sources.store import find_owning_store

DECLARED_TYPES = {
    **STAGING.columns,
    **LEGACY_BOOKS.columns,
    **CATALOG_COLUMNS,
    **VOLUME_COLUMNS,
}
ARRIVAL = "_arrival"


def read_sales(
    spark: SparkSession,
    *locations: str,
    null_tokens: Sequence[str] = (),
    in_order: bool = False,
) -> DataFrame:
    """Read sales from the first existing location, raising if none exists.

    CSV columns are cast to their declared types, and unparseable numbers become null. String and
    undeclared columns are unchanged, except that ``null_tokens`` become null. For a store's table,
    only committed loads are read. If there is no ``id`` column, ``in_order`` adds the
    :data:`ARRIVAL` column used by :func:`arrival_order`.
    """
    location = files.first_existing(spark, locations)
    if is_parquet := files.contains_parquet(spark, location):
        raw_df = spark.read.parquet(*_committed_folders(spark, location))
    else:
        raw_df = read_csv(
            spark, location, dict.fromkeys(read_csv_header(spark, location), "string")
        )
    if in_order and "id" not in raw_df.columns:
        file_order = ["_metadata.file_path", "_metadata.file_block_start"]
        raw_df = raw_df.withColumn(
            ARRIVAL, F.struct(*file_order, F.monotonically_increasing_id())
        )
    sales_df = normalize_column_names(raw_df)
    if is_parquet:
        return sales_df
    return sales_df.selectExpr(
        *(_cast_to_declared_type(name, null_tokens) for name in sales_df.columns)
    )


def arrival_order(sales_df: DataFrame) -> Column:
    """Return the sort key for arrival order: ``id`` if present, otherwise the row's position."""
    order_cols = [name for name in ("id", ARRIVAL) if name in sales_df.columns]
    return F.col(order_cols[0]) if order_cols else F.monotonically_increasing_id()


def _committed_folders(spark: SparkSession, location: str) -> list[str]:
    if (owner := find_owning_store(spark, location)) is None:
        return [location]
    store, table_name = owner
    if folders := store.snapshot().folders(Table(table_name, "", {})):
        return folders
    raise InputError(f"no finished load has written {location}")


def _cast_to_declared_type(name: str, null_tokens: Sequence[str]) -> str:
    data_type = DECLARED_TYPES.get(name, "string")
    if name == ARRIVAL:
        return name
    if data_type == "string":
        return f"{cast_field(quoted(name), data_type, null_tokens)} AS {quoted(name)}"
    # pandas writes an integer column as floats (e.g. 4.0) if it contains any missing values.
    value_expr = (
        f"regexp_replace({name}, '[.]0$', '')" if data_type.endswith("int") else name
    )
    return f"{cast_field(value_expr, data_type)} AS {name}"
