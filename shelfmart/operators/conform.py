"""Conform sales to the warehouse's column names, types and defaults."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.errors import require_columns
from shelfmart.functions.dates import timestamp_literal, parse_date_prefix_sql
from shelfmart.functions.sql_text import literal, quoted
from shelfmart.schemas import DIM_LOCATION, LEGACY_BOOKS, SALE_FIELDS, STAGING, Table

# Header names for each sale field, as used in staging, raw exports and cleaned exports.
HEADER_ALIASES = {
    "purchase_date": ("purchase_date", "Purchase-date", "Purchase_Date"),
    "customer_id": ("customer_id", "Customer ID", "Customer_ID"),
    "title": ("title", "Title"),
    "quantity": ("quantity", "Quantity"),
    "item_price": ("item_price", "Item Price", "Item_Price"),
    "total_amount": ("total_amount", "Total_Amount"),
    "profit": ("profit", "Profit (INR)", "Profit"),
    "category": ("category", "Category_OLTP", "Category"),
    "ship_city": ("ship_city", "Ship-City", "Ship_City"),
    "ship_state": ("ship_state", "Ship-State", "Ship_State"),
}

AUDIT_COLUMNS = ("created_at", "updated_at")


def normalize_column_names(sales: DataFrame) -> DataFrame:
    """Rename sale field aliases and legacy book columns to their staging names, ignoring case."""
    renames = {name: name for name in LEGACY_BOOKS.columns}
    for name, aliases in HEADER_ALIASES.items():
        renames.update((alias.lower(), name) for alias in aliases)
    return sales.toDF(
        *(renames.get(column.lower(), column) for column in sales.columns)
    )


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill nulls with each column's default, adding the column if it is missing."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: (
                F.coalesce(name, F.lit(value))
                if name in existing_cols
                else F.lit(value)
            )
            for name, value in defaults.items()
        }
    )


def cast_sales(staged: DataFrame) -> DataFrame:
    """Cast sale fields, parse ``purchase_date`` and rename ``customer_id`` to ``customer_code``.

    Values that cannot be cast become null. Other columns pass through.
    """
    require_columns(staged, SALE_FIELDS, "sales")
    source_types = dict(staged.dtypes)
    columns = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in SALE_FIELDS.items()
        if source_types[name] != data_type
    }
    columns["purchase_date"] = F.expr(parse_date_prefix_sql("string(purchase_date)"))
    return staged.withColumns(columns).withColumnRenamed("customer_id", "customer_code")


def conform_sales(staged: DataFrame, load_time: dt.datetime) -> DataFrame:
    """Apply :func:`cast_sales` and fill defaults for ``country``, ``processed`` and ``created_at``.

    These three columns are optional in the input and come last in the output.
    """
    defaults = {
        "country": DIM_LOCATION.defaults["country"],
        "processed": STAGING.defaults["processed"],
        "created_at": timestamp_literal(load_time),
    }
    sales = cast_sales(normalize_column_names(staged))
    other_cols = [quoted(name) for name in sales.columns if name not in defaults]
    return with_defaults(sales, defaults).selectExpr(*other_cols, *defaults)


def conform_to_table(df: DataFrame, table: Table, load_time: dt.datetime) -> DataFrame:
    """Select and cast to the table's schema. Missing columns get their default or null."""
    existing_cols = set(df.columns)
    defaults = {**dict.fromkeys(AUDIT_COLUMNS, load_time.isoformat()), **table.defaults}
    columns = []
    for name, data_type in table.columns.items():
        value = quoted(name) if name in existing_cols else literal(defaults.get(name))
        columns.append(f"CAST({value} AS {data_type}) AS {quoted(name)}")
    return df.selectExpr(*columns)
