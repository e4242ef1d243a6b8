"""Helpers for building small test tables from dictionaries. Omitted columns default to null."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfmart.schemas import SALE_FIELDS, STAGING, Table, ddl

HEADER = ",".join(SALE_FIELDS)
RECORD = "2024-05-17,C1,Dune Roads,1,100,120.5,30,Fiction,Pune,MH"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    rows = list(rows)
    columns = {}
    for name, data_type in table.columns.items():
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), ddl(table.columns))


def write_file(path: Path, table: Table, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def sale(staging_id: int, **overrides: object) -> dict:
    """Build a staged sale record that is valid and unprocessed unless overridden."""
    return {
        "id": staging_id,
        "purchase_date": "2024-05-17",
        "customer_id": "C1",
        "title": "Dune Roads",
        "quantity": 1,
        "item_price": 100,
        "total_amount": 120,
        "profit": 30,
        "category": "Fiction",
        "ship_city": "Pune",
        "ship_state": "MH",
        "processed": False,
        "created_at": dt.datetime(2024, 5, 17, 23, 30),
        **overrides,
    }


def staged(spark: SparkSession, *sales: dict) -> DataFrame:
    return make_df(spark, STAGING, sales)


def make_fact(sale_id: int, **overrides: object) -> dict:
    """Build a sales fact row whose book, customer, category and location keys default to 1."""
    return {
        "sale_id": sale_id,
        **dict.fromkeys(("book_id", "customer_id", "category_id", "location_id"), 1),
        "quantity": 1,
        "item_price": 100,
        "total_amount": 120,
        "profit": 30,
        "profit_margin": 25,
        "purchase_date": dt.date(2020, 6, 1),
        **overrides,
    }


def catalog_body(**doc: object) -> str:
    return json.dumps({"docs": [doc]})


def volume_body(**info: object) -> str:
    return json.dumps({"items": [{"volumeInfo": info}]})


def make_recordings(
    request_column: str, *responses: tuple[str, int | None, str | None]
) -> list[dict]:
    """Build recorded response rows with sequential IDs from (request, status, body) tuples."""
    return [
        {
            "response_id": response_id,
            request_column: request,
            "http_status": status,
            "body": body,
        }
        for response_id, (request, status, body) in enumerate(responses, start=1)
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    """Collect the values of one column in ascending order."""
    return [value for (value,) in collect_sorted(df, column)]
