"""Schema definitions for the tables that the jobs read."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from shelfmart.functions.sql_text import quoted

Columns = Mapping[str, str]


def ddl(columns: Columns) -> str:
    """Build a DDL schema string from a mapping of column names to Spark SQL types."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small local relation, which needs no Python worker and has a known size."""
    values = list(zip(*rows)) or [() for _ in columns]
    return spark.createDataFrame(
        pa.table(dict(zip(columns, map(list, values)))), ddl(columns)
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, description and schema.

    ``defaults`` fills in missing columns on write. ``derive`` returns expressions for columns
    that are missing from older warehouse data.
    """

    name: str
    comment: str
    columns: Columns
    defaults: Mapping[str, object] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    derive: Callable[[], dict[str, Column]] = dict

    def extended(self, columns: Columns, **changes: object) -> Table:
        """Return a copy of this definition with additional columns."""
        return replace(self, columns={**self.columns, **columns}, **changes)


SALE_FIELDS = {
    "purchase_date": "string",
    "customer_id": "string",
    "title": "string",
    "quantity": "int",
    "item_price": "decimal(10,2)",
    "total_amount": "decimal(12,2)",
    "profit": "decimal(10,2)",
    "category": "string",
    "ship_city": "string",
    "ship_state": "string",
}
TYPED_SALE_FIELDS = {
    "customer_code" if name == "customer_id" else name: data_type
    for name, data_type in {**SALE_FIELDS, "purchase_date": "date"}.items()
}
MONEY_FIELDS = ("item_price", "total_amount", "profit")
MEASURES = ("quantity", *MONEY_FIELDS)
MONEY_TOTAL = "decimal(22,2)"

CATALOG_COLUMNS = {
    "api_found": "boolean",
    "api_title": "string",
    "api_author": "string",
    "api_authors_all": "string",
    "api_first_publish_year": "int",
    "api_isbn": "string",
    "api_isbn_all": "string",
    "api_publisher": "string",
    "api_publishers_all": "string",
    "api_language": "string",
    "api_number_of_pages": "int",
    "api_subject": "string",
    "api_edition_count": "int",
    "api_has_fulltext": "boolean",
    "api_search_url": "string",
}

VOLUME_COLUMNS = {
    "google_rating": "double",
    "google_ratings_count": "int",
    "google_page_count": "int",
    "google_categories": "string",
    "google_description": "string",
}

STAGING = Table(
    "staging_oltp_data",
    "Sales as delivered, before any check",
    {
        "id": "bigint",
        **SALE_FIELDS,
        "processed": "boolean",
        "created_at": "timestamp_ntz",
    },
    defaults={"processed": False},
)

SALE_FILES = Table(
    "sale_files",
    "Archive of the CSV files that tills sent, one row per file",
    {"file_name": "string", "received_at": "timestamp_ntz", "file_text": "string"},
)

LEGACY_BOOKS = Table(
    "legacy_books",
    "Book list of the older database; titles may repeat",
    {"title": "string", "book_age": "int", "author": "string"},
)

_REPLY = {"http_status": "int", "body": "string", "fetched_at": "timestamp_ntz"}

CATALOG_RESPONSES = Table(
    "catalog_responses",
    "Recorded replies of the catalog search service",
    {"response_id": "bigint", "search_title": "string", **_REPLY},
)

VOLUME_RESPONSES = Table(
    "volume_responses",
    "Recorded replies of the volume search service",
    {"response_id": "bigint", "search_query": "string", **_REPLY},
)

VOLUME_CACHE = Table(
    "volume_cache",
    "Saved volume lookups, one row per trimmed title",
    {
        "title": "string",
        "rating": "double",
        "ratings_count": "int",
        "pages": "int",
        "categories": "string",
        "description": "string",
    },
)

FACT_SALES = Table(
    "fact_sales",
    "One row per loaded sale",
    {
        "sale_id": "bigint",
        "book_id": "bigint",
        "customer_id": "bigint",
        "category_id": "bigint",
        "location_id": "bigint",
        **{name: SALE_FIELDS[name] for name in MEASURES},
        "profit_margin": "decimal(5,2)",
        "purchase_date": "date",
        "created_at": "timestamp_ntz",
    },
)

DIM_BOOK = Table(
    "dim_book",
    "Books sold, with what the catalog knows about them",
    {
        "book_id": "bigint",
        "title": "string",
        **CATALOG_COLUMNS,
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    defaults={"api_found": False},
)

DIM_CUSTOMER = Table(
    "dim_customer",
    "Customers, by the code that the tills use",
    {
        "customer_id": "bigint",
        "customer_code": "string",
        "customer_name": "string",
        "customer_type": "string",
        "created_at": "timestamp_ntz",
    },
    defaults={"customer_name": "Unknown", "customer_type": "Individual"},
)

DIM_CATEGORY = Table(
    "dim_category",
    "Categories under which books were sold",
    {
        "category_id": "bigint",
        "category_name": "string",
        "category_description": "string",
        "created_at": "timestamp_ntz",
    },
)

DIM_LOCATION = Table(
    "dim_location",
    "Places that sales were shipped to, one row per spelling",
    {
        "location_id": "bigint",
        "city": "string",
        "state": "string",
        "country": "string",
        "region": "string",
        "created_at": "timestamp_ntz",
    },
    defaults={"country": "India", "region": "Unknown"},
)

MODEL_SCORES = Table(
    "model_scores",
    "Cases scored by earlier models, with the true value",
    {
        "score_id": "bigint",
        "model_name": "string",
        "task": "string",
        "target": "string",
        "data_split": "string",
        "fold": "int",
        "actual": "double",
        "predicted": "double",
    },
)
