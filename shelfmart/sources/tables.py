"""Read and write Parquet tables stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.schemas import Table, ddl


def table_path(folder: str, table: Table) -> str:
    """Return the table's path under ``folder``. It may be a single file or a directory."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the table using its declared schema."""
    return spark.read.schema(ddl(table.columns)).parquet(table_path(folder, table))


def write_table(rows: DataFrame, location: str) -> DataFrame:
    """Write the rows to a new location and return a DataFrame that reads them back."""
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
