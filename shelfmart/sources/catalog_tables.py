"""Register a store's tables as external catalog tables, partitioned by committed load."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmart.functions.sql_text import literal
from shelfmart.schemas import Table, ddl
from shelfmart.sources import files

log = logging.getLogger(__name__)

LOAD_COLUMN = {"load": "string"}

_LOCATION_PROPERTY = "shelfmart.home"


def register(spark: SparkSession, name: str, table: Table, location: str) -> None:
    """Create the external table with no partitions yet, replacing any previous registration.

    Fails if a managed table has the same name, because dropping it would delete its data files.
    """
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "EXTERNAL"
    ):
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl({**table.columns, **LOAD_COLUMN})}) USING parquet "
        f"PARTITIONED BY ({', '.join([*LOAD_COLUMN, *table.partition_by])}) "
        f"LOCATION {literal(location)} COMMENT {literal(table.comment)} "
        f"TBLPROPERTIES ({literal(_LOCATION_PROPERTY)} = {literal(location)})"
    )


def sync_load_partitions(
    spark: SparkSession, name: str, location: str, load_ids: Sequence[str]
) -> None:
    """Add and drop catalog partitions to match ``load_ids``. No files are moved or deleted."""
    if not _is_registered(spark, name, location):
        log.warning(
            "this session's catalog has no table %s at %s to keep current",
            name,
            location,
        )
        return
    target_loads = {f"load={load_id}" for load_id in load_ids}
    existing = [
        partition for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    ]
    to_drop = [
        partition
        for partition in existing
        if partition.split("/")[0] not in target_loads
    ]
    to_add = [
        partition
        for folder in sorted(
            target_loads - {partition.split("/")[0] for partition in existing}
        )
        for partition in _list_data_folders(spark, location, folder)
    ]
    if to_drop:
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(_partition_clause, to_drop))}"
        )
    if to_add:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(map(_partition_clause, to_add))}")


def _is_registered(spark: SparkSession, name: str, location: str) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    return (
        dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(_LOCATION_PROPERTY)
        == location
    )


def _list_data_folders(spark: SparkSession, location: str, folder: str) -> list[str]:
    subfolders = [
        f"{folder}/{name}"
        for name in files.list_partition_names(spark, f"{location}/{folder}")
    ]
    return subfolders or (
        [folder] if files.count_matching(spark, f"{location}/{folder}/part-*") else []
    )


def _partition_clause(partition: str) -> str:
    pairs = (level.split("=") for level in partition.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {literal(value)}' for column, value in pairs)})"
