"""Read incoming files as a stream and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfmart.operators.deliveries import archived_records
from shelfmart.schemas import SALE_FILES, STAGING, ddl
from shelfmart.scratch import scratch_scope
from shelfmart.sources import files
from shelfmart.sources.deliveries import relative_file_path, read_named_files
from shelfmart.sources.store import LoadTransaction, Store, find_owning_store


@dataclass(frozen=True)
class Schedule:
    """Trigger and micro-batch size settings for a stream.

    Without ``interval``, the job processes all available data and stops. With one, such as
    ``"5 minutes"``, it keeps running. When reading a store table, each load counts as one file.
    """

    files_per_batch: int = 1_000
    interval: str | None = None


AVAILABLE_NOW = Schedule()


class StreamSource(NamedTuple):
    """A streaming DataFrame and a function that maps each micro-batch to its new rows, if any."""

    stream: DataFrame
    rows_of: Callable[[DataFrame], DataFrame | None] = lambda batch_df: batch_df


def open_staging_source(
    spark: SparkSession, location: str, schedule: Schedule
) -> StreamSource:
    """Stream staged rows from the Parquet files at ``location`` using the declared schema.

    If the location is a store table, the source follows that store's commit log. This excludes
    files written by uncommitted loads or by compaction.
    """
    schema = ddl(STAGING.columns)
    owner = find_owning_store(spark, location)
    if owner is None:
        stream_df = (
            _build_stream_reader(spark, schedule)
            .schema(schema)
            .parquet(_watched_path(spark, location))
        )
        return StreamSource(stream_df.select(*STAGING.columns))
    store, table_name = owner

    def read_added_rows(manifests_df: DataFrame) -> DataFrame | None:
        added_loads = manifests_df.select(
            F.explode(F.col("added")[table_name])
        ).collect()
        folders = [
            f"{store.root}/{table_name}/load={load_id}" for (load_id,) in added_loads
        ]
        return spark.read.schema(schema).parquet(*folders) if folders else None

    reader = _build_stream_reader(spark, schedule).schema(
        "added map<string, array<string>>"
    )
    return StreamSource(
        reader.json(store.log, multiLine=True, pathGlobFilter="*.json"), read_added_rows
    )


def open_delivery_source(
    spark: SparkSession, location: str, schedule: Schedule
) -> StreamSource:
    """Stream raw CSV records from ``location``, a directory of CSV files or a Parquet archive."""
    path = _watched_path(spark, location)
    reader = _build_stream_reader(spark, schedule)
    if files.contains_parquet(spark, location):
        return StreamSource(
            reader.schema(ddl(SALE_FILES.columns)).parquet(path), archived_records
        )

    def read_records(file_names_df: DataFrame) -> DataFrame:
        return read_named_files(
            spark, location, [name for (name,) in file_names_df.collect()]
        )

    listing_df = reader.options(recursiveFileLookup=True, ignoreMissingFiles=True).load(
        path,
        "binaryFile",
        "path string, modificationTime timestamp, length long, content binary",
    )
    return StreamSource(
        listing_df.select(
            relative_file_path(spark, files.get_base_folder(spark, location))
        ),
        read_records,
    )


def run_stream(
    name: str,
    source: StreamSource,
    store: Store,
    apply_batch: Callable[[LoadTransaction, DataFrame], object],
    schedule: Schedule,
) -> None:
    """Run the stream, committing each micro-batch to the store as one load.

    The batch ID is committed atomically with the batch's rows, so an already committed batch is
    skipped if Spark replays it after a restart. The checkpoint is kept inside the store so the
    two cannot be separated by accident.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().notes.get("last_batches", {}).get(name, -1):
            return
        with scratch_scope(store.spark):
            # Skip empty commits, which would endlessly retrigger a job that reads its own store.
            if (new_rows_df := source.rows_of(batch_df)) is not None:
                with store.load() as load:
                    apply_batch(load, new_rows_df)
                    load.notes.setdefault("last_batches", {})[name] = batch_id

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    query = (
        source.stream.writeStream.foreachBatch(apply_batch_once)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _build_stream_reader(spark: SparkSession, schedule: Schedule) -> DataStreamReader:
    """Build a reader with a high ``maxFileAge``; by default Spark ignores files over a week old."""
    options = {"maxFilesPerTrigger": schedule.files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.options(**options)


def _watched_path(spark: SparkSession, location: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    if not files.is_file(spark, files.first_existing(spark, [location])):
        return location
    folder, separator, name = location.rpartition("/")
    return f"{folder}{separator}{{{name}}}"
