"""Parquet table store with atomic multi-table commits, one per load.

A load writes plain Parquet directories, ``<root>/<table>/load=<id>``, and commits by publishing a
manifest of the directories that make up each table. Readers use the latest manifest, so a job that
fails before committing leaves the tables unchanged and can be rerun without creating duplicates.
Files are never overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from bisect import bisect
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfmart.errors import InputError, ShelfmartError
from shelfmart.functions.dates import utc_now
from shelfmart.operators.combine import union_by_name
from shelfmart.operators.conform import conform_to_table
from shelfmart.schemas import Table, ddl, create_local_df
from shelfmart.sources import files
from shelfmart.sources.catalog_tables import LOAD_COLUMN, sync_load_partitions
from shelfmart.sources.tables import table_path


@dataclass
class Manifest:
    """Store metadata published when a load commits.

    ``loads`` holds each table's active load IDs, and ``added`` the IDs that added new rows in this
    load. Tables in ``replaced`` no longer include their rows from ``history``. ``published`` maps
    catalog names to tables. ``notes`` holds small metadata values committed with the tables.
    """

    history: str | None
    number: int = 0
    loads: dict[str, list[str]] = field(default_factory=dict)
    added: dict[str, list[str]] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    published: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def on_top_of(self, latest: Manifest, base: Manifest) -> Manifest:
        """Rebase the changes made since ``base`` onto the concurrently committed ``latest``."""
        if latest.history != self.history:
            raise ShelfmartError(
                "another job has just started this store from other tables"
            )
        overrides = {"number": latest.number + 1, "added": self.added}
        return Manifest(
            **_three_way_merge(
                *(asdict(manifest) | overrides for manifest in (base, self, latest))
            )
        )


def _three_way_merge(base: Any, ours: Any, theirs: Any, name: str = "") -> Any:
    if ours == base or theirs == base:
        return theirs if ours == base else ours
    if not (isinstance(ours, dict) and isinstance(theirs, dict)):
        raise ShelfmartError(f"another job has just changed {name}; run this one again")
    versions = (base or {}, ours, theirs)
    return {
        key: _three_way_merge(*(version.get(key) for version in versions), key)
        for key in theirs | ours
    }


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(self, spark: SparkSession, root: str, manifest: Manifest) -> None:
        self.spark = spark
        self.root = root
        self.contents = manifest
        self.notes = manifest.notes

    def home(self, table: Table) -> str:
        """Return the base directory for all of the table's loads."""
        return f"{self.root}/{table.name}"

    def folders(self, table: Table) -> list[str]:
        """Return the table's active load directories."""
        load_ids = self.contents.loads.get(table.name, [])
        return [f"{self.home(table)}/load={load_id}" for load_id in load_ids]

    def history(self, table: Table) -> str | None:
        """Return the path of the table's historical data, or None if missing or replaced."""
        if self.contents.history is None or table.name in self.contents.replaced:
            return None
        path = table_path(self.contents.history, table)
        return path if files.exists(self.spark, path) else None

    def has(self, table: Table) -> bool:
        """Return whether the table has load directories or historical data, even if empty."""
        return bool(self.folders(table) or self.history(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        dfs = []
        if history_path := self.history(table):
            history_df = self.spark.read.schema(ddl(table.columns)).parquet(
                history_path
            )
            dfs.append(history_df.withColumns(table.derive()))
        if folders := self.folders(table):
            dfs.append(self._read_folders(table, folders))
        return (
            union_by_name(dfs)
            if dfs
            else create_local_df(self.spark, [], table.columns)
        )

    def require(self, table: Table) -> DataFrame:
        """Like :meth:`read`, but raise ``InputError`` if the table does not exist."""
        if not self.has(table):
            raise InputError(f"there is no table {table.name} at {self.root}")
        return self.read(table)

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(ddl({**table.columns, **LOAD_COLUMN}))
        df = reader.option("basePath", self.home(table)).parquet(*folders)
        return df.selectExpr(*table.columns)


class LoadTransaction(Snapshot):
    """An open transaction that reads its own writes. Other readers see them only after commit."""

    def __init__(self, before: Snapshot, started_at: dt.datetime) -> None:
        super().__init__(before.spark, before.root, before.contents)
        self.contents.number += 1
        self.contents.added = {}
        self.started_at = started_at

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows, applying the table's schema and defaults, and return them as written."""
        load_id = self._write(table, rows)
        self.contents.loads.setdefault(table.name, []).append(load_id)
        self.contents.added.setdefault(table.name, []).append(load_id)
        return self._read_folders(table, [f"{self.home(table)}/load={load_id}"])

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows``, which may derive from the table itself."""
        self.clear(table)
        return self.append(table, rows)

    def replace_partitions(self, table: Table, rows: DataFrame) -> None:
        """Replace only the partitions in ``rows``. The table must always be written this way."""
        load_id = self._write(table, rows)
        partition_names = set(
            files.list_partition_names(self.spark, f"{self.home(table)}/load={load_id}")
        )
        load_ids = self.contents.loads.setdefault(table.name, [])
        load_ids[:] = [
            old_id
            for old_id in load_ids
            if old_id.partition("/")[2] not in partition_names
        ]
        load_ids += [f"{load_id}/{name}" for name in sorted(partition_names)]

    def rewrite(self, table: Table) -> None:
        """Compact the table into a single load directory with balanced file sizes."""
        load_id = self._write(
            table, self.read(table).hint("rebalance", *table.partition_by)
        )
        self.clear(table)
        self.contents.loads[table.name].append(load_id)

    def clear(self, *tables: Table) -> None:
        """Truncate the tables without deleting their files."""
        for table in tables:
            self.contents.loads[table.name] = []
            if table.name not in self.contents.replaced:
                self.contents.replaced.append(table.name)

    def _write(self, table: Table, rows: DataFrame) -> str:
        load_id = f"{self.contents.number:08d}-{uuid.uuid4().hex[:12]}"
        conformed_df = conform_to_table(rows, table, self.started_at)
        if table.sort_by:
            conformed_df = conformed_df.sortWithinPartitions(
                *table.partition_by, *table.sort_by
            )
        folder = f"{self.home(table)}/load={load_id}"
        conformed_df.write.parquet(folder, partitionBy=list(table.partition_by) or None)
        return load_id


class Store:
    """A directory of tables. If concurrent loads modify the same table, the later commit fails.

    ``history`` is a directory of existing ``<name>.parquet`` tables used to bootstrap the store.
    They are read in place and never modified. The first load records their path in the manifest.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.log = f"{self.root}/_loads"
        self._history = (
            None if history is None else files.qualify_path(spark, str(history))
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot as of the latest committed load."""
        if latest_version := self._finished_loads():
            manifest = Manifest(
                **files.read_json(self.spark, self._list_of(latest_version))
            )
        else:
            manifest = Manifest(self._history)
        if manifest.history and not files.exists(self.spark, manifest.history):
            raise InputError(f"there are no tables at {manifest.history}")
        return Snapshot(self.spark, self.root, manifest)

    def read(self, table: Table) -> DataFrame:
        """Read the table from the latest snapshot."""
        return self.snapshot().read(table)

    @contextmanager
    def load(self, started_at: dt.datetime | None = None) -> Iterator[LoadTransaction]:
        """Open a transaction that commits its table and note changes if the block succeeds."""
        snapshot = self.snapshot()
        base = asdict(snapshot.contents)
        load = LoadTransaction(snapshot, started_at or utc_now())
        yield load
        if files.exists(self.spark, self._list_of(load.contents.number)):
            load.contents = load.contents.on_top_of(
                self.snapshot().contents, Manifest(**base)
            )
        files.publish_json(
            self.spark, self._list_of(load.contents.number), asdict(load.contents)
        )
        for catalog_name, table in load.contents.published.items():
            sync_load_partitions(
                self.spark,
                catalog_name,
                f"{self.root}/{table}",
                load.contents.loads.get(table, []),
            )

    def compact(self, *tables: Table) -> Snapshot:
        """Compact each table into a single load directory, skipping tables already in one."""
        snapshot = self.snapshot()
        tables_to_compact = [
            table
            for table in tables
            if len(snapshot.folders(table)) > 1 or snapshot.history(table)
        ]
        if not tables_to_compact:
            return snapshot
        with self.load() as load:
            for table in tables_to_compact:
                load.rewrite(table)
        return load

    def unused_folders(self) -> list[str]:
        """List directories from replaced or uncommitted loads. Call only when no load is running."""
        active_ids = {
            load_id
            for load_ids in self.snapshot().contents.loads.values()
            for load_id in load_ids
        }
        partition_tracked_ids = {
            load_id.partition("/")[0] for load_id in active_ids
        } - active_ids
        unused = []
        for folder in files.iter_matching_paths(self.spark, f"{self.root}/*/load=*"):
            is_partition_tracked = (
                folder.rpartition("/load=")[2] in partition_tracked_ids
            )
            paths = (
                files.iter_matching_paths(self.spark, f"{folder}/*=*")
                if is_partition_tracked
                else [folder]
            )
            unused += (
                path for path in paths if path.rpartition("/load=")[2] not in active_ids
            )
        return sorted(unused)

    def _list_of(self, version: int) -> str:
        return f"{self.log}/{version:08d}.json"

    def _finished_loads(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._list_of(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect(range(upper_bound), False, lo=upper_bound // 2 + 1, key=is_missing)
            - 1
        )


def find_owning_store(spark: SparkSession, location: str) -> tuple[Store, str] | None:
    """Return the store and table name if ``location`` is a store's table directory, else None."""
    root, _, table_name = files.qualify_path(spark, location).rpartition("/")
    has_loads = files.count_matching(spark, f"{location}/load={'[0-9]' * 8}-*")
    return (Store(spark, root), table_name) if has_loads else None


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return the latest snapshot of a store or a plain directory of ``<name>.parquet`` tables."""
    return Store(spark, location, history=location).snapshot()
