"""Persistent cache of volume lookups that avoids repeat service calls for resolved titles."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.functions.lookup_keys import volume_title
from shelfmart.functions.replies import FAILED
from shelfmart.operators.joins import (
    Lookup,
    distinct_keys,
    prune_lookup,
    exclude_existing_keys,
)
from shelfmart.operators.volumes import look_up_volumes
from shelfmart.schemas import VOLUME_CACHE, Table
from shelfmart.scratch import materialize
from shelfmart.sources.cache_files import read_cache_files
from shelfmart.sources.sales import arrival_order
from shelfmart.sources.services import LookupService
from shelfmart.sources.store import Store

CACHED = "cached"

_ENTRIES = VOLUME_CACHE.extended({"outcome": "string", "run_id": "string"})
_FAILURES = Table(
    "failed_lookups",
    "Titles that got no answer, and in which run",
    {"title": "string", "run_id": "string", "created_at": "timestamp_ntz"},
)
_SEARCH_HINTS = ("api_isbn", "api_author")


class VolumeCache:
    """Run-scoped view of the cache at ``path``, which starts empty if it does not exist.

    Matches and not-found results are cached permanently. Failed lookups are not retried until the
    next run. ``history`` is a directory with a ``volume_cache.parquet`` used to seed the cache.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: str | None = None
    ) -> None:
        self._store = Store(spark, path, history)
        self._run_id = uuid.uuid4().hex

    def entries(self) -> DataFrame:
        """Return one row per title.

        ``origin`` is the lookup outcome for titles fetched in this run, and ``cached`` otherwise.
        """
        origin = F.when(F.col("run_id") == self._run_id, F.col("outcome")).otherwise(
            CACHED
        )
        key_column, *value_columns = VOLUME_CACHE.columns
        return self._store.read(_ENTRIES).select(
            key_column, origin.alias("origin"), *value_columns
        )

    def top_up(self, sales: DataFrame, service: LookupService) -> None:
        """Look up the uncached titles in ``sales``, saving the results after each batch.

        If ``api_isbn`` or ``api_author`` is present, the values from each title's first sale are
        used as search hints.
        """
        for batch in service.portions(
            self._missing(_get_lookup_titles(sales)), "title"
        ):
            self._save(look_up_volumes(batch, service, row_id="title"))

    def import_files(self, path: str) -> None:
        """Import entries from JSON cache files without overwriting existing entries."""
        entries = read_cache_files(self._store.spark, path)
        with self._store.load() as load:
            load.append(
                _ENTRIES,
                exclude_existing_keys(entries, Lookup(load.read(_ENTRIES), ["title"])),
            )

    def compact(self) -> None:
        """Compact the seed entries and all saved batches into a single table."""
        self._store.compact(_ENTRIES)

    def _missing(self, titles: DataFrame) -> DataFrame:
        snapshot = self._store.snapshot()
        failed_in_this_run = snapshot.read(_FAILURES).filter(
            F.col("run_id") == self._run_id
        )
        attempted = (
            snapshot.read(_ENTRIES)
            .select("title")
            .union(failed_in_this_run.select("title"))
        )
        return exclude_existing_keys(
            titles, prune_lookup(titles, Lookup(attempted, ["title"]))
        )

    def _save(self, results: DataFrame) -> None:
        run_results = materialize(
            results.withColumn("run_id", F.lit(self._run_id)), "lookups"
        )
        is_failed = F.col("outcome") == FAILED
        with self._store.load() as load:
            run_actions_concurrently(
                load.spark,
                [
                    partial(load.append, _ENTRIES, run_results.filter(~is_failed)),
                    partial(load.append, _FAILURES, run_results.filter(is_failed)),
                ],
            )


def _get_lookup_titles(sales: DataFrame) -> DataFrame:
    """Return the distinct valid titles, with any search hints from each title's first sale."""
    hints = [name for name in _SEARCH_HINTS if name in sales.columns]
    if not hints:
        return distinct_keys(sales, "title", volume_title)
    keyed = sales.withColumns(
        {"title": volume_title(F.col("title")), "id": arrival_order(sales)}
    )
    variants = keyed.groupBy("title", *hints).agg(F.min("id").alias("first_id"))
    first_hints = variants.groupBy("title").agg(
        F.min(F.struct("first_id", *hints)).alias("first")
    )
    return (
        first_hints.select("title", "first.*").drop("first_id").dropna(subset=["title"])
    )
