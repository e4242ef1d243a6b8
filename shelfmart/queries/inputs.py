"""Services, stores and input tables shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.plans.volume_cache import VolumeCache
from shelfmart.schemas import CATALOG_RESPONSES, STAGING, VOLUME_RESPONSES
from shelfmart.scratch import new_scratch_path
from shelfmart.sources.sales import read_sales
from shelfmart.sources.services import CATALOG_POLICY, VOLUME_POLICY, RecordedService
from shelfmart.sources.store import Store
from shelfmart.sources.tables import read_table, table_path


def delivered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read staging with its source schema so that jobs can detect missing columns."""
    return read_sales(spark, table_path(folder, STAGING))


def recorded_catalog(spark: SparkSession, folder: str) -> RecordedService:
    """Return a catalog search service that replays the responses recorded in ``folder``."""
    responses = read_table(spark, folder, CATALOG_RESPONSES)
    return RecordedService(responses, "search_title", CATALOG_POLICY)


def recorded_volumes(spark: SparkSession, folder: str) -> RecordedService:
    """Return a volume search service that replays the responses recorded in ``folder``."""
    responses = read_table(spark, folder, VOLUME_RESPONSES)
    return RecordedService(responses, "search_query", VOLUME_POLICY)


def working_cache(spark: SparkSession, folder: str) -> VolumeCache:
    """Create a scratch volume cache seeded with the lookups saved in ``folder``."""
    return VolumeCache(spark, new_scratch_path(spark, "volume-cache"), history=folder)


def empty_store(spark: SparkSession) -> Store:
    """Create a scratch store with no tables."""
    return Store(spark, new_scratch_path(spark, "store"))


def stored_warehouse(spark: SparkSession, folder: str) -> Store:
    """Create a scratch store seeded with the warehouse tables in ``folder``."""
    return Store(spark, new_scratch_path(spark, "warehouse"), history=folder)
