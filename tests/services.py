"""Test doubles for the lookup services."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmart.schemas import CATALOG_RESPONSES, VOLUME_RESPONSES
from shelfmart.sources.services import CATALOG_POLICY, VOLUME_POLICY, RecordedService
from tests.rows import make_df, make_recordings, values


class SpyService(RecordedService):
    """Recorded service that tracks requests and can simulate an outage after N fetches."""

    def __init__(self, *args) -> None:
        super().__init__(*args)
        self.asked: list[str] = []
        self.fetches_left = float("inf")

    def fetch(self, requests: DataFrame, location: str | None = None) -> DataFrame:
        if self.fetches_left < 1:
            raise ConnectionError("the service is down")
        self.fetches_left -= 1
        responses = super().fetch(requests, location)
        self.asked += values(responses, "request")
        return responses

    def saving_every(self, num_lookups: int) -> SpyService:
        self.policy = replace(self.policy, save_every=num_lookups)
        return self


def catalog_service(spark: SparkSession, *responses: tuple) -> SpyService:
    recordings_df = make_df(
        spark, CATALOG_RESPONSES, make_recordings("search_title", *responses)
    )
    return SpyService(recordings_df, "search_title", CATALOG_POLICY)


def volume_service(spark: SparkSession, *responses: tuple) -> SpyService:
    recordings_df = make_df(
        spark, VOLUME_RESPONSES, make_recordings("search_query", *responses)
    )
    return SpyService(recordings_df, "search_query", VOLUME_POLICY)
