"""Lookup services that fetch and persist responses for a DataFrame of distinct requests."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmart.functions.replies import is_valid_response
from shelfmart.scratch import materialize, new_scratch_path
from shelfmart.sources import client, files
from shelfmart.sources.client import RequestPolicy, Transport

# Pickle the client by value so that executors need nothing installed beyond PySpark.
cloudpickle.register_pickle_by_value(client)

CATALOG_POLICY = RequestPolicy(attempts=3, requests_per_second=5.0)
VOLUME_POLICY = RequestPolicy(attempts=1, requests_per_second=2.0)

_RESPONSE_SCHEMA = from_arrow_schema(client.REPLY_SCHEMA)


def with_answered_flag(df: DataFrame) -> DataFrame:
    """Derive the ``answered`` column from ``http_status`` and ``body`` if it is missing."""
    if "answered" in df.columns:
        return df
    return df.withColumn(
        "answered", is_valid_response(F.col("http_status"), F.col("body"))
    )


class LookupService(ABC):
    """Base class for lookup services. ``journal`` is a directory for persisting responses."""

    def __init__(self, policy: RequestPolicy, journal: str | None = None) -> None:
        self.policy = policy
        self.journal = journal

    def fetch(self, requests_df: DataFrame, location: str | None = None) -> DataFrame:
        """Look up each distinct non-null ``request`` once and return the final responses.

        The columns are ``request``, ``attempts``, ``answered``, ``http_status`` and ``body``.
        Responses are first persisted to ``location``, the journal or scratch storage, so reading
        them does not resend requests. Later fetches skip requests already saved in that location.
        """
        spark = requests_df.sparkSession
        location = location or self.journal or new_scratch_path(spark, "replies")
        read_saved = partial(spark.read.schema(_RESPONSE_SCHEMA).parquet, location)
        distinct_df = pending_df = requests_df.select("request").dropna().distinct()
        if saved_file_count := files.count_matching(spark, f"{location}/*.parquet"):
            distinct_df = materialize(distinct_df, "requests")
            pending_df = distinct_df.join(read_saved(), "request", "left_anti")
        is_rate_limited = self.policy.requests_per_second is not None
        for batch_df in (
            self.portions(pending_df, "request") if is_rate_limited else [pending_df]
        ):
            self._ask(batch_df).write.parquet(location, mode="append")
        return (
            read_saved().join(distinct_df, "request", "left_semi")
            if saved_file_count
            else read_saved()
        )

    def portions(self, df: DataFrame, key: str) -> Iterator[DataFrame]:
        """Split ``df`` into one or more batches of about ``policy.save_every`` rows.

        A large rate-limited lookup can take days. With batching, losing an executor costs only
        minutes of work. Each batch is written to its own directory.
        """
        spark = df.sparkSession
        materialized_df = materialize(df, "pending")
        batch_count = math.ceil(materialized_df.count() / self.policy.save_every)
        if batch_count <= 1:
            return iter([materialized_df])
        folder = new_scratch_path(spark, "portions")
        batched_df = materialized_df.withColumn(
            "portion", F.pmod(F.xxhash64(key), F.lit(batch_count))
        )
        batched_df.hint("rebalance", "portion").write.parquet(
            folder, partitionBy="portion"
        )
        return map(
            spark.read.schema(df.schema).parquet,
            files.iter_matching_paths(spark, f"{folder}/*=*"),
        )

    @abstractmethod
    def _ask(self, requests_df: DataFrame) -> DataFrame:
        """Return the final response for each distinct request."""


class LiveService(LookupService):
    """A service that executors call through any picklable :data:`Transport`."""

    def __init__(
        self, transport: Transport, policy: RequestPolicy, journal: str | None = None
    ) -> None:
        super().__init__(policy, journal)
        self.transport = transport

    def _ask(self, requests_df: DataFrame) -> DataFrame:
        if self.policy.requests_per_second is not None:
            requests_df = requests_df.repartition(self.policy.connections, "request")
        return requests_df.mapInArrow(
            partial(client.ask_all, self.transport, self.policy), _RESPONSE_SCHEMA
        )


class HttpService(LiveService):
    """A live service, such as ``https://catalog.example/search.json?limit=1&title={request}``."""

    def __init__(
        self, url: str, policy: RequestPolicy, journal: str | None = None
    ) -> None:
        if "{request}" not in url:
            raise ValueError("the service's URL needs a {request} placeholder")
        super().__init__(partial(client.send_over_http, url), policy, journal)


class RecordedService(LookupService):
    """A service that replays recorded responses, for backfills and dry runs.

    Attempt n of a request gets its nth recording by ``response_id``, or times out if there is none.
    Only the attempt limit in ``policy`` applies, because no live service is called.
    """

    SAVE_EVERY = 20_000_000

    def __init__(
        self,
        recordings_df: DataFrame,
        request_column: str,
        policy: RequestPolicy,
        journal: str | None = None,
    ) -> None:
        unthrottled_policy = replace(
            policy, requests_per_second=None, save_every=self.SAVE_EVERY
        )
        super().__init__(unthrottled_policy, journal)
        self._recordings = recordings_df.withColumnRenamed(request_column, "request")

    def _ask(self, requests_df: DataFrame) -> DataFrame:
        max_attempts = self.policy.attempts
        window = Window.partitionBy("request").orderBy("response_id")
        matched_df = self._recordings.join(requests_df, "request", "left_semi")
        attempts_df = matched_df.withColumn("attempts", F.row_number().over(window))
        attempts_df = with_answered_flag(
            attempts_df.where(F.col("attempts") <= max_attempts)
        )
        success_count = F.count_if("answered").over(window)
        is_final = F.when(F.col("answered"), success_count == 1).otherwise(
            (success_count == 0) & (F.col("attempts") == max_attempts)
        )
        final_df = (
            attempts_df.withColumn("final", is_final)
            .where("final")
            .select(*_RESPONSE_SCHEMA.names)
        )
        # Both sides are already partitioned by request, so a sort-merge join adds no shuffle.
        responses_df = requests_df.join(final_df.hint("merge"), "request", "left")
        return responses_df.fillna({"attempts": max_attempts, "answered": False})


def open_service(
    spark: SparkSession,
    url_or_path: str,
    request_column: str,
    policy: RequestPolicy,
    journal: str | None = None,
) -> LookupService:
    """Return a live service for an HTTP(S) URL, or a recorded service for a Parquet path."""
    if url_or_path.startswith(("http://", "https://")):
        return HttpService(url_or_path, policy, journal)
    recordings_df = spark.read.parquet(files.first_existing(spark, [url_or_path]))
    return RecordedService(recordings_df, request_column, policy, journal)
