"""Streaming jobs that enrich incoming sales with book volume metadata or classifier scores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.models.classifier import ProfitClassifier
from shelfmart.operators.conform import cast_sales
from shelfmart.operators.constraints import is_unprocessed
from shelfmart.operators.volumes import attach_volumes
from shelfmart.plans.classification import score_staged
from shelfmart.plans.volume_cache import VolumeCache
from shelfmart.schemas import Table
from shelfmart.sources.services import LookupService
from shelfmart.sources.store import LoadTransaction, Store
from shelfmart.star_schema import ENRICHED_SALES
from shelfmart.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    run_stream,
    open_staging_source,
)

SALE_SCORES = Table(
    "sale_scores",
    "The profit classifier's verdict on each new sale",
    {"id": "bigint", "probability": "double", "predicted": "int"},
)


def enrich_arriving_sales(
    staging_path: str,
    output: Store,
    cache: VolumeCache,
    volume_service: LookupService,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Append every staged row with its volume metadata to ``enriched_sales`` and return that table.

    Lookup results are cached for reuse by later micro-batches.
    """

    def enrich_batch(load: LoadTransaction, staged: DataFrame) -> None:
        sales_df = cast_sales(staged)
        cache.top_up(sales_df, volume_service)
        load.append(
            ENRICHED_SALES,
            attach_volumes(sales_df, cache.entries().drop("description")),
        )

    source = open_staging_source(output.spark, staging_path, schedule)
    run_stream("enrich_sales", source, output, enrich_batch, schedule)
    return output.read(ENRICHED_SALES)


def score_arriving_sales(
    staging_path: str,
    model_path: str,
    output: Store,
    schedule: Schedule = AVAILABLE_NOW,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Append a score for each valid unprocessed sale to ``sale_scores`` and return that table."""
    classifier = ProfitClassifier.load(output.spark, model_path)

    def score_batch(load: LoadTransaction, staged: DataFrame) -> None:
        load.append(
            SALE_SCORES,
            score_staged(classifier, staged.filter(is_unprocessed()), calendar),
        )

    source = open_staging_source(output.spark, staging_path, schedule)
    run_stream("score_sales", source, output, score_batch, schedule)
    return output.read(SALE_SCORES)
