"""Six-step ETL pipeline from raw sales to a training dataset.

Each step runs in its own load transaction, which also checkpoints the step as finished. An
interrupted pipeline therefore resumes at the first step whose outputs were not committed.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.functions.presence import is_positive
from shelfmart.operators.combine import union_with_label
from shelfmart.operators.conform import cast_sales
from shelfmart.operators.dimensions import DIMENSIONS
from shelfmart.operators.integrity import find_duplicate_sales
from shelfmart.operators.profiling import missing_counts
from shelfmart.operators.volumes import attach_volumes
from shelfmart.plans import loading
from shelfmart.plans.volume_cache import VolumeCache
from shelfmart.schemas import SALE_FIELDS, Table
from shelfmart.sources import files
from shelfmart.sources.csv_datasets import read_csv, write_csv
from shelfmart.sources.deliveries import read_deliveries
from shelfmart.sources.sales import read_sales
from shelfmart.sources.services import LookupService
from shelfmart.sources.store import LoadTransaction, Store
from shelfmart.star_schema import (
    DATES,
    ENRICHED_SALES,
    FACTS,
    REJECTED_SALES,
    STAGED_SALES,
)

log = logging.getLogger(__name__)

QUALITY_FINDINGS = Table(
    "quality_findings",
    "Counts of nulls, repeated sales and broken rules in staging",
    {
        "finding": "string",
        "column_name": "string",
        "broken_rule": "string",
        "row_count": "bigint",
    },
)


@dataclass(frozen=True)
class EtlPipeline:
    """Pipeline that runs staging, dimension and fact loads, quality checks, enrichment and export.

    ``run_name`` distinguishes a restart from a new run: finished steps are skipped only if the name
    matches. A failed step is retried up to ``retries`` times before the pipeline fails.
    """

    source: str
    warehouse: Store
    cache: VolumeCache
    volumes: LookupService
    export: str
    run_name: str = "default"
    calendar: Calendar = DEFAULT_CALENDAR
    retries: int = 1
    retry_delay_seconds: float = 180.0

    def run(self) -> DataFrame:
        """Run the unfinished steps in order and return :meth:`output_counts`."""
        steps = {
            "stage": self.stage,
            "dimensions": self.build_dimensions,
            "facts": self.build_facts,
            "quality": self.check_quality,
            "enrich": self.enrich,
            "export": self.export_for_training,
        }
        progress = self.warehouse.snapshot().notes.get("etl", {})
        finished = (
            progress["finished"] if progress.get("run_name") == self.run_name else []
        )
        for name, step in steps.items():
            if name in finished:
                log.info("step %s was finished before", name)
                continue
            finished = [*finished, name]
            self._run_step(name, step, finished)
        return self.output_counts()

    def stage(self, load: LoadTransaction) -> None:
        """Truncate the warehouse, stage the source and quarantine invalid sales.

        The source is a Parquet table of sales with IDs, or a directory of CSV files.
        """
        loading.truncate_star_schema(load, self.calendar)
        load.clear(QUALITY_FINDINGS, ENRICHED_SALES)
        if files.contains_parquet(load.spark, self.source):
            staged = loading.stage(load, read_sales(load.spark, self.source))
        else:
            staged = loading.stage_deliveries(
                load, read_deliveries(load.spark, self.source)
            )
        loading.guard_against_empty_load(self.warehouse.snapshot(), staged)
        loading.quarantine(load, staged)

    def build_dimensions(self, load: LoadTransaction) -> None:
        """Write all six dimensions."""
        run_actions_concurrently(
            load.spark,
            [
                partial(loading.add_fixed_dimensions, load),
                partial(loading.add_members, load, self._valid_sales(load)),
            ],
        )

    def build_facts(self, load: LoadTransaction) -> None:
        """Write the fact table and mark all staged rows as processed."""
        sales = loading.number_sales(load, load.read(STAGED_SALES))
        run_actions_concurrently(
            load.spark,
            [
                partial(loading.add_facts, load, sales),
                partial(loading.mark_processed, load, sales, load.read(REJECTED_SALES)),
            ],
        )

    def check_quality(self, load: LoadTransaction) -> None:
        """Count nulls per column, duplicates among the valid sales, and violations per rule."""
        staged = load.read(STAGED_SALES)
        null_counts = missing_counts(staged.select(*SALE_FIELDS))
        duplicate_count = F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias(
            "row_count"
        )
        violations = load.read(REJECTED_SALES).select(F.inline("reasons"))
        findings = {
            "nulls": null_counts.withColumnRenamed("missing_count", "row_count"),
            "duplicates": find_duplicate_sales(staged.filter("is_valid")).agg(
                duplicate_count
            ),
            "broken_rule": violations.groupBy(*violations.columns).agg(
                F.count("*").alias("row_count")
            ),
        }
        load.replace(QUALITY_FINDINGS, union_with_label(findings, "finding"))

    def enrich(self, load: LoadTransaction) -> None:
        """Update the lookup cache and write the loaded sales enriched with its volume data."""
        sales = self._valid_sales(load)
        self.cache.top_up(sales, self.volumes)
        entries = self.cache.entries().drop("description")
        load.replace(ENRICHED_SALES, attach_volumes(sales, entries))

    def export_for_training(self, load: LoadTransaction) -> None:
        """Overwrite the CSV dataset with the enriched sales."""
        write_csv(load.read(ENRICHED_SALES), self.export)

    def output_counts(self) -> DataFrame:
        """Return the ``row_count`` for each ``output_name``, read from the persisted outputs."""
        tables = self.warehouse.snapshot()
        star_tables = [DATES, *(dimension.table for dimension in DIMENSIONS), FACTS]
        outputs = {
            "staged": tables.read(STAGED_SALES),
            "rejected": tables.read(REJECTED_SALES),
            **{table.name: tables.read(table) for table in star_tables},
            "rated": tables.read(ENRICHED_SALES).filter(
                is_positive(F.col("google_rating"))
            ),
            "ml_export": read_csv(tables.spark, self.export, ENRICHED_SALES.columns),
        }
        counts = {
            name: df.agg(F.count("*").alias("row_count"))
            for name, df in outputs.items()
        }
        duplicates = tables.read(QUALITY_FINDINGS).filter(
            F.col("finding") == "duplicates"
        )
        counts["duplicates"] = duplicates.select("row_count")
        return union_with_label(counts, "output_name")

    def _valid_sales(self, load: LoadTransaction) -> DataFrame:
        return cast_sales(load.read(STAGED_SALES).filter("is_valid"))

    def _run_step(
        self, name: str, step: Callable[[LoadTransaction], None], finished: list[str]
    ) -> None:
        for retries_left in range(self.retries, -1, -1):
            try:
                with self.warehouse.load() as load:
                    step(load)
                    load.notes["etl"] = {
                        "run_name": self.run_name,
                        "finished": finished,
                    }
                log.info("step %s finished", name)
                return
            except Exception:
                if not retries_left:
                    raise
                log.exception(
                    "step %s failed; retrying in %s s", name, self.retry_delay_seconds
                )
                time.sleep(self.retry_delay_seconds)
