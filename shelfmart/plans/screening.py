"""Jobs that validate staged or delivered sales and split them into accepted and rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.operators.conform import cast_sales
from shelfmart.operators.constraints import rejected_sales, filter_valid_sales
from shelfmart.operators.deliveries import (
    parse_deliveries,
    filter_quarantined_records,
    filter_valid_records,
)
from shelfmart.operators.dimensions import DIMENSIONS
from shelfmart.operators.facts import flag_unresolved
from shelfmart.plans.loading import get_calendar
from shelfmart.scratch import materialize
from shelfmart.sources.deliveries import read_deliveries
from shelfmart.sources.store import Snapshot
from shelfmart.sources.tables import write_table


class ScreeningResult(NamedTuple):
    """Accepted and rejected rows. Each input row appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def ingest_files(
    spark: SparkSession, inputs: Sequence[str], quarantine_path: str
) -> ScreeningResult:
    """Read delivered CSV files from a directory or archive into one table of typed sales.

    Malformed records and files missing a sale field are written to ``quarantine_path``.
    """
    records = materialize(parse_deliveries(read_deliveries(spark, *inputs)), "records")
    rejected = write_table(filter_quarantined_records(records), quarantine_path)
    return ScreeningResult(cast_sales(filter_valid_records(records)), rejected)


def split_valid_and_rejected(
    staged: DataFrame, output: str, calendar: Calendar = DEFAULT_CALENDAR
) -> ScreeningResult:
    """Write valid sales to ``<output>/valid`` and invalid sales to ``<output>/rejected``."""
    writes = [
        partial(write_table, filter_valid_sales(staged, calendar), f"{output}/valid"),
        partial(write_table, rejected_sales(staged, calendar), f"{output}/rejected"),
    ]
    return ScreeningResult(*run_actions_concurrently(staged.sparkSession, writes))


def resolve_dimension_ids(
    tables: Snapshot, staged: DataFrame, rejected_path: str
) -> DataFrame:
    """Look up the dimension IDs for each staged row and add a ``rejected`` flag.

    Rows with a key that has no match in the warehouse are also written to ``rejected_path``,
    including their natural keys.
    """
    members = {dimension: tables.require(dimension.table) for dimension in DIMENSIONS}
    flagged = flag_unresolved(cast_sales(staged), members, get_calendar(tables))
    resolved = materialize(flagged, "resolved")
    write_table(resolved.filter("rejected").drop("rejected"), rejected_path)
    return resolved
