"""Shared steps for warehouse loads. Each runs within a single open load transaction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.errors import InputError, require_columns
from shelfmart.functions.csv_text import NULL_TOKENS
from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.operators import dimensions
from shelfmart.operators.constraints import (
    is_valid_sale,
    rejected_sales,
    filter_valid_sales,
)
from shelfmart.operators.deliveries import (
    parse_deliveries,
    filter_quarantined_records,
    filter_valid_records,
)
from shelfmart.operators.dimensions import DIMENSIONS, NaturalKeyStats, Dimension
from shelfmart.operators.facts import build_facts
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.operators.numbering import number_rows
from shelfmart.schemas import SALE_FIELDS, Table
from shelfmart.scratch import materialize
from shelfmart.sources.store import LoadTransaction, Snapshot
from shelfmart.star_schema import (
    DATES,
    FACTS,
    PROCESSED_SALES,
    PROFIT_RANGES,
    REJECTED_RECORDS,
    REJECTED_SALES,
    STAGED_SALES,
    STAR_TABLES,
)

_RECORD_BITS = 32


def get_calendar(tables: Snapshot) -> Calendar:
    """Return the calendar the warehouse was built with, which determines its date IDs."""
    years = tables.notes.get("calendar")
    return Calendar(*years) if years else DEFAULT_CALENDAR


def get_date_dimension(tables: Snapshot) -> DataFrame:
    """Return the stored date dimension, or generate it if the warehouse has none."""
    if tables.has(DATES):
        return tables.read(DATES)
    return dimensions.date_dimension(tables.spark, get_calendar(tables))


def truncate_star_schema(
    load: LoadTransaction, calendar: Calendar, staging_too: bool = True
) -> None:
    """Truncate the star schema and its quarantine table so that all IDs restart at 1."""
    load.clear(*STAR_TABLES, REJECTED_SALES, PROCESSED_SALES)
    if staging_too:
        load.clear(STAGED_SALES, REJECTED_RECORDS)
    load.notes["calendar"] = [calendar.first_year, calendar.last_year]
    load.notes["highest_ids"] = {}


def guard_against_empty_load(before: Snapshot, staged: DataFrame) -> None:
    """Raise ``InputError`` if a full reload would replace existing facts with empty input."""
    if before.has(FACTS) and staged.isEmpty() and not before.read(FACTS).isEmpty():
        raise InputError(
            f"the input has no readable sale; {before.root} is left as it was"
        )


def get_id_high_water_mark(load: LoadTransaction, table: Table, id_column: str) -> int:
    """Return the table's highest ID, computed once and then tracked in the warehouse metadata."""
    max_ids = load.notes.setdefault("highest_ids", {})
    if table.name not in max_ids and load.has(table):
        max_ids[table.name] = dimensions.get_max_id(load.read(table), id_column)
    return max_ids.get(table.name, 0)


def _reserve_ids(load: LoadTransaction, table: Table, max_id: int) -> None:
    load.notes["highest_ids"][table.name] = max_id


def stage(load: LoadTransaction, sales: DataFrame) -> DataFrame:
    """Append sales to staging and return them, with ``is_valid`` so readers need not revalidate."""
    require_columns(sales, ["id", *SALE_FIELDS], "staging")
    return load.append(
        STAGED_SALES, sales.withColumn("is_valid", is_valid_sale(get_calendar(load)))
    )


def stage_deliveries(
    load: LoadTransaction,
    deliveries: DataFrame,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Stage and return the well-formed records from the delivered files, and quarantine the rest.

    A staging ID packs the file number into the high bits and the record number into the low bits.
    This preserves file order while sorting only the file names.
    """
    file_offset = get_id_high_water_mark(load, STAGED_SALES, "id") >> _RECORD_BITS
    records = materialize(parse_deliveries(deliveries, null_tokens), "records")
    file_names = records.select("file_name").distinct()
    numbered = number_rows(file_names, ["file_name"], "file_number", file_offset + 1)
    _reserve_ids(
        load, STAGED_SALES, ((file_offset + numbered.size + 1) << _RECORD_BITS) - 1
    )
    staged = join_lookups(
        filter_valid_records(records),
        Lookup(numbered.rows, ["file_name"]),
        row_id="record_number",
    ).withColumn(
        "id", F.shiftleft("file_number", _RECORD_BITS) + F.col("record_number")
    )
    written, _ = run_actions_concurrently(
        load.spark,
        [
            partial(stage, load, staged),
            partial(load.append, REJECTED_RECORDS, filter_quarantined_records(records)),
        ],
    )
    return written


def quarantine(load: LoadTransaction, staged: DataFrame) -> DataFrame:
    """Append invalid sales to the quarantine table with their rejection reasons."""
    return load.append(REJECTED_SALES, rejected_sales(staged, get_calendar(load)))


def add_fixed_dimensions(load: LoadTransaction) -> None:
    """Write the date and profit range dimensions if they do not exist yet."""
    if not load.has(DATES):
        load.append(DATES, dimensions.date_dimension(load.spark, get_calendar(load)))
    if not load.has(PROFIT_RANGES):
        load.append(PROFIT_RANGES, dimensions.profit_range_dimension(load.spark))


def allocate_new_members(
    load: LoadTransaction, census: NaturalKeyStats
) -> dict[Dimension, DataFrame]:
    """Reserve surrogate keys for new natural keys and return the new members of each dimension."""
    dims = census.dimensions
    max_ids = {
        dim: get_id_high_water_mark(load, dim.table, dim.id_column) for dim in dims
    }
    existing_members = {
        dim: load.read(dim.table) for dim in dims if load.has(dim.table)
    }
    new_members = census.new_members(existing_members, max_ids)
    for dimension, members in new_members.items():
        _reserve_ids(load, dimension.table, max_ids[dimension] + members.size)
    return {dimension: members.rows for dimension, members in new_members.items()}


def add_members(load: LoadTransaction, sales: DataFrame) -> NaturalKeyStats:
    """Append new natural keys from typed sales to the four dimensions and return key statistics."""
    _reserve_orphan_ids(load)
    key_stats = NaturalKeyStats(sales)
    new_members = allocate_new_members(load, key_stats)
    run_actions_concurrently(
        load.spark,
        [partial(load.append, dim.table, new_members[dim]) for dim in new_members],
    )
    return key_stats


def _reserve_orphan_ids(load: LoadTransaction) -> None:
    """Reserve orphaned foreign keys so they are not assigned to new dimension members.

    Legacy facts may reference IDs above the maximum ID in the dimension table.
    """
    if load.notes.get("orphan_ids_reserved"):
        return
    if load.has(FACTS):
        max_foreign_keys = (
            load.read(FACTS).agg(*(F.max(dim.id_column) for dim in DIMENSIONS)).first()
        )
        for dimension, max_foreign_key in zip(DIMENSIONS, max_foreign_keys):
            max_id = get_id_high_water_mark(load, dimension.table, dimension.id_column)
            _reserve_ids(load, dimension.table, max(max_id, max_foreign_key or 0))
    load.notes["orphan_ids_reserved"] = True


def number_sales(
    load: LoadTransaction, staged: DataFrame, by_arrival: bool = False
) -> DataFrame:
    """Return the valid sales as typed rows, each assigned the next available ``sale_id``.

    If ``by_arrival`` is set, IDs follow staging ID order, which requires a global sort.
    """
    max_id = get_id_high_water_mark(load, FACTS, "sale_id")
    sales = filter_valid_sales(staged, get_calendar(load))
    numbered = number_rows(sales, ["id"] if by_arrival else [], "sale_id", max_id + 1)
    _reserve_ids(load, FACTS, max_id + numbered.size)
    return numbered.rows


def add_facts(
    load: LoadTransaction, sales: DataFrame, census: NaturalKeyStats | None = None
) -> DataFrame:
    """Append numbered sales to the fact table. Their keys must already exist in the dimensions.

    The table is partitioned by year and sorted by date, so date range queries skip unrelated data.
    """
    members = {dimension: load.read(dimension.table) for dimension in DIMENSIONS}
    return load.append(FACTS, build_facts(sales, members, get_calendar(load), census))


def mark_processed(
    load: LoadTransaction, loaded: DataFrame, rejected: DataFrame
) -> None:
    """Mark staging IDs as processed so that later loads skip them."""
    loaded_ids = loaded.select("id", F.lit(True).alias("loaded"))
    load.append(PROCESSED_SALES, loaded_ids.union(rejected.select("id", F.lit(False))))


def filter_unprocessed(load: LoadTransaction, staged: DataFrame) -> DataFrame:
    """Return the staged rows that no earlier load of this warehouse has processed.

    Only processed IDs within the batch's ID range are read, which keeps small batches cheap.
    """
    if not load.has(PROCESSED_SALES):
        return staged
    min_id, max_id = staged.agg(F.min("id"), F.max("id")).first()
    processed = load.read(PROCESSED_SALES).filter(
        F.col("id").between(F.lit(min_id), F.lit(max_id))
    )
    return staged.join(processed, "id", "left_anti")


def add_sales(
    load: LoadTransaction, staged: DataFrame, by_arrival: bool = False
) -> DataFrame:
    """Run all load steps on the staged rows and return the appended facts."""
    sales, rejected, _ = run_actions_concurrently(
        load.spark,
        [
            partial(number_sales, load, staged, by_arrival),
            partial(quarantine, load, staged),
            partial(add_fixed_dimensions, load),
        ],
    )
    key_stats, _ = run_actions_concurrently(
        load.spark,
        [
            partial(add_members, load, sales),
            partial(mark_processed, load, sales, rejected),
        ],
    )
    return add_facts(load, sales, key_stats)
