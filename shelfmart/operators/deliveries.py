"""Parse delivered CSV files into staged sales, handling header aliases and any column order.

Files are represented as *text records*: one row per record with its ``file_name``, its
``record_number`` and the raw text of each known field. If the field count differs from the
header's, ``malformed`` holds the full record text. Every file also has a placeholder row with
record number 0. ``missing_fields`` lists the sale fields missing from the file, and ``unread``
gives the reason it was not opened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.csv_text import (
    NULL_TOKENS,
    split_fields,
    split_records,
    cast_field,
    unquote_field,
)
from shelfmart.functions.sql_text import literal
from shelfmart.operators.conform import HEADER_ALIASES
from shelfmart.schemas import CATALOG_COLUMNS, SALE_FIELDS

UNREAD_FILE = "unread_file"
MISSING_FIELDS = "missing_fields"
WRONG_FIELD_COUNT = "wrong_field_count"
RECORDS_PER_PIECE = 2_000

_FIELDS = {**SALE_FIELDS, **CATALOG_COLUMNS}
_ABOUT = ("file_name", "record_number", "missing_fields", "unread", "malformed")


def audit_deliveries(records: DataFrame) -> DataFrame:
    """Report each file's missing sale fields and its total and malformed record counts."""
    counts = records.groupBy("file_name", "missing_fields", "unread").agg(
        F.count_if(F.col("record_number") > 0).alias("records"),
        F.count("malformed").alias("malformed_records"),
    )
    accepted = (F.col("missing_fields") == "").alias("accepted")
    summary_cols = ["records", "malformed_records", "unread"]
    return counts.select("file_name", "missing_fields", accepted, *summary_cols)


def parse_deliveries(
    records: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one row per record, either cast to the staging types or flagged with a ``problem``.

    A file that is unread or missing a sale field yields a single row, number 0, with the reason in
    ``detail``. A malformed record keeps its raw text in ``detail``. Split the result with
    :func:`filter_valid_records` and :func:`filter_quarantined_records`.
    """
    return records.filter("(record_number = 0) = (missing_fields != '')").selectExpr(
        "file_name",
        "record_number",
        f"""CASE WHEN unread IS NOT NULL THEN {literal(UNREAD_FILE)}
                 WHEN missing_fields != '' THEN {literal(MISSING_FIELDS)}
                 WHEN malformed IS NOT NULL THEN {literal(WRONG_FIELD_COUNT)} END AS problem""",
        "coalesce(unread, nullif(missing_fields, ''), malformed) AS detail",
        *(
            f"{cast_field(name, dtype, null_tokens)} AS {name}"
            for name, dtype in _FIELDS.items()
        ),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that can be staged."""
    return records.filter("problem IS NULL").drop("problem", "detail")


def filter_quarantined_records(records: DataFrame) -> DataFrame:
    """Return skipped files and malformed records with their error details."""
    return records.filter("problem IS NOT NULL").drop(*_FIELDS)


def archived_records(archive: DataFrame) -> DataFrame:
    """Extract text records from an archive table of ``file_name`` and ``file_text``."""
    lines = with_header_layout(_split_into_chunks(archive)).selectExpr(
        "* EXCEPT (records)",
        "posexplode(array_prepend(records, NULL)) AS (place, record)",
    )
    numbered = lines.filter("place > 0 OR piece = 0").selectExpr(
        "*",
        f"bigint(piece) * {RECORDS_PER_PIECE} + place AS record_number",
        f"{split_fields('record')} AS fields",
        "string(NULL) AS unread",
    )
    malformed = F.expr("if(size(fields) != width, record, NULL)")
    raw_df = extract_raw_fields(numbered.withColumn("malformed", malformed))
    return raw_df.selectExpr(
        *_ABOUT, *(f"{unquote_field(name)} AS {name}" for name in _FIELDS)
    )


def with_header_layout(rows: DataFrame) -> DataFrame:
    """Replace the ``header`` array with its ``width``, ``positions`` and ``missing_fields``."""
    positions = ", ".join(f"{_header_index_sql(name)} AS {name}" for name in _FIELDS)
    missing = ", ".join(
        f"if(positions.{name} < 0, '{name}', NULL)" for name in SALE_FIELDS
    )
    indexed = rows.selectExpr(
        "*", "size(header) AS width", f"struct({positions}) AS positions"
    )
    return indexed.selectExpr(
        "* EXCEPT (header)", f"concat_ws(',', {missing}) AS missing_fields"
    )


def extract_raw_fields(rows: DataFrame) -> DataFrame:
    """Extract the known fields from the ``fields`` array. Rows must include their header layout."""
    return rows.selectExpr(
        *_ABOUT, *(f"get(fields, positions.{name}) {name}" for name in _FIELDS)
    )


def _split_into_chunks(archive: DataFrame) -> DataFrame:
    """Split each file into chunks of records and repartition the chunks across the cluster.

    Only record boundary detection runs per file, so field parsing is parallel even for a single
    huge file. Every chunk includes its file's header, and every file has a chunk 0.
    """
    lines = archive.selectExpr("file_name", f"{split_records('file_text')} AS lines")
    starts = f"sequence(2, greatest(size(lines), 2), {RECORDS_PER_PIECE})"
    chunks = lines.selectExpr(
        "file_name",
        "coalesce(get(lines, 0), '') AS header",
        f"transform({starts}, start -> slice(lines, start, {RECORDS_PER_PIECE})) AS pieces",
    ).selectExpr("file_name", "header", "posexplode_outer(pieces) AS (piece, records)")
    header = f"transform({split_fields('header')}, name -> {unquote_field('name')})"
    return chunks.repartition("file_name", "piece").withColumn("header", F.expr(header))


def _header_index_sql(name: str) -> str:
    """Return SQL for the field's zero-based header index under any alias, or -1 if missing."""
    aliases = HEADER_ALIASES.get(name, (name,))
    positions = ", ".join(
        f"array_position(header, {literal(alias)})" for alias in aliases
    )
    return f"int(greatest(0, {positions})) - 1"
