"""Read point-of-sale CSV deliveries as the raw records used by ``operators.deliveries``.

A location is a single file, a directory (read recursively) or a Parquet archive with one row per
file. Files are identified by relative path. Spark's CSV reader streams them, so they can be any
size. Every skipped file is reported with a reason.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.functions.csv_text import split_fields, unquote_field
from shelfmart.operators.combine import union_by_name
from shelfmart.operators.deliveries import (
    archived_records,
    extract_raw_fields,
    with_header_layout,
)
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.schemas import SALE_FILES, ddl, create_local_df
from shelfmart.scratch import materialize
from shelfmart.sources import files

HIDDEN_NAME = "hidden_name"
OTHER_FORMAT = "not_named_csv"

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_TRAILING_CARRIAGE_RETURN = r"\r\z"
# Set the line separator explicitly so that a file can mix LF and CRLF line endings.
_CSV_OPTIONS = {"multiLine": True, "escape": '"', "lineSep": "\n"}


def read_deliveries(spark: SparkSession, *locations: str) -> DataFrame:
    """Read records from the first existing location, raising if it has no readable files."""
    location = files.first_existing(spark, locations)
    if files.contains_parquet(spark, location):
        return archived_records(
            spark.read.schema(ddl(SALE_FILES.columns)).parquet(location)
        )
    names = [name for name, _ in files.walk(spark, location)]
    skip_reasons = get_skip_reasons(spark, location, names)
    if len(skip_reasons) == len(names):
        raise InputError(
            f"none of the {len(names)} files at {location} is a readable CSV file"
        )
    return read_named_files(spark, location, names)


def get_skip_reasons(
    spark: SparkSession, location: str, names: Sequence[str]
) -> dict[str, str]:
    """Map each skipped file to its reason. A single-file location may have any extension."""
    is_dir = not files.is_file(spark, location)
    non_csv = {
        name: OTHER_FORMAT
        for name in names
        if is_dir and not files.CSV_NAME.search(name)
    }
    return non_csv | {name: HIDDEN_NAME for name in names if files.is_hidden(name)}


def read_named_files(
    spark: SparkSession, location: str, names: Sequence[str]
) -> DataFrame:
    """Read records from the files at ``location`` with the given relative paths."""
    folder = files.get_base_folder(spark, location)
    skip_reasons = get_skip_reasons(spark, location, names)
    headers = _read_headers(
        spark, folder, [name for name in names if name not in skip_reasons]
    )
    file_rows = [
        (name, headers.get(name, []), skip_reasons.get(name)) for name in names
    ]
    columns = {"file_name": "string", "header": "array<string>", "unread": "string"}
    layouts_df = with_header_layout(create_local_df(spark, file_rows, columns))
    null_cols = {
        "fields": F.lit(None).cast("array<string>"),
        "malformed": F.lit(None).cast("string"),
    }
    files_df = layouts_df.withColumns(
        {"record_number": F.lit(0).cast("long"), **null_cols}
    )
    if not headers:
        return extract_raw_fields(files_df)

    lines_df = materialize(_parse_records(spark, folder, headers), "lines")
    offsets_df = lines_df.groupBy("file_name").agg(F.min("place").alias("header_place"))
    layout_lookup = Lookup(
        materialize(layouts_df.join(offsets_df, "file_name"), "layouts"), ["file_name"]
    )
    joined_df = join_lookups(lines_df, layout_lookup, row_id="place")
    record_number = F.col("place") - F.col("header_place")
    # With CR-only line endings, the whole file is parsed as the header and reported as malformed.
    records_df = joined_df.filter((record_number > 0) | F.col("malformed").isNotNull())
    numbered_df = records_df.withColumn(
        "record_number", F.greatest(record_number, F.lit(1))
    )
    return extract_raw_fields(union_by_name([files_df, numbered_df]))


def relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return a column with each row's source file path relative to ``folder``."""
    depth = files.resolve(spark, files.qualify_path(spark, folder))[1].depth()
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return F.regexp_replace(path, rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", "").alias(
        "file_name"
    )


def _escaped_paths(folder: str, names: Sequence[str]) -> list[str]:
    return [files.escape_glob(f"{folder}/{name}") for name in names]


def _read_headers(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, list[str]]:
    """Parse column names from the first non-empty line of each file, omitting empty files."""
    if not names:
        return {}
    line = F.regexp_replace(
        "value", f"{_BYTE_ORDER_MARK}|{_TRAILING_CARRIAGE_RETURN}", ""
    ).alias("line")
    first_blocks_df = spark.read.text(_escaped_paths(folder, names)).filter(
        "_metadata.file_block_start = 0"
    )
    lines_df = first_blocks_df.filter(
        ~F.col("value").isin("", "\N{BYTE ORDER MARK}")
    ).select(
        relative_file_path(spark, folder),
        "value",
        F.monotonically_increasing_id().alias("place"),
    )
    headers_df = lines_df.groupBy("file_name").agg(
        F.min_by("value", "place").alias("value")
    )
    header_expr = f"transform({split_fields('line')}, name -> {unquote_field('name')})"
    return dict(
        headers_df.select("file_name", line)
        .selectExpr("file_name", header_expr)
        .collect()
    )


def _parse_records(
    spark: SparkSession, folder: str, headers: Mapping[str, list[str]]
) -> DataFrame:
    """Parse all records and add their position as ``place``, using one scan per column count."""
    files_by_num_cols = defaultdict(list)
    for name, header in headers.items():
        files_by_num_cols[len(header)].append(name)
    scans = []
    for num_cols, names in files_by_num_cols.items():
        *leading_cols, last_col = columns = [
            f"field_{index}" for index in range(num_cols)
        ]
        reader = spark.read.schema(
            ddl(dict.fromkeys([*columns, "malformed"], "string"))
        )
        raw_df = reader.csv(
            _escaped_paths(folder, names),
            columnNameOfCorruptRecord="malformed",
            **_CSV_OPTIONS,
        )
        fields = F.array(
            *leading_cols, F.regexp_replace(last_col, _TRAILING_CARRIAGE_RETURN, "")
        ).alias("fields")
        malformed = F.regexp_replace("malformed", r"\A[\r\n]+|\r?\n?\z", "").alias(
            "malformed"
        )
        text = (
            F.coalesce("malformed", last_col, F.lit(","))
            if num_cols == 1
            else F.col("malformed")
        )
        is_non_blank = ~F.coalesce(
            text.rlike(rf"{_BYTE_ORDER_MARK}?[\r\n]*\z"), F.lit(False)
        )
        scans.append(
            raw_df.filter(is_non_blank).select(
                relative_file_path(spark, folder), fields, malformed
            )
        )
    return union_by_name(scans).withColumn("place", F.monotonically_increasing_id())
