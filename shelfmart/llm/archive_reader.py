"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

1. One task per package reads its central directory and locates the members.
2. One task per index member parses its CDXJ lines into record byte ranges.
3. The ranges are grouped into splits of bounded size, and one task per split reads only its ranges.

This parallelizes a large package across the cluster and lets a filter read only matching records.
Executors open the packages through Arrow's file systems: local or mounted, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.llm.expressions import integer_divide
from shelfmart.llm.warc import parse_records
from shelfmart.llm.workers import MAX_BATCH_BYTES, Batches, map_batches
from shelfmart.llm.zip_directory import STORED, list_members, open_range
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.operators.partitions import shuffle_partitions
from shelfmart.scratch import materialize
from shelfmart.sources import files

PACKAGE_NAME_PATTERN = r"(?i)\.(wacz|zip)$"
ARCHIVE_NAME_PATTERN = r"(?i)\.warc(\.gz)?$"
INDEX_NAME_PATTERN = r"(?i)\.cdxj?(\.gz)?$"
INDEX_LINE_PATTERN = r"(?s)^[^! ][^ ]* [^ ]+ (\{.*)"
ROWS_PER_BATCH = 4096

_MEMBER_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "name": pa.string(),
        "method": pa.int32(),
        "data_offset": pa.int64(),
        "size": pa.int64(),
    }
)
_INDEX_LINE_SCHEMA = pa.schema({"package": pa.string(), "line": pa.string()})
_INDEX_ENTRY_SCHEMA = "url string, filename string, offset string, length string"
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "archive": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_packages(
    spark: SparkSession,
    location: str,
    predicate: Column | None = None,
    split_bytes: int = 8 << 20,
) -> DataFrame:
    """Read records from one package, or from all ``.wacz`` and ``.zip`` files under a directory.

    The columns are ``record_id``, ``record_type``, ``url``, ``refers_to``, all header ``fields``,
    ``payload``, ``package`` and ``archive``. For indexed archives using the ZIP stored method, only
    indexed records are read. Deflated or unindexed archives are scanned in full. ``predicate`` is a
    filter on ``url`` that is pushed down to the index before any records are read.

    A corrupt package fails the job with an error naming it. A directory without packages returns
    no rows.
    """
    members = list_package_members(spark, location)
    filename = F.element_at(F.split("name", "/"), -1)
    archives = members.filter(F.col("name").rlike(ARCHIVE_NAME_PATTERN)).withColumn(
        "filename", filename
    )
    url_filter = F.lit(True) if predicate is None else predicate

    entries_by_split = _parse_index_entries(members).groupBy(
        "package",
        "filename",
        integer_divide(F.col("offset"), split_bytes).alias("split"),
    )
    spans = F.array_sort(F.collect_set(F.when(url_filter, F.array("offset", "length"))))
    indexed_splits = entries_by_split.agg(spans.alias("spans")).withColumn(
        "method", F.lit(STORED)
    )
    full_span = F.array(F.array(F.lit(0), "size"))
    splits = archives.join(indexed_splits, ["package", "filename", "method"], "left")
    splits = splits.withColumn("spans", F.coalesce("spans", full_span)).filter(
        F.size("spans") > 0
    )
    repartitioned = splits.repartition(
        shuffle_partitions(spark), "package", "name", "split"
    )

    fields = F.col("fields")
    records = map_batches(repartitioned, _read_splits, _RECORD_SCHEMA).select(
        fields["warc-record-id"].alias("record_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-refers-to"].alias("refers_to"),
        "fields",
        "payload",
        "package",
        "archive",
    )
    return records.filter(url_filter)


def list_package_members(spark: SparkSession, location: str) -> DataFrame:
    """List ZIP members: ``package``, ``name``, ``method``, ``data_offset``, compressed ``size``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths = reader.load(files.first_existing(spark, [location])).select("path")
    if not files.is_file(spark, location):
        paths = paths.filter(F.col("path").rlike(PACKAGE_NAME_PATTERN))
    return materialize(map_batches(paths, _list_members, _MEMBER_SCHEMA), "members")


def resolve_revisits(records: DataFrame, content: Column) -> DataFrame:
    """Add a ``content`` column, computed from each record or, for a revisit, from its original.

    ``payload`` is dropped, so only the extracted content is materialized and shuffled. ``content``
    is null for a revisit whose original record is missing.
    """
    original_content = F.when(~F.col("record_type").eqNullSafe("revisit"), content)
    staged = materialize(
        records.withColumn("content", original_content).drop("payload"), "records"
    )
    revisits = staged.filter("record_type = 'revisit'").drop("content")
    originals = staged.groupBy(F.col("record_id").alias("refers_to"))
    originals = originals.agg(F.first("content", ignorenulls=True).alias("content"))
    resolved = join_lookups(
        revisits, Lookup(originals, ["refers_to"]), row_id="record_id"
    )
    return staged.filter("record_type IS DISTINCT FROM 'revisit'").unionByName(resolved)


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark location to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


def _parse_index_entries(members: DataFrame) -> DataFrame:
    indexes = members.filter(F.col("name").rlike(INDEX_NAME_PATTERN))
    repartitioned = indexes.repartition(
        shuffle_partitions(members.sparkSession), "package", "name"
    )
    lines = map_batches(repartitioned, _read_indexes, _INDEX_LINE_SCHEMA).filter(
        F.col("line").rlike(INDEX_LINE_PATTERN)
    )
    entry = F.from_json(
        F.regexp_extract("line", INDEX_LINE_PATTERN, 1), _INDEX_ENTRY_SCHEMA
    )
    numeric_columns = {
        name: F.col(name).try_cast("long") for name in ("offset", "length")
    }
    entries = lines.select("package", F.inline(F.array(entry))).withColumns(
        numeric_columns
    )
    is_valid = F.expr("offset >= 0 AND length > 0 AND filename IS NOT NULL")
    error = F.raise_error(F.concat("package", F.lit(": an index entry is damaged")))
    return entries.withColumn(
        "filename", F.when(is_valid, F.col("filename")).otherwise(error)
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_arrow_path(package)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except (InputError, OSError, zlib.error) as error:
        raise InputError(f"{package}: {error}") from error


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*rows))), schema)


def _is_gzipped(name: str) -> bool:
    return name.lower().endswith(".gz")


def _list_members(batches: Batches) -> Batches:
    for row in _iter_rows(batches):
        with _open_package(row["path"]) as file:
            for members in batched(list_members(file), ROWS_PER_BATCH):
                yield _to_record_batch(
                    ((row["path"], *member) for member in members), _MEMBER_SCHEMA
                )


def _read_indexes(batches: Batches) -> Batches:
    for package, name, method, offset, size in map(dict.values, _iter_rows(batches)):
        with _open_package(package) as file:
            stream = open_range(file, offset, size, method, _is_gzipped(name))
            for lines in batched(stream, ROWS_PER_BATCH):
                rows = ((package, line.decode(errors="replace")) for line in lines)
                yield _to_record_batch(rows, _INDEX_LINE_SCHEMA)


def _read_splits(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for split in _iter_rows(batches):
        for row in _read_split_records(split):
            rows.append(row)
            buffered_bytes += len(row[-1])
            if buffered_bytes >= MAX_BATCH_BYTES or len(rows) >= ROWS_PER_BATCH:
                yield _to_record_batch(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows, _RECORD_SCHEMA)


def _read_split_records(split: dict) -> Iterator[tuple]:
    """Yield a split's records, coalescing adjacent byte ranges into a single read."""
    byte_ranges: list[list[int]] = []
    for start, length in split["spans"]:
        if byte_ranges and byte_ranges[-1][1] == start:
            byte_ranges[-1][1] += length
        else:
            byte_ranges.append([start, start + length])
    with _open_package(split["package"]) as file:
        for start, end in byte_ranges:
            if end > split["size"]:
                raise InputError(f"the index points beyond the end of {split['name']}")
            offset, gzipped = split["data_offset"] + start, _is_gzipped(split["name"])
            stream = open_range(file, offset, end - start, split["method"], gzipped)
            for record in parse_records(stream):
                yield split["package"], split["name"], record.fields, record.payload
