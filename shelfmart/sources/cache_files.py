"""Read and write the lookup cache as JSON files, each holding one object keyed by title."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.schemas import VOLUME_CACHE, ddl, create_local_df
from shelfmart.sources import files

BYTES_PER_FILE = 8 * 1024 * 1024
LARGEST_FILE = 1024 * 1024 * 1024

# Maps cache column names to JSON field names.
FILE_FIELDS = {
    "rating": "rating",
    "ratings_count": "count",
    "pages": "pages",
    "categories": "categories",
    "description": "desc",
}

_BYTES_PER_ENTRY = 80


def write_cache_files(
    cache: DataFrame, location: str, bytes_per_file: int = BYTES_PER_FILE
) -> None:
    """Write the cache to a new directory, with each title in exactly one file.

    A JSON object is not splittable, so the file count scales with the cache size to keep each
    file close to ``bytes_per_file``.
    """
    text_bytes = F.octet_length(F.concat_ws("", "title", "categories", "description"))
    total_bytes = cache.agg(F.sum(text_bytes + _BYTES_PER_ENTRY)).first()[0] or 1
    file_count = math.ceil(total_bytes / bytes_per_file)

    values = F.struct(
        *(F.col(column).alias(name) for column, name in FILE_FIELDS.items())
    )
    entries_df = cache.select(
        F.pmod(F.xxhash64("title"), F.lit(file_count)).alias("file"),
        F.struct("title", values).alias("entry"),
    )
    document = F.to_json(F.map_from_entries(F.collect_list("entry"))).alias("document")
    documents_df = entries_df.groupBy("file").agg(document).select("document")
    documents_df.write.option("maxRecordsPerFile", 1).text(location)


def read_cache_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a cache file or directory, returning an empty DataFrame if it does not exist.

    Fails if a file is invalid JSON or too large to read as a single value. If a title appears in
    multiple files, the entry from the most recently modified file is kept.
    """
    if not files.exists(spark, location):
        return create_local_df(spark, [], VOLUME_CACHE.columns)
    for name, size in files.walk(spark, location):
        if size > LARGEST_FILE:
            raise InputError(
                f"the cache file {name} has over {LARGEST_FILE} bytes; split it"
            )
    fields = {
        name: VOLUME_CACHE.columns[column] for column, name in FILE_FIELDS.items()
    }
    document = F.from_json(
        "value", f"map<string, struct<{ddl(fields)}>>", {"mode": "FAILFAST"}
    )
    entries_df = spark.read.text(location, wholetext=True).select(
        F.explode(document).alias("title", "entry"),
        F.struct("_metadata.file_modification_time", "_metadata.file_name").alias(
            "age"
        ),
    )
    latest_df = entries_df.groupBy("title").agg(F.max_by("entry", "age").alias("entry"))
    return latest_df.select(
        "title",
        *(F.col("entry")[name].alias(column) for column, name in FILE_FIELDS.items()),
    )
