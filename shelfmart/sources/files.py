"""Path helpers and small-file I/O for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from shelfmart.errors import InputError, ShelfmartError

CSV_NAME = re.compile(r"(?i:\.csv)(\.(gz|bz2|deflate|lz4|snappy|zst))?\Z")

# Hidden paths that Spark skips, including the success markers and checksums its writers create.
_HIDDEN_NAME = re.compile(r"(\A|/)(\.|_[^=/]*(/|\Z))")
_WRITER_MARK = re.compile(r"(\A|/)(_SUCCESS|\.[^/]*\.crc)\Z")
_PARQUET_MAGIC = b"PAR1"


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, so that later jobs resolve it to the same location."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    file_system, path = resolve(spark, location)
    return file_system.isFile(path)


def first_existing(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return the first location that exists, in priority order."""
    for location in locations:
        if exists(spark, location):
            return location
    raise InputError(f"no input found at {', '.join(locations) or 'any location'}")


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Fail fast, before any expensive work, if the output path is a file or non-empty directory."""
    if count_matching(spark, f"{folder}/*") or is_file(spark, folder):
        raise InputError(f"{folder} is already in use; choose a new output folder")


def iter_matching_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over the paths that match a glob pattern, in descending order."""
    matches = _glob(spark, pattern)
    return (
        matches[index].getPath().toString() for index in reversed(range(len(matches)))
    )


def count_matching(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    return len(_glob(spark, pattern))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_partition_names(spark: SparkSession, folder: str) -> list[str]:
    """List the partition directory names, such as ``year=2024``, directly under ``folder``."""
    return sorted(
        path.rpartition("/")[2] for path in iter_matching_paths(spark, f"{folder}/*=*")
    )


def get_base_folder(spark: SparkSession, location: str) -> str:
    """Return the qualified location, or its parent directory if it is a file."""
    qualified_path = qualify_path(spark, location)
    return (
        qualified_path.rpartition("/")[0]
        if is_file(spark, location)
        else qualified_path
    )


def walk(spark: SparkSession, location: str) -> Iterator[tuple[str, int]]:
    """Recursively yield each file's path, relative to :func:`get_base_folder`, and its size."""
    file_system, root = resolve(spark, location)
    pending = [("", root)]
    while pending:
        prefix, folder = pending.pop()
        for status in file_system.listStatus(folder):
            path = status.getPath()
            name = prefix + path.getName()
            if status.isDirectory():
                pending.append((f"{name}/", path))
            elif not _WRITER_MARK.search(name):
                yield name, status.getLen()


def is_hidden(name: str) -> bool:
    """Return whether Spark skips a relative path because a segment starts with ``.`` or ``_``."""
    return bool(_HIDDEN_NAME.search(name))


def contains_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether a file with Parquet magic bytes is found before one with a CSV extension.

    Searches recursively. If neither is found, falls back to the location's own extension.
    """
    folder = get_base_folder(spark, location)
    for name, size in walk(spark, location):
        if size and not is_hidden(name):
            if CSV_NAME.search(name):
                return False
            if (
                read_bytes(spark, f"{folder}/{name}", len(_PARQUET_MAGIC))
                == _PARQUET_MAGIC
            ):
                return True
    return location.rstrip("/").endswith(".parquet")


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, location))


def read_bytes(spark: SparkSession, location: str, limit: int | None = None) -> bytes:
    """Read a small file, or at most ``limit`` bytes from the start of any file."""
    file_system, path = resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, document: Any) -> None:
    """Write a small JSON document, such as a run summary."""
    content = json.dumps(document, indent=2, ensure_ascii=False, default=str)
    write_bytes(spark, location, content.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file."""
    file_system, path = resolve(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_json(spark: SparkSession, location: str, document: Any) -> None:
    """Atomically create a JSON document. The destination must not already exist."""
    temp_path = f"{location}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    file_system, path = resolve(spark, location)
    if file_system.exists(path) or not file_system.rename(
        resolve(spark, temp_path)[1], path
    ):
        raise ShelfmartError(
            f"another job has just written {location}; run this one again"
        )


def _glob(spark: SparkSession, pattern: str) -> Sequence[JavaObject]:
    file_system, path = resolve(spark, pattern)
    return file_system.globStatus(path) or []
