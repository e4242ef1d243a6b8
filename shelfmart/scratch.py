"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result written there survives the loss of any executor, is never computed twice and has a
known size, which lets a later join decide safely whether to broadcast it.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfmart.errors import ShelfmartError
from shelfmart.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only a local session may fall back to a temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ShelfmartError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfmart-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_scope_folder.get() or get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    DataFrames built inside the block must not be read afterwards. Scratch data written outside a
    scope is retained, because a returned DataFrame may still depend on it.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, path = files.resolve(spark, scope_dir)
        file_system.delete(path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read it back to avoid recomputation."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
