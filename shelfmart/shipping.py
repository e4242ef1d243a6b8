"""Distribute this library to the executors' Python workers."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from shelfmart.scratch import get_checkpoint_dir
from shelfmart.sources import files

_shipped_contexts: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and ship it to the executors, unless it was submitted as an archive."""
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        location = files.qualify_path(
            spark, f"{get_checkpoint_dir(spark)}/library-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, location, buffer.getvalue())
        spark.sparkContext.addPyFile(location)
        _shipped_contexts.add(spark.sparkContext)
