"""Predefined queries over a folder of ``<name>.parquet`` tables.

Every query takes a SparkSession and the folder path and returns a DataFrame. Queries that run a
job write to new paths in the shared scratch folder and never modify their input.

A ``<QUERY>_SQL`` constant next to a query is its reference implementation in DuckDB SQL, over
views named after the tables. It favours readability over scale, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "dimensions",
    "warehouse",
    "reports",
    "quality",
    "catalog",
    "volumes",
    "features",
    "training",
    "evaluation",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public query functions defined in the ``AREAS`` modules, keyed by name."""
    queries = {}
    for area in AREAS:
        module = importlib.import_module(f"{__name__}.{area}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
