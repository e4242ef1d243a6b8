"""Exceptions with actionable messages for job operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


class ShelfmartError(Exception):
    """Base class for errors that abort a job."""


class InputError(ShelfmartError):
    """Raised when an input is missing or does not meet the job's requirements."""


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise an :class:`InputError` listing any ``columns`` missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise InputError(
            f"{input_name}: missing column(s) {', '.join(missing_columns)}"
        )
