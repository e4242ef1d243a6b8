"""Format identifiers and literals for Spark SQL.

Every ``Column`` operation makes several calls into the JVM. Expressions that are repeated for each
column of a wide table are therefore built as SQL strings, which take a single call.
"""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value!r}D"
    return "NULL" if value is None else str(value)


def format_literals(values: Iterable[str | float | bool | None]) -> str:
    """Format values as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))
