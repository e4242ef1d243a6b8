"""Normalize lookup keys and build requests from them. Empty and placeholder keys become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.functions.text import trimmed, nullify_placeholders


def catalog_title(title: Column) -> Column:
    """Normalize a title for catalog service lookups."""
    return nullify_placeholders(trimmed(title), "nan")


def volume_title(title: Column) -> Column:
    """Normalize a title for volume service lookups."""
    return nullify_placeholders(trimmed(title), "unknown")


def usable_isbn(isbn: Column) -> Column:
    """Strip hyphens and surrounding whitespace from an ISBN. The check digit is not validated."""
    return nullify_placeholders(
        trimmed(F.replace(isbn, F.lit("-"))), "0", "nan", "unknown"
    )


def usable_author(author: Column) -> Column:
    """Return the author unchanged, or null if it is empty or a placeholder."""
    return nullify_placeholders(author, "unknown", "unknown author")


def catalog_request(title: Column) -> Column:
    """Build the catalog search query for a normalized title."""
    return F.concat(F.lit("title="), title)


def isbn_request(isbn: Column) -> Column:
    """Build the volume search query for a normalized ISBN."""
    return F.concat(F.lit("isbn:"), isbn)


def title_request(title: Column, author: Column | None = None) -> Column:
    """Build the volume search query for a normalized title, filtered by author if available."""
    request = F.concat(F.lit("intitle:"), title)
    if author is None:
        return request
    return F.coalesce(F.concat(request, F.lit("+inauthor:"), author), request)
