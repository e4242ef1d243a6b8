"""Parse JSON responses from the catalog and volume services."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "found"
NOT_FOUND = "not_found"
FAILED = "failed"

CATALOG_SITE = "https://catalog.example"

# Defaults for books not found in the catalog, so enriched columns are never null.
CATALOG_DEFAULTS = {
    "api_found": False,
    "api_title": "Unknown",
    "api_author": "Unknown Author",
    "api_authors_all": "Unknown Author",
    "api_first_publish_year": 2020,
    "api_isbn": "0",
    "api_isbn_all": "0",
    "api_publisher": "Unknown Publisher",
    "api_publishers_all": "Unknown Publisher",
    "api_language": "en",
    "api_number_of_pages": 200,
    "api_subject": "General",
    "api_edition_count": 1,
    "api_has_fulltext": False,
}

# Overrides of the defaults above for books that were found but are missing the field.
FOUND_BOOK_DEFAULTS = {
    "api_authors_all": "Unknown",
    "api_publisher": "Unknown",
    "api_publishers_all": "Unknown",
}

# Defaults for missing volume fields, keyed by cache column name.
VOLUME_DEFAULTS = {
    "rating": 0.0,
    "ratings_count": 0,
    "pages": 0,
    "categories": "Unknown",
    "description": "",
}

_DOC_SCHEMA = """struct<
    key: string, title: string, author_name: array<string>, first_publish_year: int,
    isbn: array<string>, publisher: array<string>, language: array<string>,
    number_of_pages_median: int, subject: array<string>, edition_count: int,
    has_fulltext: boolean>"""

_VOLUME_SCHEMA = """struct<
    averageRating: double, ratingsCount: int, pageCount: int,
    categories: array<string>, description: string>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LIST_SEPARATOR = ", "


def catalog_defaults(base_url: str = CATALOG_SITE) -> dict[str, object]:
    """Return all fifteen not-found defaults for the catalog at ``base_url``."""
    return {**CATALOG_DEFAULTS, "api_search_url": f"{base_url}/"}


def is_valid_response(status: Column, body: Column) -> Column:
    """Check that the status is 200 and the body is exactly one JSON object. Never returns null.

    ``from_json`` alone cannot tell a truncated body from a valid empty result and ignores trailing
    text. The body is therefore wrapped in a JSON array with a sentinel, its own hash, which is the
    second and last element only if the body is a single value.
    """
    sentinel = F.xxhash64(body)
    wrapped_body = F.concat(F.lit("["), body, F.lit(',{"_end":'), sentinel, F.lit("}]"))
    parsed = F.from_json(
        wrapped_body, "array<struct<_end: string>>", _STRICT_JSON_OPTIONS
    )
    is_single_value = F.slice(parsed["_end"], 2, 2) == F.array(sentinel.cast("string"))
    return F.coalesce(
        (status == 200) & body.rlike(r"\A\s*+\{") & is_single_value, F.lit(False)
    )


def parse_first_doc(is_valid: Column, body: Column) -> Column:
    """Parse the top match in a catalog response, or return null. Other matches are ignored."""
    return F.when(
        is_valid, F.from_json(F.get_json_object(body, "$.docs[0]"), _DOC_SCHEMA)
    )


def parse_first_volume(is_valid: Column, body: Column) -> Column:
    """Parse the top match in a volume response, or return null."""
    return F.when(
        is_valid,
        F.from_json(F.get_json_object(body, "$.items[0].volumeInfo"), _VOLUME_SCHEMA),
    )


def outcome(is_valid: Column, match: Column) -> Column:
    """Return ``found`` for a match, ``not_found`` for a valid empty response, else ``failed``."""
    return F.when(match.isNotNull(), FOUND).when(is_valid, NOT_FOUND).otherwise(FAILED)


def _join_values(values: Column, at_most: int | None = None) -> Column:
    limited_values = values if at_most is None else F.slice(values, 1, at_most)
    return F.when(F.size(values) > 0, F.array_join(limited_values, _LIST_SEPARATOR))


def extract_catalog_columns(
    doc: Column, base_url: str = CATALOG_SITE
) -> dict[str, Column]:
    """Extract the fifteen ``api_`` columns from a catalog match, or not-found defaults if null."""
    values = {
        "api_found": F.lit(True),
        "api_title": doc["title"],
        "api_author": F.get(doc["author_name"], 0),
        "api_authors_all": _join_values(doc["author_name"]),
        "api_first_publish_year": doc["first_publish_year"],
        "api_isbn": F.get(doc["isbn"], 0),
        "api_isbn_all": _join_values(doc["isbn"], at_most=3),
        "api_publisher": F.get(doc["publisher"], 0),
        "api_publishers_all": _join_values(doc["publisher"], at_most=3),
        "api_language": F.get(doc["language"], 0),
        "api_number_of_pages": doc["number_of_pages_median"],
        "api_subject": _join_values(doc["subject"], at_most=5),
        "api_edition_count": doc["edition_count"],
        "api_has_fulltext": doc["has_fulltext"],
        "api_search_url": F.when(
            doc["key"] != "", F.concat(F.lit(base_url), doc["key"])
        ),
    }
    not_found_defaults = catalog_defaults(base_url)
    missing_field_defaults = {**not_found_defaults, **FOUND_BOOK_DEFAULTS}
    return {
        name: F.when(doc.isNull(), not_found_defaults[name]).otherwise(
            F.coalesce(value, F.lit(missing_field_defaults[name]))
        )
        for name, value in values.items()
    }


def extract_volume_columns(volume: Column) -> dict[str, Column]:
    """Extract the five cached columns from a volume match, using defaults for missing fields."""
    values = {
        "rating": volume["averageRating"],
        "ratings_count": volume["ratingsCount"],
        "pages": volume["pageCount"],
        "categories": F.array_join(volume["categories"], _LIST_SEPARATOR),
        "description": volume["description"],
    }
    return {
        name: F.coalesce(value, F.lit(VOLUME_DEFAULTS[name]))
        for name, value in values.items()
    }
