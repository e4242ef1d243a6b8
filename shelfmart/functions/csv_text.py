"""SQL expressions that split CSV text into records and fields, and cast the fields.

Spark's CSV reader expects files, whereas an archive stores each file's text in a column. All
quantifiers are possessive, so the patterns neither backtrack nor recurse on long fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from shelfmart.functions.sql_text import literal, format_literals

# Missing-value markers written by point-of-sale systems and spreadsheets.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "nan")

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_LINE_END = r"\r?\n|\z"
_FIELD = rf"(?:{_QUOTED_FIELD}(?=,|{_LINE_END})|(?:[^,\r\n]++|\r(?!\n))*+)"
_LINE_WITHOUT_QUOTES = rf'[^"\r\n]++(?={_LINE_END})'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?!{_LINE_END}){_FIELD}(?:,{_FIELD})*+"
_FIELD_AND_COMMA = rf"({_QUOTED_FIELD}|[^,]*+),"

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def split_records(text: str) -> str:
    """Split CSV text into records, header included. Skip empty lines and keep quoted newlines."""
    return f"regexp_extract_all({text}, {literal(_RECORD)}, 0)"


def split_fields(record: str) -> str:
    """Split a record into fields, keeping quotes. Most records have none and use a fast path."""
    quote_aware_split = (
        f"regexp_extract_all({record} || ',', {literal(_FIELD_AND_COMMA)}, 1)"
    )
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""


def cast_field(
    text: str, data_type: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> str:
    """Cast text to ``data_type``, returning null for null tokens, malformed values and overflow.

    Numbers must use plain notation, since a cast alone would also accept padding and exponents.
    """
    if data_type in ("int", "bigint"):
        is_valid = f"{text} RLIKE {literal(_INTEGER_PATTERN)}"
    elif data_type.startswith("decimal"):
        is_valid = f"{text} RLIKE {literal(_DECIMAL_PATTERN)}"
    else:
        is_valid = (
            f"{text} NOT IN ({format_literals(null_tokens)})" if null_tokens else "true"
        )
    return f"if({is_valid}, try_cast({text} AS {data_type}), NULL)"
