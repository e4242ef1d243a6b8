"""Tests for column expressions against hand-computed expected values."""

from __future__ import annotations

import datetime as dt
import math
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfmart.functions import features, lookup_keys
from shelfmart.functions.dates import Calendar
from shelfmart.functions.profit import ProfitRange, profit_margin, profit_range_id
from shelfmart.functions.sql_text import literal, quoted
from shelfmart.functions.text import WHITE_SPACE, trimmed
from shelfmart.operators.dimensions import date_dimension


def evaluate_function(spark, function, inputs):
    """Evaluate a column function for each input (a single argument or a tuple of arguments)."""
    arg_tuples = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return list(
        spark.range(1)
        .select(*(function(*map(F.lit, args)) for args in arg_tuples))
        .first()
    )


def test_whitespace_matches_unicode_definition():
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(WHITE_SPACE) == spaces - set(separators)


def test_trimming_preserves_inner_whitespace_and_zero_width_characters(spark):
    texts = [f"{WHITE_SPACE}a \t b{WHITE_SPACE}", WHITE_SPACE, "\N{ZERO WIDTH SPACE}a"]
    assert evaluate_function(spark, trimmed, texts) == [
        "a \t b",
        "",
        "\N{ZERO WIDTH SPACE}a",
    ]


def test_margin_rounds_half_to_even_and_is_null_on_overflow_or_division_by_zero(spark):
    cases = [(1, 800), (3, 800), (1, 0), (100, 1), (Decimal("9.9999"), 1)]
    expected = [Decimal("0.12"), Decimal("0.38"), None, None, Decimal("999.99")]
    assert evaluate_function(spark, profit_margin, cases) == expected


def test_profit_ranges_include_lower_bound_and_exclude_upper_bound(spark):
    profits = [-0.01, 0, 19.99, 20, 200, 999999]
    assert evaluate_function(spark, profit_range_id, profits) == [
        None,
        1,
        1,
        2,
        5,
        None,
    ]
    loss_ranges = [ProfitRange("Loss", -10, 0)]
    assert evaluate_function(
        spark, lambda profit: profit_range_id(profit, loss_ranges), [-1, 0]
    ) == [1, None]


def test_date_dimension_uses_iso_weeks_and_april_fiscal_year(spark):
    rows_by_date = {row.full_date: row for row in date_dimension(spark).collect()}
    assert sorted(row.date_id for row in rows_by_date.values()) == list(range(1, 2923))
    new_year = rows_by_date[dt.date(2021, 1, 1)]
    assert (new_year.day_name, new_year.day_of_week, new_year.week_of_year) == (
        "Friday",
        4,
        53,
    )
    boundary_days = [
        rows_by_date[dt.date(2024, 3, 31)],
        rows_by_date[dt.date(2024, 4, 1)],
    ]
    assert [(day.fiscal_year, day.fiscal_quarter) for day in boundary_days] == [
        (2023, 4),
        (2024, 1),
    ]


def test_calendar_year_range_is_configurable(spark):
    assert date_dimension(spark, Calendar(2000, 2000)).count() == 366
    with pytest.raises(ValueError):
        Calendar(2001, 2000)


def test_invalid_lookup_keys_become_null(spark):
    isbns = [" 00-1 ", "-0-", "NaN", "--", "UNKNOWN"]
    assert evaluate_function(spark, lookup_keys.usable_isbn, isbns) == [
        "001",
        None,
        None,
        None,
        None,
    ]
    titles = ["NAN\n", "Unknown", "nan2"]
    assert evaluate_function(spark, lookup_keys.catalog_title, titles) == [
        None,
        "Unknown",
        "nan2",
    ]
    assert evaluate_function(spark, lookup_keys.volume_title, titles) == [
        "NAN",
        None,
        "nan2",
    ]
    authors = ["Unknown Author", "unknown\n"]
    assert evaluate_function(spark, lookup_keys.usable_author, authors) == [
        None,
        "unknown\n",
    ]


def test_symmetric_months_have_identical_sine_encodings(spark):
    sines = evaluate_function(
        spark, lambda month: features.month_features(month)["month_sin"], range(1, 13)
    )
    assert sines[0] == sines[4] == 0.5
    assert [math.copysign(1, sines[5]), math.copysign(1, sines[11])] == [1, 1]


def test_bucketize_assigns_boundary_values_to_upper_bucket(spark):
    def bucketize_pages(pages):
        return features.bucketize(pages, features.PAGE_CUTS)

    assert evaluate_function(spark, bucketize_pages, [149, 150, 499, 500, None]) == [
        0,
        1,
        2,
        3,
        None,
    ]


def test_sql_escaping_preserves_literals_and_identifiers(spark):
    constants = ['it\'s \\n a "test"\n', "", None, True, -3, 2**40, 0.1, 1e-30]
    name = "a `b`.c"
    row = (
        spark.range(1)
        .selectExpr(*map(literal, constants), f"id AS {quoted(name)}")
        .first()
    )
    assert list(row) == [*constants, 0]
    assert row[name] == 0
