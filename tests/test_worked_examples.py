"""Check queries on small inputs against hand-calculated results."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from shelfmart import schemas
from shelfmart.queries import dimensions, evaluation, features, quality, reports
from tests.awkward_tables import write_empty_tables
from tests.rows import make_fact, sale, write_file
from tests.sql_comparison import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables and return its rows in order. All other tables are empty."""

    def run_query(query, **tables):
        write_empty_tables(tmp_path)
        for schema_name, rows in tables.items():
            table = getattr(schemas, schema_name.upper())
            write_file(tmp_path / f"{table.name}.parquet", table, rows)
        return list(map(tuple, query(spark, str(tmp_path)).collect()))

    return run_query


def table_rows(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row)) for row in rows]


def test_top_books_breaks_ties_by_lowest_book_id(run):
    books = [{"book_id": book_id, "title": "Same"} for book_id in range(1, 14)]
    sales = [make_fact(book_id, book_id=book_id) for book_id in range(12, 0, -1)]
    sales += [
        make_fact(20, book_id=12, total_amount=1),
        make_fact(21, book_id=99, total_amount=900),
    ]
    assert run(reports.top_books, fact_sales=sales, dim_book=books) == [
        (12, "Same", None, 2, 121, 60),
        *(
            (book_id, "Same", None, 1, 120, 30)
            for book_id in (1, 2, 3, 4, 5, 6, 7, 8, 9)
        ),
    ]


def test_fiscal_year_starts_on_april_first(run):
    days = [
        "2017-12-31",
        "2018-01-01",
        "2020-03-31",
        "2020-04-01",
        "2020-06-30",
        "2020-12-31",
    ]
    sales = [
        make_fact(sale_id, purchase_date=dt.date.fromisoformat(day))
        for sale_id, day in enumerate(days)
    ]
    result = run(
        reports.sales_by_fiscal_quarter,
        fact_sales=[*sales, make_fact(9, category_id=2)],
        dim_category=table_rows("category_id category_name", (1, "Art")),
    )
    assert sorted(result) == [
        (2017, 4, "Art", 1, 120, 30),
        (2019, 4, "Art", 1, 120, 30),
        (2020, 1, "Art", 2, 240, 60),
        (2020, 3, "Art", 1, 120, 30),
    ]


def test_duplicate_keys_require_exact_match_within_a_table(run):
    locations = [("Pune", "MH"), ("Pune", "MH"), ("Pune", "KA")]
    result = run(
        quality.duplicate_keys,
        legacy_books=[
            {"title": title} for title in ("A", "A", "A", "a", "B", "B ", None, None)
        ],
        dim_book=[{"title": title} for title in "BCC"],
        dim_location=table_rows("city state", *locations),
    )
    assert sorted(result) == [
        ("dim_book", "C", "", 2),
        ("dim_location", "Pune", "MH", 2),
        ("legacy_books", "A", "", 3),
    ]


def test_orphan_keys_counts_a_sale_under_each_unmatched_foreign_key(run):
    result = run(
        quality.orphan_keys,
        fact_sales=[
            make_fact(1),
            make_fact(2, book_id=7),
            make_fact(3, book_id=7, location_id=8, total_amount=5),
        ],
        dim_book=[{"book_id": 1}, {"book_id": 2}],
        dim_customer=[{"customer_id": 1}],
        dim_category=[{"category_id": 1}],
        dim_location=[{"location_id": 1}],
    )
    assert sorted(result) == [("book_id", 7, 2, 125), ("location_id", 8, 1, 5)]


def test_customer_lifetime_counts_sales_and_uses_earliest_purchase_date(run):
    first_date = dt.date(2019, 2, 3)
    result = run(
        dimensions.customer_lifetime,
        fact_sales=[
            make_fact(1, quantity=9),
            make_fact(2, purchase_date=first_date),
            make_fact(3, customer_id=5),
        ],
        dim_customer=table_rows("customer_id customer_code", (1, "busy"), (2, "idle")),
    )
    assert sorted(result) == [(1, "busy", first_date, 2, 240), (2, "idle", None, 0, 0)]


def test_imputation_uses_median_over_sales_not_titles(run):
    titles = ["A", " A", "B", "C", "D", None]
    cache_rows = [("A", 2.0, 0), ("B", 3.0, 100), ("C", 5.0, 301), ("D", math.nan, -1)]
    result = run(
        features.impute_sentinels,
        staging=[sale(sale_id, title=title) for sale_id, title in enumerate(titles)],
        volume_cache=table_rows("title rating pages", *cache_rows),
    )
    assert sorted(result) == [
        (0, 2.0, 200.5),
        (1, 2.0, 200.5),
        (2, 3.0, 100.0),
        (3, 5.0, 301.0),
        (4, 2.5, 200.5),
        (5, 2.5, 200.5),
    ]


def test_interaction_features_multiply_by_encoded_category(run):
    sales = [
        make_fact(1),
        make_fact(2, category_id=2, book_id=2),
        make_fact(3, category_id=3),
    ]
    books = [(1, "A ", 2015), (2, "B", None)]
    result = run(
        features.interaction_features,
        fact_sales=[*sales, make_fact(4, quantity=0)],
        dim_category=table_rows(
            "category_id category_name", (1, "art"), (2, "Zen"), (3, "Art")
        ),
        dim_book=table_rows("book_id title api_first_publish_year", *books),
        volume_cache=table_rows("title rating ratings_count pages", ("A", 4.0, 9, 400)),
    )
    expected = [
        (1, 9.2103403720, 18.4206807440, 20.0, 8.0, 0.25),
        (2, 0.0, 0.0, 5.0, 0.0, None),
        (3, 9.2103403720, 0.0, 0.0, 0.0, 0.25),
    ]
    assert_same_rows(result, expected)


def test_classification_report_matches_known_confusion_matrix(run):
    predictions = [
        (1, 0.9),
        (1, 0.5),
        (1, 0.5),
        (1, 0.49),
        (0, 0.5),
        (0, 0.7),
        *[(0, 0.1)] * 4,
    ]
    metadata = {"model_name": "m", "task": "classification", "data_split": "test"}
    scores = [
        metadata | row
        for row in table_rows("actual predicted", *predictions, (1, math.nan))
    ]
    expected = [
        ("m", "0", 0.8, 2 / 3, 8 / 11, 6),
        ("m", "1", 0.6, 0.75, 2 / 3, 4),
        ("m", "accuracy", None, None, 0.7, 10),
        ("m", "macro avg", 0.7, 17 / 24, 23 / 33, 10),
        ("m", "weighted avg", 0.72, 0.7, 116 / 165, 10),
    ]
    assert_same_rows(
        run(evaluation.classification_report, model_scores=scores), expected
    )


def test_best_model_has_highest_test_r2_with_ties_broken_by_name(run):
    predictions = [
        *(("a", "train", None, actual, actual) for actual in (0, 4)),
        *((name, "test", None, *pair) for name in "aB" for pair in [(0, 1), (4, 3)]),
        *(("a", "cv", 1, *pair) for pair in [(0, 0), (4, 4)]),
        *(("a", "cv", 2, *pair) for pair in [(0, 2), (4, 2)]),
        *(("c", "test", None, *pair) for pair in [(0, 1), (4, 11)]),
    ]
    rows = table_rows("model_name data_split fold actual predicted", *predictions)
    scores = [{"task": "regression", "target": "y", **row} for row in rows]
    expected = [
        ("y", "B", None, 0.75, None, 1.0, 1.0, None, None, True),
        ("y", "a", 1.0, 0.75, 0.25, 1.0, 1.0, 0.5, 0.5, False),
        ("y", "c", None, -5.25, None, 4.0, 5.0, None, None, False),
    ]
    assert_same_rows(run(evaluation.model_comparison, model_scores=scores), expected)
