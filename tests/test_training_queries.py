"""Model training queries, run with production settings and evaluated on held-out rows."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfmart.queries import features, streams, training
from shelfmart.queries.sql_parts import FLAT_SALES, UPDATED_CACHE, checked, trim
from tests.brute_force import pairwise_auc, r_squared
from tests.sql_comparison import run_sql

QUERIES = (
    training.profit_classifier_training,
    training.training_summary,
    training.batch_score,
    streams.stream_scoring,
    training.regression_study,
    training.priced_regression_study,
    training.cross_validation,
    training.forest_regression,
    training.boosted_regression,
    training.quantity_regression,
    training.final_regressor_summary,
)


@pytest.fixture(scope="module")
def rows_of(spark, small_tables):
    """Run all queries concurrently and yield a function that returns a query's collected rows."""

    def collect(query):
        return query(spark, small_tables).collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {query: pool.submit(collect, query) for query in QUERIES}
        yield lambda query: futures[query].result()


def test_training_summary_matches_classifier_scores(rows_of, small_tables):
    scores = rows_of(training.profit_classifier_training)
    labels = {
        row[0]: row[-1] for row in run_sql(small_tables, features.FEATURE_MATRIX_SQL)[1]
    }
    assert sorted((row.sale_id, row.is_high_profit) for row in scores) == sorted(
        labels.items()
    )
    assert all(row.predicted == (row.probability >= 0.5) for row in scores)

    (summary,) = rows_of(training.training_summary)
    test_scores = [
        (row.is_high_profit, row.probability)
        for row in scores
        if row.data_split == "test"
    ]
    assert summary.test_rows == len(test_scores) == math.ceil(len(scores) / 5)
    assert summary.roc_auc == pytest.approx(pairwise_auc(test_scores))
    assert summary.roc_auc > 0.85


@pytest.mark.parametrize(
    ("query", "wanted"),
    [(training.batch_score, "true"), (streams.stream_scoring, "processed IS NOT TRUE")],
)
def test_scores_for_new_sales_exceed_auc_threshold(
    rows_of, small_tables, query, wanted
):
    labels_sql = f"""
        WITH {checked()}, {FLAT_SALES}
        SELECT id, profit >= (SELECT median(profit::DOUBLE) FROM flat_sales)
        FROM valid WHERE {wanted}"""
    labels = dict(run_sql(small_tables, labels_sql)[1])
    scores = rows_of(query)
    assert sorted(row.id for row in scores) == sorted(labels)
    assert pairwise_auc([(labels[row.id], row.probability) for row in scores]) > 0.85


@pytest.mark.parametrize(
    "query",
    [
        training.forest_regression,
        training.boosted_regression,
        training.quantity_regression,
    ],
)
def test_regressors_exceed_r2_threshold_on_test_split(rows_of, query):
    rows = rows_of(query)
    test_rows = [row for row in rows if row.data_split == "test"]
    assert len(test_rows) == math.ceil(len({row.sale_id for row in rows}) / 5)
    _, actual, _, *predictions = zip(*test_rows)
    assert (
        min(r_squared(list(zip(actual, predicted))) for predicted in predictions) > 0.5
    )


def test_cross_validation_partitions_rows_into_five_folds(rows_of, small_tables):
    folds = rows_of(training.cross_validation)
    row_count = len(run_sql(small_tables, features.REGRESSION_FEATURES_SQL)[1])
    assert [row.fold for row in folds] == [1, 2, 3, 4, 5]
    assert sum(row.fold_rows for row in folds) == folds[0].total_rows == row_count
    assert folds[0].cv_r2_mean > 0.5


def test_price_feature_improves_r2_for_every_model(rows_of):
    baseline_r2 = {
        row.model_name: row.r2_test for row in rows_of(training.regression_study)
    }
    r2_with_price = {
        row.model_name: row.r2_test for row in rows_of(training.priced_regression_study)
    }
    assert set(baseline_r2) == {"ridge", "forest", "boosting"}
    assert all(r2_with_price[name] > r2 > 0.25 for name, r2 in baseline_r2.items())


def test_final_summary_reports_row_counts_and_imputation_medians(rows_of, small_tables):
    sql = f"""
    WITH {checked()}, {UPDATED_CACHE},
    extract AS (
        SELECT rating, pages, day IS NOT NULL AND quantity > 0 AND category IS NOT NULL
            AND book_age IS NOT NULL AND total_amount IS NOT NULL AS is_case
        FROM checked s LEFT JOIN legacy_books USING (title)
        LEFT JOIN updated_cache c ON c.title = {trim("s.title")})
    SELECT count(*), count(*) FILTER (is_case),
        median(rating) FILTER (is_case AND rating > 0 AND NOT isnan(rating)),
        median(pages::DOUBLE) FILTER (is_case AND pages > 0)
    FROM extract"""
    (summary,) = rows_of(training.final_regressor_summary)
    assert [summary[2:6]] == run_sql(small_tables, sql)[1]
    assert summary.test_rows == math.ceil(summary.case_rows / 5)
    assert (
        min(summary.r2_test, summary.cv_r2_mean) > 0.25 and summary.mae <= summary.rmse
    )
