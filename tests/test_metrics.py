"""Tests that metrics match brute-force results and approximations stay within error bounds."""

from __future__ import annotations

import random

import pytest

from shelfmart.operators import classification_metrics as metrics
from shelfmart.operators.profiling import approximate_profile
from shelfmart.queries import catalog, evaluation, features, quality, reports
from shelfmart.schemas import create_local_df
from tests.brute_force import pairwise_auc
from tests.rows import collect_sorted
from tests.sql_comparison import run_sql

SCORE_COLUMNS = {"model_name": "string", "actual": "int", "predicted": "double"}
ALL_TABLES = ["medium_tables", "awkward_tables", "empty_tables"]


def test_binary_metrics_match_known_confusion_matrix(spark):
    confusion_counts = {(1, 0.5): 306, (0, 0.9): 31, (1, 0.49): 42, (0, 0.0): 317}
    rows = [
        ("m", *sample)
        for sample, count in confusion_counts.items()
        for _ in range(count)
    ]
    metrics_df = metrics.binary_metrics(create_local_df(spark, rows, SCORE_COLUMNS))
    (actual,) = collect_sorted(
        metrics_df, "accuracy", "precision", "recall", "f1_score"
    )
    assert actual == pytest.approx(
        (623 / 696, 306 / 337, 306 / 348, 612 / 685), abs=1e-15
    )


def test_auc_matches_pairwise_reference(shuffling_spark):
    rng = random.Random(4)
    score_fns = {
        "smooth": lambda label: rng.gauss(label, 1),
        "coarse": lambda label: float(round(rng.gauss(label, 1))),
        "crowded": lambda label: 0.5 + rng.gauss(label, 1) * 1e-12,
        "reversed": lambda label: -1e9 * label - rng.random(),
        "constant": lambda label: 0.5,
    }
    labels = [int(rng.random() < 0.1) for _ in range(3000)]
    samples = {
        name: [(label, score_fn(label)) for label in labels]
        for name, score_fn in score_fns.items()
    }
    rows = [(name, *pair) for name, pairs in samples.items() for pair in pairs]
    scores_df = create_local_df(shuffling_spark, rows, SCORE_COLUMNS)
    expected = {name: pairwise_auc(pairs) for name, pairs in samples.items()}
    exact = dict(collect_sorted(metrics.roc_auc(scores_df), "model_name", "roc_auc"))
    approximate = dict(
        collect_sorted(
            metrics.approximate_roc_auc(scores_df), "model_name", "approx_auc"
        )
    )
    assert exact == pytest.approx(expected, abs=1e-12)
    assert approximate == pytest.approx(expected, abs=0.003)


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_approximate_auc_is_close_to_exact_auc(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact = sorted(run_sql(tables_dir, evaluation.ROC_AUC_SQL)[1])
    approximate = collect_sorted(evaluation.roc_auc_approx(spark, tables_dir))
    assert approximate == [pytest.approx(row, abs=0.003) for row in exact]


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_approximate_distinct_counts_are_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected = [
        (
            name,
            non_nulls,
            nulls,
            pytest.approx(distinct, rel=0.05, abs=2 if distinct else 0),
        )
        for name, _, non_nulls, nulls, _, distinct in run_sql(
            tables_dir, quality.COLUMN_PROFILE_SQL
        )[1]
    ]
    assert collect_sorted(quality.column_profile_approx(spark, tables_dir)) == sorted(
        expected
    )


def test_approximate_distinct_count_ignores_duplicates(spark):
    unique_df = spark.range(50_000)
    duplicated_df = unique_df.union(unique_df).repartition(3)
    estimates = [
        collect_sorted(approximate_profile(df), "approx_distinct")
        for df in (unique_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1]


@pytest.mark.parametrize("tables", ALL_TABLES)
def test_approximate_threshold_is_observed_profit_near_median(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    profits = [
        profit for (profit,) in run_sql(tables_dir, "SELECT profit FROM fact_sales")[1]
    ]
    total, threshold, high_count = features.median_threshold_approx(
        spark, tables_dir
    ).first()
    assert threshold in (profits or [None])
    assert (total, high_count) == (
        len(profits),
        sum(profit >= threshold for profit in profits),
    )
    assert (
        max(total - high_count, sum(profit > threshold for profit in profits))
        <= 0.501 * total + 1
    )


def test_stratified_split_preserves_class_proportions(spark, medium_tables):
    split_df = features.stratified_split(spark, medium_tables)
    labels = run_sql(medium_tables, features.MEDIAN_LABEL_SQL)[1]
    assert collect_sorted(split_df, "sale_id", "is_high_profit") == sorted(
        (row[0], row[3]) for row in labels
    )
    test_labels = [
        label
        for (label,) in collect_sorted(
            split_df.filter("data_split = 'test'"), "is_high_profit"
        )
    ]
    assert len(test_labels) == -(-len(labels) // 5)
    assert sum(test_labels) == pytest.approx(sum(row[3] for row in labels) / 5, abs=1)


def test_sample_titles_returns_all_titles_and_flags_fifty(spark, medium_tables):
    titles_df = catalog.sample_titles(spark, medium_tables)
    counts_sql = "SELECT title, count(*) FROM staging_oltp_data WHERE title IS NOT NULL GROUP BY 1"
    assert collect_sorted(titles_df, "title", "total_sales") == sorted(
        run_sql(medium_tables, counts_sql)[1]
    )
    assert titles_df.filter("sampled").count() == 50


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (reports.sales_by_category, "total_revenue", True),
        (reports.sales_by_location, "total_revenue", True),
        (reports.top_books, "total_revenue", True),
        (reports.sales_by_date, "full_date", False),
        (features.label_distribution, "total_sales", True),
    ],
)
def test_reports_are_sorted(shuffling_spark, small_tables, report, column, descending):
    actual = [row[column] for row in report(shuffling_spark, small_tables).collect()]
    assert actual == sorted(actual, reverse=descending)
