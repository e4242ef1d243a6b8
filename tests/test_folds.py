"""Tests that cross-validation aggregates the training data once for all folds."""

from __future__ import annotations

from unittest.mock import Mock

from shelfmart.models import training_set
from shelfmart.models.regressors import Ridge
from shelfmart.models.validation import Task, cross_validate
from shelfmart.operators.sampling import fold_number
from tests.rows import collect_sorted

TASK = Task("y", ["x"], "id")


def make_samples_df(spark):
    return spark.range(60).selectExpr(
        "id", "nullif(id % 7, 3) AS x", "nullif(id % 5, 0) AS y"
    )


def test_without_fold_matches_aggregating_remaining_folds(spark):
    samples_df = make_samples_df(spark)
    actual = TASK.training_set(samples_df, folds=3).without_fold(2)
    expected = TASK.training_set(samples_df.filter(fold_number("id", 3) != 2))
    assert (actual.row_count, collect_sorted(actual.groups)) == (
        expected.row_count,
        collect_sorted(expected.groups),
    )


def test_training_set_is_materialized_once_for_all_folds(spark, monkeypatch):
    monkeypatch.setattr(
        training_set, "materialize", Mock(wraps=training_set.materialize)
    )
    assert cross_validate(make_samples_df(spark), TASK, Ridge(), folds=3).count() == 3
    assert training_set.materialize.call_count == 1
