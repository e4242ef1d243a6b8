"""Tests that concurrent folds fit one random forest at a time to limit memory usage."""

from __future__ import annotations

import time

from pyspark.ml.regression import RandomForestRegressor

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.models.regressors import Forest
from shelfmart.models.training_set import TrainingSet


def test_forests_are_fitted_sequentially(spark, monkeypatch):
    training_set = TrainingSet(
        spark.range(9).selectExpr("id AS x", "id AS y"), ["x"], "y"
    )
    events = []
    assert training_set.examples.count() == 9

    def fake_fit(estimator, dataset):
        events.append("start")
        time.sleep(0.5)
        events.append("end")

    monkeypatch.setattr(RandomForestRegressor, "fit", fake_fit)
    run_actions_concurrently(spark, [lambda: Forest().fit(training_set)] * 3)
    assert events == ["start", "end"] * 3
