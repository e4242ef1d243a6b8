"""Tests that boosting on aggregated cells matches MLlib without retaining per-row examples."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import GBTRegressor

from shelfmart.errors import InputError
from shelfmart.models import boosting, trees
from shelfmart.models.regressors import Boosting, TreePredictor
from shelfmart.models.training_set import TrainingSet
from tests.rows import values

FEATURES = ["many", "few", "flat"]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.range(30_000).selectExpr(
        "id",
        "id % 1009 AS many",
        "nullif(id % 7, 2) AS few",
        "5 AS flat",
        "sqrt(id % 1009) * (id % 7) + hash(id) % 40 AS y",
    )


def test_regression_matches_mllib_without_per_row_examples(cases, monkeypatch):
    training = TrainingSet(cases, FEATURES, "y")
    estimator = GBTRegressor(
        maxIter=4, stepSize=0.2, maxDepth=3, minInstancesPerNode=900, seed=42
    )
    expected_df = TreePredictor(
        training.scaler, estimator.fit(training.examples)
    ).predict(cases, "a")

    monkeypatch.delattr(TrainingSet, "examples")
    monkeypatch.setattr(boosting, "TREES_PER_READ", 3)
    monkeypatch.setattr(trees, "NODES_PER_PASS", 3)
    model = Boosting(4, 0.2, 3, min_rows_per_leaf=900).fit(
        TrainingSet(cases, FEATURES, "y")
    )
    assert model.predict(expected_df, "b").filter("abs(a - b) < 1e-9").count() == 30_000


def test_cells_cover_all_rows_and_cell_count_is_bounded_by_bins(cases):
    training = TrainingSet(cases, FEATURES, "y")
    weights = values(
        boosting.aggregate_regression_cells(
            training, boosting.compute_bin_edges(training, 42)
        ),
        "weight",
    )
    assert sum(weights) == 30_000
    assert len(weights) <= 7 * (boosting.BINS + 1)


@pytest.mark.parametrize("settings", [Boosting(trees=0), Boosting(learning_rate=1.5)])
def test_rejects_invalid_hyperparameters(cases, settings):
    with pytest.raises(InputError):
        settings.fit(TrainingSet(cases.limit(5), FEATURES, "y"))
