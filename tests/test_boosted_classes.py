"""Tests that the classifier subsamples and counts per row despite training on aggregated cells."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array

from shelfmart.models import boosting
from shelfmart.models.classifier import ClassifierSettings, ProfitClassifier
from shelfmart.models.feature_sets import (
    CLASSIFIER_FEATURES,
    CLASSIFIER_CATEGORICAL_COLUMNS,
    add_classifier_features,
)
from shelfmart.models.regressors import TreePredictor
from shelfmart.models.training_set import TrainingSet
from shelfmart.operators.encoding import LabelEncoder


def test_probabilities_match_mllib_without_per_row_examples(spark, monkeypatch):
    sales = spark.range(20_000).selectExpr(
        "id AS sale_id",
        *(f"string(id % 3) AS {name}" for name in CLASSIFIER_CATEGORICAL_COLUMNS),
        "1 AS month",
        "1 AS quarter",
        "int(id % 50) AS quantity",
        "int(pmod(hash(id), 90) < id % 50 + 15 * (id % 3)) AS is_high_profit",
    )
    encoder = LabelEncoder.fit(sales, CLASSIFIER_CATEGORICAL_COLUMNS)
    features_df = add_classifier_features(sales, encoder)
    training = TrainingSet(features_df, CLASSIFIER_FEATURES, "is_high_profit")
    estimator = GBTClassifier(
        maxIter=3,
        stepSize=0.05,
        maxDepth=3,
        minInstancesPerNode=5,
        subsamplingRate=0.8,
        seed=42,
    )
    scored_df = TreePredictor(
        training.scaler, estimator.fit(training.examples)
    ).predict(features_df, "class")
    expected_df = scored_df.select(
        "sale_id", vector_to_array("probability")[1].alias("expected")
    )

    monkeypatch.delattr(TrainingSet, "examples")
    monkeypatch.setattr(boosting, "TREES_PER_READ", 2)
    classifier = ProfitClassifier.fit(
        sales, encoder, ClassifierSettings(trees=3, depth=3)
    )
    joined_df = classifier.score(sales, "sale_id").join(expected_df, "sale_id")
    assert joined_df.filter("abs(probability - expected) < 1e-12").count() == 20_000
