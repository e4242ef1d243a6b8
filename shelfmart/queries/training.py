"""Model training queries that return predictions, coefficients and holdout metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmart.models import feature_sets
from shelfmart.models.classifier import ProfitClassifier
from shelfmart.models.regressors import Boosting, Forest, Regressor
from shelfmart.models.validation import Task, cross_validate
from shelfmart.plans import classification, regression
from shelfmart.queries.inputs import delivered_sales, recorded_volumes, working_cache
from shelfmart.schemas import (
    DIM_CATEGORY,
    FACT_SALES,
    LEGACY_BOOKS,
    STAGING,
    VOLUME_CACHE,
)
from shelfmart.scratch import new_scratch_path
from shelfmart.sources.store import open_tables
from shelfmart.sources.tables import read_table

AMOUNT = Task("total_amount", feature_sets.CORE_FEATURES)
AMOUNT_WITHOUT_PRICE = Task("total_amount", feature_sets.PRICE_FREE_FEATURES)
AMOUNT_WITH_PRICE = Task("total_amount", feature_sets.PRICED_FEATURES)
QUANTITY = Task("quantity", feature_sets.QUANTITY_FEATURES)


def _evaluated_classifier(
    spark: SparkSession, folder: str
) -> classification.EvaluationResult:
    output_path = new_scratch_path(spark, "classifier")
    return classification.train_and_evaluate(open_tables(spark, folder), output_path)


def _regression_cases(spark: SparkSession, folder: str) -> DataFrame:
    cache = read_table(spark, folder, VOLUME_CACHE)
    return regression.build_regression_dataset(open_tables(spark, folder), cache)


def _predicted_amounts(
    spark: SparkSession, folder: str, name: str, regressor: Regressor
) -> DataFrame:
    dataset = _regression_cases(spark, folder)
    output_path = new_scratch_path(spark, name)
    predictions = regression.train_and_test(
        dataset, AMOUNT, {name: regressor}, output_path
    )
    return predictions.withColumnRenamed(name, "prediction")


def profit_classifier_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save the profit classifier, returning each row's split and score."""
    return _evaluated_classifier(spark, folder).scores


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trained classifier's task, features, threshold and holdout metrics in one row."""
    return _evaluated_classifier(spark, folder).summary


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a classifier, then score every valid staged sale."""
    model_path = new_scratch_path(spark, "classifier")
    classification.train(open_tables(spark, folder), model_path)
    staged = read_table(spark, folder, STAGING)
    return classification.score_staged(ProfitClassifier.load(spark, model_path), staged)


def ridge_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ridge regression for sale amount and return its coefficients."""
    return regression.ridge_weights(
        _regression_cases(spark, folder), AMOUNT, penalty=1.0
    )


def forest_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict sale amounts with a random forest."""
    return _predicted_amounts(spark, folder, "forest", Forest())


def boosted_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict sale amounts with gradient-boosted trees and write the test metrics as JSON."""
    return _predicted_amounts(spark, folder, "boosted", Boosting())


def quantity_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Predict sale quantities with both a random forest and gradient-boosted trees."""
    facts, categories = (
        read_table(spark, folder, table) for table in (FACT_SALES, DIM_CATEGORY)
    )
    dataset = feature_sets.build_quantity_dataset(facts, categories)
    regressors = {"forest": Forest(), "boosted": Boosting()}
    output_path = new_scratch_path(spark, "models")
    predictions = regression.train_and_test(dataset, QUANTITY, regressors, output_path)
    return predictions.withColumnsRenamed(
        {name: f"{name}_prediction" for name in regressors}
    )


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boosted regressor's R-squared on each of five folds, with mean and spread."""
    return cross_validate(_regression_cases(spark, folder), AMOUNT, Boosting())


def regression_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ridge, random forest and gradient boosting on the 20 non-price features."""
    dataset = _regression_cases(spark, folder)
    return regression.study(
        dataset, AMOUNT_WITHOUT_PRICE, new_scratch_path(spark, "study")
    )


def priced_regression_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the regressors on 12 features, including price per page to show target leakage."""
    dataset = _regression_cases(spark, folder)
    return regression.study(
        dataset, AMOUNT_WITH_PRICE, new_scratch_path(spark, "priced-study")
    )


def final_regressor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Extract and enrich sales, then evaluate boosted trees by holdout and cross-validation."""
    return regression.summarize_final_regressor(
        delivered_sales(spark, folder),
        read_table(spark, folder, LEGACY_BOOKS),
        working_cache(spark, folder),
        recorded_volumes(spark, folder),
        AMOUNT,
        f"{new_scratch_path(spark, 'summary')}.json",
    )
