"""Jobs that train the profit classifier and score new sales with it."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.errors import InputError
from shelfmart.functions.dates import DEFAULT_CALENDAR, Calendar
from shelfmart.models.classifier import ClassifierSettings, ProfitClassifier
from shelfmart.models.feature_sets import (
    CLASSIFIER_FEATURES,
    fit_threshold_and_encoder,
    flatten_sales,
    flatten_staged_sales,
)
from shelfmart.operators import classification_metrics as metrics
from shelfmart.operators.constraints import filter_valid_sales
from shelfmart.operators.labels import LABEL, class_distribution, label_high_profit
from shelfmart.operators.profiling import missing_counts
from shelfmart.operators.sampling import TEST, split_rows, filter_train_split
from shelfmart.plans.loading import get_calendar
from shelfmart.schemas import DIM_CATEGORY, DIM_LOCATION, FACT_SALES
from shelfmart.scratch import materialize
from shelfmart.sources import files
from shelfmart.sources.store import Snapshot
from shelfmart.sources.tables import write_table

log = logging.getLogger(__name__)

MODEL_NAME = "Gradient Boosting Classifier"
TASK_NAME = "High Profit vs Low Profit"
HEADLINE_METRICS = ("accuracy", "precision", "recall", "f1_score", "roc_auc")
DEFAULT_SETTINGS = ClassifierSettings()


class TrainingResult(NamedTuple):
    """A saved classifier, its profit threshold, and the labelled train/test dataset."""

    classifier: ProfitClassifier
    threshold: float
    cases: DataFrame


class EvaluationResult(NamedTuple):
    """Scores for the full dataset and a one-row summary of test metrics."""

    scores: DataFrame
    summary: DataFrame


def train(
    snapshot: Snapshot, model_dir: str, settings: ClassifierSettings = DEFAULT_SETTINGS
) -> TrainingResult:
    """Fit the classifier on 80% of the warehouse's sales and save it to a new directory.

    By default the threshold and vocabularies are fitted on all sales, while the scaler and the
    trees are fitted only on the training set of a stratified split.
    """
    files.require_empty_folder(snapshot.spark, model_dir)
    star_tables = map(snapshot.require, (FACT_SALES, DIM_CATEGORY, DIM_LOCATION))
    flat_df = materialize(
        flatten_sales(*star_tables, get_calendar(snapshot)), "flat-sales"
    )
    if flat_df.isEmpty():
        raise InputError(f"the warehouse at {snapshot.root} has no sales to train on")
    if settings.strict_holdout:
        split_df = split_rows(flat_df, "sale_id", seed=settings.seed)
        threshold, encoder = fit_threshold_and_encoder(filter_train_split(split_df))
        dataset = label_high_profit(split_df, threshold)
    else:
        threshold, encoder = fit_threshold_and_encoder(flat_df)
        labelled_df = label_high_profit(flat_df, threshold)
        dataset = split_rows(
            labelled_df, "sale_id", stratify_by=LABEL, seed=settings.seed
        )
    classifier = ProfitClassifier.fit(filter_train_split(dataset), encoder, settings)
    classifier.save(snapshot.spark, model_dir)
    return TrainingResult(classifier, float(threshold), dataset)


def train_and_evaluate(
    snapshot: Snapshot, output_dir: str, settings: ClassifierSettings = DEFAULT_SETTINGS
) -> EvaluationResult:
    """Train and evaluate the classifier, writing all outputs to the new directory ``output_dir``.

    The outputs are ``model``, ``scores`` for all rows, ``summary.json`` with the headline metrics,
    and ``report.json`` with the input's null counts and class distribution, the confusion matrix
    and per-class metrics.
    """
    classifier, threshold, dataset = train(snapshot, f"{output_dir}/model", settings)
    scored_df = classifier.score(dataset, "sale_id")
    scores = write_table(
        scored_df.select("sale_id", LABEL, "data_split", "probability", "predicted"),
        f"{output_dir}/scores",
    )
    test_scores = scores.filter(F.col("data_split") == TEST).select(
        F.lit(MODEL_NAME).alias("model_name"),
        F.col(LABEL).alias("actual"),
        F.col("probability").alias("predicted"),
    )
    summary, _ = run_actions_concurrently(
        snapshot.spark,
        [
            lambda: _write_summary(
                test_scores, threshold, f"{output_dir}/summary.json"
            ),
            lambda: _write_report(dataset, test_scores, f"{output_dir}/report.json"),
        ],
    )
    return EvaluationResult(scores, summary)


def score_staged(
    classifier: ProfitClassifier,
    staged_df: DataFrame,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Return ``id``, ``probability`` and ``predicted`` for each valid staged sale.

    Sales from locations unseen in training are scored too. Scoring takes several passes, so the
    sales are validated once and their few input columns are materialized.
    """
    features_df = materialize(
        flatten_staged_sales(filter_valid_sales(staged_df, calendar)), "score-inputs"
    )
    scored_df = classifier.score(features_df, "id")
    return scored_df.select("id", "probability", "predicted")


def _write_summary(test_scores: DataFrame, threshold: float, path: str) -> DataFrame:
    metrics_df = metrics.binary_metrics(test_scores).join(
        metrics.roc_auc(test_scores), "model_name"
    )
    summary = materialize(
        metrics_df.select(
            F.col("model_name").alias("model"),
            F.lit(TASK_NAME).alias("task"),
            F.lit(",".join(CLASSIFIER_FEATURES)).alias("features"),
            F.lit(threshold).alias("threshold_profit"),
            *("test_rows", "tp", "fp", "fn", "tn"),
            *HEADLINE_METRICS,
        ),
        "summary",
    )
    payload = {
        "model": MODEL_NAME,
        "task": TASK_NAME,
        "features": list(CLASSIFIER_FEATURES),
        "threshold_profit": threshold,
        "metrics": summary.select(*HEADLINE_METRICS).first().asDict(),
    }
    log.info("held-out metrics: %s", payload["metrics"])
    files.write_json(test_scores.sparkSession, path, payload)
    return summary


def _write_report(dataset: DataFrame, test_scores: DataFrame, path: str) -> None:
    """Write the evaluation report as JSON.

    Each section has one row per column, class or matrix cell, so it is safe to collect.
    """
    sections = {
        "null_counts": missing_counts(dataset.drop(LABEL, "data_split")),
        "label_shares": class_distribution(dataset),
        "confusion_matrix": metrics.confusion_matrix(test_scores).drop("model_name"),
        "classification_report": metrics.classification_report(test_scores).drop(
            "model_name"
        ),
    }
    report = {
        name: [row.asDict() for row in df.collect()] for name, df in sections.items()
    }
    for name, records in report.items():
        log.info("%s: %s", name, records)
    files.write_json(dataset.sparkSession, path, report)
