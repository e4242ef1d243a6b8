"""Evaluate regressors with holdout validation and k-fold cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.errors import InputError, require_columns
from shelfmart.models.regressors import Regressor
from shelfmart.models.training_set import TrainingSet
from shelfmart.operators.combine import union_by_name
from shelfmart.operators.regression_metrics import (
    HELD_OUT_FOLD,
    compare_models,
    regression_metrics,
)
from shelfmart.operators.sampling import (
    SEED,
    fold_number,
    split_rows,
    filter_train_split,
)
from shelfmart.scratch import materialize

Regressors = Mapping[str, Regressor]

FOLDS = 5


@dataclass(frozen=True)
class Task:
    """A regression task: the target, the features and the seed for split and fold assignment."""

    target: str
    features: Sequence[str]
    row_id: str = "sale_id"
    seed: int = SEED

    def prepare(self, df: DataFrame) -> DataFrame:
        """Materialize only the task's columns to avoid recomputing them for each fit."""
        if self.target in self.features:
            raise InputError(f"the target {self.target} cannot also be a feature")
        columns = [self.row_id, self.target, *self.features]
        require_columns(df, columns, "training rows")
        return materialize(df.select(*columns), "cases")

    def training_set(self, cases: DataFrame, folds: int = 0) -> TrainingSet:
        """Build a training set from ``cases``, with ``folds`` folds that can each be held out."""
        fold = fold_number(self.row_id, folds, self.seed)
        fold_predicates = [fold == number for number in range(1, folds + 1)]
        return TrainingSet(cases, self.features, self.target, fold_predicates)


def predict_with_holdout(
    df: DataFrame, task: Task, regressors: Regressors
) -> DataFrame:
    """Return all rows with ``data_split`` and a prediction column named after each regressor's key.

    All regressors use the same holdout split and are fitted on the training rows only.
    """
    cases = split_rows(task.prepare(df), task.row_id, seed=task.seed)
    return _fit_and_predict(
        task, regressors, task.training_set(filter_train_split(cases)), cases
    )


def unpivot_predictions(
    predictions: DataFrame, task: Task, regressors: Regressors
) -> DataFrame:
    """Unpivot predictions to the long format used for metrics: one row per example and model."""
    id_columns = [
        name for name in ("data_split", "fold") if name in predictions.columns
    ]
    actual = F.col(task.target).cast("double").alias("actual")
    return predictions.unpivot(
        [*id_columns, actual], list(regressors), "model_name", "predicted"
    )


def cross_validate(
    df: DataFrame, task: Task, regressor: Regressor, folds: int = FOLDS
) -> DataFrame:
    """Return R squared per fold, with its mean and population standard deviation across folds.

    An empty fold has a null R squared and is excluded from the mean.
    """
    regressors = {"validated": regressor}
    cases = task.prepare(df)
    jobs = _iter_fold_jobs(
        task, regressors, task.training_set(cases, folds), cases, folds
    )
    predictions = unpivot_predictions(
        union_by_name(run_actions_concurrently(df.sparkSession, jobs)), task, regressors
    )
    fold_ids = df.sparkSession.range(1, folds + 1).selectExpr("int(id) AS fold")
    fold_metrics = fold_ids.join(
        regression_metrics(predictions, ["fold"]), "fold", "left"
    )
    summary = fold_metrics.fillna(0, ["case_count"]).agg(
        F.sort_array(F.collect_list(F.struct("fold", "case_count", "r2"))).alias(
            "folds"
        ),
        F.sum("case_count").alias("total_rows"),
        F.avg("r2").alias("cv_r2_mean"),
        F.stddev_pop("r2").alias("cv_r2_std"),
    )
    exploded = summary.select("*", F.inline("folds").alias("fold", "fold_rows", "r2"))
    return exploded.select(
        "fold", "total_rows", "fold_rows", "r2", "cv_r2_mean", "cv_r2_std"
    )


def compare_regressors(
    df: DataFrame, task: Task, regressors: Regressors, folds: int = FOLDS
) -> DataFrame:
    """Return one row per regressor with its training, holdout and cross-validation metrics."""
    predictions = score_holdout_and_folds(df, task, regressors, folds)
    return compare_models(predictions.withColumn("target", F.lit(task.target))).drop(
        "target"
    )


def score_holdout_and_folds(
    df: DataFrame, task: Task, regressors: Regressors, folds: int = FOLDS
) -> DataFrame:
    """Return training and holdout predictions, plus out-of-fold predictions for training rows."""
    cases = split_rows(task.prepare(df), task.row_id, seed=task.seed)
    training = task.training_set(filter_train_split(cases), folds)
    jobs = [
        partial(_fit_and_predict, task, regressors, training, cases),
        *_iter_fold_jobs(task, regressors, training, filter_train_split(cases), folds),
    ]
    return unpivot_predictions(
        union_by_name(run_actions_concurrently(df.sparkSession, jobs)), task, regressors
    )


def _fit_and_predict(
    task: Task, regressors: Regressors, training: TrainingSet, cases: DataFrame
) -> DataFrame:
    for name, regressor in regressors.items():
        cases = regressor.fit(training).predict(cases, name)
    return cases.drop(*task.features)


def _iter_fold_jobs(
    task: Task,
    regressors: Regressors,
    training: TrainingSet,
    cases: DataFrame,
    folds: int,
) -> Iterator[Callable[[], DataFrame]]:
    """Yield one job per fold that trains on the other folds and predicts the held-out fold."""
    with_folds = cases.withColumns(
        {
            "fold": fold_number(task.row_id, folds, task.seed),
            "data_split": F.lit(HELD_OUT_FOLD),
        }
    )
    for fold in range(1, folds + 1):
        train_set = training.without_fold(fold)
        held_out = with_folds.filter(F.col("fold") == fold)
        yield partial(_fit_and_predict, task, regressors, train_set, held_out)
