"""Regression metrics computed from ``actual`` and ``predicted`` columns.

Rows in which either is null, NaN or infinite are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.presence import is_finite
from shelfmart.operators.sampling import TEST, TRAIN

HELD_OUT_FOLD = "cv"


def regression_metrics(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``case_count``, ``r2``, ``mae`` and ``rmse`` per group, in one pass.

    Where the target is constant, R squared is 1 if every prediction is exact and otherwise 0.
    """
    error = F.col("predicted") - F.col("actual")
    mse = F.avg(error * error)
    r2 = 1 - F.try_divide(mse, F.var_pop("actual"))
    all_exact = (F.max(F.abs(error)) == 0).cast("double")
    return (
        scores.filter(is_finite(F.col("actual")) & is_finite(F.col("predicted")))
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("case_count"),
            F.when(F.min("actual") == F.max("actual"), all_exact)
            .otherwise(r2)
            .alias("r2"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(mse).alias("rmse"),
        )
    )


def compare_models(scores: DataFrame) -> DataFrame:
    """Return train, test and cross-validation metrics per ``target`` and ``model_name``.

    ``data_split`` is ``train``, ``test`` or ``cv``; ``cv`` rows also have a ``fold``. Metrics for
    an empty split are null. ``is_best`` marks each target's highest test R squared, with ties
    broken by model name.
    """

    def when_split(split: str, column: str) -> Column:
        return F.when(F.col("data_split") == split, F.col(column))

    split_metrics = regression_metrics(
        scores.withColumn("fold", when_split(HELD_OUT_FOLD, "fold")),
        ["target", "model_name", "data_split", "fold"],
    )
    fold_r2 = F.when(F.col("fold").isNotNull(), F.col("r2"))
    r2_train = F.max(when_split(TRAIN, "r2"))
    r2_test = F.max(when_split(TEST, "r2"))
    model_metrics = split_metrics.groupBy("target", "model_name").agg(
        F.max(when_split(TRAIN, "case_count")).alias("train_rows"),
        F.max(when_split(TEST, "case_count")).alias("test_rows"),
        r2_train.alias("r2_train"),
        r2_test.alias("r2_test"),
        (r2_train - r2_test).alias("overfitting_gap"),
        F.max(when_split(TEST, "mae")).alias("mae"),
        F.max(when_split(TEST, "rmse")).alias("rmse"),
        F.avg(fold_r2).alias("cv_r2_mean"),
        F.stddev_pop(fold_r2).alias("cv_r2_std"),
    )
    rank_window = Window.partitionBy("target").orderBy(
        F.desc_nulls_last("r2_test"), "model_name"
    )
    is_best = (F.row_number().over(rank_window) == 1) & F.col("r2_test").isNotNull()
    return model_metrics.withColumn("is_best", is_best)
