"""Evaluation metrics for binary classifiers.

Every function takes rows of ``model_name``, ``actual`` (0 or 1) and ``predicted`` (the score of
class 1) and evaluates all models at once. Rows with any other label or without a finite score are
ignored, and a ratio with denominator 0 is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.presence import is_finite
from shelfmart.functions.sql_text import format_literals
from shelfmart.operators.numbering import SLICE, assign_range_slices
from shelfmart.operators.partitions import with_bounded_partitions

DECISION_THRESHOLD = 0.5
AUC_QUANTILES = 500


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("actual").isin(0, 1) & is_finite(F.col("predicted")))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _safe_divide(tp, tp + fp),
        "recall": _safe_divide(tp, tp + fn),
        "f1_score": _safe_divide(2 * tp, 2 * tp + fp + fn),
    }


def _cells() -> list[Column]:
    return [F.col(name) for name in ("tp", "fp", "fn", "tn")]


def confusion_counts(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per model. Scores >= threshold predict class 1."""
    actual_pos = F.col("actual") == 1
    predicted_pos = F.col("predicted") >= threshold
    return (
        _filter_valid_scores(scores)
        .groupBy("model_name")
        .agg(
            F.count_if(actual_pos & predicted_pos).alias("tp"),
            F.count_if(~actual_pos & predicted_pos).alias("fp"),
            F.count_if(actual_pos & ~predicted_pos).alias("fn"),
            F.count_if(~actual_pos & ~predicted_pos).alias("tn"),
        )
    )


def binary_metrics(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return confusion counts, ``test_rows``, accuracy and class 1 precision, recall and F1."""
    tp, fp, fn, tn = _cells()
    total = tp + fp + fn + tn
    metrics = {
        "test_rows": total,
        "accuracy": _safe_divide(tp + tn, total),
        **_class_metrics(tp, fp, fn),
    }
    return confusion_counts(scores, threshold).withColumns(metrics)


def confusion_matrix(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return four rows per model, one per (actual, predicted) pair, including zero counts."""
    return confusion_counts(scores, threshold).selectExpr(
        "model_name",
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp)"
        " AS (actual_class, predicted_class, case_count)",
    )


def classification_report(
    scores: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return five rows per model: each class, accuracy, and macro and support-weighted averages."""
    tp, fp, fn, tn = _cells()
    neg = _class_metrics(tn, fn, fp)
    pos = _class_metrics(tp, fp, fn)
    n_neg, n_pos = tn + fp, tp + fn
    total = n_neg + n_pos
    null = F.lit(None).cast("double")
    accuracy = {
        "precision": null,
        "recall": null,
        "f1_score": _safe_divide(tp + tn, total),
    }
    macro = {name: (neg[name] + pos[name]) / 2 for name in neg}
    weighted = {name: (neg[name] * n_neg + pos[name] * n_pos) / total for name in neg}

    def build_row(label: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = [value.alias(name) for name, value in metrics.items()]
        return F.struct(
            F.lit(label).alias("report_line"), *metric_cols, support.alias("support")
        )

    report_rows = F.array(
        build_row("0", neg, n_neg),
        build_row("1", pos, n_pos),
        build_row("accuracy", accuracy, total),
        build_row("macro avg", macro, total),
        build_row("weighted avg", weighted, total),
    )
    return confusion_counts(scores, threshold).select(
        "model_name", F.inline(report_rows)
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC per model, or null if only one class is present.

    AUC is the fraction of positive-negative pairs that are concordant (the positive scores
    higher), with ties counting half. The pairs are never materialized: rows are grouped by score,
    concordant pairs are counted within range partitions of the distinct scores, and the partition
    totals are then merged in the same way.
    """
    score_counts = (
        _filter_valid_scores(scores)
        .groupBy("model_name", "predicted")
        .agg(
            F.count_if(F.col("actual") == 1).alias("positives"),
            F.count_if(F.col("actual") == 0).alias("negatives"),
        )
    )
    sliced = assign_range_slices(score_counts, ["model_name", "predicted"]).withColumn(
        "wins", _pair_count() / 2
    )
    per_slice = _merge_score_ranges(sliced, ["model_name", SLICE], "predicted")
    per_model = _merge_score_ranges(per_slice, ["model_name"], SLICE)
    auc = F.try_divide("wins", _pair_count()).alias("roc_auc")
    return per_model.select("model_name", "positives", "negatives", auc)


def approximate_roc_auc(
    scores: DataFrame, num_quantiles: int = AUC_QUANTILES
) -> DataFrame:
    """Estimate ROC AUC to within ``1.5 / num_quantiles`` in one pass, shuffling only sketches.

    Each class is approximated by evenly spaced quantiles of its scores. This shifts its CDF by at
    most half a quantile step plus a quarter step of sketch error, for any score distribution.
    """
    percentiles = F.expr(
        f"array({format_literals((i + 0.5) / num_quantiles for i in range(num_quantiles))})"
    )

    def sketch(label: int) -> Column:
        score = F.when(F.col("actual") == label, F.col("predicted"))
        return F.coalesce(
            F.percentile_approx(score, percentiles, 4 * num_quantiles), F.array()
        )

    sizes = F.struct(
        F.count_if(F.col("actual") == 1).alias("positives"),
        F.count_if(F.col("actual") == 0).alias("negatives"),
    )
    by_model = with_bounded_partitions(_filter_valid_scores(scores)).groupBy(
        "model_name"
    )
    sketches = by_model.agg(
        sizes.alias("sizes"), sketch(1).alias("high"), sketch(0).alias("low")
    )
    is_pos = F.col("position") < F.size("high")
    score_counts = (
        sketches.select(
            "*", F.posexplode(F.concat("high", "low")).alias("position", "predicted")
        )
        .groupBy("model_name", "sizes", "predicted")
        .agg(
            F.count_if(is_pos).alias("positives"),
            F.count_if(~is_pos).alias("negatives"),
        )
        .withColumn("wins", _pair_count() / 2)
    )
    auc = F.try_divide("wins", _pair_count()).alias("approx_auc")
    return _merge_score_ranges(
        score_counts, ["model_name", "sizes"], "predicted"
    ).select("model_name", "sizes.*", auc)


def _pair_count() -> Column:
    """Return the pair count as a double, since a bigint overflows at a few billion rows."""
    return F.col("positives").cast("double") * F.col("negatives")


def _merge_score_ranges(
    ranges: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge ascending score ranges; each range's positives also outrank all preceding negatives."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_neg = F.sum("negatives").over(window) - F.col("negatives")
    return (
        ranges.withColumn(
            "wins", F.col("wins") + F.col("positives").cast("double") * prior_neg
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )
