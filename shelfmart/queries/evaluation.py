"""Evaluation metrics computed from the logged scores of previously trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators import classification_metrics
from shelfmart.operators import regression_metrics as regression
from shelfmart.operators.sampling import TEST
from shelfmart.schemas import MODEL_SCORES
from shelfmart.sources.tables import read_table

_TEST_CASES = """
cases AS (
    SELECT model_name, actual::INT AS actual, predicted, (predicted >= 0.5)::INT AS guess
    FROM model_scores
    WHERE task = 'classification' AND data_split = 'test' AND actual IN (0, 1)
      AND isfinite(predicted))"""

_CLASS_METRICS = f"""{_TEST_CASES},
figures AS (
    SELECT model_name, class, count(*) FILTER (actual = class AND guess = class) AS hits,
        count(*) FILTER (guess = class) AS guesses, count(*) FILTER (actual = class) AS support,
        coalesce(hits / nullif(guesses, 0), 0) AS "precision",
        coalesce(hits / nullif(support, 0), 0) AS recall,
        coalesce(2 * hits / nullif(guesses + support, 0), 0) AS f1_score,
        count(*) AS test_rows, avg((actual = guess)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM cases) GROUP BY 1, 2)"""

_ERRORS = """
errors AS (
    SELECT *, predicted - actual AS miss FROM model_scores
    WHERE task = 'regression' AND isfinite(actual) AND isfinite(predicted))"""

_FIT_METRICS = """CASE WHEN count(DISTINCT actual) = 1 THEN bool_and(miss = 0)::DOUBLE
         ELSE 1 - sum(miss * miss) / (count(*) * var_pop(actual)) END AS r2,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse"""


def _classifier_test_scores(spark: SparkSession, folder: str) -> DataFrame:
    scores = read_table(spark, folder, MODEL_SCORES)
    return scores.filter(
        (F.col("task") == "classification") & (F.col("data_split") == TEST)
    )


def _regressor_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODEL_SCORES).filter(F.col("task") == "regression")


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's test accuracy, and its precision, recall and F1 for class 1."""
    metrics = classification_metrics.binary_metrics(
        _classifier_test_scores(spark, folder)
    )
    return metrics.drop("tp", "fp", "fn", "tn")


BINARY_METRICS_SQL = f"""
WITH {_CLASS_METRICS}
SELECT model_name, test_rows, accuracy, "precision", recall, f1_score
FROM figures WHERE class = 1"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count each classifier's test rows by actual and predicted class."""
    return classification_metrics.confusion_matrix(
        _classifier_test_scores(spark, folder)
    )


CONFUSION_MATRIX_SQL = f"""
WITH {_TEST_CASES}
SELECT model_name, actual_class, predicted_class,
    count(*) FILTER (actual = actual_class AND guess = predicted_class) AS case_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual_class, unnest([0, 1, 0, 1]) AS predicted_class
      FROM cases)
GROUP BY 1, 2, 3"""


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each classifier's per-class metrics, accuracy, and macro and weighted averages."""
    return classification_metrics.classification_report(
        _classifier_test_scores(spark, folder)
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH {_CLASS_METRICS}
SELECT model_name, class::TEXT AS report_line, "precision", recall, f1_score, support FROM figures
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, accuracy, test_rows FROM figures WHERE class = 1
UNION ALL
SELECT model_name, 'macro avg', avg("precision"), avg(recall), avg(f1_score), max(test_rows)
FROM figures GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg("precision", support),
    weighted_avg(recall, support), weighted_avg(f1_score, support), max(test_rows)
FROM figures GROUP BY 1"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each classifier's exact ROC AUC on the test split."""
    return classification_metrics.roc_auc(_classifier_test_scores(spark, folder))


ROC_AUC_SQL = f"""
WITH {_TEST_CASES}
SELECT model_name, count(*) FILTER (actual = 1) AS positives,
    count(*) FILTER (actual = 0) AS negatives,
    (sum(mean_rank * actual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
    AS roc_auc
FROM (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY predicted)
          + (count(*) OVER (PARTITION BY model_name, predicted) - 1) / 2 AS mean_rank
      FROM cases)
GROUP BY 1"""


def roc_auc_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each classifier's ROC AUC to within 0.003 in a single pass."""
    return classification_metrics.approximate_roc_auc(
        _classifier_test_scores(spark, folder)
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute R-squared, MAE and RMSE per regressor and split."""
    scores = _regressor_scores(spark, folder)
    return regression.regression_metrics(scores, ["model_name", "data_split"])


REGRESSION_METRICS_SQL = f"""
WITH {_ERRORS}
SELECT model_name, data_split, count(*) AS case_count, {_FIT_METRICS} FROM errors GROUP BY 1, 2"""


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare regressors on train, test and cross-validation metrics; flag the best per target."""
    comparison = regression.compare_models(_regressor_scores(spark, folder))
    return comparison.drop("train_rows", "test_rows")


MODEL_COMPARISON_SQL = f"""
WITH {_ERRORS},
splits AS (SELECT target, model_name, data_split, {_FIT_METRICS} FROM errors GROUP BY 1, 2, 3),
folds AS (
    SELECT target, model_name, avg(r2) AS cv_r2_mean, stddev_pop(r2) AS cv_r2_std
    FROM (SELECT target, model_name, {_FIT_METRICS} FROM errors
          WHERE data_split = 'cv' AND fold IS NOT NULL GROUP BY target, model_name, fold)
    GROUP BY 1, 2)
SELECT target, model_name, train.r2 AS r2_train, test.r2 AS r2_test,
    train.r2 - test.r2 AS overfitting_gap, test.mae, test.rmse, cv_r2_mean, cv_r2_std,
    test.r2 IS NOT NULL AND row_number() OVER (
        PARTITION BY target ORDER BY test.r2 DESC NULLS LAST, model_name) = 1 AS is_best
FROM (SELECT DISTINCT target, model_name FROM errors)
LEFT JOIN (FROM splits WHERE data_split = 'train') train USING (target, model_name)
LEFT JOIN (FROM splits WHERE data_split = 'test') test USING (target, model_name)
LEFT JOIN folds USING (target, model_name)"""
