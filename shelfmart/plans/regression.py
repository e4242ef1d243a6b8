"""Jobs that train regression models on warehouse data and record their evaluation metrics."""

from __future__ import annotations

import statistics

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.errors import require_columns
from shelfmart.functions.dates import parse_date_prefix_sql
from shelfmart.models.feature_sets import book_sales, add_regression_features
from shelfmart.models.regressors import Boosting, Forest, Ridge
from shelfmart.models.training_set import TrainingSet
from shelfmart.models.validation import (
    FOLDS,
    Regressors,
    Task,
    unpivot_predictions,
    compare_regressors,
    predict_with_holdout,
    score_holdout_and_folds,
)
from shelfmart.operators.facts import with_legacy_books
from shelfmart.operators.imputation import drop_incomplete_rows, compute_fill_medians
from shelfmart.operators.joins import Lookup, join_all_matches
from shelfmart.operators.numbering import number_rows
from shelfmart.operators.regression_metrics import HELD_OUT_FOLD, regression_metrics
from shelfmart.operators.sampling import TEST, TRAIN
from shelfmart.operators.volumes import join_cache
from shelfmart.plans.enrichment import EXTRACT_FIELDS
from shelfmart.plans.volume_cache import VolumeCache
from shelfmart.schemas import DIM_BOOK, DIM_CATEGORY, FACT_SALES, create_local_df
from shelfmart.scratch import materialize
from shelfmart.sources import files
from shelfmart.sources.services import LookupService
from shelfmart.sources.store import Snapshot
from shelfmart.sources.tables import write_table

CANDIDATE_REGRESSORS = {"ridge": Ridge(), "forest": Forest(), "boosting": Boosting()}
FINAL_MODEL = "Gradient Boosting Regressor"
FINAL_BOOSTING = Boosting(trees=25, learning_rate=0.25, depth=5)
FINAL_SUMMARY_SCHEMA = {
    "model": "string",
    "features": "string",
    "extract_rows": "bigint",
    "case_rows": "bigint",
    "rating_fill": "double",
    "pages_fill": "double",
    "test_rows": "bigint",
    **dict.fromkeys(("r2_test", "mae", "rmse", "cv_r2_mean", "cv_r2_std"), "double"),
}


def build_regression_dataset(tables: Snapshot, cache: DataFrame) -> DataFrame:
    """Return the warehouse sales with all regression features and candidate targets."""
    star_tables = map(tables.require, (FACT_SALES, DIM_BOOK, DIM_CATEGORY))
    return add_regression_features(book_sales(*star_tables, cache))


def ridge_weights(dataset: DataFrame, task: Task, penalty: float = 1.0) -> DataFrame:
    """Fit ridge regression on all rows and return the intercept and feature coefficients.

    Each ``coefficient`` is expressed per standard deviation of its feature.
    """
    model = Ridge(penalty).fit(TrainingSet(dataset, task.features, task.target))
    terms = [("intercept", model.intercept), *model.weights.items()]
    return create_local_df(
        dataset.sparkSession, terms, {"term": "string", "coefficient": "double"}
    )


def train_and_test(
    dataset: DataFrame, task: Task, regressors: Regressors, output: str
) -> DataFrame:
    """Fit the regressors on one train/test split and return all rows with their predictions.

    Writes ``predictions`` and ``summary.json`` to ``output``, which must be new or empty. The
    summary lists the features, the row count per split and each model's test metrics.
    """
    files.require_empty_folder(dataset.sparkSession, output)
    predicted = predict_with_holdout(dataset, task, regressors)
    predictions = write_table(predicted, f"{output}/predictions")
    scores = unpivot_predictions(predictions, task, regressors)
    metrics = regression_metrics(scores, ["model_name", "data_split"]).collect()
    summary = {
        "target": task.target,
        "features": list(task.features),
        "rows_used": {row.data_split: row.case_count for row in metrics},
        "models": {
            row.model_name: {"r2_test": row.r2, "mae": row.mae, "rmse": row.rmse}
            for row in metrics
            if row.data_split == TEST
        },
    }
    files.write_json(dataset.sparkSession, f"{output}/summary.json", summary)
    return predictions


def study(
    dataset: DataFrame,
    task: Task,
    output: str,
    regressors: Regressors = CANDIDATE_REGRESSORS,
    folds: int = FOLDS,
) -> DataFrame:
    """Train and cross-validate the regressors and return one row of metrics per model.

    Writes ``comparison`` and ``summary.json`` to ``output``, which must be new or empty. The
    summary identifies the best model.
    """
    files.require_empty_folder(dataset.sparkSession, output)
    metrics = compare_regressors(dataset, task, regressors, folds)
    comparison = write_table(metrics, f"{output}/comparison")
    models = {row.model_name: row.asDict() for row in comparison.collect()}
    summary = {
        "best_model": next(
            (name for name, row in models.items() if row["is_best"]), None
        ),
        "target": task.target,
        "features": list(task.features),
        "models": models,
    }
    files.write_json(dataset.sparkSession, f"{output}/summary.json", summary)
    return comparison


def summarize_final_regressor(
    sales: DataFrame,
    books: DataFrame,
    cache: VolumeCache,
    volume_service: LookupService,
    task: Task,
    summary_path: str,
    boosting: Boosting = FINAL_BOOSTING,
) -> DataFrame:
    """Train, test and cross-validate the final model from raw sales and return its metrics.

    Sales are enriched with legacy book age and volume data, then filtered to rows with a valid
    date, a positive quantity, a category, a book age and a target value. 20% of those are held out
    for testing and the rest are split into folds. Metrics are written to ``summary_path`` as JSON.
    """
    spark = sales.sparkSession
    require_columns(sales, EXTRACT_FIELDS, "sales")
    cache.top_up(sales, volume_service)
    volume_stats = cache.entries().select("title", "rating", "ratings_count", "pages")
    # Books and volumes share the title join key, so combine them first to join the sales only once.
    titles = join_cache(
        with_legacy_books(sales.select("title").distinct(), books), volume_stats
    )
    extract = join_all_matches(
        sales, Lookup(materialize(titles, "titles"), ["title"]), row_id="id"
    )
    extract = extract.withColumn(
        "purchase_date", F.expr(parse_date_prefix_sql("string(purchase_date)"))
    )
    required_columns = [
        "purchase_date",
        "quantity",
        "category",
        "book_age",
        task.target,
    ]
    keep_columns = {"id", *required_columns, "item_price", *volume_stats.columns} - {
        "title"
    }
    extract = materialize(
        extract.select(*sorted(keep_columns & set(extract.columns))), "extract"
    )

    cleaned = drop_incomplete_rows(extract, required_columns).filter("quantity > 0")
    dataset = number_rows(cleaned, cleaned.columns, task.row_id)
    medians = compute_fill_medians(dataset.rows, fallback=0.0)
    scores = score_holdout_and_folds(
        add_regression_features(dataset.rows, medians), task, {"final": boosting}
    )
    held_out_scores = scores.filter(F.col("data_split") != TRAIN)
    split_metrics = regression_metrics(
        held_out_scores, ["data_split", "fold"]
    ).collect()
    (test_metrics,) = (row for row in split_metrics if row.data_split == TEST)
    cv_r2_scores = [row.r2 for row in split_metrics if row.data_split == HELD_OUT_FOLD]

    summary = {
        "model": FINAL_MODEL,
        "features": list(task.features),
        "extract_rows": extract.count(),
        "case_rows": dataset.size,
        "rating_fill": float(medians["rating"]),
        "pages_fill": float(medians["pages"]),
        "test_rows": test_metrics.case_count,
        "r2_test": test_metrics.r2,
        "mae": test_metrics.mae,
        "rmse": test_metrics.rmse,
        "cv_r2_mean": statistics.fmean(cv_r2_scores),
        "cv_r2_std": statistics.pstdev(cv_r2_scores),
    }
    metadata = {
        "target": task.target,
        "category_column": "category",
        "shape_after_dropping": {
            "rows": dataset.size,
            "columns": len(task.features) + 1,
        },
    }
    files.write_json(spark, summary_path, summary | metadata)
    row = summary | {"features": ",".join(task.features)}
    return create_local_df(spark, [tuple(row.values())], FINAL_SUMMARY_SCHEMA)
