"""Tests for encoders, scalers and models, using closed-form results or else holdout metrics."""

from __future__ import annotations

import json
import math
import statistics

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.models.classifier import ClassifierSettings, ProfitClassifier
from shelfmart.models.feature_sets import (
    CLASSIFIER_FEATURES,
    CLASSIFIER_CATEGORICAL_COLUMNS,
    CORE_FEATURES,
)
from shelfmart.models.regressors import Boosting, Forest, Ridge
from shelfmart.models.training_set import TrainingSet
from shelfmart.models.validation import Task, cross_validate, predict_with_holdout
from shelfmart.operators.encoding import LabelEncoder
from shelfmart.operators.sampling import (
    fold_number,
    stratified_sample,
    filter_train_split,
)
from shelfmart.operators.scaling import Scaler
from shelfmart.plans import classification, regression
from shelfmart.queries import features, training
from shelfmart.schemas import STAGING, create_local_df
from shelfmart.sources.store import Store, open_tables
from shelfmart.sources.tables import read_table, table_path
from shelfmart.streaming.annotation import score_arriving_sales
from tests.brute_force import closed_form_ridge, pairwise_auc, r_squared
from tests.rows import sale, staged, collect_sorted, values
from tests.sql_comparison import run_sql

FEW_TREES = ClassifierSettings(trees=8)


def test_label_encoder_uses_code_point_order_after_reload(spark, tmp_path):
    def make_words_df(*words):
        return create_local_df(
            spark, list(enumerate(words)), {"id": "int", "word": "string"}
        )

    LabelEncoder.fit(make_words_df("b", "a", "B", "b", None), ["word"]).save(
        str(tmp_path)
    )
    encoded_df = LabelEncoder.load(spark, str(tmp_path)).transform(
        make_words_df("b", None, "B", "new"), "id"
    )
    assert collect_sorted(encoded_df, "id", "word_encoded") == [
        (0, 3),
        (1, 1),
        (2, 0),
        (3, -1),
    ]


def test_scaler_uses_population_stddev_after_reload(spark, tmp_path):
    df = spark.range(1, 5).selectExpr(
        "nullif(id, 4) AS x", "0.1D AS same", "double(NULL) AS gap"
    )
    Scaler.fit(df, df.columns).save(spark, str(tmp_path / "scaler.json"))
    scaled_df = Scaler.load(spark, str(tmp_path / "scaler.json")).transform(df)
    assert values(scaled_df, "x_scaled") == pytest.approx(
        [None, -math.sqrt(1.5), 0, math.sqrt(1.5)]
    )
    assert set(collect_sorted(scaled_df, "same_scaled", "gap_scaled")) == {(0, None)}


def test_weighted_moments_match_repeated_rows(spark):
    df = spark.range(100).selectExpr(
        "nullif(floor(sqrt(id)), 3) - 9 AS x", "0.1D AS same"
    )
    weighted_scaler = Scaler.fit(
        df.groupBy(df.columns).count(), df.columns, weight="count"
    )
    for name, moments in Scaler.fit(df, df.columns).moments.items():
        assert weighted_scaler.moments[name] == pytest.approx(moments, rel=1e-12)


def flat_sales(spark, count: int, quantity_expr: str, label_expr: str):
    constant_exprs = [
        f"'{name}' AS {name}" for name in CLASSIFIER_CATEGORICAL_COLUMNS
    ] + ["1 AS month", "1 AS quarter"]
    varying_exprs = [
        "id AS sale_id",
        f"int({quantity_expr}) AS quantity",
        f"int({label_expr}) AS is_high_profit",
    ]
    return spark.range(count).selectExpr(*constant_exprs, *varying_exprs)


def probabilities_by_quantity(sales_df, settings: ClassifierSettings) -> list[float]:
    classifier = ProfitClassifier.fit(
        sales_df, LabelEncoder.fit(sales_df, CLASSIFIER_CATEGORICAL_COLUMNS), settings
    )
    scored_df = classifier.score(sales_df.dropDuplicates(["quantity"]), "sale_id")
    return [
        probability
        for _, probability in collect_sorted(scored_df, "quantity", "probability")
    ]


def test_training_examples_preserve_duplicates_in_balanced_partitions(spark):
    samples_df = spark.range(100_003).selectExpr(
        "int(id % 50 = 0) AS x", "int(id < 10) AS y"
    )
    examples_df = TrainingSet(samples_df, ["x"], "y").examples
    assert collect_sorted(examples_df.groupBy("label").count()) == [
        (0, 99_993),
        (1, 10),
    ]
    partition_sizes = values(
        examples_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) > 4 and max(partition_sizes) - min(partition_sizes) <= 4


def test_classifier_learns_rare_separable_class(spark):
    sales_df = flat_sales(spark, 1_000_000, "if(id < 300, 2, 1)", "id < 300")
    settings = ClassifierSettings(trees=3, max_training_rows=None)
    majority_score, minority_score = probabilities_by_quantity(sales_df, settings)
    assert majority_score < 0.5 < minority_score


def test_scores_are_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    sales_df = flat_sales(spark, 30_000, "id % 9000", "hash(id) % 9000 < id % 9000")
    scores = []
    for parallelism in (1, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        repartitioned_df = sales_df.repartition(parallelism)
        scores.append(
            probabilities_by_quantity(repartitioned_df, ClassifierSettings(trees=2))
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_stratified_sample_preserves_class_proportions(spark):
    sales_df = flat_sales(spark, 1_000, "1", "id % 10 = 0")
    sampled_df = stratified_sample(sales_df, "sale_id", "is_high_profit", 150)
    assert collect_sorted(sampled_df.groupBy("is_high_profit").count()) == [
        (0, 135),
        (1, 15),
    ]
    assert stratified_sample(sales_df, "sale_id", "is_high_profit", 1_000) is sales_df


def test_cross_validate_reports_empty_folds(spark):
    samples_df = spark.range(40).withColumns({"x": F.col("id"), "y": 2 * F.col("id")})
    filtered_df = samples_df.filter(fold_number("id", 5) != 4)
    folds = cross_validate(filtered_df, Task("y", ["x"], "id"), Ridge()).collect()
    assert [row.fold for row in folds] == [1, 2, 3, 4, 5]
    assert (folds[3].fold_rows, folds[3].r2) == (0, None)


@pytest.fixture(scope="module")
def classifier_run(spark, medium_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("classifier")
    tables = open_tables(spark, medium_tables)
    return output_dir, classification.train_and_evaluate(
        tables, str(output_dir), FEW_TREES
    )


def test_classifier_summary_reports_holdout_metrics(classifier_run, medium_tables):
    output_dir, (scores_df, summary_df) = classifier_run
    labels = [
        (row[0], row[-1])
        for row in run_sql(medium_tables, features.FEATURE_MATRIX_SQL)[1]
    ]
    assert collect_sorted(scores_df, "sale_id", "is_high_profit") == sorted(labels)
    test_rows = collect_sorted(
        scores_df.filter("data_split = 'test'"), "is_high_profit", "probability"
    )
    metrics = summary_df.first()
    assert metrics.test_rows == len(test_rows) == math.ceil(len(labels) / 5)
    assert metrics.tp == sum(label == 1 and score >= 0.5 for label, score in test_rows)
    assert metrics.roc_auc == pytest.approx(pairwise_auc(test_rows))
    assert metrics.roc_auc > 0.9

    saved_summary = json.loads((output_dir / "summary.json").read_text())
    assert saved_summary["features"] == list(CLASSIFIER_FEATURES)
    assert saved_summary["metrics"] == {
        name: metrics[name] for name in classification.HEADLINE_METRICS
    }
    report = json.loads((output_dir / "report.json").read_text())
    assert [len(lines) for lines in report.values()] == [9, 2, 4, 5]


def test_scores_are_unchanged_after_model_reload(spark, small_tables, tmp_path):
    trained = classification.train(
        open_tables(spark, small_tables), str(tmp_path), FEW_TREES
    )
    sales_df = read_table(spark, small_tables, STAGING)
    scores_df = classification.score_staged(
        ProfitClassifier.load(spark, str(tmp_path)), sales_df
    )
    assert collect_sorted(scores_df) == collect_sorted(
        classification.score_staged(trained.classifier, sales_df)
    )


def test_strict_holdout_prevents_test_data_leakage(spark, small_tables, tmp_path):
    settings = ClassifierSettings(trees=1, strict_holdout=True)
    trained = classification.train(
        open_tables(spark, small_tables), str(tmp_path), settings
    )
    train_df = filter_train_split(trained.cases)
    city_codes_df = trained.classifier.encoder.codes.filter("column_name = 'city'")
    assert set(values(city_codes_df, "value")) == set(values(train_df, "city"))
    assert trained.threshold == float(statistics.median(values(train_df, "profit")))


def test_scoring_handles_unseen_locations_and_ignores_monetary_columns(
    spark, classifier_run
):
    classifier = ProfitClassifier.load(spark, str(classifier_run[0] / "model"))
    sales_df = staged(
        spark, sale(1), sale(2, profit=9000, total_amount=9999), sale(3, quantity=0)
    )
    first, second = collect_sorted(classification.score_staged(classifier, sales_df))
    assert first[1:] == second[1:]
    assert 0 <= first[1] <= 1


def test_streaming_scores_match_batch_scores(
    spark, classifier_run, medium_tables, tmp_path
):
    output_dir, evaluation = classifier_run
    model_path = str(output_dir / "model")
    sales_df = read_table(spark, medium_tables, STAGING)
    batch_df = classification.score_staged(
        ProfitClassifier.load(spark, model_path),
        sales_df.filter("processed IS NOT TRUE"),
    )
    for _ in range(2):
        staging_path = table_path(medium_tables, STAGING)
        streamed_df = score_arriving_sales(
            staging_path, model_path, Store(spark, tmp_path)
        )
        assert collect_sorted(streamed_df) == collect_sorted(batch_df)
    is_high = (F.col("profit") >= evaluation.summary.first().threshold_profit).cast(
        "int"
    )
    assert (
        pairwise_auc(
            collect_sorted(
                streamed_df.join(sales_df, "id").select(is_high, "probability")
            )
        )
        > 0.85
    )


def test_saved_model_is_not_overwritten(spark, classifier_run, small_tables):
    with pytest.raises(InputError, match="already in use"):
        classification.train_and_evaluate(
            open_tables(spark, small_tables), str(classifier_run[0])
        )


def test_empty_training_data_and_missing_model_raise(spark, empty_tables, tmp_path):
    with pytest.raises(InputError, match="no sales"):
        classification.train(open_tables(spark, empty_tables), str(tmp_path))
    with pytest.raises(InputError, match="no complete classifier"):
        ProfitClassifier.load(spark, str(tmp_path))


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_ridge_weights_match_closed_form_solution(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    columns = ", ".join([*CORE_FEATURES, "total_amount"])
    _, rows = run_sql(
        tables_dir, f"SELECT {columns} FROM ({features.REGRESSION_FEATURES_SQL})"
    )
    matrix = np.array(rows, dtype=float)
    intercept, weights, _ = closed_form_ridge(
        matrix[:, :-1], matrix[:, -1], penalty=1.0
    )
    expected = {"intercept": intercept, **dict(zip(CORE_FEATURES, weights))}
    actual = dict(collect_sorted(training.ridge_regression(spark, tables_dir)))
    assert actual == pytest.approx(expected, rel=1e-8, abs=1e-8)


@pytest.fixture(scope="module")
def noisy_line(spark):
    columns = [
        "id AS sale_id",
        "id % 7 AS x",
        "5 AS flat",
        "3 * (id % 7) + hash(id) % 5 AS y",
    ]
    return spark.range(200).selectExpr(*columns)


def test_each_fold_is_scored_by_model_trained_on_remaining_folds(noisy_line):
    folds_df = noisy_line.withColumn("fold", fold_number("sale_id", 3))
    rows = np.array(collect_sorted(folds_df, "x", "flat", "y", "fold"), dtype=float)
    expected = []
    for fold in (1, 2, 3):
        train = rows[rows[:, 3] != fold]
        test = rows[rows[:, 3] == fold]
        intercept, weights, standardise = closed_form_ridge(
            train[:, :2], train[:, 2], penalty=40
        )
        predicted = intercept + standardise(test[:, :2]) @ weights
        expected.append(
            (fold, 200, len(test), r_squared(list(zip(test[:, 2], predicted))))
        )
    scores = [r2 for *_, r2 in expected]
    actual = collect_sorted(
        cross_validate(noisy_line, Task("y", ["x", "flat"]), Ridge(40), folds=3)
    )
    assert actual == [
        pytest.approx((*row, np.mean(scores), np.std(scores))) for row in expected
    ]


def test_predictions_are_independent_of_test_labels(noisy_line):
    task = Task("y", ["x"])
    regressors = {
        "ridge": Ridge(),
        "forest": Forest(trees=3),
        "boosting": Boosting(trees=2),
    }
    baseline_df = predict_with_holdout(noisy_line, task, regressors)
    corrupted_df = noisy_line.join(
        baseline_df.select("sale_id", "data_split"), "sale_id"
    ).withColumn("y", F.expr("if(data_split = 'test', -999, y)"))
    actual_df = predict_with_holdout(corrupted_df, task, regressors)
    expected = [
        pytest.approx(row)
        for row in collect_sorted(baseline_df, "sale_id", *regressors)
    ]
    assert collect_sorted(actual_df, "sale_id", *regressors) == expected


@pytest.mark.parametrize("regressor", [Forest(trees=10), Boosting(trees=3)])
def test_tree_models_fit_low_cardinality_features(noisy_line, regressor):
    predictor = regressor.fit(TrainingSet(noisy_line, ["x"], "y"))
    assert (
        r_squared(collect_sorted(predictor.predict(noisy_line, "guess"), "y", "guess"))
        > 0.8
    )


def test_target_cannot_be_a_feature(noisy_line):
    with pytest.raises(InputError, match="target"):
        Task("y", ["x", "y"]).prepare(noisy_line)


def test_study_selects_best_model(noisy_line, tmp_path):
    regressors = {"stiff": Ridge(1000), "supple": Ridge(1)}
    results_df = regression.study(
        noisy_line, Task("y", ["x"]), str(tmp_path), regressors, folds=2
    )
    actual = collect_sorted(
        results_df, "model_name", "train_rows", "test_rows", "is_best"
    )
    assert actual == [("stiff", 160, 40, False), ("supple", 160, 40, True)]
    assert json.loads((tmp_path / "summary.json").read_text())["best_model"] == "supple"


def test_regression_summary_contains_test_metrics(noisy_line, tmp_path):
    task = Task("y", ["x"])
    predictions_df = regression.train_and_test(
        noisy_line, task, {"m": Ridge()}, str(tmp_path)
    )
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert (summary["features"], summary["rows_used"]) == (
        ["x"],
        {"train": 160, "test": 40},
    )
    test_rows = collect_sorted(predictions_df.filter("data_split = 'test'"), "y", "m")
    assert summary["models"]["m"]["r2_test"] == pytest.approx(r_squared(test_rows))
