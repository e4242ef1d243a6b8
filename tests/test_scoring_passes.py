"""Scoring reads and validates each staged sale only once."""

from __future__ import annotations

from shelfmart.models.classifier import ProfitClassifier
from shelfmart.models.feature_sets import (
    CLASSIFIER_CATEGORICAL_COLUMNS,
    flatten_staged_sales,
)
from shelfmart.models.trees import Ensemble, Node
from shelfmart.operators.constraints import filter_valid_sales
from shelfmart.operators.encoding import LabelEncoder
from shelfmart.operators.scaling import Moments, Scaler
from shelfmart.plans.classification import score_staged
from tests.rows import sale, staged, collect_sorted


def test_staged_sales_are_read_once(spark):
    sales_df = staged(spark, sale(1), sale(2))
    rows_read = spark.sparkContext.accumulator(0)
    encoder = LabelEncoder.fit(
        flatten_staged_sales(filter_valid_sales(sales_df)),
        CLASSIFIER_CATEGORICAL_COLUMNS,
    )
    scaler = Scaler({"quantity": Moments(0.0, 1.0)})
    constant_model = Ensemble([[Node(0.0)]])

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    classifier = ProfitClassifier(encoder, scaler, constant_model)
    scores_df = score_staged(
        classifier, sales_df.mapInArrow(count_rows, sales_df.schema)
    )
    assert collect_sorted(scores_df) == [(1, 0.5, 1), (2, 0.5, 1)]
    assert rows_read.value == 2
