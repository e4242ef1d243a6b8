"""Gradient-boosted trees that classify sales as high or low profit without monetary features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.concurrency import run_actions_concurrently
from shelfmart.errors import InputError
from shelfmart.functions.features import to_flag
from shelfmart.models.boosting import fit_boosted_classifier, probability
from shelfmart.models.feature_sets import (
    CLASSIFIER_FEATURES,
    CLASSIFIER_INPUTS,
    add_classifier_features,
)
from shelfmart.models.training_set import TrainingSet, model_inputs
from shelfmart.models.trees import Ensemble
from shelfmart.operators.classification_metrics import DECISION_THRESHOLD
from shelfmart.operators.encoding import LabelEncoder
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.operators.labels import LABEL
from shelfmart.operators.sampling import SEED, stratified_sample
from shelfmart.operators.scaling import Scaler
from shelfmart.scratch import materialize
from shelfmart.sources import files


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for the boosted tree classifier.

    With ``strict_holdout``, test rows are also excluded when fitting the profit threshold and the
    vocabularies. The split is then not stratified, because the labels depend on that threshold.

    ``max_training_rows`` caps the training set size with a seeded stratified sample; None disables
    the cap. All rows are still scored.
    """

    trees: int = 150
    learning_rate: float = 0.05
    depth: int = 5
    min_rows_per_leaf: int = 5
    subsample: float = 0.8
    seed: int = SEED
    strict_holdout: bool = False
    max_training_rows: int | None = 50_000_000


@dataclass(frozen=True)
class ProfitClassifier:
    """A fitted model: the encoder's three vocabularies, the scaler and the tree ensemble."""

    encoder: LabelEncoder
    scaler: Scaler
    trees: Ensemble

    @classmethod
    def fit(
        cls, sales: DataFrame, encoder: LabelEncoder, settings: ClassifierSettings
    ) -> ProfitClassifier:
        """Fit the scaler and the trees on labelled, flattened sales."""
        sample_df = stratified_sample(
            sales, "sale_id", LABEL, settings.max_training_rows, settings.seed
        )
        training = TrainingSet(
            add_classifier_features(sample_df, encoder), CLASSIFIER_FEATURES, LABEL
        )
        trees = fit_boosted_classifier(training, settings, settings.subsample)
        return cls(encoder, training.scaler, trees)

    def score(self, sales: DataFrame, row_id: str) -> DataFrame:
        """Add the high-profit ``probability`` and the ``predicted`` class to flattened sales.

        Evaluating the ensemble costs several times as much as a join, so each distinct combination
        of inputs is scored once and joined back. Sales with a null input get a null score.
        """
        features_df = add_classifier_features(
            sales.select(*CLASSIFIER_INPUTS).distinct(), self.encoder
        )
        raw_prediction = self.trees.total(sales.sparkSession, model_inputs(self.scaler))
        scores = features_df.select(
            *CLASSIFIER_INPUTS, probability(raw_prediction).alias("probability")
        )
        scores = scores.withColumn(
            "predicted", to_flag(F.col("probability") >= DECISION_THRESHOLD)
        )
        score_lookup = Lookup(materialize(scores, "scores"), CLASSIFIER_INPUTS)
        return join_lookups(sales, score_lookup, row_id=row_id)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The scaler is written last as a completion marker."""
        run_actions_concurrently(
            spark,
            [
                lambda: self.encoder.save(f"{path}/encoders"),
                lambda: self.trees.save(spark, f"{path}/trees.json"),
            ],
        )
        self.scaler.save(spark, f"{path}/scaler.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProfitClassifier:
        """Load a saved classifier."""
        if not all(
            files.exists(spark, f"{path}/{artifact}.json")
            for artifact in ("scaler", "trees")
        ):
            raise InputError(f"there is no complete classifier at {path}")
        return cls(
            LabelEncoder.load(spark, f"{path}/encoders"),
            Scaler.load(spark, f"{path}/scaler.json"),
            Ensemble.load(spark, f"{path}/trees.json"),
        )
