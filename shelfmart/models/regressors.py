"""Ridge, random forest and gradient-boosted regressors with a common interface."""

from __future__ import annotations

import threading
from dataclasses import dataclass
from typing import Protocol

from pyspark.ml import Model
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.models.boosting import fit_boosted_regressor
from shelfmart.models.training_set import (
    FEATURES,
    LABEL,
    WEIGHT,
    TrainingSet,
    feature_vector,
    model_inputs,
)
from shelfmart.models.trees import Ensemble
from shelfmart.operators.sampling import SEED
from shelfmart.operators.scaling import Scaler

# During training, MLlib caches every row with a sample count per tree. Fit one forest at a time so
# that concurrent cross-validation folds do not evict each other's cached data.
_forest_lock = threading.Lock()


class Predictor(Protocol):
    """A fitted regression model."""

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        """Return ``df`` with predictions in ``output_column``."""


class Regressor(Protocol):
    """A regression estimator with its hyperparameters."""

    def fit(self, training: TrainingSet) -> Predictor:
        """Fit a model on the training set."""


@dataclass(frozen=True)
class LinearPredictor:
    """A linear model with an intercept and one coefficient per standardised feature."""

    scaler: Scaler
    intercept: float
    weights: dict[str, float]

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        terms = [
            F.coalesce(self.scaler.scaled(feature), F.lit(0.0)) * weight
            for feature, weight in self.weights.items()
        ]
        return df.withColumn(output_column, sum(terms, F.lit(self.intercept)))


@dataclass(frozen=True)
class TreePredictor:
    """An MLlib tree ensemble fitted on standardised features."""

    scaler: Scaler
    model: Model

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        assembled = df.withColumn(FEATURES, feature_vector(self.scaler.all_scaled()))
        predictions = self.model.transform(assembled).drop(FEATURES)
        return predictions.withColumnRenamed(
            self.model.getPredictionCol(), output_column
        )


@dataclass(frozen=True)
class BoostedPredictor:
    """Gradient-boosted trees fitted on standardised features."""

    scaler: Scaler
    model: Ensemble

    def predict(self, df: DataFrame, output_column: str) -> DataFrame:
        prediction = self.model.total(df.sparkSession, model_inputs(self.scaler))
        return df.withColumn(output_column, prediction)


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus ``penalty`` times the sum of squared weights.

    Features are standardised first. Constant features get weight 0; the intercept is not penalised.
    """

    penalty: float = 1.0

    def fit(self, training: TrainingSet) -> LinearPredictor:
        scaler = training.scaler
        label_stats = Scaler.fit(training.groups, [LABEL], weight=WEIGHT).moments[LABEL]
        weights = dict.fromkeys(training.features, 0.0)
        varying_features = [
            name for name in training.features if scaler.moments[name].deviation
        ]
        if not varying_features or not label_stats.deviation:
            return LinearPredictor(scaler, label_stats.mean, weights)

        # MLlib averages the squared errors and divides its penalty by the label standard deviation.
        reg_param = self.penalty * label_stats.deviation / training.row_count
        estimator = LinearRegression(
            solver="normal", regParam=reg_param, standardization=False, weightCol=WEIGHT
        )
        vector = feature_vector(map(scaler.scaled, varying_features)).alias(FEATURES)
        model = estimator.fit(training.groups.select(vector, LABEL, WEIGHT))
        weights.update(zip(varying_features, model.coefficients.toArray().tolist()))
        return LinearPredictor(scaler, model.intercept, weights)


@dataclass(frozen=True)
class Forest:
    """A random forest that considers a ``feature_share`` fraction of the features at each split."""

    trees: int = 30
    depth: int = 7
    min_rows_per_leaf: int = 5
    feature_share: float = 0.6
    seed: int = SEED

    def fit(self, training: TrainingSet) -> TreePredictor:
        estimator = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_rows_per_leaf,
            featureSubsetStrategy=str(float(self.feature_share)),
            seed=self.seed,
        )
        examples = training.examples
        with _forest_lock:
            return TreePredictor(training.scaler, estimator.fit(examples))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss."""

    trees: int = 20
    learning_rate: float = 0.2
    depth: int = 4
    min_rows_per_leaf: int = 10
    seed: int = SEED

    def fit(self, training: TrainingSet) -> BoostedPredictor:
        return BoostedPredictor(training.scaler, fit_boosted_regressor(training, self))
