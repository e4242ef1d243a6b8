"""Training data in the input formats that the models require.

Duplicate rows are aggregated into weighted groups, which give exact results for the scaler and
ridge regression. Tree models count and sample rows, so the groups can be expanded back into rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.operators.scaling import Scaler
from shelfmart.scratch import materialize

FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 2_000_000

_RANK = "_rank"


def feature_vector(values: Iterable[Column]) -> Column:
    """Assemble an MLlib vector, replacing nulls with 0 (the mean of a standardised feature)."""
    return array_to_vector(
        F.array(*(F.coalesce(value, F.lit(0.0)) for value in values))
    )


def model_inputs(scaler: Scaler) -> list[Column]:
    """Return the standardised feature columns, imputing nulls with their mean of 0."""
    return [
        F.coalesce(scaler.scaled(name), F.lit(0.0)).alias(name)
        for name in scaler.moments
    ]


class TrainingSet:
    """Labelled rows, materialized as ``groups`` of features, ``label`` and ``weight``.

    ``folds`` are fold membership predicates. Each group stores a row count per fold, so a fold can
    be excluded without re-aggregating. The groups are sorted once and assigned a rank, which serves
    as a surrogate key for ordering and sampling.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        target: str,
        folds: Sequence[Column] = (),
    ) -> None:
        label = F.col(target).cast("double").alias(LABEL)
        groups = df.dropna(subset=[target]).groupBy(*features, label)
        counts = [
            F.count_if(fold).alias(f"_fold_{number}")
            for number, fold in enumerate(folds, 1)
        ]
        weighted = groups.agg(F.count("*").alias(WEIGHT), *counts)
        ranked = weighted.sort(*features, LABEL).withColumn(
            _RANK, F.monotonically_increasing_id()
        )
        self._hold(materialize(ranked, "training"), features)

    def without_fold(self, number: int) -> TrainingSet:
        """Return a training set that excludes the given fold (1-based)."""
        weight = (F.col(WEIGHT) - F.col(f"_fold_{number}")).alias(WEIGHT)
        ranked = self._ranked.select(*self.features, LABEL, weight, _RANK)
        subset = object.__new__(TrainingSet)
        subset._hold(ranked.filter(F.col(WEIGHT) > 0), self.features)
        return subset

    def _hold(self, ranked: DataFrame, features: Sequence[str]) -> None:
        self._ranked, self.groups, self.features = ranked, ranked.drop(_RANK), features
        (self.row_count,) = ranked.agg(F.sum(WEIGHT)).first()
        if not self.row_count:
            raise InputError("there are no rows to train on")

    @cached_property
    def scaler(self) -> Scaler:
        """A scaler fitted with the weighted mean and standard deviation of each feature."""
        return Scaler.fit(self.groups, self.features, weight=WEIGHT)

    @property
    def examples(self) -> DataFrame:
        """A standardised MLlib feature vector and a label for each training row."""
        return self.one_per_row(
            feature_vector(self.scaler.all_scaled()).alias(FEATURES)
        )

    def sample(self, fraction: float, seed: int) -> DataFrame:
        """Return the features of a seeded row sample, which must be small enough to broadcast."""
        if fraction >= 1:
            return self.one_per_row(*self.features).select(*self.features)
        # Sample the RDD to get the same rows as MLlib for this seed; ``DataFrame.sample`` differs.
        spark = self.groups.sparkSession
        ranks = self._laid_out().select(_RANK)._jdf
        rdd_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = ranks.javaRDD().sample(False, fraction, rdd_seed)
        sampled_ranks = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, ranks.schema()), spark
        )
        sampled_rows = self._ranked.join(
            F.broadcast(materialize(sampled_ranks, "sample")), _RANK
        )
        return sampled_rows.select(*self.features)

    def one_per_row(self, *columns: Column | str) -> DataFrame:
        """Return ``columns`` and the label for every row, evaluating them once per group."""
        return self._laid_out(*columns).drop(_RANK)

    def _laid_out(self, *columns: Column | str) -> DataFrame:
        """Expand each group into ``weight`` rows containing ``columns``, the rank and the label.

        Spark seeds its samples per partition. Partitioning and row order depend only on the data,
        so samples are reproducible across clusters and task retries. Each group's rows are
        distributed round-robin so that large groups do not cause skew.
        """
        num_partitions = self._task_count()
        column_names = self.groups.select(*columns).columns
        group_hash = F.hash(*self.features, LABEL).alias("_start")
        groups = self._ranked.select(*columns, _RANK, LABEL, WEIGHT, group_hash)
        salt = F.explode(F.sequence(F.lit(1), F.least(WEIGHT, F.lit(num_partitions))))
        partition_id = F.pmod(F.col("_start") + F.col("_turn"), num_partitions).cast(
            "int"
        )
        partitioned = groups.withColumn("_turn", salt).repartitionById(
            num_partitions, partition_id
        )
        repeat_count = f"({WEIGHT} - _turn) div {num_partitions} + 1"
        label = F.expr(f"explode(array_repeat({LABEL}, int({repeat_count})))").alias(
            LABEL
        )
        return partitioned.sortWithinPartitions(_RANK).select(
            *column_names, _RANK, label
        )

    def _task_count(self) -> int:
        """Return a partition count that grows as sqrt(rows) until partitions reach the size cap."""
        sqrt_partitions = math.sqrt(self.row_count / MIN_ROWS_PER_TASK)
        return math.ceil(max(sqrt_partitions, self.row_count / MAX_ROWS_PER_TASK))
