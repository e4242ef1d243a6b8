"""Grouped training data expands to individual rows in deterministic order, with no checkpoint."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from shelfmart.models.training_set import TrainingSet
from shelfmart.scratch import get_checkpoint_dir


def make_training_set(spark):
    df = spark.range(9_000).selectExpr(
        "nullif(id % 7, 3) AS a", "-id % 50 AS b", "id % 3 AS y"
    )
    return TrainingSet(df, ["a", "b"], "y")


def test_examples_are_not_checkpointed(spark):
    training_set = make_training_set(spark)
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert training_set.examples.count() == 9_000
    assert set(checkpoint_dir.glob("*/rdd-*")) <= existing_checkpoints


def test_rows_are_sorted_within_partitions(shuffling_spark):
    expanded_df = make_training_set(shuffling_spark).one_per_row(
        F.expr("nvl(a, -1) AS a"), "b"
    )
    partitions = expanded_df.rdd.glom().collect()
    assert (len(partitions), sum(map(len, partitions))) == (3, 9_000)
    assert all(partition == sorted(partition) for partition in partitions)
