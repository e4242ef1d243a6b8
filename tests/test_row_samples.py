"""Tests that packed sample counts match a plain aggregation of the same random samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfmart.models.row_samples import count_samples
from tests.rows import collect_sorted

SEEDS = {f"sample_{index}": 7 + index for index in range(35)}


@pytest.mark.parametrize("share", [0.8, 1.0])
def test_counts_are_exact_for_rare_and_very_frequent_rows(spark, share):
    df = spark.range(0, 70_000, numPartitions=3).selectExpr(
        "binary(string(if(id % 20 = 0, nullif(id % 301, 5), 0))) AS cell",
        "double(id < 900) AS y",
    )
    sample_flags_df = df.withColumns(
        {name: F.rand(seed) < share for name, seed in SEEDS.items()}
    )
    expected_df = sample_flags_df.groupBy("cell", "y").agg(*map(F.count_if, SEEDS))
    assert collect_sorted(count_samples(df, SEEDS, share)) == collect_sorted(
        expected_df
    )
