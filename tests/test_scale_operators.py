"""Tests that operators optimized for scale exactly match their naive equivalents."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmart.operators import order_statistics
from shelfmart.operators import joins
from shelfmart.operators.joins import (
    Lookup,
    fits_broadcast,
    join_all_matches,
    join_lookups,
    prune_lookup,
)
from shelfmart.operators.numbering import number_rows, assign_range_slices
from shelfmart.operators.order_statistics import median, medians
from shelfmart.operators.sampling import (
    flag_sample,
    fold_number,
    allocate_test_sizes,
    sample_keys,
    split_rows,
)
from shelfmart.schemas import create_local_df
from shelfmart.sources.tables import write_table
from tests.rows import collect_sorted, values


def skewed_rows(spark):
    """Return a DataFrame where half the rows share a hot key and a quarter have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN string(id % 1000) END"
    )
    return spark.range(8000).selectExpr("id", f"{key_expr} AS key")


def lookup_table(spark):
    rows = [("hot", 1), ("hot", 2), (None, 3), *((str(key), key) for key in range(500))]
    return create_local_df(spark, rows, {"key": "string", "value": "int"})


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(shuffling_spark, how):
    df = skewed_rows(shuffling_spark)
    lookup_df = lookup_table(shuffling_spark)
    joined_df = join_lookups(df, Lookup(lookup_df, ["key"]), how=how, row_id="id")
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("row_id", ["id", None])
def test_hot_and_null_keys_are_distributed_across_all_partitions(
    shuffling_spark, row_id
):
    df = skewed_rows(shuffling_spark)
    lookup_df = lookup_table(shuffling_spark)
    joined_df = join_lookups(df, Lookup(lookup_df, ["key"]), row_id=row_id)
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < 1.5 * statistics.mean(partition_sizes)


def test_duplicate_rows_are_distributed_across_partitions(shuffling_spark):
    duplicates_df = shuffling_spark.range(0, 4000, numPartitions=40).selectExpr(
        "'hot' AS key"
    )
    joined_df = join_lookups(
        duplicates_df, Lookup(lookup_table(shuffling_spark), ["key"])
    )
    partition_sizes = values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 4000


def test_hot_lookup_key_is_distributed_without_losing_matches(shuffling_spark):
    lookup_df = shuffling_spark.range(33_000).selectExpr(
        "CASE WHEN id < 30000 THEN 'editions' WHEN id < 32500 THEN 'copies' END AS key",
        "if(id < 30000, id, NULL) AS value",
    )
    keys = enumerate(["editions", "copies", "copies", "absent", None])
    df = create_local_df(shuffling_spark, keys, {"id": "int", "key": "string"})
    joined_df = join_all_matches(df, Lookup(lookup_df, ["key"]), row_id="id")
    assert collect_sorted(joined_df) == collect_sorted(
        df.join(lookup_df, "key", "left")
    )
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count")) < 18_000
    )


def test_only_small_tables_are_broadcast(spark, shuffling_spark):
    assert fits_broadcast(lookup_table(spark))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(lookup_table(shuffling_spark))


def test_table_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path, capsys):
    texts_df = spark.range(0, 2_000, numPartitions=1).selectExpr(
        "id", "repeat('x', 60000) text"
    )
    lookup_df = write_table(texts_df, str(tmp_path / "descriptions"))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 1_000_000
    join_lookups(spark.range(10**7), Lookup(lookup_df, ["id"])).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_hot_key_detection_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2_000)
    df = session.range(200_000).selectExpr("if(id % 2 = 0, id % 2000, id) key")
    (salts,) = joins._compute_hot_key_salts(df, [Lookup(df, ["key"])])
    assert {count: len(keys) for count, keys in salts.items()} == {32: 1_000}


def test_range_slices_preserve_partition_count_without_sort_keys(spark):
    sliced_df = assign_range_slices(spark.range(0, 200, numPartitions=100), [])
    assert len(sliced_df.inputFiles()) == 100


def test_large_lookup_is_pruned_to_batch_keys_before_join(spark):
    batch_df = create_local_df(spark, [(5,), (5,), (-1,), (None,)], {"key": "bigint"})
    lookup = Lookup(
        spark.range(3_000_000).selectExpr("id AS key", "2 * id AS value"), ["key"]
    )
    assert collect_sorted(prune_lookup(batch_df, lookup).table) == [(5, 10)]
    assert collect_sorted(join_lookups(batch_df, lookup)) == [
        (None, None),
        (-1, None),
        (5, 10),
        (5, 10),
    ]


def test_row_numbers_follow_global_sort_order(shuffling_spark):
    keys = random.Random(1).sample(range(-(10**15), 10**15), 500)
    df = create_local_df(shuffling_spark, [(key,) for key in keys], {"key": "bigint"})
    numbered = number_rows(df, ["key"], "number", start=2**40)
    assert numbered.size == 500
    assert collect_sorted(numbered.rows, "number", "key") == list(
        enumerate(sorted(keys), start=2**40)
    )


def test_row_numbers_restart_for_each_group(shuffling_spark):
    group_sizes = {"it's": 1, "b": 70, "c": 2, "d": 30}
    pairs = [
        (series, key) for series, size in group_sizes.items() for key in range(size)
    ]
    df = create_local_df(shuffling_spark, pairs, {"series": "string", "key": "int"})
    numbered_df = number_rows(df, ["key"], "number", start=0, within="series").rows
    assert collect_sorted(numbered_df) == sorted(
        (series, key, key) for series, key in pairs
    )


_random = random.Random(2)
SAMPLES = {
    "one value": [3.5],
    "two values": [1.0, 2.0],
    "heavy ties": [1.0, *[2.0] * 50, 3.0],
    "both signs": [_random.gauss(0, 1) for _ in range(1000)],
    "many magnitudes": [10.0 ** _random.uniform(-300, 300) for _ in range(501)],
    "neighbouring doubles": [1 + step * 2.0**-52 for step in range(200)],
    "infinite ends": [-math.inf, 1.0, 2.0, 4.0, math.inf],
}


def test_medians_are_exact_across_distributions(spark):
    rows = [(name, value) for name, sample in SAMPLES.items() for value in sample]
    rows += [("one value", None), ("one value", math.nan)]
    df = create_local_df(spark, rows, {"sample": "string", "value": "double"})
    columns = {
        name: F.when(F.col("sample") == name, F.col("value"))
        for name in [*SAMPLES, "none"]
    }
    expected = {name: statistics.median(sample) for name, sample in SAMPLES.items()}
    assert medians(df, columns) == {**expected, "none": None}


def test_median_converges_over_multiple_refinement_passes(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "BINS_PER_ZOOM", 8)
    assert median(spark.range(10**9, 10**9 + 1000), "id") == 10**9 + 499.5


def test_decimal_median_preserves_half_cent_precision(spark):
    rows = [(Decimal("1.01"),), (Decimal("1.02"),)]
    assert median(create_local_df(spark, rows, {"x": "decimal(10,2)"}), "x") == Decimal(
        "1.015"
    )


def test_weighted_median_treats_weights_as_frequencies(spark):
    df = create_local_df(
        spark, [(1.0, 5), (2.0, 1), (9.0, 4)], {"x": "double", "n": "bigint"}
    )
    assert medians(df, {"x": F.col("x")}, weight=F.col("n")) == {"x": 1.5}


@given(st.lists(st.integers(1, 10**13), min_size=1, max_size=5))
def test_allocate_test_sizes_uses_largest_remainder_method(sizes):
    quotas = allocate_test_sizes(dict(enumerate(sizes)), 0.2)
    expected_total = -(-sum(sizes) // 5)
    assert sum(quotas.values()) == expected_total
    assert all(
        quotas[i] - expected_total * size // sum(sizes) in (0, 1)
        for i, size in enumerate(sizes)
    )


def test_split_has_exact_sizes_and_ignores_row_order(spark):
    df = spark.range(3481).selectExpr("id", "int(id < 1160) AS label")
    split = collect_sorted(split_rows(df, "id", stratify_by="label"))
    assert Counter(label for _, label, data_split in split if data_split == "test") == {
        0: 465,
        1: 232,
    }
    assert (
        collect_sorted(split_rows(df.repartition(5), "id", stratify_by="label"))
        == split
    )
    assert collect_sorted(split_rows(df, "id", stratify_by="label", seed=7)) != split


def test_split_is_uniform_across_id_ranges(spark):
    test_df = split_rows(spark.range(20_000), "id").filter("data_split = 'test'")
    bucket_counts = values(
        test_df.groupBy(F.floor(F.col("id") / 5000)).count(), "count"
    )
    assert bucket_counts == pytest.approx([1000] * 4, abs=100)


def test_fold_assignment_is_uniform(spark):
    fold_counts = collect_sorted(
        spark.range(10_000).groupBy(fold_number("id", 5)).count()
    )
    assert dict(fold_counts) == pytest.approx(dict.fromkeys(range(1, 6), 2000), abs=150)


def test_sample_has_exact_size_and_depends_only_on_seed_and_keys(spark):
    keys_df = spark.range(300).selectExpr("string(id) AS title")
    sampled_titles = values(sample_keys(keys_df, "title", 50), "title")
    assert len(set(sampled_titles)) == 50
    assert (
        values(
            flag_sample(keys_df.repartition(3), "title", 50).filter("sampled"), "title"
        )
        == sampled_titles
    )
    assert values(sample_keys(keys_df, "title", 50, seed=1), "title") != sampled_titles


@pytest.mark.parametrize("size", [None, 0, 3, 99])
def test_sample_includes_all_keys_when_size_is_unlimited_or_at_least_key_count(
    spark, size
):
    assert values(flag_sample(spark.range(3), "id", size), "sampled") == [True] * 3
