"""Deterministic sampling and splitting based on seeded key hashes, independent of row order."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.order_statistics import values_at_ranks

SEED = 42
TEST_SHARE = 0.2
TRAIN, TEST = "train", "test"


def _sampling_hash(key: str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed 64-bit hash. Distinct integer keys never collide."""
    return F.xxhash64(F.lit(salt), F.lit(seed), key)


def sample_keys(
    keys: DataFrame, column: str, size: int | None, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` of the distinct keys.

    Return all keys if there are fewer than ``size``, or if ``size`` is 0 or None.
    """
    if not size:
        return keys
    return keys.orderBy(_sampling_hash(column, "sample", seed), column).limit(size)


def flag_sample(
    keys: DataFrame, column: str, size: int | None, seed: int = SEED
) -> DataFrame:
    """Add a ``sampled`` flag marking the keys selected by :func:`sample_keys`."""
    sampled_df = sample_keys(keys, column, size, seed).select(
        column, F.lit(True).alias("sampled")
    )
    return keys.join(sampled_df, column, "left").fillna({"sampled": False})


def fold_number(row_id: str, num_folds: int, seed: int = SEED) -> Column:
    """Assign a fold uniformly from 1 to ``num_folds``, independent of the train/test split."""
    return (F.pmod(_sampling_hash(row_id, "fold", seed), F.lit(num_folds)) + 1).cast(
        "int"
    )


def allocate_test_sizes(
    class_sizes: Mapping[Hashable, int], fraction: float
) -> dict[Hashable, int]:
    """Allocate ``ceil(fraction * n)`` test rows across classes by the largest remainder method."""
    total = sum(class_sizes.values())
    test_size = math.ceil(Fraction(str(fraction)) * total)
    quotas = {
        label: divmod(test_size * size, total) for label, size in class_sizes.items()
    }
    unallocated = test_size - sum(base_size for base_size, _ in quotas.values())
    rounded_up = sorted(quotas, key=lambda label: (-quotas[label][1], str(label)))[
        :unallocated
    ]
    return {
        label: base_size + (label in rounded_up)
        for label, (base_size, _) in quotas.items()
    }


def split_rows(
    df: DataFrame,
    row_id: str,
    stratify_by: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``data_split``: ``test`` for exactly ``ceil(test_share * n)`` rows, else ``train``.

    ``row_id`` must be unique. ``stratify_by`` names a low-cardinality label column whose class
    proportions are preserved. The test set is the rows with the lowest hashes, so the split only
    needs a hash cutoff per class and the rows themselves are never shuffled.
    """
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie between 0 and 1")
    is_test = _is_in_sample(
        df, _sampling_hash(row_id, "split", seed), stratify_by, test_share
    )
    return df.withColumn("data_split", F.when(is_test, TEST).otherwise(TRAIN))


def stratified_sample(
    df: DataFrame, row_id: str, label_col: str, size: int | None, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, preserving class proportions.

    Return all rows if ``size`` is None or at least the row count.
    """
    if size is None or (total := df.count()) <= size:
        return df
    row_hash = _sampling_hash(row_id, "sample", seed)
    return df.filter(_is_in_sample(df, row_hash, label_col, Fraction(size, total)))


def filter_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("data_split") == TRAIN)


def _is_in_sample(
    df: DataFrame, row_hash: Column, stratify_by: str | None, fraction: float | Fraction
) -> Column:
    """Return a predicate selecting the ``fraction`` of each class with the lowest hashes."""
    label = F.col(stratify_by) if stratify_by else F.lit("all")

    def get_cutoff_ranks(sizes: Mapping[Hashable, int]) -> dict[Hashable, list[int]]:
        return {
            name: [size]
            for name, size in allocate_test_sizes(sizes, fraction).items()
            if size
        }

    hashes_df = df.select(
        label.alias("series"), row_hash.alias("value"), F.lit(1).alias("weight")
    )
    is_sampled = F.lit(False)
    for name, (cutoff,) in values_at_ranks(hashes_df, get_cutoff_ranks).items():
        is_sampled |= label.eqNullSafe(name) & (row_hash <= cutoff)
    return is_sampled
