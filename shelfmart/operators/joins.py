"""Skew-resistant joins between a very large table and lookup tables.

A lookup table that is measured to be small is broadcast. Any other uses a shuffle join with the
hot keys salted: their rows are spread across partitions and only their lookup rows are replicated.
A single key, such as a bestseller or walk-in customer, can therefore hold any share of the rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.sql_text import format_literals, quoted
from shelfmart.operators.combine import union_by_name
from shelfmart.operators.partitions import estimated_bytes, shuffle_partitions
from shelfmart.scratch import materialize

HOT_KEY_PARTITION_FRACTION = 0.25
SALTS_PER_PARTITION = 32
SAMPLED_ROWS_PER_PARTITION = 1_000
ROWS_PER_SHARD = 1_000
# Spark's broadcast threshold is meant for compressed files, which usually expand by this factor.
DECODED_SIZE_FACTOR = 8

_SALT = "_salt"
_UNBOUNDED_TYPES = ("string", "binary", "array", "map", "struct")


class Lookup(NamedTuple):
    """A lookup table and its join keys, which have the same names and types on both sides.

    ``key_counts`` optionally holds the keys and the ``count`` of left-side rows for each.
    """

    table: DataFrame
    on: Sequence[str]
    key_counts: DataFrame | None = None

    @property
    def key_hash(self) -> str:
        """SQL for the join key's hash. Null keys are hashed too, so they can be detected as hot."""
        return f"xxhash64({', '.join(map(quoted, self.on))})"


def join_lookups(
    df: DataFrame,
    *lookups: Lookup,
    how: Literal["left", "inner"] = "left",
    row_id: str | None = None,
) -> DataFrame:
    """Join ``df`` to each lookup, producing the same result as plain joins.

    Each lookup should have few rows per key. ``row_id`` names the column that distinguishes the
    rows of a hot key for salting, if ``df`` has one.
    """
    joined, large_lookups = df, []
    for lookup in lookups:
        if fits_broadcast(lookup.table, lookup.on):
            joined = joined.join(F.broadcast(lookup.table), list(lookup.on), how)
        else:
            large_lookups.append(_filter_lookup_by_keys(df, lookup))
    for lookup, salts in zip(large_lookups, _compute_hot_key_salts(df, large_lookups)):
        joined = _salted_join(joined, lookup, how, salts, _row_hash(df, row_id))
    return joined


def join_all_matches(
    df: DataFrame, lookup: Lookup, row_id: str | None = None
) -> DataFrame:
    """Left join to a lookup table that may have any number of rows per key.

    The lookup rows of a skewed key are hashed into shards, and each left-side row with that key is
    replicated to every shard.
    """
    if fits_broadcast(lookup.table):
        return df.join(F.broadcast(lookup.table), list(lookup.on), "left")
    table = lookup.table.dropna(subset=list(lookup.on))
    num_shards = F.ceil(F.count("*") / ROWS_PER_SHARD).alias("_shards")
    skewed_keys = table.groupBy(*lookup.on).agg(num_shards).filter("_shards > 1")
    skewed = Lookup(materialize(skewed_keys, "crowded-keys"), lookup.on)

    shard = F.pmod(_row_hash(table, None), F.expr("coalesce(_shards, 1)"))
    sharded = join_lookups(table, skewed).withColumns(
        {"_shard": shard, "_matched": F.lit(True)}
    )
    all_shards = F.expr("explode(sequence(0, coalesce(_shards, 1) - 1))")
    replicated = join_lookups(df, skewed, row_id=row_id).withColumn(
        "_shard", all_shards
    )
    by_shard = Lookup(sharded.drop("_shards"), [*lookup.on, "_shard"])
    joined = join_lookups(replicated, by_shard, row_id=row_id)
    return joined.filter("_matched OR _shards IS NULL").drop(
        "_shards", "_shard", "_matched"
    )


def exclude_existing_keys(agg_df: DataFrame, existing: Lookup) -> DataFrame:
    """Return the aggregated rows whose key is not in ``existing``.

    A left anti join is equivalent, but Spark may push it below the aggregate, where it would
    process every row of a hot key.
    """
    keys = (
        existing.table.select(*existing.on).distinct().withColumn("_known", F.lit(True))
    )
    return (
        agg_df.join(keys, list(existing.on), "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def distinct_keys(
    df: DataFrame, column: str, normalize: Callable[[Column], Column]
) -> DataFrame:
    """Return a column's distinct non-null normalized keys, normalizing each value only once.

    Nulls are dropped with ``explode``, since Spark would push a filter down to every input row.
    """
    key = F.explode(F.array_compact(F.array(normalize(F.col(column))))).alias(column)
    return df.select(column).distinct().select(key).distinct()


def prune_lookup(df: DataFrame, lookup: Lookup) -> Lookup:
    """Filter a large lookup to the keys in ``df`` if those keys are small enough to broadcast.

    A small batch then only scans a large dimension instead of shuffling it.
    """
    return (
        lookup
        if _is_estimated_broadcastable(lookup.table)
        else _filter_lookup_by_keys(df, lookup)
    )


def fits_broadcast(table: DataFrame, keys: Sequence[str] = ()) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``, also once decoded.

    Spark goes by the size of the files, but repeated text may decode to thousands of times that. A
    table that looks small and has text besides its distinct ``keys`` is therefore measured.
    """
    varlen_cols = [
        name for name, dtype in table.dtypes if dtype.startswith(_UNBOUNDED_TYPES)
    ]
    if not _is_estimated_broadcastable(table):
        return False
    if set(varlen_cols) <= set(keys):
        return True
    lengths = (f"nvl(octet_length(string({quoted(name)})), 0)" for name in varlen_cols)
    row_bytes = " + ".join([f"{8 * len(table.columns)}L", *lengths])
    (decoded_bytes,) = table.selectExpr(f"nvl(sum({row_bytes}), 0)").first()
    return decoded_bytes <= DECODED_SIZE_FACTOR * _broadcast_threshold(table)


def _broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_estimated_broadcastable(table: DataFrame) -> bool:
    return estimated_bytes(table) <= _broadcast_threshold(table)


def _filter_lookup_by_keys(df: DataFrame, lookup: Lookup) -> Lookup:
    keys = df.select(*lookup.on)
    if not _is_estimated_broadcastable(keys):
        return lookup
    pruned = lookup.table.join(
        F.broadcast(keys.distinct()), list(lookup.on), "left_semi"
    )
    return lookup._replace(table=pruned)


def _row_hash(df: DataFrame, row_id: str | None) -> Column:
    """Hash the row id, or else all columns and the partition id so that duplicates spread too.

    The hash is deterministic and independent of row order, so a retried task sends each row to the
    same partition.
    """
    hash_cols = [row_id] if row_id in df.columns else ["*", F.spark_partition_id()]
    return F.xxhash64(*hash_cols)


def _compute_hot_key_salts(
    df: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, list[int]]]:
    """Return each lookup's hot key hashes, grouped by a salt count proportional to their row count.

    A key is hot if it would fill a quarter of a partition, so there are at most four per partition.
    The counts only affect partitioning: an undetected hot key still joins correctly.
    """
    salts = [defaultdict(list) for _ in lookups]
    if not lookups or not (total_rows := df.count()):
        return salts
    rows_per_partition = total_rows / shuffle_partitions(df.sparkSession)
    counts = _key_counts(
        df, lookups, min(1.0, SAMPLED_ROWS_PER_PARTITION / rows_per_partition)
    )
    totals = counts.groupBy("lookup", "key").agg(F.sum("count").alias("count"))
    hot_keys = totals.filter(
        F.col("count") > HOT_KEY_PARTITION_FRACTION * rows_per_partition
    )
    for index, key_hash, count in hot_keys.collect():
        exponent = math.ceil(
            math.log2(SALTS_PER_PARTITION * count / rows_per_partition)
        )
        salts[index][1 << exponent].append(key_hash)
    return salts


def _key_counts(df: DataFrame, lookups: Sequence[Lookup], fraction: float) -> DataFrame:
    """Return precomputed key counts if all lookups have them, or else estimate from one sample."""
    if all(lookup.key_counts is not None for lookup in lookups):
        return union_by_name(
            lookup.key_counts.selectExpr(
                f"{index} lookup", f"{lookup.key_hash} key", "count"
            )
            for index, lookup in enumerate(lookups)
        )
    keys = df.selectExpr(
        f"array({', '.join(lookup.key_hash for lookup in lookups)}) AS keys"
    )
    return keys.sample(fraction, seed=0).select(
        F.posexplode("keys").alias("lookup", "key"), F.lit(1 / fraction).alias("count")
    )


def _salted_join(
    df: DataFrame,
    lookup: Lookup,
    how: str,
    salts: dict[int, list[int]],
    row_hash: Column,
) -> DataFrame:
    # Force a sort-merge join, or Spark would broadcast a table whose size it underestimates.
    table = (
        lookup.table.hint("merge")
        if _is_estimated_broadcastable(lookup.table)
        else lookup.table
    )
    if not salts:
        return df.join(table, list(lookup.on), how)
    cases = (
        f"WHEN {lookup.key_hash} IN ({format_literals(keys)}) THEN {n}"
        for n, keys in salts.items()
    )
    num_salts = F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
    salted = df.withColumn(_SALT, F.pmod(row_hash, num_salts).cast("int"))
    replicated = table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted.join(replicated, [*lookup.on, _SALT], how).drop(_SALT)
