"""Sharding by proportional stratified interleaving, using only DataFrame functions.

The rows of each source are shuffled by a seeded hash and ranked. Rank r of n maps to the fraction
(r + phase) / n, so every source is spread evenly over [0, 1). All rows are sorted by this fraction
and split into shards of equal row counts. Every shard, and every contiguous range within a shard,
then has the same source distribution as the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.sql_text import quoted
from shelfmart.llm.expressions import integer_divide, uniform
from shelfmart.llm.ordering import with_exclusive_running_total
from shelfmart.scratch import materialize


def assign_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key_col: str = "doc_id",
    stratum_col: str = "source",
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based and consecutive.

    Shard row counts differ by at most one. Each source has its own seeded phase offset, so that
    many tiny sources do not all end up in the middle shard.

    Null sources and keys are treated as ordinary values, and duplicate rows get separate slots.
    Existing ``shard`` or ``slot`` columns are replaced. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    payload_cols = [
        quoted(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    packed = df.select(
        F.struct(*payload_cols).alias("payload"),
        F.col(key_col).alias("key"),
        F.col(stratum_col).alias("stratum"),
    )
    ranked = with_exclusive_running_total(
        packed, "rank", uniform(seed, "key"), ["key"], within=["stratum"]
    )

    fraction = (F.col("rank") + uniform(seed, "stratum")) / F.col("rank_of")
    ordered = with_exclusive_running_total(
        materialize(ranked, "ranks"), "turn", fraction, ["stratum", "rank"]
    )

    shard = integer_divide(F.col("turn") * shards, F.col("turn_of"))
    shard_start = integer_divide(shard * F.col("turn_of") + shards - 1, shards)
    return ordered.select(
        "payload.*",
        shard.cast("int").alias("shard"),
        (F.col("turn") - shard_start).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write Parquet in slot order, one ``shard=<n>/part=<m>`` partition per ``rows_per_file`` slots."""
    parts = sharded.withColumn("part", integer_divide(F.col("slot"), rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
