"""Derive partition counts from the session configuration and input size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MAX_BYTES_PER_TASK = 4 << 30


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, based on the source files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_bounded_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count based on cluster parallelism and data size, without a shuffle.

    Use this before aggregations that merge a sketch or count from every partition on one node,
    since a large table scan can produce hundreds of thousands of partitions.
    """
    spark = df.sparkSession
    target_parallelism = max(
        shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    partitions_by_size = min(estimated_bytes(df) // MAX_BYTES_PER_TASK, 2**31 - 1)
    return df.coalesce(max(target_parallelism, partitions_by_size))
