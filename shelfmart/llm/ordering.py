"""Distributed ranks and running totals using only the DataFrame API.

Rows are ordered by a key uniformly distributed in [0, 1), such as a seeded hash. The key range is
split into equal-width slices, so even a heavily skewed group is ranked across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.operators.partitions import shuffle_partitions
from shelfmart.scratch import materialize

SLICES_PER_PARTITION = 8


def with_exclusive_running_total(
    df: DataFrame,
    output_col: str,
    sort_key: Column,
    tiebreakers: Sequence[Column | str],
    size: Column | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``size`` over preceding rows in the same ``within`` group.

    Rows are ordered by ``sort_key``, then by ``tiebreakers``. If ``size`` is omitted, each row
    counts as one, giving zero-based ranks. The ``<output_col>_of`` column holds the group total.
    Null is treated as a regular grouping key.
    """
    num_slices = SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sliced_df = df.select(
        F.struct("*").alias("row"),
        F.struct(*within, F.floor(sort_key * num_slices).alias("number")).alias(
            "slice"
        ),
        F.struct(sort_key, *tiebreakers).alias("place"),
        (F.lit(1) if size is None else size).cast("long").alias("size"),
    )

    group_window = Window.partitionBy(*(f"slice.{column}" for column in within))
    cumulative_window = group_window.orderBy("slice.number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    slice_totals_df = sliced_df.groupBy("slice").agg(F.sum("size").alias("size"))
    offsets_df = slice_totals_df.select(
        "slice",
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("offset"),
        F.sum("size").over(group_window).alias("total"),
    )

    slice_window = Window.partitionBy("slice").orderBy("place")
    slice_running_total = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.join(materialize(offsets_df, "slice-offsets"), "slice").select(
        "row.*",
        (F.col("offset") + slice_running_total - F.col("size")).alias(output_col),
        F.col("total").alias(f"{output_col}_of"),
    )
