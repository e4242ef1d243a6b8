"""Assign consecutive row numbers at any scale, without a global window.

Rows are range-partitioned into slices of roughly equal size. A row's number is its position in
its slice plus the row counts of all preceding slices, so only per-slice counts are collected.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.functions.sql_text import format_literals
from shelfmart.scratch import materialize

SLICE = "_slice"

_POSITION = "_place"


class NumberedRows(NamedTuple):
    """A numbered DataFrame and the row count of each group."""

    rows: DataFrame
    sizes: Counter[str]

    @property
    def size(self) -> int:
        """The total row count across all groups."""
        return self.sizes.total()


def assign_range_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID as the :data:`SLICE` column.

    Spark picks range boundaries by random sampling. The result is materialized so that every
    later read, on any executor, sees the same slices.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        SLICE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    return materialize(df.withColumns(id_columns), "slices")


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    within: str | None = None,
) -> NumberedRows:
    """Add ``output_col`` with consecutive row numbers from ``start``, in ``order_by`` order.

    ``order_by`` must be a unique key, or empty to keep the existing order and skip the sort.
    ``within`` names a low-cardinality string column; numbering restarts for each of its values.
    """
    sliced_df = assign_range_slices(df, [within, *order_by] if within else order_by)
    group_key = within or "''"
    stats = (
        sliced_df.groupBy(SLICE, F.expr(group_key))
        .agg(F.min(_POSITION), F.count("*"))
        .collect()
    )
    if not stats:
        return NumberedRows(
            sliced_df.drop(SLICE).withColumnRenamed(_POSITION, output_col), Counter()
        )

    slice_offsets = [0] * (max(row[0] for row in stats) + 1)
    group_offsets: dict[str, int] = {}
    group_counts, preceding_rows = Counter(), 0
    for slice_id, group, min_position, row_count in sorted(stats):
        slice_offsets[slice_id] = preceding_rows - min_position
        group_offsets.setdefault(group, preceding_rows)
        group_counts[group] += row_count
        preceding_rows += row_count

    position = f"{_POSITION} + from_json('{json.dumps(slice_offsets)}', 'array<long>')[{SLICE}]"
    group_offset = f"map({format_literals(chain(*group_offsets.items()))})[{group_key}]"
    row_number = F.expr(f"{position} - {group_offset} + {start}")
    return NumberedRows(
        sliced_df.withColumn(output_col, row_number).drop(SLICE, _POSITION),
        group_counts,
    )
