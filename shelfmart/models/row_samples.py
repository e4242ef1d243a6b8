"""Draw multiple Bernoulli samples in one pass and count the identical rows in each.

An aggregation with one counter per sample would store and shuffle over a kilobyte per row. Instead,
each draw takes one bit and each partial count one byte; only the totals are expanded into columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from shelfmart.shipping import ship_library

DRAWS_PER_WORD = 32
ROWS_PER_PARTIAL_COUNT = 255

_COUNTS_COLUMN = "_counts"


def count_samples(
    df: DataFrame, seeds: Mapping[str, int], fraction: float
) -> DataFrame:
    """Group identical rows and count those with ``rand(seed) < fraction``, one column per seed.

    ``fraction`` must be between 0 and 1. Rows are aggregated per Arrow batch, so a group that spans
    a batch boundary may have its counts split across two output rows.
    """
    keys, names = df.columns, list(seeds)
    with_bitmasks = _with_sample_bitmasks(df, seeds, fraction)

    ship_library(df.sparkSession)
    partial_schema = StructType([*df.schema, StructField(_COUNTS_COLUMN, BinaryType())])
    output_schema = StructType(
        [*df.schema, *(StructField(name, LongType()) for name in names)]
    )
    counts = with_bitmasks.mapInArrow(
        partial(_partial_counts, keys, len(names)), partial_schema
    )
    partitioned = counts.repartition(*keys).sortWithinPartitions(*keys)
    return partitioned.mapInArrow(partial(_total_counts, keys, names), output_schema)


def _with_sample_bitmasks(
    df: DataFrame, seeds: Mapping[str, int], fraction: float
) -> DataFrame:
    """Add bitmask columns with one bit per seed, set where ``rand(seed) < fraction``.

    ``floor(rand(seed) - fraction)`` is -1 for sampled rows and 0 otherwise, which avoids branch
    mispredictions. ``explode`` puts each bitmask in its own plan step; a single projection would
    generate a method too large for the JVM to compile.
    """
    for names in batched(seeds, DRAWS_PER_WORD):
        bit_exprs = (
            f"(int(floor(rand({seeds[name]}L) - {fraction}D)) & shiftleft(1, {bit}))"
            for bit, name in enumerate(names)
        )
        df = df.selectExpr(
            "*", f"explode(array({' | '.join(bit_exprs)})) AS {names[0]}"
        )
    return df


def _partial_counts(
    keys: Sequence[str], samples: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order, is_first = _group_equal_rows(batch.select(keys))
        is_first[::ROWS_PER_PARTIAL_COUNT] = True
        bitmasks = np.column_stack(
            [column.to_numpy() for column in batch.columns[len(keys) :]]
        )
        is_sampled = np.unpackbits(
            bitmasks[order].view(np.uint8), axis=1, bitorder="little"
        )
        # Partial counts cannot overflow a byte, so eight can be summed at once as a uint64.
        sums = np.add.reduceat(is_sampled.view(np.uint64), np.flatnonzero(is_first))
        buffers = [None, pa.py_buffer(sums.view(np.uint8)[:, :samples].tobytes())]
        counts = pa.Array.from_buffers(pa.binary(samples), len(sums), buffers).cast(
            pa.binary()
        )
        yield batch.select(keys).take(order[is_first]).append_column(
            _COUNTS_COLUMN, counts
        )


def _total_counts(
    keys: Sequence[str], names: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order, is_first = _group_equal_rows(batch.select(keys))
        count_bytes = b"".join(
            batch[_COUNTS_COLUMN].to_numpy(zero_copy_only=False)[order]
        )
        counts = np.frombuffer(count_bytes, np.uint8).reshape(-1, len(names))
        totals = np.add.reduceat(
            counts.T.copy(), np.flatnonzero(is_first), axis=1, dtype=np.int64
        )
        group_keys = batch.select(keys).take(order[is_first])
        yield pa.record_batch([*group_keys.columns, *totals], names=[*keys, *names])


def _group_equal_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group identical rows, and a mask of group starts in that order."""
    encoded = (
        column.dictionary_encode(null_encoding="encode") for column in batch.columns
    )
    codes = np.stack([column.indices.to_numpy() for column in encoded])
    order = np.lexsort(codes)
    return order, np.diff(codes[:, order], prepend=-1).any(axis=0)
