"""Run NumPy code on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmart.llm.expressions import text_or_empty
from shelfmart.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4_000_000


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the workers."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MAX_BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF that calls ``func`` on batches of valid UTF-8 text, with nulls as empty strings.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice per row, as it
    would when filtering on the result.
    """

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = portions([pa.record_batch({"text": texts})], "text", max_bytes)
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    prepare_workers(spark)
    return lambda text: apply_in_batches.asNondeterministic()(
        F.make_valid_utf8(text_or_empty(text))
    )


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already configured, and ship this library to the workers.

    The limit matters because several copies of each batch are held in the executor's off-heap
    memory and in its Python worker.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    ship_library(spark)


def portions(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value in each."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        chunk_ids = (np.cumsum(lengths) - lengths) // max_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Batches:
    """Yield batches of about ``target_rows`` rows without splitting any group.

    The input must be sorted by the integer column ``key``.
    """
    pending: list[pa.RecordBatch] = []
    for input_batch in batches:
        for start in range(0, len(input_batch), target_rows):
            batch = input_batch.slice(start, target_rows)
            keys = batch[key].to_numpy()
            last_group_start = int(np.argmax(keys == keys[-1]))
            if last_group_start or (
                pending and pending[-1][key][-1].as_py() != keys[0]
            ):
                yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
                pending = []
            pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
