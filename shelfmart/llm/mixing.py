"""Mix sources to target weights using Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled with a seed and split into fixed-size blocks. For a source
with weight w, block j (zero-based) is released at slot floor(j / w) and must be scheduled before
slot ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline, so
after any t slots, every source is less than one block away from its target of w * t.

When a source is exhausted, its share is redistributed in proportion to the remaining weights, and
releases and deadlines follow the new rates. The one-block bound therefore holds to the last slot.

With integer quotas, the schedule splits into independent cycles that tasks compute in parallel.
In each cycle, a source gets its quota of slots, capped at its number of remaining blocks.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Mapping
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.llm.expressions import integer_divide, uniform, utf8
from shelfmart.llm.identity import with_unique_key
from shelfmart.llm.ordering import with_exclusive_running_total
from shelfmart.llm.workers import Batches, map_batches
from shelfmart.operators.partitions import shuffle_partitions
from shelfmart.schemas import create_local_df
from shelfmart.scratch import materialize

Source = str | None

CYCLE_SLOTS = 10_000
MAX_SOURCES = 100_000

_SCHEDULE_SCHEMA = pa.schema(
    dict.fromkeys(("number", "block", "slot", "release", "deadline"), pa.int64())
)


class SlotAssignment(NamedTuple):
    """The slot in [release, deadline) assigned to a source's block at index ``turn`` in a cycle."""

    source: Source
    turn: int
    slot: int
    release: int
    deadline: int


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    temperature: float = 2.0,
    block_size: int = 8192,
    epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Schedule all documents and return one row per document segment in a block.

    ``size`` is the document size and defaults to UTF-8 bytes plus one for a separator. Pass
    ``lit(1)`` to mix by document count without splitting. If ``weights`` is omitted, each source
    is weighted by its total size to the power 1 / ``temperature``. Small integer weights are exact.
    Other weights are rounded to one part in :data:`CYCLE_SLOTS`, but never to zero. The ``weight``
    column holds the resulting share.

    A segment covers ``length`` units from ``start`` in its document and begins at ``offset`` in the
    source's ``block``, which has a ``release``, a ``slot`` and a ``deadline``. The mixture ends
    once every source has completed one full pass. Until then, a source makes up to ``epochs``
    passes, reshuffled for each ``epoch``, after which its share is redistributed. Weights therefore
    control ordering and upsampling, but never drop documents from a weighted source.

    A source without a positive weight gets weight 0, no slots and ``in_mixture`` set to false.
    Weights for sources with no documents are ignored. Null is treated as a regular source, sizes
    that are null or below 1 count as 1, and duplicate rows are scheduled separately. Other columns
    are ignored.
    """
    if min(block_size, epochs) < 1 or temperature <= 0:
        raise ValueError("block_size, epochs and temperature must be positive")
    size = _default_size() if size is None else size
    clamped_size = F.greatest(size.cast("long"), F.lit(1)).alias("size")
    sizes_df = materialize(
        docs.select("doc_id", F.col("source").cast("string"), clamped_size), "sizes"
    )
    source_sizes = _collect_source_sizes(sizes_df)
    if weights is None:
        weights = {
            source: total_size ** (1 / temperature)
            for source, total_size in source_sizes.items()
        }
    quotas = compute_slot_quotas(
        {source: weights.get(source, 0) for source in source_sizes}
    )
    block_counts = _count_blocks(quotas, source_sizes, block_size, epochs)

    source_indices = {source: idx for idx, source in enumerate(quotas)}
    num_slots = sum(quotas.values())
    plan_rows = []
    for source, total_size in source_sizes.items():
        weight = quotas.get(source, 0) / max(num_slots, 1)
        num_passes = (
            -(-block_counts[source] * block_size // total_size) if weight else 1
        )
        plan_rows.append(
            (source, source_indices.get(source), weight, min(num_passes, epochs))
        )
    plan_schema = {
        "source": "string",
        "number": "long",
        "weight": "double",
        "passes": "int",
    }
    planned_df = _join_by_source(
        sizes_df, create_local_df(docs.sparkSession, plan_rows, plan_schema)
    )

    schedule_df = _build_schedule(docs.sparkSession, quotas, block_counts)
    segments_df = _with_slots(
        _split_at_block_boundaries(planned_df, block_size, seed), schedule_df
    )
    in_mixture = F.col("slot").isNotNull()
    return segments_df.withColumn("in_mixture", in_mixture).filter(
        "in_mixture OR epoch = 0"
    )


def mix_documents(
    docs: DataFrame, size: Column | None = None, **options: Any
) -> DataFrame:
    """Return the documents of weighted sources in mixture order, unsplit and with all columns.

    Takes the same arguments as :func:`mix_sources`. Rows with null or duplicate ids are included.
    """
    size = _default_size() if size is None else size
    sized_docs_df = docs.select(
        "doc_id", "text", size.alias("size"), F.struct("*").alias("document")
    )
    keyed_df = with_unique_key(sized_docs_df)
    sizes_df = keyed_df.select(
        F.col("key").alias("doc_id"), "row.document.source", "row.size"
    )
    first_segments_df = mix_sources(sizes_df, size=F.col("size"), **options).filter(
        "in_mixture AND start = 0"
    )
    positions_df = materialize(
        first_segments_df.select(F.col("doc_id").alias("key"), "slot", "offset"),
        "places",
    )
    documents_df = keyed_df.select("key", "row.document").join(positions_df, "key")
    return documents_df.orderBy("slot", "offset").select("document.*")


def compute_slot_quotas(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Return each positively weighted source's slot count in the shortest cycle."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    total_weight = sum(weights.values())
    all_integers = all(float(weight).is_integer() for weight in weights.values())
    num_slots = (
        total_weight if all_integers and total_weight <= CYCLE_SLOTS else CYCLE_SLOTS
    )
    shares = {
        source: weight / total_weight for source, weight in weights.items() if weight
    }
    quotas = {
        source: max(1, round(num_slots * share)) for source, share in shares.items()
    }
    common_divisor = math.gcd(*quotas.values())
    return {source: quota // common_divisor for source, quota in quotas.items()}


def schedule_pfair_cycle(
    quotas: Mapping[Source, int], remaining_blocks: Mapping[Source, int] | None = None
) -> list[SlotAssignment]:
    """Schedule one cycle by earliest deadline first and return the assignments in slot order.

    Ties are broken by source order. A source with fewer ``remaining_blocks`` than its quota is
    scheduled at its full weight and finishes early.
    """
    block_counts = {
        source: min(quota, (remaining_blocks or quotas)[source])
        for source, quota in quotas.items()
    }
    sources = list(quotas)
    num_slots = sum(block_counts.values())
    finish_order = sorted(
        sources, key=lambda source: block_counts[source] / quotas[source]
    )
    finish_times = [block_counts[source] / quotas[source] for source in finish_order]
    cumulative_blocks = [
        0,
        *accumulate(block_counts[source] for source in finish_order),
    ]
    cumulative_quotas = [0, *accumulate(quotas[source] for source in finish_order)]

    def compute_slot_time(block_idx: int, quota: int) -> Fraction:
        """Return the ideal slot count across all sources at ``block_idx / quota`` of the cycle."""
        num_finished = bisect(finish_times, block_idx / quota)
        active_quota = cumulative_quotas[-1] - cumulative_quotas[num_finished]
        return Fraction(
            cumulative_blocks[num_finished] * quota + active_quota * block_idx, quota
        )

    blocks_by_release = defaultdict(list)
    for source_idx, (source, quota) in enumerate(quotas.items()):
        for block_idx in range(block_counts[source]):
            release = math.floor(compute_slot_time(block_idx, quota))
            deadline = math.ceil(compute_slot_time(block_idx + 1, quota))
            blocks_by_release[release].append(
                (deadline, source_idx, block_idx, release)
            )
    assignments, ready_heap = [], []
    for slot in range(num_slots):
        for block in blocks_by_release[slot]:
            heapq.heappush(ready_heap, block)
        deadline, source_idx, block_idx, release = heapq.heappop(ready_heap)
        assignments.append(
            SlotAssignment(sources[source_idx], block_idx, slot, release, deadline)
        )
    return assignments


def _default_size() -> Column:
    return F.octet_length(utf8()) + 1


def _collect_source_sizes(sizes_df: DataFrame) -> dict[Source, int]:
    totals = (
        sizes_df.groupBy("source").sum("size").orderBy("source").take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise InputError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return dict(totals)


def _count_blocks(
    quotas: Mapping[Source, int],
    source_sizes: Mapping[Source, int],
    block_size: int,
    epochs: int,
) -> dict[Source, int]:
    """Count the blocks each source contributes until all sources have completed one pass."""

    def count_source_blocks(source: Source, num_passes: int) -> int:
        return -(-num_passes * source_sizes[source] // block_size)

    num_cycles = max(
        (Fraction(count_source_blocks(source, 1), quotas[source]) for source in quotas),
        default=0,
    )
    return {
        source: min(count_source_blocks(source, epochs), math.ceil(num_cycles * quota))
        for source, quota in quotas.items()
    }


def _build_schedule(
    spark: SparkSession, quotas: Mapping[Source, int], blocks: Mapping[Source, int]
) -> DataFrame:
    """Return one row per block, where ``number`` is the index of its source in ``quotas``."""
    slots_per_cycle = np.array(list(quotas.values()), np.int64)
    block_counts = np.array([blocks[source] for source in quotas], np.int64)
    num_cycles = int((-(-block_counts // slots_per_cycle)).max(initial=0))
    num_partitions = max(1, min(num_cycles, shuffle_partitions(spark)))
    assign_slots = partial(_place_blocks, slots_per_cycle, block_counts)
    return map_batches(
        spark.range(0, num_cycles, 1, num_partitions), assign_slots, _SCHEDULE_SCHEMA
    )


def _place_blocks(quotas: np.ndarray, blocks: np.ndarray, batches: Batches) -> Batches:
    """Yield the slot assignments for the given cycle ids.

    Cycles change only when a source is exhausted, so each run of identical cycles is computed once.
    """
    change_points = np.union1d(blocks // quotas, -(-blocks // quotas))
    for batch in batches:
        cycle_ids = batch["id"].to_numpy()
        run_ids = np.searchsorted(change_points, cycle_ids, "right")
        for run_cycles in np.split(cycle_ids, np.flatnonzero(np.diff(run_ids)) + 1):
            used_blocks = np.minimum(blocks, run_cycles[0] * quotas)
            remaining_blocks = {
                int(i): int(blocks[i] - used_blocks[i])
                for i in np.flatnonzero(blocks - used_blocks)
            }
            assignments = schedule_pfair_cycle(
                {i: int(quotas[i]) for i in remaining_blocks}, remaining_blocks
            )
            source_idx, block_idx, *slot_columns = np.array(assignments, np.int64).T
            cycles_per_batch = -(-CYCLE_SLOTS // len(assignments))
            for start in range(0, len(run_cycles), cycles_per_batch):
                cycle_offsets = (
                    run_cycles[start : start + cycles_per_batch, None] - run_cycles[0]
                )
                block_ids = (
                    used_blocks[source_idx]
                    + cycle_offsets * quotas[source_idx]
                    + block_idx
                )
                start_slots = used_blocks.sum() + cycle_offsets * len(assignments)
                columns = [
                    np.tile(source_idx, len(cycle_offsets)),
                    block_ids,
                    *(start_slots + slots for slots in slot_columns),
                ]
                yield pa.record_batch(
                    [column.ravel() for column in columns], _SCHEDULE_SCHEMA
                )


def _split_at_block_boundaries(
    planned_df: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs and split documents at block boundaries."""
    epochs_df = planned_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("passes") - 1))
    )
    sort_key = uniform(seed, "doc_id", "epoch")
    offsets_df = with_exclusive_running_total(
        epochs_df,
        "before",
        sort_key,
        ["doc_id", "size"],
        F.col("size"),
        ["source", "epoch"],
    )
    doc_start = F.col("epoch") * F.col("before_of") + F.col("before")
    doc_end = doc_start + F.col("size")
    block_ids = F.sequence(
        integer_divide(doc_start, block_size), integer_divide(doc_end - 1, block_size)
    )
    block_start = F.col("block") * block_size
    segment_start = F.greatest(doc_start, block_start)
    return offsets_df.withColumn("block", F.explode(block_ids)).select(
        "doc_id",
        "source",
        "number",
        "weight",
        "epoch",
        (segment_start - doc_start).alias("start"),
        (F.least(doc_end, block_start + block_size) - segment_start).alias("length"),
        "block",
        (segment_start - block_start).alias("offset"),
    )


def _with_slots(segments_df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark estimates the schedule's size from the much smaller range of
    # cycle ids and would otherwise broadcast it.
    joined_df = segments_df.join(schedule_df.hint("merge"), ["number", "block"], "left")
    return joined_df.select(*segments_df.columns, "slot", "release", "deadline").drop(
        "number"
    )


def _join_by_source(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Left join on ``source`` with null-safe equality. The broadcast plan has one row per source."""
    join_condition = df["source"].eqNullSafe(plan_df["source"])
    return df.join(F.broadcast(plan_df), join_condition, "left").drop(plan_df["source"])
