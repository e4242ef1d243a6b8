"""Connected components of similar members within groups, without materializing all pairs.

Each task compares the members of a tile and emits one edge per member. A small group fits in one
tile. A large group is hash-partitioned into tiles twice, with its most central member replicated
across tiles, which connects a cluster of duplicates in linear time. Outliers, the members still
outside the group's largest component, are then compared with the whole group tile by tile, so no
edge is missed. Each tile of outliers costs a pass over the group, so callers can choose to handle
groups with many outliers themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import run_start_mask
from shelfmart.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from shelfmart.llm.workers import Batches, map_batches, rebatch_by_group
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.scratch import materialize

Comparison = Callable[[pa.Array], np.ndarray]

ROWS_PER_BATCH = 1024


class LinkResult(NamedTuple):
    """The ``component`` of each linked ``id``, and in ``crowd`` the ids in any deferred groups."""

    components: DataFrame
    crowd: DataFrame | None = None


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    alike: Comparison,
    max_outlier_chunks: float = math.inf,
) -> LinkResult:
    """Find the connected components formed by linking similar members of the same group.

    ``members`` is a materialized table of ``group``, ``id``, ``centrality`` and ``load``, the
    fraction of a tile that the member occupies. ``payloads`` has ``id`` and ``payload``, and
    ``alike`` maps an array of payloads to an adjacency matrix. Groups whose outliers fill more than
    ``max_outlier_chunks`` tiles are deferred: their members are returned in ``crowd``, and the
    caller must find their remaining edges.
    """
    group_stats = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("chunks"), F.max_by("id", "centrality").alias("hub")
    )
    large_groups = Lookup(
        materialize(group_stats.filter("chunks > 1"), "large-groups"), ["group"]
    )
    num_chunks = F.col("chunks")
    tiles = (
        F.when(num_chunks.isNull(), F.array(F.lit(0)))
        .when(F.col("id") == F.col("hub"), F.sequence(F.lit(0), num_chunks - 1))
        .otherwise(
            F.array(
                _assign_chunk(num_chunks, 0), num_chunks + _assign_chunk(num_chunks, 1)
            )
        )
    )
    members_with_stats = join_lookups(members, large_groups, row_id="id")
    components = connected_components(
        _links_in_tiles(members_with_stats, tiles, payloads, alike)
    )
    if large_groups.table.isEmpty():
        return LinkResult(components)

    labelled = members_with_stats.filter(num_chunks.isNotNull()).join(
        components, "id", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "id")), "placed"
    )
    split_groups = materialize(_find_multi_component_groups(labelled), "divided-groups")
    over_limit = F.col("stray_chunks") > max_outlier_chunks
    num_deferred, num_unresolved = split_groups.agg(
        F.count_if(over_limit), F.count_if(~over_limit)
    ).first()

    def get_members(groups: DataFrame) -> DataFrame:
        return join_lookups(
            labelled, Lookup(groups, ["group"]), how="inner", row_id="id"
        )

    if num_unresolved:
        unresolved = get_members(split_groups.filter(~over_limit))
        extra_edges = _links_in_tiles(unresolved, _candidate_tiles(), payloads, alike)
        components = connected_components(components.union(extra_edges))
    deferred_ids = (
        get_members(split_groups.filter(over_limit)).select("id")
        if num_deferred
        else None
    )
    return LinkResult(components, deferred_ids)


def _assign_chunk(num_chunks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("id", "group", F.lit(seed)), num_chunks)


def _find_multi_component_groups(labelled: DataFrame) -> DataFrame:
    """Return multi-component groups with their largest component and core/outlier chunk counts."""
    component_loads = labelled.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    groups = component_loads.groupBy("group").agg(
        F.count("*").alias("parts"),
        F.max_by("component", "load").alias("core"),
        F.ceil(F.max("load")).alias("core_chunks"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_chunks"),
    )
    return groups.filter("parts > 1")


def _candidate_tiles() -> Column:
    """Assign a tile to each pair of chunks in a group, unless both are in its largest component."""
    outlier_chunks = F.col("stray_chunks")
    in_core = F.col("component") == F.col("core")
    chunk = F.when(
        in_core, outlier_chunks + _assign_chunk(F.col("core_chunks"), 0)
    ).otherwise(_assign_chunk(outlier_chunks, 0))
    last_chunk = (
        F.when(in_core, outlier_chunks).otherwise(outlier_chunks + F.col("core_chunks"))
        - 1
    )
    other_chunks = F.array_remove(F.sequence(F.lit(0), last_chunk), chunk)
    return F.transform(
        other_chunks, lambda other: F.xxhash64(F.sort_array(F.array(chunk, other)))
    )


def _links_in_tiles(
    members: DataFrame, tiles: Column, payloads: DataFrame, alike: Comparison
) -> DataFrame:
    exploded = members.join(payloads, "id").withColumn("tile", F.explode(tiles))
    tile_members = exploded.select(
        F.xxhash64("group", "tile").alias("tile"), "id", "payload"
    )
    partitioned = tile_members.repartition("tile").sortWithinPartitions("tile", "id")
    return map_batches(
        partitioned, partial(_compare_tiles, alike), EDGE_SCHEMA
    ).distinct()


def _compare_tiles(alike: Comparison, batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, "tile", ROWS_PER_BATCH):
        ids = batch["id"].to_numpy()
        payloads = batch["payload"]
        roots = np.empty(len(ids), np.int64)
        starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))
        for start, end in pairwise([*starts.tolist(), len(ids)]):
            adjacency = alike(payloads[start:end])
            local_roots = (
                0
                if adjacency[0].all()
                else local_connected_components(end - start, *adjacency.nonzero())
            )
            roots[start:end] = start + local_roots
        is_non_root = ids != ids[roots]
        yield pa.record_batch([ids[is_non_root], ids[roots[is_non_root]]], EDGE_SCHEMA)
