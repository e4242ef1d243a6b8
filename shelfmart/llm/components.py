"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each node is merged into its leader, the node with the lowest hash within two hops. This shrinks the
graph by a constant factor and is repeated until the graph fits in a single task. Only partial
aggregations and salted joins are used, so high-degree nodes do not cause skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.workers import Batches, map_batches
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.scratch import materialize

EDGE_SCHEMA = pa.schema({"id": pa.int64(), "component": pa.int64()})
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``id`` in an edge list with the smallest reachable id as its ``component``.

    Self-loops and edges with a null endpoint are ignored. The seed affects the contraction steps
    but not the result.
    """
    edges = materialize(edges.toDF("id", "other").filter("id != other"), "links")
    if edges.count() <= links_per_task:
        return materialize(
            map_batches(edges.coalesce(1), _label_partition_components, EDGE_SCHEMA),
            "components",
        )

    symmetric_edges = edges.union(edges.select("other", "id"))
    neighbors = symmetric_edges.union(symmetric_edges.select("id", "id"))
    min_hash_node = F.min_by("other", F.xxhash64("other", F.lit(seed))).alias(
        "component"
    )
    one_hop = materialize(neighbors.groupBy("id").agg(min_hash_node), "leaders")
    two_hop = (
        _remap_column(neighbors, "other", one_hop).groupBy("id").agg(min_hash_node)
    )
    leaders = materialize(two_hop, "leaders")

    contracted = _remap_column(_remap_column(edges, "id", leaders), "other", leaders)
    leader_edges = contracted.select(
        F.least("id", "other"), F.greatest("id", "other")
    ).distinct()
    leader_components = connected_components(leader_edges, links_per_task, seed + 1)
    merged = materialize(
        _remap_column(leaders, "component", leader_components), "classes"
    )
    min_ids = merged.groupBy("component").agg(F.min("id"))
    return materialize(_remap_column(merged, "component", min_ids), "components")


def local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, in memory."""
    labels = np.arange(num_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        left, right = labels[left], labels[right]
    return labels


def _label_partition_components(batches: Batches) -> Batches:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if endpoints:
        ids, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = local_connected_components(len(ids), *node_indices.reshape(2, -1))
        yield pa.record_batch([ids, ids[labels]], EDGE_SCHEMA)


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Remap ``column`` using a table of (old, new) values, leaving unmatched values unchanged."""
    joined = join_lookups(df, Lookup(mapping.toDF(column, "renamed"), [column]))
    return joined.withColumn(column, F.coalesce("renamed", column)).select(df.columns)
