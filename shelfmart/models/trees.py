"""Histogram-based regression trees and additive tree ensembles."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfmart.shipping import ship_library
from shelfmart.sources import files

NODES_PER_PASS = 256
# Gains within this relative tolerance are tied, so summation order does not affect split selection.
TIE_TOLERANCE = 1e-9


class Node(NamedTuple):
    """A leaf, or a split routing values <= ``cut`` to node ``left`` and others to ``left + 1``."""

    value: float
    feature: int = 0
    cut: float = 0.0
    left: int | None = None


Tree = list[Node]
# Identifies a node's rows by the (feature, threshold, side) of each split on its decision path.
Region = frozenset[tuple[int, int, int]]
Histograms = Callable[[Tree, list[int]], np.ndarray]
Cuts = dict[Region, tuple[int, int]]


@dataclass(frozen=True)
class Ensemble:
    """An additive ensemble of regression trees."""

    trees: Sequence[Tree]

    def total(self, spark: SparkSession, features: Sequence[Column]) -> Column:
        """Return a column that sums each row's leaf values across all trees."""

        @F.arrow_udf("double")
        def predict_batch(*columns: pa.Array) -> pa.Array:
            return pa.array(
                sum_leaf_values(self.trees, np.stack([c.to_numpy() for c in columns]))
            )

        ship_library(spark)
        return predict_batch(*features)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the ensemble as a single JSON file."""
        document = {"trees": [[node._asdict() for node in tree] for tree in self.trees]}
        files.write_json(spark, location, document)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Ensemble:
        """Load an ensemble from a JSON file."""
        trees = files.read_json(spark, location)["trees"]
        return cls([[Node(**node) for node in tree] for tree in trees])


def get_leaf_indices(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return each sample's leaf index. ``features`` has shape (num_features, num_samples)."""
    num_samples = features.shape[1]
    offsets = np.array([node.feature * num_samples for node in tree])
    thresholds = np.array([node.cut if node.left else math.inf for node in tree])
    left_children = np.array([node.left or index for index, node in enumerate(tree)])
    values = features.ravel()
    sample_ids = np.arange(num_samples)
    nodes = np.zeros(num_samples, np.intp)
    for _ in range(max(_get_node_depths(tree))):
        nodes = left_children[nodes] + (
            values[offsets[nodes] + sample_ids] > thresholds[nodes]
        )
    return nodes


def sum_leaf_values(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Sum each sample's leaf values across all trees."""
    sums = np.zeros(features.shape[1])
    for tree in trees:
        sums += np.array([node.value for node in tree])[
            get_leaf_indices(tree, features)
        ]
    return sums


def grow_tree(
    histogram_fn: Histograms, depth: int, min_rows_per_leaf: int, split_cache: Cuts
) -> Tree:
    """Grow a tree by greedily choosing the splits that most reduce the squared error.

    ``histogram_fn`` takes a tree and a list of leaf indices. For each leaf, it returns the row
    count and target sum by feature and bin. Split thresholds are bin indices.

    ``split_cache`` holds each region's latest split and is updated in place. Successive trees often
    share splits, so one pass can resolve several levels. The cache never affects split selection.
    """
    tree, pending = [Node(0.0)], [(0, Region())]
    while pending:
        ready = pending[:NODES_PER_PASS]
        pending = pending[NODES_PER_PASS:]
        histograms = _prefetch_histograms(histogram_fn, tree, ready, split_cache)
        while ready:
            leaf, region = ready.pop(0)
            counts, sums = histograms[region].cumsum(axis=-1)
            tree[leaf] = Node(float(sums[0, -1] / max(counts[0, -1], 1)))
            split = _find_best_split(counts, sums, min_rows_per_leaf)
            if split is None or len(region) >= depth:
                continue
            feature, cut, *means = split
            children = _split_leaf(tree, leaf, region, feature, cut, means)
            if len(region) + 1 < depth:
                split_cache[region] = feature, cut
                for child, child_region in children:
                    (ready if child_region in histograms else pending).append(
                        (child, child_region)
                    )
    return tree


def _prefetch_histograms(
    histogram_fn: Histograms,
    tree: Tree,
    leaves: list[tuple[int, Region]],
    split_cache: Cuts,
) -> dict[Region, np.ndarray]:
    """Compute histograms in one pass for the leaves and their descendants under cached splits."""
    lookahead_tree = list(tree)
    nodes = list(leaves)
    split_budget = NODES_PER_PASS - len(leaves)
    for node, region in nodes:
        if split_budget and region in split_cache:
            nodes.extend(
                _split_leaf(
                    lookahead_tree, node, region, *split_cache[region], means=(0.0, 0.0)
                )
            )
            split_budget -= 1
    leaf_indices = [node for node, _ in nodes if not lookahead_tree[node].left]
    histograms = dict(zip(leaf_indices, histogram_fn(lookahead_tree, leaf_indices)))
    for node, _ in reversed(nodes):
        if left := lookahead_tree[node].left:
            histograms[node] = histograms[left] + histograms[left + 1]
    return {region: histograms[node] for node, region in nodes}


def _split_leaf(
    tree: Tree,
    leaf: int,
    region: Region,
    feature: int,
    cut: int,
    means: Sequence[float],
) -> list[tuple[int, Region]]:
    """Split the leaf in place and return the index and region of each child."""
    left = len(tree)
    tree[leaf] = Node(tree[leaf].value, feature, cut, left)
    tree.extend(map(Node, means))
    return [(left + side, region | {(feature, cut, side)}) for side in (0, 1)]


def _find_best_split(
    rows: np.ndarray, sums: np.ndarray, min_rows: int
) -> tuple[int, int, float, float] | None:
    """Return the first best split's feature, bin and child means from cumulative histograms."""
    right_rows = rows[:, -1:] - rows
    right_sums = sums[:, -1:] - sums
    left_means = sums / np.maximum(rows, 1)
    right_means = right_sums / np.maximum(right_rows, 1)
    has_min_rows = np.minimum(rows, right_rows) >= min_rows
    means_differ = np.abs(left_means - right_means) > 1e-12 * np.abs(left_means)
    gains = np.where(
        has_min_rows & means_differ,
        rows * right_rows * (left_means - right_means) ** 2,
        0.0,
    )
    if not gains.any():
        return None
    feature, cut = np.argwhere(gains >= gains.max() * (1 - TIE_TOLERANCE))[0].tolist()
    return (
        feature,
        cut,
        float(left_means[feature, cut]),
        float(right_means[feature, cut]),
    )


def _get_node_depths(tree: Tree) -> list[int]:
    depths = [0] * len(tree)
    for index, node in enumerate(tree):
        if node.left:
            depths[node.left] = depths[node.left + 1] = depths[index] + 1
    return depths
