"""Histogram-based gradient boosting over cells: groups of rows with identical feature bins.

No tree can separate the rows of a cell, so Spark aggregates them once and the hundreds of training
passes scan cells instead. Training still has row-level semantics: each tree subsamples individual
rows, each cell stores its sampled row count, and leaf sizes are measured in those rows. Binning,
sampling, losses and step sizes match MLlib's gradient-boosted trees, which can only sample whole
examples and so must scan every row on each pass.

Executors hold the cells in blocks and aggregate them into histograms; only those reach the driver.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.models.row_samples import count_samples
from shelfmart.models.training_set import LABEL, WEIGHT, TrainingSet, model_inputs
from shelfmart.models.trees import (
    Ensemble,
    Tree,
    grow_tree,
    sum_leaf_values,
    get_leaf_indices,
)
from shelfmart.scratch import materialize
from shelfmart.shipping import ship_library

BINS = 32
ROWS_FOR_BIN_EDGES = 10_000
TREES_PER_READ = 25
TREES_PER_CACHE = 3
CELLS_PER_BLOCK = 32_768
MAX_CELLS_PER_TASK = 2_000_000
MAX_HISTOGRAMS_TO_DRIVER = 64

_CELL = "_cell"

Residuals = Callable[[np.ndarray, np.ndarray], np.ndarray]


class BoostingSettings(Protocol):
    """Hyperparameters shared by all boosted tree models."""

    trees: int
    learning_rate: float
    depth: int
    min_rows_per_leaf: int
    seed: int


class _Block(NamedTuple):
    """Cells in columnar form: bins per feature, row counts per sample, labels, raw predictions."""

    bins: np.ndarray
    rows: np.ndarray
    labels: np.ndarray
    totals: np.ndarray


def fit_boosted_regressor(
    training: TrainingSet, settings: BoostingSettings
) -> Ensemble:
    """Fit a regression ensemble with squared error loss, training each tree on all rows."""
    _validate_settings(settings)
    edges = compute_bin_edges(training, settings.seed)
    cells = aggregate_regression_cells(training, edges)
    return _boost(cells, edges, [WEIGHT] * settings.trees, _squared_residuals, settings)


def fit_boosted_classifier(
    training: TrainingSet, settings: BoostingSettings, subsample: float
) -> Ensemble:
    """Fit an ensemble that predicts half the log odds of label 1, subsampling rows per tree."""
    _validate_settings(settings, subsample)
    if not training.groups.filter(~F.col(LABEL).isin(0, 1)).isEmpty():
        raise InputError("the labels of a classifier must be 0 or 1")
    edges = compute_bin_edges(training, settings.seed)
    seeds = {f"sample_{i}": settings.seed + 1 + i for i in range(settings.trees)}
    rows = training.one_per_row(_cell(training, edges).alias(_CELL))
    cells = count_samples(
        rows.withColumn(LABEL, 2 * F.col(LABEL) - 1), seeds, subsample
    )
    return _boost(cells, edges, list(seeds), _logistic_residuals, settings)


def probability(raw_prediction: Column) -> Column:
    """Convert a classification ensemble's raw prediction to the probability of label 1."""
    return 1 / (1 + F.exp(-2 * raw_prediction))


def aggregate_regression_cells(
    training: TrainingSet, edges: Sequence[np.ndarray]
) -> DataFrame:
    """Compute each cell's mean label and row count, the sufficient statistics for squared error."""
    cells = training.groups.select(_cell(training, edges).alias(_CELL), LABEL, WEIGHT)
    mean = F.sum(F.col(LABEL) * F.col(WEIGHT)) / F.sum(WEIGHT)
    return cells.groupBy(_CELL).agg(mean.alias(LABEL), F.sum(WEIGHT).alias(WEIGHT))


def compute_bin_edges(training: TrainingSet, seed: int) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from the quantiles of a seeded sample."""
    fraction = min(1.0, ROWS_FOR_BIN_EDGES / training.row_count)
    rows = training.sample(fraction, seed).select(*model_inputs(training.scaler))
    return [
        _quantile_edges(values, fraction * training.row_count)
        for values in np.array(rows.collect()).T
    ]


def _quantile_edges(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return the midpoints that split the sample into approximately equal-frequency bins.

    A sample smaller than ``expected_size`` is treated as zero-padded to that size.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 1e-6:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    edges = []
    cum_counts = counts.cumsum()
    target = expected_size / BINS
    for midpoint, current_count, next_count in zip(
        midpoints, cum_counts, cum_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += expected_size / BINS
    return np.array(edges)


def _cell(training: TrainingSet, edges: Sequence[np.ndarray]) -> Column:
    """Build a row's cell key from its bin indices, one byte per feature."""

    @F.arrow_udf("binary")
    def bin_features(*columns: pa.Array) -> pa.Array:
        bins = [
            np.searchsorted(splits, column.to_numpy())
            for splits, column in zip(edges, columns)
        ]
        buffers = [None, pa.py_buffer(np.column_stack(bins).astype(np.uint8).tobytes())]
        return pa.Array.from_buffers(pa.binary(len(bins)), len(bins[0]), buffers).cast(
            pa.binary()
        )

    ship_library(training.groups.sparkSession)
    return bin_features(*model_inputs(training.scaler))


def _validate_settings(settings: BoostingSettings, subsample: float = 1.0) -> None:
    if settings.trees < 1 or settings.depth < 0 or settings.min_rows_per_leaf < 1:
        raise InputError(
            "boosting needs a tree, a row per leaf and a depth that is not negative"
        )
    if not (0 < settings.learning_rate <= 1 and 0 < subsample <= 1):
        raise InputError(
            "the learning rate and the subsample must be above 0 and at most 1"
        )


def _squared_residuals(labels: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return 2 * (labels - totals)


def _logistic_residuals(signs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return 4 * signs / (1 + np.exp(2 * signs * totals))


def _boost(
    cells: DataFrame,
    edges: Sequence[np.ndarray],
    sample_cols: Sequence[str],
    residual_fn: Residuals,
    settings: BoostingSettings,
) -> Ensemble:
    """Fit one tree for each of ``sample_cols``, which hold the sampled row count per cell.

    The first tree fits the labels at full weight; later trees fit the residuals, scaled by the
    learning rate. Periodically re-reading the materialized cells limits the sample columns per
    block and truncates the RDD lineage. Caching blocks costs an extra Python round trip, so between
    cache points each pass re-evaluates the most recent trees instead.
    """
    cells = _repartition_cells(materialize(cells, "cells"))
    trees = []
    last_splits = {}
    shape = (len(edges), 1 + max(map(len, edges)))
    for col_batch in batched(sample_cols, TREES_PER_READ):
        columns = list(dict.fromkeys(col_batch))
        rows = cells.select(_CELL, LABEL, *columns).rdd
        blocks = rows.mapPartitions(partial(_blocks, tuple(trees)))
        cached = []
        try:
            for i, sample_col in enumerate(col_batch):
                if i % TREES_PER_CACHE == 0:
                    cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
                target_fn, step_size = (
                    (residual_fn, settings.learning_rate)
                    if trees
                    else (operator.sub, 1)
                )
                histogram_fn = partial(
                    _compute_histograms,
                    blocks,
                    columns.index(sample_col),
                    target_fn,
                    shape,
                )
                tree = grow_tree(
                    histogram_fn,
                    settings.depth,
                    settings.min_rows_per_leaf,
                    last_splits,
                )
                trees.append(
                    [node._replace(value=step_size * node.value) for node in tree]
                )
                blocks = blocks.map(partial(_add_tree_predictions, trees[-1]))
                if len(cached) > 1:
                    cached.pop(0).unpersist()
        finally:
            for rdd in cached:
                rdd.unpersist()
    return Ensemble([_bins_to_thresholds(tree, edges) for tree in trees])


def _repartition_cells(cells: DataFrame) -> DataFrame:
    """Repartition to one partition per core, adjusted to avoid very small or large partitions."""
    count = cells.count()
    cores = cells.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(cores, count / CELLS_PER_BLOCK), count / MAX_CELLS_PER_TASK
    )
    return cells.repartition(math.ceil(num_partitions), _CELL).sortWithinPartitions(
        _CELL, LABEL
    )


def _blocks(trees: Sequence[Tree], cells: Iterable[Row]) -> Iterator[_Block]:
    for batch in batched(cells, CELLS_PER_BLOCK):
        keys, labels, *samples = zip(*batch)
        bins = np.frombuffer(b"".join(keys), np.uint8).reshape(len(keys), -1).T.copy()
        counts = np.array(samples)
        downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
        yield _Block(
            bins, downcast_counts, np.array(labels), sum_leaf_values(trees, bins)
        )


def _add_tree_predictions(tree: Tree, block: _Block) -> _Block:
    return block._replace(totals=block.totals + sum_leaf_values([tree], block.bins))


def _compute_histograms(
    blocks: RDD,
    sample: int,
    targets: Residuals,
    shape: tuple[int, int],
    tree: Tree,
    leaves: list[int],
) -> np.ndarray:
    """Compute sampled row counts and target sums by feature and bin for each of ``leaves``."""
    num_features, num_bins = shape
    # Cells in all other leaves go to one extra slot at the end, which is dropped from the result.
    slots = np.full(len(tree), len(leaves))
    slots[leaves] = range(len(leaves))
    size = (len(leaves) + 1) * num_bins

    def aggregate_partition(partition: Iterable[_Block]) -> Iterator[np.ndarray]:
        sums = np.zeros((2, num_features, size))
        for block in partition:
            offsets = slots[get_leaf_indices(tree, block.bins)] * num_bins
            counts = block.rows[sample] * 1.0
            weighted_targets = counts * targets(block.labels, block.totals)
            for feature, bins in enumerate(block.bins):
                indices = offsets + bins
                sums[0, feature] += np.bincount(indices, counts, size)
                sums[1, feature] += np.bincount(indices, weighted_targets, size)
        yield sums

    partials = blocks.mapPartitions(aggregate_partition)
    reduce_on_driver = blocks.getNumPartitions() <= MAX_HISTOGRAMS_TO_DRIVER
    histograms = (
        partials.reduce(operator.add)
        if reduce_on_driver
        else partials.treeReduce(operator.add)
    )
    return np.moveaxis(histograms.reshape(2, num_features, -1, num_bins), 2, 0)[:-1]


def _bins_to_thresholds(tree: Tree, edges: Sequence[np.ndarray]) -> Tree:
    return [
        node._replace(cut=float(edges[node.feature][node.cut])) if node.left else node
        for node in tree
    ]
