"""Exact top-k search with multi-resolution segment statistics (Hwang, Han and Ahn, 2012).

Split two vectors into segments of n components with means m and standard deviations s. Their
squared distance is at least the sum of n((m - m')^2 + (s - s')^2); equivalently, their inner
product is at most the sum of n(mm' + ss'). A few long segments give a cheap bound and many short
ones a tight bound. Each candidate's bounds are checked from coarse to fine against the query's
current kth best score, and only candidates that are not pruned are scored exactly.

Queries and candidates are hash-partitioned into blocks by id, and each task compares one block from
each side. Neither side is broadcast or collected, and duplicate vectors do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelfmart.llm.arrays import parent_indices, concat_ranges
from shelfmart.llm.workers import prepare_workers

Metric = Literal["inner_product", "squared_distance"]

REFINEMENT = 4
QUERIES_PER_STEP = 256
CANDIDATES_PER_STEP = 1024
COMPONENTS_PER_GATHER = 1 << 16
# Below this fraction of remaining pairs, gathering each pair is cheaper than a matrix product.
SPARSE_SHARE = 1 / 32
ROUNDING_ALLOWANCE = 1e-7

_LARGEST_LONG = (1 << 63) - 1


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    exclude_own_id: bool = True,
    rows_per_block: int = 8192,
) -> DataFrame:
    """Return each query's top k as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The best score is the
    highest inner product or the lowest squared distance, and ties go to the smaller id. Integer
    vectors get exact long scores, clamped to the long range; others get doubles.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors are zero-padded. Duplicate candidates may appear more than once, and queries with the
    same id share one ranking. If there are fewer than k candidates, all are returned; if there are
    none, the result is empty.
    """
    if k < 1 or metric not in ("inner_product", "squared_distance"):
        raise ValueError(
            "k must be positive and the metric inner_product or squared_distance"
        )
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    )
    numeric_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    query_blocks = max(1, math.ceil(queries.count() / rows_per_block))
    candidate_blocks = max(1, math.ceil(candidates.count() / rows_per_block))
    query_df = _replicate_blocks(
        queries, numeric_type, ("row", query_blocks), ("column", candidate_blocks)
    )
    candidate_df = _replicate_blocks(
        candidates, numeric_type, ("column", candidate_blocks), ("row", query_blocks)
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return search_block(left, right, k, metric, exclude_own_id)

    prepare_workers(queries.sparkSession)
    block_pairs = query_df.groupBy("row", "column").cogroup(
        candidate_df.groupBy("row", "column")
    )
    matches = block_pairs.applyInArrow(
        search, f"query_id long, vec_id long, score {numeric_type}"
    )
    score_order = F.desc("score") if metric == "inner_product" else F.asc("score")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations, scaled by sqrt(length), from coarse to fine."""
    levels, length = [], 2
    while not levels or length < vectors.shape[1]:
        padded = np.pad(
            vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length))
        )
        segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
        levels.append(
            math.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])
        )
        length *= REFINEMENT
    return levels[::-1]


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray
    squared_norms: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, rows: pa.Table, dimensions: int) -> _Vectors:
        embeddings = rows["embedding"].combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        components = embeddings.flatten().to_numpy()
        values = np.zeros((len(rows), dimensions), components.dtype)
        values[parent_indices(lengths), concat_ranges(0, lengths)] = components
        squared_norms = np.square(values, dtype=float).sum(axis=1)
        return cls(
            rows["vec_id"].to_numpy(), values, squared_norms, segment_statistics(values)
        )

    def steps(self, initial_size: int, max_size: int) -> Iterator[_Vectors]:
        """Yield batches of vectors, doubling in size from ``initial_size`` up to ``max_size``."""
        start, size = 0, initial_size
        while start < len(self.ids):
            chunk = slice(start, start + size)
            levels = [level[chunk] for level in self.levels]
            yield _Vectors(
                self.ids[chunk], self.values[chunk], self.squared_norms[chunk], levels
            )
            start = start + size
            size = min(2 * size, max_size)


def search_block(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    metric: Metric,
    exclude_own_id: bool,
) -> pa.Table:
    """Return the top k matches in one candidate block for each query in one query block."""
    lengths = [
        table["embedding"].combine_chunks().value_lengths()
        for table in (queries, candidates)
    ]
    dimensions = int(pa.concat_arrays(lengths).to_numpy().max(initial=1))
    candidate_vectors = _Vectors.of(candidates, dimensions)
    results = [
        (
            candidate_vectors.ids[:0],
            candidate_vectors.ids[:0],
            candidate_vectors.values[:0, 0],
        )
    ]
    for query_batch in _Vectors.of(queries, dimensions).steps(
        QUERIES_PER_STEP, QUERIES_PER_STEP
    ):
        query_idx, vec_ids, scores = results[0]
        thresholds = np.full(len(query_batch.ids), -np.inf)
        for candidate_batch in candidate_vectors.steps(2 * k, CANDIDATES_PER_STEP):
            rows, columns = _prune_candidate_pairs(
                query_batch, candidate_batch, thresholds, metric
            )
            exact_scores = _exact_merits(
                query_batch, candidate_batch, rows, columns, metric
            )
            is_self_match = exclude_own_id & (
                query_batch.ids[rows] == candidate_batch.ids[columns]
            )
            keep_mask = (exact_scores >= thresholds[rows]) & ~is_self_match
            query_idx = np.concatenate([query_idx, rows[keep_mask]])
            vec_ids = np.concatenate([vec_ids, candidate_batch.ids[columns[keep_mask]]])
            scores = np.concatenate([scores, exact_scores[keep_mask]])

            order = np.lexsort((vec_ids, -scores, query_idx))
            rank = concat_ranges(0, np.bincount(query_idx))
            kth, top_k = order[rank == k - 1], order[rank < k]
            thresholds[query_idx[kth]] = scores[kth]
            query_idx = query_idx[top_k]
            vec_ids = vec_ids[top_k]
            scores = scores[top_k]
        results.append(
            (
                query_batch.ids[query_idx],
                vec_ids,
                scores if metric == "inner_product" else -scores,
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _prune_candidate_pairs(
    queries: _Vectors, candidates: _Vectors, thresholds: np.ndarray, metric: Metric
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose upper bound meets the threshold at every level.

    Thresholds are inner products or negated squared distances, so higher is always better.
    """
    norm_sums = queries.squared_norms[:, None] + candidates.squared_norms
    min_product = (
        thresholds[:, None]
        if metric == "inner_product"
        else (thresholds[:, None] + norm_sums) / 2
    )
    cutoff = min_product - ROUNDING_ALLOWANCE * norm_sums
    levels = list(zip(queries.levels, candidates.levels))
    pair_mask = np.ones(cutoff.shape, bool)
    while levels and np.count_nonzero(pair_mask) > SPARSE_SHARE * pair_mask.size:
        left, right = levels.pop(0)
        pair_mask &= left @ right.T >= cutoff
    rows, columns = np.divmod(np.flatnonzero(pair_mask), pair_mask.shape[1])
    for left, right in levels:
        bounds = [
            np.einsum("ij,ij->i", *pair)
            for pair in _gather_pairs(left, right, rows, columns)
        ]
        keep_mask = np.concatenate(bounds) >= cutoff[rows, columns]
        rows, columns = rows[keep_mask], columns[keep_mask]
    return rows, columns


def _exact_merits(
    queries: _Vectors,
    candidates: _Vectors,
    rows: np.ndarray,
    columns: np.ndarray,
    metric: Metric,
) -> np.ndarray:
    def score_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if metric == "squared_distance":
            left, right = left - right, right - left
        return np.einsum("ij,ij->i", left, right)

    pairs = _gather_pairs(queries.values, candidates.values, rows, columns)
    score_bound = 4 * (queries.squared_norms.max() + candidates.squared_norms.max())
    if queries.values.dtype.kind == "f" or score_bound < _LARGEST_LONG:
        return np.concatenate([score_pairs(left, right) for left, right in pairs])
    unclipped = [
        score_pairs(left.astype(object), right.astype(object)) for left, right in pairs
    ]
    return (
        np.concatenate(unclipped).clip(-_LARGEST_LONG, _LARGEST_LONG).astype(np.int64)
    )


def _gather_pairs(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the vector pairs in chunks that fit the CPU cache. Always yields at least one chunk."""
    chunk_size = max(1, COMPONENTS_PER_GATHER // left.shape[1])
    for start in range(0, max(len(rows), 1), chunk_size):
        chunk = slice(start, start + chunk_size)
        yield left.take(rows[chunk], axis=0), right.take(columns[chunk], axis=0)


def _replicate_blocks(
    rows: DataFrame,
    number: str,
    hash_axis: tuple[str, int],
    replica_axis: tuple[str, int],
) -> DataFrame:
    """Hash each valid vector into a block and replicate it for every block of the other side."""
    vector = F.col("embedding").cast(f"array<{number}>")
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return rows.filter(F.col("vec_id").isNotNull() & is_finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vector.alias("embedding"),
        F.pmod(F.xxhash64("vec_id"), F.lit(hash_axis[1]))
        .cast("int")
        .alias(hash_axis[0]),
        F.explode(F.sequence(F.lit(0), F.lit(replica_axis[1] - 1))).alias(
            replica_axis[0]
        ),
    )
