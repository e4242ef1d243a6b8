"""Exact top-k inner product search over sparse vectors using a block-max inverted index.

The indexed vectors are split into blocks, and the index stores each term's maximum weight per
block (Ding and Suel, 2011). These maxima give an upper bound on a query's score in a block. A query
scans blocks in descending bound order and stops once no remaining block can change its top k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shelfmart.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges

BLOCK = 64
QUERIES_PER_STEP = 256
SCORE_BITS = 36
POSITION_BITS = 24

_LAST_POSITION = (1 << POSITION_BITS) - 1


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: row i spans ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of terms in each row."""
        return np.diff(self.bounds)

    def take(self, rows: np.ndarray) -> SparseRows:
        """Return the rows at the given indices, in that order."""
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        entries = concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            lengths_to_bounds(sizes), self.terms[entries], self.values[entries]
        )


class BlockMaxIndex:
    """An inverted index of vectors with non-negative weights and a norm of at most 1."""

    def __init__(self, vectors: SparseRows, terms: int) -> None:
        if len(vectors.sizes) > _LAST_POSITION:
            raise ValueError(f"an index holds at most {_LAST_POSITION} vectors")
        self._blocks = max(1, -(-len(vectors.sizes) // BLOCK))
        block_ids, offsets = np.divmod(parent_indices(vectors.sizes), BLOCK)
        cells = vectors.terms.astype(np.int64) * self._blocks + block_ids
        order = np.argsort(cells, kind="stable")
        self._places = offsets[order].astype(np.uint8)
        self._weights = vectors.values[order]
        self._cells = cells[order]
        # Store only (term, block) cells that have postings, so rare terms use little memory.
        unique_cells, starts = np.unique(self._cells, return_index=True)
        term_ids, block_ids = np.divmod(unique_cells, self._blocks)
        maxima = np.maximum.reduceat(self._weights, starts)
        self._maxima = SparseRows(
            lengths_to_bounds(np.bincount(term_ids, minlength=terms)), block_ids, maxima
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k positions and scores, breaking ties by lowest position.

        Scores are rounded to :data:`SCORE_BITS` fractional bits. Vectors that share no term with
        the query are excluded, and results are padded with position -1 and score 0.
        """
        num_queries = len(queries.sizes)
        top_keys = np.empty((num_queries, k), np.int64)
        for start in range(0, num_queries, QUERIES_PER_STEP):
            rows = np.arange(start, min(start + QUERIES_PER_STEP, num_queries))
            top_keys[rows] = self._best_keys(queries.take(rows), k)
        scores = (top_keys >> POSITION_BITS) / (1 << SCORE_BITS)
        return (
            np.where(scores > 0, _LAST_POSITION - (top_keys & _LAST_POSITION), -1),
            scores,
        )

    def _best_keys(self, queries: SparseRows, k: int) -> np.ndarray:
        """Return the top-k ranking keys, scoring one block per active query in each iteration."""
        upper_bounds = np.zeros((len(queries.sizes), self._blocks))
        for term_offset in range(queries.sizes.max()):
            rows = np.flatnonzero(queries.sizes > term_offset)
            entries = queries.bounds[rows] + term_offset
            maxima = self._maxima.take(queries.terms[entries])
            parents = parent_indices(maxima.sizes)
            upper_bounds[rows[parents], maxima.terms] += (
                queries.values[entries][parents] * maxima.values
            )
        sorted_bound_keys = np.sort(
            _ranking_keys(upper_bounds, BLOCK * np.arange(self._blocks)), axis=1
        )

        top_keys = np.full((len(upper_bounds), k), _LAST_POSITION, np.int64)
        active = np.arange(len(upper_bounds))
        for bound_keys in sorted_bound_keys.T[::-1]:
            active = active[bound_keys[active] > top_keys[active, -1]]
            if not len(active):
                break
            block_starts = _LAST_POSITION - (bound_keys[active] & _LAST_POSITION)
            scores = self._scores(queries.take(active), block_starts // BLOCK)
            candidates = _ranking_keys(scores, block_starts[:, None] + np.arange(BLOCK))
            top_keys[active] = np.sort(
                np.hstack([top_keys[active], candidates]), axis=1
            )[:, : -k - 1 : -1]
        return top_keys

    def _scores(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's exact scores within its block from the postings of its terms."""
        query_ids = parent_indices(queries.sizes)
        cells = queries.terms.astype(np.int64) * self._blocks + block_ids[query_ids]
        starts = np.searchsorted(self._cells, cells)
        sizes = np.searchsorted(self._cells, cells, "right") - starts
        postings = concat_ranges(starts, sizes)
        products = np.repeat(queries.values, sizes) * self._weights[postings]
        score_indices = np.repeat(BLOCK * query_ids, sizes) + self._places[postings]
        return np.bincount(score_indices, products, BLOCK * len(block_ids)).reshape(
            -1, BLOCK
        )


def _ranking_keys(scores: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Build integer sort keys that are larger for higher scores, then for lower positions."""
    quantized = np.rint(scores * (1 << SCORE_BITS)).astype(np.int64)
    return quantized << POSITION_BITS | (_LAST_POSITION - positions)
