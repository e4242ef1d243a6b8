"""Build sets of 64-bit word shingle hashes and compute their pairwise intersection sizes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from shelfmart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    flatten_bytes,
    mix,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hash_spans,
)
from shelfmart.llm.workers import portions

CELLS_PER_PRODUCT = 1 << 21

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the size of each set.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    batches = portions([pa.record_batch({"text": texts})], "text")
    sets, sizes = zip(
        *(_build_shingle_sets(batch["text"], shingle_size) for batch in batches)
    )
    return np.concatenate(sets), np.concatenate(sizes)


def intersection_sizes(sets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by blockwise multiplication of the incidence matrix."""
    order = np.argsort(sets, kind="stable")
    is_first = run_start_mask(sets[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    row_idx = parent_indices(sizes)[order[is_shared]]
    col_idx = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    block_width = max(1, CELLS_PER_PRODUCT // len(sizes))
    block_starts = np.flatnonzero(run_start_mask(col_idx // block_width))
    for start, end in pairwise([*block_starts, len(col_idx)]):
        block_cols = col_idx[start:end] - col_idx[start]
        incidence = np.zeros((len(sizes), block_cols[-1] + 1), np.float32)
        incidence[row_idx[start:end], block_cols] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_bounds = _hash_words(*flatten_bytes(texts))
    word_counts = np.diff(word_bounds)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    first_word = concat_ranges(word_bounds[:-1], shingle_counts)
    text_end = np.repeat(word_bounds[1:], shingle_counts)
    shingles = np.zeros(len(first_word), np.uint64)
    for word_idx in (first_word + offset for offset in range(shingle_size)):
        shingles = mix(shingles + GOLDEN_RATIO_64) + hashes.take(
            word_idx, mode="clip"
        ) * (word_idx < text_end)

    for start, end in pairwise(lengths_to_bounds(shingle_counts).tolist()):
        shingles[start:end].sort()
    text_idx = parent_indices(shingle_counts)
    is_first = run_start_mask(shingles, text_idx)
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the bounds of each text within that array."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    hashes = hash_spans(_ASCII_LOWER[data], starts, inclusive_ends + 1 - starts)
    return hashes, np.searchsorted(starts, bounds)
