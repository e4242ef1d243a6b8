"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only S-type suffixes (smaller than their successors) are sorted by comparing bytes. L-type suffixes
(larger than their successors) are placed by induced sorting: a left-to-right scan has already
placed the successor and can append the suffix to the bucket of its first byte.

The input is a concatenation of many short strings. A suffix ends where its string ends.
"""

from __future__ import annotations

import numpy as np

from shelfmart.llm.arrays import (
    lengths_to_bounds,
    sliding_uint64,
    concat_ranges,
    run_start_mask,
)

KEY_BYTES = 7

_HIGH_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(8)], np.uint64
)
_BYTE_STEPS = np.array([1 << 8 * count for count in range(8)], np.uint64)


def suffix_lengths(bounds: np.ndarray) -> np.ndarray:
    """Return the number of bytes from each position to the end of its string."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def suffix_array(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return all positions sorted by suffix, breaking ties by position."""
    is_s_type = _s_type_mask(data, lengths)
    sorted_s_type = _radix_sort_suffixes(data, lengths, np.flatnonzero(is_s_type))

    # Within a bucket, L-type suffixes precede S-type suffixes.
    bucket_bounds = lengths_to_bounds(np.bincount(data, minlength=256))
    s_type_counts = np.bincount(data[is_s_type], minlength=256)
    order = np.empty(len(data), np.int64)
    order[concat_ranges(bucket_bounds[1:] - s_type_counts, s_type_counts)] = (
        sorted_s_type
    )
    bucket_heads = bucket_bounds[:-1].copy()

    def append_to_buckets(suffixes: np.ndarray) -> None:
        first_bytes = data[suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(bucket_heads, counts)] = suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    prev_byte = np.roll(np.where(lengths == 1, -1, data.astype(np.int16)), 1)
    append_to_buckets(np.flatnonzero(lengths == 1))
    for byte in np.flatnonzero(np.diff(bucket_bounds)):
        cursor = bucket_bounds[byte]
        while cursor < bucket_heads[byte]:
            placed = order[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            append_to_buckets(placed[prev_byte[placed] >= byte] - 1)
        placed = order[cursor : bucket_bounds[byte + 1]]
        append_to_buckets(placed[prev_byte[placed] > byte] - 1)
    return order


def lcp_array(
    data: np.ndarray, lengths: np.ndarray, order: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``order``, up to ``limit``."""
    words = sliding_uint64(data, ">")
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(np.minimum(lengths[order[:-1]], lengths[order[1:]]), limit)
    pending, depth = np.arange(1, len(order)), 0
    while len(pending):
        diff_bits = words[order[pending - 1] + depth] ^ words[order[pending] + depth]
        differs = diff_bits != 0
        equal_bytes = 8 - np.searchsorted(_BYTE_STEPS, diff_bits[differs], "right")
        lcp[pending[differs]] = np.minimum(lcp[pending[differs]], depth + equal_bytes)
        depth += 8
        pending = pending[lcp[pending] > depth]
    return lcp


def _s_type_mask(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. The byte after a run of equal bytes sets the run's type."""
    next_byte = np.roll(data, -1)
    run_ends = np.flatnonzero((data != next_byte) | (lengths == 1))
    is_ascending = (data < next_byte) & (lengths > 1)
    return np.repeat(is_ascending[run_ends], np.diff(run_ends, prepend=-1))


def _radix_sort_suffixes(
    data: np.ndarray, lengths: np.ndarray, suffixes: np.ndarray
) -> np.ndarray:
    """Sort suffixes with an MSD radix sort, reading further bytes only for those still tied.

    Each sort key is the next :data:`KEY_BYTES` bytes followed by how many of them the suffix has.
    """
    words = sliding_uint64(data, ">")
    order = np.empty_like(suffixes)
    ranks = np.arange(len(suffixes))
    is_group_start, depth = ranks == 0, 0
    while len(ranks):
        key_lengths = np.minimum(lengths[suffixes] - depth, KEY_BYTES)
        keys = words[suffixes + depth] & _HIGH_BYTE_MASKS[
            key_lengths
        ] | key_lengths.astype(np.uint64)
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        sorted_idx = unsorted_idx[
            np.lexsort((keys[unsorted_idx], group_ids[unsorted_idx]))
        ]
        suffixes[unsorted_idx], keys[unsorted_idx] = (
            suffixes[sorted_idx],
            keys[sorted_idx],
        )

        is_group_start |= run_start_mask(keys)
        is_resolved = (is_group_start & np.roll(is_group_start, -1)) | (
            keys & np.uint64(0xFF) < KEY_BYTES
        )
        order[ranks[is_resolved]] = suffixes[is_resolved]
        tied_idx = np.flatnonzero(~is_resolved)
        suffixes = suffixes[tied_idx]
        ranks = ranks[tied_idx]
        is_group_start = is_group_start[tied_idx]
        depth += KEY_BYTES
    return order
