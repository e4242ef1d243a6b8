"""HyperMinHash sketches (Yu and Weber, 2020): MinHash with the memory footprint of HyperLogLog.

The top bits of a hash select a bucket. Each bucket stores its minimum hash in a compact
floating-point format: the number of leading zeros, and the bits after the leading one. Each
register takes two bytes instead of eight.
"""

from __future__ import annotations

import math

import numpy as np

from shelfmart.llm.arrays import mix, parent_indices, run_start_mask

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER = np.dtype("<u2")

_DOUBLE_BITS = 53
_ZERO_COUNTS = 1 << (8 * REGISTER.itemsize - MANTISSA_BITS)
_COMPARISONS_PER_STEP = 1 << 21
# Row n holds the nth bucket to probe when filling each empty bucket. All sets use the same order.
_DENSIFICATION_ORDER = (
    mix(np.arange(BUCKETS**2, dtype=np.uint64))
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
)


def compute_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute one row of registers per ascending set of hashes; empty sets yield all zeros.

    Small sets leave buckets empty, which would make entire bands match spuriously. Densification
    (Shrivastava, 2017) fills each empty bucket from a non-empty one, keeping the estimate unbiased.
    """
    row = parent_indices(sizes)
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)
    is_min = run_start_mask(row, bucket)
    remaining_bits = (hashes[is_min] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _DOUBLE_BITS
    )
    fraction, bit_length = np.frexp(np.maximum(remaining_bits, 1).astype(float))
    leading_zeros = _DOUBLE_BITS - bit_length
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    raw_registers = np.zeros((len(sizes), BUCKETS), REGISTER)
    raw_registers[row[is_min], bucket[is_min]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa

    registers = raw_registers.copy()
    row, bucket = np.nonzero((raw_registers == 0) & (sizes > 0)[:, None])
    for source_buckets in _DENSIFICATION_ORDER:
        if not len(row):
            break
        fill_values = registers[row, bucket] = raw_registers[
            row, source_buckets[bucket]
        ]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    return registers


def estimate_pairwise_jaccard(registers: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of each pair of sketches, correcting for collisions.

    Two different minima collide if they have the same leading-zero count and mantissa. The
    collision probability is derived from the two sketches' distributions of leading-zero counts.
    """
    count = len(registers)
    match_counts = np.empty((count, count))
    step = max(1, _COMPARISONS_PER_STEP // registers.size)
    for start in range(0, count, step):
        matches = np.packbits(
            registers[start : start + step, None] == registers, axis=2
        )
        match_counts[start : start + step] = np.bitwise_count(
            matches.view(np.uint64)
        ).sum(axis=2)

    bins = np.arange(count)[:, None] * _ZERO_COUNTS + (registers >> MANTISSA_BITS)
    histograms = (
        np.bincount(bins.ravel(), minlength=count * _ZERO_COUNTS).reshape(count, -1)
        / BUCKETS
    )
    collision_prob = histograms @ histograms.T / (1 << MANTISSA_BITS)
    return (match_counts / BUCKETS - collision_prob) / (1 - collision_prob)


def registers_per_band(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band size that meets ``miss_rate`` at this similarity, or else 1."""
    band_sizes = range(1, BUCKETS + 1)
    valid_sizes = (
        n for n in band_sizes if (1 - similarity**n) ** (BUCKETS // n) <= miss_rate
    )
    return max(valid_sizes, default=1)


def standard_error(similarity: float) -> float:
    """Return the standard error of the Jaccard estimate at the given similarity."""
    return math.sqrt(similarity * (1 - similarity) / BUCKETS)
