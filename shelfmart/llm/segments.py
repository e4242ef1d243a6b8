"""Split texts into overlapping segments so that identical windows share a segment anchor.

A window is any substring of a given length. Its anchor is its minimizer (Roberts et al., 2004):
the smallest hash among its n-grams of one third that length. Adjacent windows usually share an
anchor, and a run of such windows forms a segment. Every window belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfmart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    sliding_uint64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hash_spans,
)

WINDOWS_PER_STEP = 1 << 16


class Segments(NamedTuple):
    """Parallel arrays of segment anchors, content hashes, text indices, starts and window counts.

    Only a ``periodic`` segment, in which the anchor recurs, can contain the same window twice.
    """

    anchor: np.ndarray
    digest: np.ndarray
    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray


def split_into_segments(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> Iterator[Segments]:
    """Yield the segments of concatenated texts in chunks of bounded size."""
    ngram_size = max(1, window // 3)
    max_windows = window - ngram_size + 1
    forced_splits = np.concatenate([bounds, bounds - window + 1])
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_STEP + window - 1]
        ngram_hashes = _hash_ngrams(chunk, ngram_size)
        anchors = _sliding_minimum(ngram_hashes, max_windows)
        is_split = run_start_mask(anchors)
        is_split[
            forced_splits[
                (forced_splits >= chunk_start)
                & (forced_splits < chunk_start + len(is_split))
            ]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_split)
        sizes = np.diff(starts, append=len(is_split))
        text_idx = np.searchsorted(bounds, chunk_start + starts, "right") - 1
        within_text = chunk_start + starts + window <= bounds[text_idx + 1]

        # Periodic text can keep the same anchor indefinitely, so split long runs further.
        segment_counts = -(-sizes // max_windows) * within_text
        run_idx = parent_indices(segment_counts)
        offsets = max_windows * concat_ranges(0, segment_counts)
        starts = starts[run_idx] + offsets
        sizes = np.minimum(sizes[run_idx] - offsets, max_windows)
        digests = hash_spans(chunk, starts, sizes + window - 1)
        anchor_hits = np.flatnonzero(ngram_hashes[max_windows - 1 :] == anchors)
        periodic = np.searchsorted(anchor_hits, starts + 1) < np.searchsorted(
            anchor_hits, starts + sizes
        )
        starts_in_text = chunk_start + starts - bounds[text_idx[run_idx]]
        yield Segments(
            anchors[starts], digests, text_idx[run_idx], starts_in_text, sizes, periodic
        )


def _hash_ngrams(data: np.ndarray, length: int) -> np.ndarray:
    covered = min(length, 8)
    hashes = mix(
        sliding_uint64(data)[: len(data) - covered + 1] << np.uint64(64 - 8 * covered)
    )
    while step := min(covered, length - covered):
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * covered)) + hashes[step:]
        )
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    covered = 1
    while step := min(covered, length - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
