"""Using earlier trees' splits as hints saves passes over the data without changing any tree."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np

from shelfmart.models.trees import grow_tree, sum_leaf_values, get_leaf_indices

BINS = np.random.default_rng(1).integers(0, 8, (3, 2_000))


def make_histogram_spy(targets):
    def compute_histograms(tree, leaves):
        leaf_mask = get_leaf_indices(tree, BINS) == np.array(leaves)[:, None]
        bin_mask = BINS[:, :, None] == np.arange(8)
        return np.einsum(
            "lc,wc,fcb->lwfb", leaf_mask, [np.ones(len(targets)), targets], bin_mask
        )

    return Mock(wraps=compute_histograms)


def test_tree_with_same_splits_as_previous_tree_needs_one_pass():
    previous_splits, pass_counts = {}, []
    for scale in (1.0, 0.5):
        histogram_spy = make_histogram_spy(scale * (BINS[0] * BINS[1] + BINS[2]))
        grow_tree(histogram_spy, 5, 5, previous_splits)
        pass_counts.append(histogram_spy.call_count)
    assert pass_counts == [5, 1]


def test_split_hints_do_not_change_the_tree():
    previous_splits = {}
    rng = np.random.default_rng(2)
    for noise in (1, 3, 30, 300, 3):
        histogram_spy = make_histogram_spy(
            BINS[0] * BINS[1] + rng.integers(0, noise, 2_000)
        )
        hinted_tree, baseline_tree = (
            grow_tree(histogram_spy, 5, 5, splits) for splits in (previous_splits, {})
        )
        assert len(hinted_tree) == len(baseline_tree)
        assert np.array_equal(
            sum_leaf_values([hinted_tree], BINS), sum_leaf_values([baseline_tree], BINS)
        )
