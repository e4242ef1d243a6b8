"""Tests for HyperMinHash and near-duplicate grouping against brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.llm import group_linking, hyperminhash, near_duplicates, queries
from shelfmart.llm.components import connected_components
from shelfmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfmart.llm.rare_shingles import cluster_by_rare_shingles
from shelfmart.llm.shingles import intersection_sizes, shingle_sets
from shelfmart.llm.tables import DOCUMENTS
from shelfmart.schemas import create_local_df
from shelfmart.sources.tables import read_table
from tests.llm.corpus import (
    brute_force_near_duplicates,
    brute_force_components,
    documents,
    replace_random_words,
    random_text,
    word_shingles,
    with_conflicting_columns,
)

PIECES = st.sampled_from([*"aAbéÉ \t\n\x0b\x1c\xa0\0", "longer-than-eight ", "a b "])
TEXTS = st.lists(st.lists(PIECES, max_size=25).map("".join), min_size=1, max_size=5)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_intersections_match_exact_sets(texts, shingle_size):
    exact_sets = [word_shingles(text, shingle_size) for text in texts]
    overlaps = intersection_sizes(*shingle_sets(pa.array(texts), shingle_size))
    assert overlaps.tolist() == [
        [len(left & right) for right in exact_sets] for left in exact_sets
    ]


@pytest.mark.parametrize("size", [10, 200, 5_000])
@pytest.mark.parametrize("similarity", [0, 0.4, 0.8])
def test_estimates_are_unbiased_for_small_and_large_sets(size, similarity):
    rng = np.random.default_rng(size)
    num_exclusive = round(size * (1 - similarity) / 2)
    estimates = []
    for _ in range(300):
        union = rng.integers(0, 2**64, size, np.uint64)
        hashes = np.concatenate(
            [np.sort(union[num_exclusive:]), np.sort(union[: size - num_exclusive])]
        )
        registers = hyperminhash.compute_sketches(
            hashes, np.array([size - num_exclusive] * 2)
        )
        estimates.append(hyperminhash.estimate_pairwise_jaccard(registers)[0, 1])
    assert registers.all() and registers[0].nbytes == 512
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.008)
    # For disjoint sets, the only error comes from random collisions and is about one register.
    max_std = max(
        1.3 * hyperminhash.standard_error(similarity) + 0.002, 1 / hyperminhash.BUCKETS
    )
    assert np.std(estimates) <= max_std


def test_estimate_corrects_for_random_collisions():
    registers = np.full((2, hyperminhash.BUCKETS), 1 << 10, np.uint16)
    registers[1] += 1
    assert hyperminhash.estimate_pairwise_jaccard(registers)[
        0
    ].tolist() == pytest.approx([1, -1 / 1023])


def test_finds_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *((node, node + 1) for node in range(-20, 130)),
        *((250, leaf) for leaf in range(200, 400)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)),
    ]
    edges_df = create_local_df(
        spark, [*edges, (None, 1)], {"left": "long", "right": "long"}
    )
    edges = [edge for edge in edges if edge[0] != edge[1]]
    expected = brute_force_components({node for edge in edges for node in edge}, edges)
    assert dict(connected_components(edges_df, links_per_task=30).collect()) == expected


@pytest.mark.parametrize("documents_per_tile", [512, 8])
def test_groups_match_brute_force(shuffling_spark, documents_per_tile):
    original = random_text(1, 200)
    unique_words = [f"w{index}" for index in range(22)]
    edit_chain = [random_text(2, 200)]
    for seed in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 4, seed))
    texts = [
        *(replace_random_words(original, 2 + seed % 7, seed) for seed in range(70)),
        *[original, original.upper().replace(" ", "\n")] * 30,
        *edit_chain[::-2],
        *edit_chain[::2],
        *(random_text(seed, 100) for seed in range(10, 30)),
        *(" ".join(unique_words[:count]) for count in (22, 19, 16)),
        random_text(3, 60_000),
        replace_random_words(random_text(3, 60_000), 900, 0),
        *["one", "ONE", "one two", "É", "é", " ", " ", "", None, None],
    ]
    texts_by_id = {7 * index - 50: text for index, text in enumerate(texts)}
    docs_df = with_conflicting_columns(documents(shuffling_spark, texts_by_id.items()))
    actual = find_near_duplicate_groups(docs_df, 3, 0.85, documents_per_tile).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(
        texts_by_id, 3, "0.85"
    )


def template_pages() -> dict[int, str]:
    """Generate pages with 0.71 pairwise similarity, plus near-duplicates of the first ten."""
    pages = {
        doc_id: f"{random_text(0, 150)} {random_text(doc_id, 30)}"
        for doc_id in range(1, 201)
    }
    return pages | {
        -doc_id: replace_random_words(pages[doc_id], 1 + doc_id % 3, doc_id)
        for doc_id in range(1, 11)
    }


def rare_shingle_clusters(spark, rows, shingle_size, threshold) -> dict[int, int]:
    texts_df = documents(spark, rows).selectExpr(
        "doc_id AS id", "binary(text) AS payload"
    )
    return dict(
        cluster_by_rare_shingles(texts_df, shingle_size, Fraction(threshold)).collect()
    )


def test_shared_template_does_not_cluster_pages(spark):
    pages = template_pages()
    clusters = rare_shingle_clusters(
        spark, [*pages.items(), (50, pages[50]), (0, "")], 5, "0.8"
    )
    assert clusters == {doc_id: -abs(doc_id) for doc_id in pages if abs(doc_id) <= 10}


@pytest.mark.parametrize("threshold", ["0.5", "0.8"])
def test_rare_shingle_clustering_has_no_false_negatives_at_threshold(
    shuffling_spark, threshold
):
    texts = {}
    for pair_id, (overlap, left_only, right_only) in enumerate(np.ndindex(17, 5, 5)):
        for side, word_ids in enumerate(
            [range(-left_only, overlap), range(overlap + right_only)]
        ):
            texts[2 * pair_id + side] = " ".join(
                f"p{pair_id}w{word_id}" for word_id in word_ids
            )
    clusters = rare_shingle_clusters(shuffling_spark, texts.items(), 1, threshold)
    for doc_id, _, root_id, _ in brute_force_near_duplicates(texts, 1, threshold):
        assert clusters.get(doc_id, doc_id) == clusters.get(root_id, root_id)


@pytest.mark.parametrize("max_stray_chunks", [0, near_duplicates.MAX_STRAY_CHUNKS])
def test_large_candidate_group_matches_brute_force_without_comparing_all_pairs(
    spark, monkeypatch, max_stray_chunks
):
    original_links_in_tiles = group_linking._links_in_tiles
    tile_counts = []

    def spy_links_in_tiles(members, tiles, payloads, similarity_fn):
        if similarity_fn.func is near_duplicates._exact_similarity_mask:
            tile_counts.extend(
                len(doc_tiles) for (doc_tiles,) in members.select(tiles).collect()
            )
        return original_links_in_tiles(members, tiles, payloads, similarity_fn)

    monkeypatch.setattr(group_linking, "_links_in_tiles", spy_links_in_tiles)
    monkeypatch.setattr(near_duplicates, "MAX_STRAY_CHUNKS", max_stray_chunks)
    pages = template_pages()
    actual = find_near_duplicate_groups(
        documents(spark, pages.items()), documents_per_tile=4
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(pages, 5, "0.8")
    assert sum(tile_counts) < 4 * len(pages)


def test_near_duplicate_query_matches_brute_force(spark, medium_tables):
    texts = dict(
        row[:2] for row in read_table(spark, medium_tables, DOCUMENTS).collect()
    )
    actual = queries.near_duplicate_classes(spark, medium_tables).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(texts, 3, "0.85")


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = random_text(1, 300)
    other_text = random_text(2, 300)
    rows = [
        (5, text),
        (3, replace_random_words(text, 2, 0)),
        (8, other_text),
        (8, other_text),
        (None, "x"),
        (1, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (2, None), (4, "")]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        2,
        3,
        4,
        8,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
