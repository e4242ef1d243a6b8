"""Tests for Order MinHash accuracy against a brute-force reference and sensitivity to edits."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfmart.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
)
from shelfmart.schemas import create_local_df
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    uses_python_worker,
    with_conflicting_columns,
)


def compute_similarities(
    spark, hasher: OrderMinHash, pairs: list[tuple]
) -> list[float]:
    pairs_df = create_local_df(spark, pairs, {"left": "string", "right": "string"})
    signatures_df = pairs_df.select(
        *(hasher.signature(name).alias(name) for name in pairs_df.columns)
    )
    return [
        value
        for (value,) in signatures_df.select(
            signature_similarity("left", "right")
        ).collect()
    ]


def ordered_pair_match_probability(left: str, right: str) -> float:
    """Return the probability that two random word occurrences are in both texts in the same order."""

    def index_occurrences(text: str) -> dict[tuple[str, int], int]:
        counts, positions = Counter(), {}
        for position, word in enumerate(text.split()):
            positions[word, counts[word]] = position
            counts[word] += 1
        return positions

    a = index_occurrences(left)
    b = index_occurrences(right)
    shared = a.keys() & b.keys()
    union_size = len(a.keys() | b.keys())
    concordant_pairs = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x in shared for y in shared if x != y
    )
    return concordant_pairs / (union_size * (union_size - 1))


def test_similarity_approximates_exact_match_probability(spark):
    words = random_text(1, 120).split()
    text = " ".join(words)
    variants = [
        replace_random_words(text, 20, 0),
        " ".join(words[60:] + words[:60]),
        " ".join(reversed(words)),
        " ".join(words + words),
    ]
    pairs = [(text, variant) for variant in variants]
    trials = [
        compute_similarities(spark, OrderMinHash(k=1, seed=seed), pairs)
        for seed in range(8)
    ]
    means = [sum(values) / len(values) for values in zip(*trials)]
    assert means == pytest.approx(
        [ordered_pair_match_probability(*pair) for pair in pairs], abs=0.08
    )


def test_similarity_decreases_with_edits_and_long_text_truncation(spark):
    text = random_text(2, 600)
    long_text = random_text(3, 40_000)
    pairs = [
        (text, replace_random_words(text, num_edits, 0))
        for num_edits in (0, 10, 60, 200, 600)
    ]
    *edit_scores, truncation_score = compute_similarities(
        spark, OrderMinHash(), [*pairs, (long_text, long_text[:140_000])]
    )
    assert edit_scores == sorted(set(edit_scores), reverse=True) and edit_scores[
        ::4
    ] == [1, 0]
    assert 0.1 < truncation_score < 0.45


def test_character_tokens_support_text_without_spaces(spark):
    text = random_text(4, 100, "да").replace(" ", "")
    (similarity,) = compute_similarities(
        spark, OrderMinHash(k=5, token=CHARACTER_PATTERN), [(text, text[:-20])]
    )
    assert 0.8 < similarity < 1


def test_fingerprints_edge_case_rows_without_python_worker(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "one"),
        (4, "one"),
        (4, "one"),
        (5, "one two"),
    ]
    signatures_df = fingerprint_documents(
        with_conflicting_columns(documents(spark, rows))
    )
    fingerprints = [
        value
        for (value,) in signatures_df.select(signature_to_hex("signature")).collect()
    ]
    assert [fingerprints.index(value) for value in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        3,
        6,
    ]
    assert {len(value) for value in fingerprints} == {8 * OrderMinHash.entries}
    assert not uses_python_worker(signatures_df)
    assert fingerprint_documents(documents(spark, [])).collect() == []
