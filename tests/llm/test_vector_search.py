"""Tests for top-k vector search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from shelfmart.llm import queries, vector_search
from shelfmart.llm.vector_search import (
    find_nearest_neighbors,
    search_block,
    segment_statistics,
)
from shelfmart.schemas import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.sql_comparison import assert_matches_sql


def make_embeddings_df(spark, rows, element_type="long"):
    return create_local_df(
        spark, rows, {"vec_id": "long", "embedding": f"array<{element_type}>"}
    )


def brute_force_knn(vectors: np.ndarray, query_ids, k: int, metric: str) -> list[tuple]:
    expected = []
    for query_id in query_ids:
        products = vectors @ vectors[query_id]
        distances = ((vectors - vectors[query_id]) ** 2).sum(axis=1)
        scores, sign = (products, -1) if metric == "inner_product" else (distances, 1)
        top_k = [
            vec_id
            for vec_id in np.argsort(sign * scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize("dimensions", [1, 7, 64, 100])
def test_segment_statistics_lower_bound_distance_at_every_level(dimensions):
    vectors = np.random.default_rng(0).normal(size=(200, dimensions))
    distances = ((vectors - vectors[0]) ** 2).sum(axis=1)
    for level in segment_statistics(vectors):
        assert (((level - level[0]) ** 2).sum(axis=1) <= distances + 1e-9).all()


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
def test_prunes_most_smooth_vectors_before_exact_scoring(monkeypatch, metric):
    vectors = np.random.default_rng(1).integers(-9, 10, (6_000, 128)).cumsum(axis=1)
    scored_counts = []
    exact_score_fn = vector_search._exact_merits

    def scoring_spy(*args):
        scored_counts.append(len(args[2]))
        return exact_score_fn(*args)

    monkeypatch.setattr(vector_search, "_exact_merits", scoring_spy)
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    actual = search_block(table[:50], table, 5, metric, exclude_own_id=True).to_pylist()
    expected = brute_force_knn(vectors, range(50), 5, metric)
    assert [tuple(row.values()) for row in actual] == [
        (row[0], *row[2:]) for row in expected
    ]
    assert sum(scored_counts) < 0.03 * 50 * len(vectors)


@pytest.mark.parametrize(
    ("metric", "number"), [("inner_product", "long"), ("squared_distance", "double")]
)
def test_block_search_is_exact_with_ties_and_many_duplicates(
    shuffling_spark, metric, number
):
    vectors = np.random.default_rng(2).integers(-2, 3, (600, 9))
    vectors[::3] = vectors[0]
    df = with_conflicting_columns(
        make_embeddings_df(shuffling_spark, enumerate(vectors.tolist()), number)
    )
    result_df = find_nearest_neighbors(
        df.filter("vec_id % 2 = 0"), df, 7, metric, rows_per_block=128
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        vectors, range(0, 600, 2), 7, metric
    )


def test_skips_invalid_rows_and_zero_pads_short_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, []),
        (4, [1.0, 1.0]),
        (4, [1.0, 1.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        (5, None),
        (6, [9.0, None]),
        (7, [math.nan]),
        (8, [math.inf]),
    ]
    df = make_embeddings_df(spark, valid_rows + invalid_rows, "double")
    actual = (
        find_nearest_neighbors(df.filter("vec_id IN (1, 6, 7)"), df, 10)
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (1, 1, 2, 3),
        (1, 2, 4, 3),
        (1, 3, 4, 3),
        (1, 4, 3, 0),
    ]
    assert find_nearest_neighbors(df, df.limit(0), 3).collect() == []
    assert find_nearest_neighbors(df.limit(0), df, 3).collect() == []


def test_large_integer_scores_are_exact_up_to_max_long(spark):
    df = make_embeddings_df(
        spark, [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2]), (3, [2**40, 0])]
    )
    actual = (
        find_nearest_neighbors(df.filter("vec_id = 0"), df, 3).orderBy("rank").collect()
    )
    assert [row.score for row in actual] == [2**63 - 1, 2**62 + 2, 2**62 + 1]


def test_query_matches_reference_sql(spark, medium_tables):
    result_df = queries.exact_top_k(spark, medium_tables)
    assert_matches_sql(result_df, medium_tables, queries.EXACT_TOP_K_SQL)
