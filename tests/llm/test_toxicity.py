"""Tests for the block-max index against brute force, and toxicity scores on held-out documents."""

from __future__ import annotations

import pickle
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.arrays import lengths_to_bounds
from shelfmart.llm.block_max import BLOCK, BlockMaxIndex, SparseRows
from shelfmart.llm.tables import LABELS
from shelfmart.llm.terms import Terms
from shelfmart.llm.toxicity import train_toxicity_model, score_toxicity
from shelfmart.schemas import create_local_df
from shelfmart.sources.tables import read_table
from tests.llm.corpus import documents, random_text, with_conflicting_columns

# Synthetic insults, made up for these tests.
INSULTS = ("grobble", "snarfish", "blughead", "vexwit", "drosk")


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(
        lengths_to_bounds((matrix > 0).sum(axis=1)),
        matrix.nonzero()[1],
        matrix[matrix > 0],
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)


def comment(doc_id: int) -> str:
    """Generate a deterministic comment that is toxic when the ID is a multiple of four."""
    insults = random.Random(doc_id).choices(INSULTS, k=2) if doc_id % 4 == 0 else []
    return " ".join([random_text(doc_id, 20 + doc_id % 60), *insults])


@pytest.mark.parametrize("examples", [0, 5, 1_000])
def test_index_returns_top_k_by_cosine_and_breaks_ties_by_position(examples):
    rng = np.random.default_rng(examples)
    vectors = normalize_rows(rng.random((600, 40)) * (rng.random((600, 40)) < 0.08))
    indexed = vectors[rng.integers(0, 300, examples)]
    positions, scores = BlockMaxIndex(to_sparse_rows(indexed), 40).search(
        to_sparse_rows(vectors), 6
    )
    for cosines, actual, actual_scores in zip(
        (vectors @ indexed.T).round(12), positions, scores
    ):
        expected = [
            idx for idx in np.argsort(-cosines, kind="stable")[:6] if cosines[idx] > 0
        ]
        assert actual.tolist() == expected + [-1] * (6 - len(expected))
        assert actual_scores[: len(expected)] == pytest.approx(cosines[expected])


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    topics = np.eye(20).repeat(BLOCK, axis=0) + 0.1
    index = BlockMaxIndex(to_sparse_rows(normalize_rows(topics)), 20)
    scored_blocks = []
    score_fn = index._scores
    monkeypatch.setattr(
        index, "_scores", lambda *args: scored_blocks.extend(args[1]) or score_fn(*args)
    )
    index.search(to_sparse_rows(normalize_rows(topics[[7 * BLOCK]])), 3)
    assert scored_blocks == [7]


def test_serialized_index_stays_small_with_many_rare_terms():
    vectors = SparseRows(np.arange(20_001), np.arange(20_000), np.ones(20_000))
    assert len(pickle.dumps(BlockMaxIndex(vectors, 20_000))) < 2_000_000


def test_terms_include_words_stems_and_one_out_of_vocabulary_bucket():
    terms = Terms(pa.array(["„ÄRGER“, ärgerlich... so so!", "", " ?! "]))
    assert set(terms.distinct().tolist()) >= {
        "ärger",
        "ärgerlich",
        "ärge*",
        "ärger*",
        "so",
    }
    counts = terms.counts(pa.array(["ärge*", "ärger"]))
    assert [part.tolist() for part in counts] == [[0, 3, 3, 3], [0, 1, 2], [2, 1, 2]]


def test_scores_unlabelled_documents_with_supporting_terms_and_neighbours(
    shuffling_spark,
):
    long_text = f"{random_text(1, 50_000)} {' '.join(INSULTS * 20)}"
    edge_cases = [
        (401, None),
        (402, ""),
        (403, "?!"),
        (404, long_text),
        (None, comment(8)),
    ]
    rows = [(doc_id, comment(doc_id)) for doc_id in (*range(400), 8)] + edge_cases
    docs = with_conflicting_columns(documents(shuffling_spark, rows))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)] + [
        (301, None),
        (999, 1),
        (None, 1),
    ]
    model = train_toxicity_model(
        docs, create_local_df(shuffling_spark, labels, LABELS.columns), 5, 200
    )
    assert len(model.doc_ids) == 200
    doc_frequency = sum(INSULTS[0] in (text or "") for _, text in rows)
    idf = model.idf[model.vocabulary.tolist().index(INSULTS[0])]
    assert idf == pytest.approx(1 + np.log((1 + len(rows)) / (1 + doc_frequency)))

    predictions = score_toxicity(docs, model).collect()
    assert len(predictions) == len(rows)
    assert len({(row.text, row.score) for row in predictions}) == len(
        {text for _, text in rows}
    )
    for row in predictions:
        insults = set(INSULTS) & set((row.text or "").split())
        assert row.predicted == bool(insults) and abs(row.score - row.predicted) < 0.2
        assert insults <= set(row.terms) and row.key == "key"
        assert len(row.neighbours) == (0 if row.doc_id in (401, 402, 403) else 5)
        assert all(
            neighbour.toxic == (neighbour.doc_id % 4 == 0)
            for neighbour in row.neighbours
        )


def test_model_learns_every_insult_in_large_vocabulary(spark):
    # 512 synthetic insults, each with two unique stems.
    insults = [f"z{''.join(letters)}wit" for letters in product("bcdfghjl", repeat=3)]
    suffixes = insults * 8 + [""] * 12_000
    rows = [
        (doc_id, f"{random_text(doc_id, 8)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    labels = [(doc_id, int(bool(suffix))) for doc_id, suffix in enumerate(suffixes)]
    model = train_toxicity_model(
        documents(spark, rows), create_local_df(spark, labels, LABELS.columns)
    )
    unseen_texts = pa.array(
        [f"{random_text(99_999, 8)} {suffix}" for suffix in ("", *insults)]
    )
    clean_prediction, *toxic_predictions = (
        model.judge(unseen_texts).field("predicted").tolist()
    )
    assert (clean_prediction, sum(toxic_predictions)) == (0, len(insults))
    assert set(insults) <= set(model.vocabulary.tolist())


def test_model_without_labels_predicts_non_toxic_and_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(empty_df, create_local_df(spark, [], LABELS.columns))
    assert score_toxicity(empty_df, model).collect() == []
    assert (
        score_toxicity(documents(spark, [(1, comment(0))]), model).first().predicted
        == 0
    )


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, medium_tables):
    scored_df = queries.toxicity_scores(spark, medium_tables).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, medium_tables, LABELS), "doc_id")
    error = F.col("score") - F.col("toxic")
    is_correct = (F.col("predicted") == F.col("toxic")).cast("int")
    accuracy, bias, mse, variance = labelled_df.agg(
        F.avg(is_correct), F.avg(error), F.avg(error**2), F.var_pop("toxic")
    ).first()
    assert accuracy > 0.93 and abs(bias) < 0.05 and mse < 0.6 * variance
