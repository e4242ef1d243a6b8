"""Tests for cross-parsing against substring search and for language ID on held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.llm import queries
from shelfmart.llm.arrays import flatten_bytes
from shelfmart.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_language_models,
    normalize_texts,
)
from shelfmart.llm.suffix_automaton import LANE_BYTES, Lanes, SuffixAutomaton
from shelfmart.llm.tables import DOCUMENTS
from shelfmart.sources.tables import read_table
from tests.llm.corpus import SYLLABLES, documents, random_text, with_conflicting_columns

PIECES = st.sampled_from([b"a", b"b", b"c", b"\0", b"ab" * 150])
STRINGS = st.lists(PIECES, max_size=25).map(b"".join)
FOOTER = "Copyleft by Qux"


def brute_force_phrase_count(text: bytes, sample: bytes) -> int:
    count = 0
    for lane in (
        text[start : start + LANE_BYTES] for start in range(0, len(text), LANE_BYTES)
    ):
        while lane:
            length = 1
            while length < len(lane) and lane[: length + 1] in sample:
                length += 1
            lane, count = lane[length:], count + 1
    return count


@settings(deadline=None)
@given(STRINGS, st.lists(STRINGS, max_size=4))
def test_automaton_counts_greedy_longest_matches(sample, texts):
    automaton = SuffixAutomaton.of(sample)
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    counts = automaton.count_phrases(Lanes.of(data, np.diff(offsets)))
    assert counts.tolist() == [brute_force_phrase_count(text, sample) for text in texts]
    assert len(automaton.edges) <= 3 * len(sample)


def test_normalization_lowercases_and_collapses_non_letters():
    data, lengths = normalize_texts(pa.array(["  Él, 42 „ДА“x", "", "?1", "b\n\n"]))
    assert (data.tobytes().decode(), lengths.tolist()) == ("él да xb ", [10, 0, 0, 2])


@pytest.fixture(scope="module")
def models(shuffling_spark):
    texts = {
        (doc_id, lang): random_text(doc_id, 60, lang)
        for lang in SYLLABLES
        for doc_id in range(40)
    }
    rows = [
        (doc_id, f"{text}\n{FOOTER}", lang) for (doc_id, lang), text in texts.items()
    ]
    mislabelled_duplicates = [
        (doc_id, random_text(0, 60, "el"), "ka") for doc_id in range(200)
    ]
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (3, "text", None)]
    labelled_df = documents(
        shuffling_spark, rows + mislabelled_duplicates + invalid_rows
    )
    return train_language_models(with_conflicting_columns(labelled_df), 30, 60)


def test_training_sample_is_bounded_and_excludes_invalid_rows(models):
    assert list(models) == sorted(SYLLABLES)
    assert models["ka"].text_bytes <= 60 * 129
    assert not any(ord("q") in model.edges[:, 1] for model in models.values())


def test_identifies_unseen_documents_from_full_text(spark, models):
    rows = [
        (doc_id, random_text(doc_id, 12, lang).upper(), lang)
        for lang in SYLLABLES
        for doc_id in (90, 91, 91)
    ]
    rows.append(
        (None, f"{random_text(1, 500, 'ka')} {random_text(2, 80_000, 'el')}", "el")
    )
    rows += [
        (doc_id, text, "und")
        for doc_id, text in enumerate([None, "", "12 ?!", "\u0301"])
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows)), models
    ).collect()
    assert [row.lang_pred for row in predictions] == [lang for *_, lang in rows]
    assert all(
        row.score == 0 if row.lang == "und" else 0.99 < row.score <= 1
        for row in predictions
    )


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    identical_models = dict.fromkeys(["a", "b"], SuffixAutomaton.of(b"same text"))
    docs_df = documents(spark, [(1, "some text")])
    assert identify_languages(docs_df, identical_models).select(
        "lang_pred", "score"
    ).first() == ("a", 0.5)
    assert filter_by_language_score(docs_df, identical_models).collect() == []


def test_filter_sets_predicted_language_and_preserves_columns(spark, models):
    rows = [
        (1, random_text(95, 30)),
        (2, random_text(96, 30, "да"), "ka"),
        (3, None, "ka"),
        (4, "7", "el"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_language_score(docs_df, models)
    assert filtered_df.dtypes == docs_df.dtypes
    actual = filtered_df.select("doc_id", "lang", "score").collect()
    assert actual == [(1, "ka", "score"), (2, "да", "score")]


def test_handles_empty_training_data_and_no_models(spark):
    empty_df = documents(spark, [])
    assert train_language_models(empty_df) == {}
    assert identify_languages(empty_df, {}).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "text")]), {}).first().lang_pred
        == "und"
    )
    assert (
        filter_by_language_score(documents(spark, [(1, "text"), (2, "7")]), {}).count()
        == 1
    )


def test_language_predictions_query_is_accurate_on_held_out_documents(
    spark, medium_tables
):
    predictions_df = queries.language_predictions(spark, medium_tables).filter(
        "held_out"
    )
    eval_rows = predictions_df.join(
        read_table(spark, medium_tables, DOCUMENTS), "doc_id"
    ).collect()
    assert len(eval_rows) > 200
    assert np.mean([row.lang_pred == row.lang for row in eval_rows]) > 0.98
