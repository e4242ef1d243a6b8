"""Tests for suffix arrays and repeat removal against naive sorting and a brute-force scan."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.llm import queries
from shelfmart.llm.arrays import flatten_bytes
from shelfmart.llm.repeats import drop_repeated_passages, remove_repeats
from shelfmart.llm.segments import split_into_segments
from shelfmart.llm.suffix_array import lcp_array, suffix_array, suffix_lengths
from shelfmart.llm.tables import DOCUMENTS
from shelfmart.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    brute_force_remove_repeats,
    with_conflicting_columns,
)

PIECES = st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abababab", b"a" * 9])
STRINGS = st.lists(st.lists(PIECES, max_size=14).map(b"".join), max_size=6)


@settings(deadline=None, max_examples=300)
@given(STRINGS, st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_naive_sort(strings, max_lcp):
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    expected_order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    data, offsets = flatten_bytes(pa.array(strings, pa.binary()))
    order = suffix_array(data, suffix_lengths(offsets))
    assert order.tolist() == expected_order

    sorted_suffixes = [b"", *sorted(suffixes)]
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert (
        lcp_array(data, suffix_lengths(offsets), order, max_lcp).tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(STRINGS, st.integers(1, 30))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    strings, window
):
    positions, anchors = [], {}
    for batch in split_into_segments(
        *flatten_bytes(pa.array(strings, pa.binary())), window
    ):
        for anchor, _, text_index, start, count, is_periodic in zip(
            *map(np.ndarray.tolist, batch)
        ):
            positions += [
                (text_index, offset) for offset in range(start, start + count)
            ]
            windows = {
                strings[text_index][offset : offset + window]
                for offset in range(start, start + count)
            }
            assert all(
                anchors.setdefault(content, anchor) == anchor for content in windows
            )
            assert is_periodic or len(windows) == count
    window_counts = enumerate(len(string) - window + 1 for string in strings)
    assert positions == [
        (text_index, offset)
        for text_index, num_windows in window_counts
        for offset in range(num_windows)
    ]


def repetitive_texts() -> list[str | None]:
    original = random_text(1, 200)
    passage = random_text(2, 60, "да")
    line = random_text(3, 10)
    return [
        original,
        None,
        "",
        original,
        *(replace_random_words(original, 4, seed) for seed in range(12)),
        *(
            f"{random_text(100 + seed, 20)} {passage} {random_text(400 + seed % 90, 20)}"
            for seed in range(220)
        ),
        *(
            f"{random_text(700 + seed % 70, 5)} {line} {random_text(900 + seed % 3, 9)}"
            for seed in range(200)
        ),
        "a" * 100,
        "a" * 101,
        "xy" * 3000,
        "pqr" * 40,
        random_text(4, 30_000) + original[:300] + random_text(4, 9_000),
        original[:99],
        original[:100],
        original[50:100],
        original[100:150],
    ]


@pytest.mark.parametrize(
    ("window", "segments_per_array"), [(100, 2048), (100, 3), (17, 40)]
)
def test_remove_repeats_matches_brute_force(
    shuffling_spark, window, segments_per_array
):
    texts = repetitive_texts()
    docs_df = documents(
        shuffling_spark,
        reversed([(3 * index - 9, text) for index, text in enumerate(texts)]),
    )
    result_rows = remove_repeats(
        docs_df, window, segments_per_array=segments_per_array
    ).collect()
    actual = [(row.kept, list(map(tuple, row.spans))) for row in sorted(result_rows)]
    assert actual == brute_force_remove_repeats(texts, window)


def test_repeated_passages_query_matches_brute_force(spark, medium_tables):
    docs_df = read_table(spark, medium_tables, DOCUMENTS)
    doc_ids, texts = zip(*sorted(docs_df.select("doc_id", "text").collect()))
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (kept_bytes, spans) in zip(
            doc_ids, texts, brute_force_remove_repeats(texts, 100)
        )
        for size in [len(text.encode())]
    ]
    assert (
        sorted(map(tuple, queries.repeated_passages(spark, medium_tables).collect()))
        == expected
    )


def test_preserves_valid_utf8_and_drops_only_documents_that_become_blank(spark):
    passage = random_text(5, 40)
    rows = [
        (None, f"é{passage}é", "ka", "s"),
        (2, f"ĩ{passage}è", "ka", None),
        (3, f" {passage}\n"),
        (4, None),
        (5, ""),
        (6, random_text(6, 40)),
        (6, random_text(6, 40)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = drop_repeated_passages(docs_df)
    assert result_df.dtypes == docs_df.dtypes
    result_rows = result_df.orderBy("doc_id").collect()
    assert [(row.doc_id, row.text, row.n_chars) for row in result_rows] == [
        (None, rows[0][1], len(passage) + 2),
        (2, "ĩè", 2),
        (4, None, None),
        (5, "", 0),
        (6, random_text(6, 40), len(random_text(6, 40))),
    ]
    assert {(row.kept, row.spans, row.key) for row in result_rows} == {
        ("kept", "spans", "key")
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
