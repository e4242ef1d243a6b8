"""Tests that each stage's output propagates to the training sequences, including edge cases."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfmart.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)


def test_stages_drop_invalid_and_duplicate_documents_and_keep_clean_ones(spark):
    clean_texts = {
        doc_id: random_text(doc_id, 150, "el" if doc_id % 2 else "ka")
        for doc_id in range(40)
    }
    passage = random_text(99, 60)
    texts = {
        **clean_texts,
        40: None,
        41: "404 ???",
        42: clean_texts[0],
        43: replace_random_words(clean_texts[2], 1, 0),
        44: f"{random_text(44, 150)}\n{passage}",
        45: f"{passage}\n{random_text(45, 150)}",
        46: passage,
    }
    langs = {
        doc_id: "el" if doc_id in clean_texts and doc_id % 2 else "ka"
        for doc_id in texts
    }
    rows = [(doc_id, text, langs[doc_id], "web") for doc_id, text in texts.items()]
    docs_df = with_conflicting_columns(documents(spark, rows))
    stage_outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        assert docs_df.dtypes == input_dtypes
        stage_outputs[name] = dict(docs_df.select("doc_id", "text").collect())

    assert texts.keys() - stage_outputs["language_id"].keys() == {40, 41}
    assert stage_outputs["language_id"].keys() - stage_outputs["near_dedup"].keys() == {
        42,
        43,
    }
    assert stage_outputs["suffix_array_dedup"] == {
        **clean_texts,
        44: texts[44],
        45: f"\n{random_text(45, 150)}",
    }
    assert stage_outputs["mixing"] == stage_outputs["suffix_array_dedup"]


def test_mixing_schedules_excess_from_dominant_source_last(spark):
    rows = [
        (doc_id, "x" * 2_047, None, "rare" if doc_id < 40 else "hot")
        for doc_id in range(400)
    ]
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, documents(spark, rows), "")
    doc_ids, sources = zip(*mixed_df.select("doc_id", "source").collect())
    assert sorted(doc_ids) == list(range(400))
    counts = Counter(sources[: len(sources) - sources[::-1].index("rare")])
    assert counts == {"rare": 40, "hot": pytest.approx(120, abs=12)}


@pytest.mark.parametrize(
    ("rows", "packed"),
    [
        ([], set()),
        (
            [
                (1, None),
                (2, ""),
                (None, random_text(1, 50)),
                *[(3, random_text(3, 50), "ka")] * 2,
            ],
            {None, 3},
        ),
    ],
    ids=["empty", "odd"],
)
def test_end_to_end_run_packs_each_retained_document_once(
    spark, tmp_path, rows, packed
):
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    first_sequences = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    )
    assert {seq.doc_id for seq in first_sequences} == packed and len(
        first_sequences
    ) == len(packed)
