"""Tests that Pfair schedules keep each source within one block of its share at every slot."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmart.llm import queries
from shelfmart.llm.mixing import (
    mix_documents,
    mix_sources,
    schedule_pfair_cycle,
    compute_slot_quotas,
)
from shelfmart.llm.tables import DOCUMENTS
from shelfmart.sources.tables import read_table
from tests.llm.corpus import documents, with_conflicting_columns


def assert_proportional(sources_by_slot: list, weights: dict) -> None:
    scheduled = Counter()
    for num_slots, source in enumerate(sources_by_slot, 1):
        scheduled[source] += 1
        assert all(
            abs(scheduled[name] - weight * num_slots) < 1
            for name, weight in weights.items()
        )


def assert_proportional_until_exhausted(sources_by_slot: list, weights: dict) -> None:
    """Assert each source stays within one block of its weighted share, capped at its block count."""
    block_counts = Counter(sources_by_slot)
    scheduled = Counter()
    expected = dict.fromkeys(weights, Fraction(0))
    for source in sources_by_slot:
        scheduled[source] += 1
        unallocated = Fraction(1)
        while unallocated:
            active_weights = {
                name: weights[name]
                for name in weights
                if expected[name] < block_counts[name]
            }
            step_limits = [
                (block_counts[name] - expected[name]) / weight
                for name, weight in active_weights.items()
            ]
            step = min(unallocated / sum(active_weights.values()), *step_limits)
            for name, weight in active_weights.items():
                expected[name] += step * weight
                unallocated -= step * weight
        assert all(abs(scheduled[name] - expected[name]) < 1 for name in weights)


def assert_valid_mixture(chunks: list, doc_sizes: dict, block_size: int) -> None:
    """Assert full document coverage and a gapless, proportional schedule that meets deadlines."""
    doc_offsets, block_offsets = Counter(), Counter()
    for chunk in sorted(chunks, key=lambda chunk: (chunk.block, chunk.offset)):
        assert chunk.start == doc_offsets[chunk.doc_id, chunk.epoch]
        assert chunk.offset == block_offsets[chunk.source, chunk.block] < block_size
        doc_offsets[chunk.doc_id, chunk.epoch] += chunk.length
        block_offsets[chunk.source, chunk.block] += chunk.length
    assert {
        doc_id: size for (doc_id, epoch), size in doc_offsets.items() if not epoch
    } == doc_sizes

    mixed_chunks = [chunk for chunk in chunks if chunk.in_mixture]
    assert all(chunk.release <= chunk.slot < chunk.deadline for chunk in mixed_chunks)
    slots, sources = zip(
        *sorted({(chunk.slot, chunk.source) for chunk in mixed_chunks})
    )
    assert slots == tuple(range(len(slots)))
    assert all(chunk.in_mixture == (chunk.weight > 0) for chunk in chunks)
    weights = {
        chunk.source: Fraction(chunk.weight).limit_denominator() for chunk in chunks
    }
    assert_proportional_until_exhausted(sources, weights)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=12))
def test_cycle_meets_deadlines_with_lag_below_one_block(quotas):
    cycle = schedule_pfair_cycle(dict(enumerate(quotas)))
    assert all(entry.release <= entry.slot < entry.deadline for entry in cycle)
    weights = {
        source: Fraction(quota, sum(quotas)) for source, quota in enumerate(quotas)
    }
    assert_proportional([entry.source for entry in cycle] * 2, weights)


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(1, 40)), min_size=1, max_size=12)
)
def test_cycle_stays_proportional_as_sources_are_exhausted(sources):
    quotas, remaining_blocks = (dict(enumerate(column)) for column in zip(*sources))
    cycle = schedule_pfair_cycle(quotas, remaining_blocks)
    assert Counter(entry.source for entry in cycle) == dict(
        enumerate(map(min, sources))
    )
    assert all(entry.release <= entry.slot < entry.deadline for entry in cycle)
    assert_proportional_until_exhausted([entry.source for entry in cycle], quotas)


def test_release_times_throttle_high_weight_source():
    cycle = schedule_pfair_cycle(
        compute_slot_quotas({"a": 0.5, **dict.fromkeys("bcde", 0.125), "f": 0})
    )
    assert "".join(entry.source for entry in cycle) == "abacadae"


@pytest.mark.parametrize("epochs", [1, 3])
def test_mixing_continues_after_a_source_is_exhausted(shuffling_spark, epochs):
    sources = ["web"] * 7 + ["books", None, "unwanted"]
    rows = [
        (doc_id, "é" * (doc_id % 23), None, sources[doc_id % 10])
        for doc_id in range(400)
    ]
    rows += [(400, None, None, "web"), (None, "x" * 5_000, None, "web")]
    weights = {"web": 5, "books": 4, None: 1, "absent": 9}
    docs_df = with_conflicting_columns(documents(shuffling_spark, rows))
    chunks = mix_sources(docs_df, weights, block_size=50, epochs=epochs).collect()

    doc_sizes = {doc_id: len((text or "").encode()) + 1 for doc_id, text, *_ in rows}
    assert_valid_mixture(chunks, doc_sizes, 50)
    normalized_weights = {chunk.source: chunk.weight for chunk in chunks}
    assert normalized_weights == {"web": 0.5, "books": 0.4, None: 0.1, "unwanted": 0}
    books_size = sum(
        chunk.length for chunk in chunks if chunk.in_mixture and chunk.source == "books"
    )
    assert books_size == epochs * sum(
        doc_sizes[doc_id] for doc_id, *_, source in rows if source == "books"
    )


def test_mixed_documents_follow_schedule_order(spark):
    rows = [(index // 2, "text", None, "web") for index in range(30)]
    rows += [(None, None, None, "books")] * 4
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_documents(
        docs_df, F.lit(1), weights={"web": 2, "books": 1}, block_size=1
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert "".join(row.source[0] for row in mixed_df.collect()) == "wbw" * 4 + "w" * 22


@pytest.mark.parametrize("tiny", ["rare", None])
def test_tiny_source_does_not_truncate_other_sources(spark, tiny):
    rows = [
        (doc_id, "x" * 4_000, None, "web" if doc_id % 4 else "books")
        for doc_id in range(400)
    ]
    mixed_df = mix_documents(documents(spark, [*rows, (400, "x" * 2_000, None, tiny)]))
    assert sorted(row.doc_id for row in mixed_df.collect()) == list(range(401))


def test_extra_epochs_maintain_weights_until_all_documents_are_scheduled(spark):
    rows = [
        (doc_id, "text", None, "web" if doc_id < 12 else "books")
        for doc_id in range(14)
    ]
    options = {"weights": {"web": 2, "books": 1}, "block_size": 1, "epochs": 5}
    mixed_rows = mix_documents(documents(spark, rows), F.lit(1), **options).collect()
    assert "".join(row.source[0] for row in mixed_rows) == "wbw" * 6
    assert Counter(row.doc_id for row in mixed_rows) == dict.fromkeys(range(12), 1) | {
        12: 3,
        13: 3,
    }


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        compute_slot_quotas({"a": -1})


def test_source_mixture_query_schedules_every_document(spark, medium_tables):
    docs_df = read_table(spark, medium_tables, DOCUMENTS)
    doc_sizes = dict(docs_df.select("doc_id", F.octet_length("text") + 1).collect())
    assert_valid_mixture(
        queries.source_mixture(spark, medium_tables).collect(), doc_sizes, 8192
    )
