"""Tests that shards are evenly sized and preserve the overall source distribution."""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfmart.llm import queries
from shelfmart.llm.expressions import uniform
from shelfmart.llm.sharding import assign_shards, write_shards
from shelfmart.llm.tables import DOCUMENTS
from shelfmart.sources.tables import read_table
from tests.llm.corpus import documents, uses_python_worker, with_conflicting_columns

SOURCES = ["hot"] * 12 + ["warm"] * 5 + [None, None, "rare"]
ROWS = [
    (key, "x", None, SOURCES[key % 20] if key < 900 else f"one{key}")
    for key in range(1_003)
]


def assert_balanced(assignments: list, num_shards: int) -> None:
    sizes = Counter(row.shard for row in assignments)
    assert {
        sizes[shard] - len(assignments) // num_shards for shard in range(num_shards)
    } <= {0, 1}
    positions = sorted((row.shard, row.slot) for row in assignments)
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


def test_shard_order_matches_sort_by_fractional_rank(shuffling_spark):
    docs = documents(shuffling_spark, ROWS)
    random_draws = docs.select(
        uniform(3, "doc_id"), "doc_id", "source", uniform(3, "source")
    ).collect()
    source_counts = Counter(row.source for row in random_draws)
    ranks = Counter()
    fractional_ranks = {}
    for _, doc_id, source, offset in sorted(random_draws):
        fractional_ranks[doc_id] = (ranks[source] + offset) / source_counts[source]
        ranks[source] += 1

    sharded_df = assign_shards(docs.repartition(5), shards=7, seed=3)
    assignments = sharded_df.orderBy("shard", "slot").collect()
    assert [row.doc_id for row in assignments] == sorted(
        fractional_ranks, key=fractional_ranks.get
    )
    assert_balanced(assignments, 7)
    assert not uses_python_worker(sharded_df)


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, "twin", None, "a")] * 9 + [(2, "")]]
)
def test_preserves_columns_for_empty_null_and_duplicate_input(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    assignments = assign_shards(docs, shards=4).collect()
    assert_balanced(assignments, 4)
    assert Counter(row[:2] for row in assignments) == Counter(row[:2] for row in rows)
    assert all((row.rank, row.payload) == ("rank", "payload") for row in assignments)


def test_output_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS), 2), str(tmp_path / "shards"), 200
    )
    (file,) = (tmp_path / "shards" / "shard=1" / "part=1").glob("*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(200, 400))


def test_query_stratifies_shards_by_source(spark, medium_tables):
    docs = read_table(spark, medium_tables, DOCUMENTS).collect()
    assignments = queries.stratified_shards(spark, medium_tables).collect()
    assert_balanced(assignments, 16)
    texts = {row.doc_id: row.text.encode() for row in docs}
    digests = {
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row[:3] for row in assignments} == digests
    counts = Counter((row.source, row.shard) for row in assignments)
    for source, total in Counter(row.source for row in docs).items():
        assert all(abs(counts[source, shard] - total / 16) < 2 for shard in range(16))
