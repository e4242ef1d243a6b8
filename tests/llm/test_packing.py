"""Tests that token IDs match the reference tokenizer and that sequence packing is lossless."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmart.llm import queries, tokenizing
from shelfmart.llm.packing import split_into_powers_of_two, pack_documents
from shelfmart.llm.tables import DOCUMENTS
from shelfmart.llm.tokenizing import Encoder
from shelfmart.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    random_text,
    tokenizer_path,
    with_conflicting_columns,
)

UNICODE_SPACES = "\x85\xa0\u1680\u2003\u2028\u205f\u3000"
PIECES = [
    *"as1.'-éß×Ωж中\N{BOOKS} \n\t\r\x1c\0",
    *UNICODE_SPACES,
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=30).map("".join), max_size=4
)


@cache
def both_tokenizers(name: str = queries.TOKENIZER_FILE, plain_specials: bool = False):
    reference = Tokenizer.from_file(str(tokenizer_path(name)))
    reference.encode_special_tokens = plain_specials
    return reference, Encoder(tokenizer_path(name).read_text(), plain_specials)


def assert_same_ids(texts: list[str], reference: Tokenizer, encoder: Encoder) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()).cast(pa.binary()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def document_token_ids(text: str | None) -> list[int]:
    return [*both_tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, max_examples=600)
@given(TEXTS, st.booleans())
def test_cached_word_encoding_matches_reference_tokenizer(texts, plain_specials):
    assert_same_ids(texts, *both_tokenizers(plain_specials=plain_specials))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    assert_same_ids(["It's a  Test.", ""], *both_tokenizers("word_bpe_49k.json"))


def test_word_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 500)
    encoder = Encoder(tokenizer_path().read_text())
    for seed in range(40):
        assert_same_ids([random_text(seed, 40)], both_tokenizers()[0], encoder)
    assert encoder._words.total_values_length < 1_000


def test_splits_into_full_sequences_then_powers_of_two():
    doc_indices, lengths = split_into_powers_of_two(
        np.array([1, 2048, 4096 + 552]), 2048
    )
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 2, 2]
    assert lengths.tolist() == [1, 2048, 2048, 2048, 512, 32, 8]


def test_packing_is_lossless_and_batches_sequences_by_length(shuffling_spark):
    rows = [(doc_id, random_text(doc_id, 7 * doc_id)) for doc_id in range(40)]
    rows += [(40, None), (41, random_text(41, 30_000)), (None, "no id"), rows[3]]
    docs_df = with_conflicting_columns(documents(shuffling_spark, rows)).repartition(3)
    packed_df = pack_documents(
        docs_df, str(tokenizer_path()), 1, max_length=64, batch_tokens=256
    )
    sequences = packed_df.orderBy("sequence_id").collect()

    actual = Counter(
        (seq.doc_id, seq.doc_tokens, position, token)
        for seq in sequences
        for position, token in enumerate(
            np.frombuffer(seq.ids, "<u4").tolist(), seq.start
        )
    )
    tokenized_docs = [(doc_id, document_token_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in tokenized_docs
        for indexed_token in enumerate(ids)
    )

    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))
    assert all(len(seq.ids) == 4 * seq.length for seq in sequences)
    batch_sizes = Counter((seq.batch_id, seq.length) for seq in sequences)
    assert [batch_id for batch_id, _ in batch_sizes] == list(range(len(batch_sizes)))
    last_batch_ids = {length: batch_id for batch_id, length in batch_sizes}
    assert list(last_batch_ids) == [64, 32, 16, 8, 4, 2, 1]
    assert all(
        n * length == 256 or batch_id == last_batch_ids[length]
        for (batch_id, length), n in batch_sizes.items()
    )


def test_packed_sequences_query_checksums_match_reference_ids(spark, small_tables):
    docs = read_table(spark, small_tables, DOCUMENTS).collect()
    token_ids = {
        row.doc_id: np.array(document_token_ids(row.text), "<u4") for row in docs
    }
    sequences = queries.packed_sequences(spark, small_tables).collect()
    assert sum(seq.length for seq in sequences) == sum(map(len, token_ids.values()))
    for seq in sequences:
        assert seq.ids_crc32 == zlib.crc32(
            token_ids[seq.doc_id][seq.start :][: seq.length]
        )


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark):
    assert queries.pack_with_default_tokenizer(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), str(tokenizer_path()), 1, max_length=100)
