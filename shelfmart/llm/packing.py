"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

A 2,600-token document is split into chunks of 2,048, 512, 32 and 8 tokens: full-length sequences
first, then the binary decomposition of the remainder. Each chunk is its own training sequence, so
there is no padding or cross-document attention. Sequences are bucketed by length, and each bucket
is split into batches with a fixed token count.
"""

from __future__ import annotations

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
)
from shelfmart.llm.expressions import integer_divide, utf8
from shelfmart.llm.tokenizing import shared_encoder
from shelfmart.llm.workers import Batches, map_batches, portions
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.scratch import materialize
from shelfmart.sources import files

BYTES_PER_ENCODING = 2 << 20

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "number": pa.int64(),
    }
)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
    plain_specials: bool = False,
) -> DataFrame:
    """Tokenize every document, append ``end_id`` and return one row per sequence.

    ``ids`` holds ``length`` token ids as little-endian unsigned 32-bit integers, beginning at
    offset ``start`` in a document of ``doc_tokens`` tokens. ``sequence_id`` and ``batch_id`` are
    contiguous and zero-based, longest sequences first. Within a bucket they follow input order,
    which preserves upstream mixing and avoids shuffling token data. Each batch has ``batch_tokens``
    tokens, except the last in each bucket. If ``plain_specials`` is set, special tokens that appear
    literally in a text are encoded as ordinary text.

    A null or empty text produces the single sequence ``[end_id]``. All rows are packed, including
    duplicates and rows with null ids. Other columns are ignored, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1 or batch_tokens % max_length:
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    tokenizer_json = json.dumps(files.read_json(docs_df.sparkSession, tokenizer_file))
    tokenize_and_split = partial(
        _tokenize_and_split, tokenizer_json, plain_specials, end_id, max_length
    )
    texts_df = docs_df.select(F.col("doc_id").cast("long"), utf8().alias("text"))
    tokenized_df = map_batches(texts_df, tokenize_and_split, _PIECE_SCHEMA).withColumn(
        "task", F.spark_partition_id()
    )
    sequences_df = materialize(tokenized_df, "pieces")

    sequences_per_batch = integer_divide(F.lit(batch_tokens), F.col("length"))
    offsets_df = materialize(
        _compute_offsets(sequences_df, sequences_per_batch), "piece-offsets"
    )
    index_in_bucket = F.col("earlier_pieces") + F.col("number")
    return join_lookups(
        sequences_df, Lookup(offsets_df, ["length", "task"]), row_id="number"
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        (F.col("first_sequence") + index_in_bucket).alias("sequence_id"),
        (
            F.col("first_batch") + integer_divide(index_in_bucket, sequences_per_batch)
        ).alias("batch_id"),
    )


def split_into_powers_of_two(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each sequence, longest first within a document."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] &= 1
    return parent_indices(counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(doc_lengths)), counts.ravel()
    )


def _tokenize_and_split(
    definition: str,
    plain_specials: bool,
    end_id: int,
    max_length: int,
    batches: Batches,
) -> Batches:
    """Yield a partition's token sequences, numbered consecutively within each length bucket."""
    encoder = shared_encoder(definition, plain_specials)
    bucket_offsets = np.zeros(max_length.bit_length(), np.int64)
    for batch in portions(batches, "text", BYTES_PER_ENCODING):
        token_ids, doc_bounds = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, doc_bounds[1:], end_id)
        doc_lengths = np.diff(doc_bounds) + 1
        doc_indices, seq_lengths = split_into_powers_of_two(doc_lengths, max_length)
        seq_bounds = lengths_to_bounds(seq_lengths)
        seq_starts = seq_bounds[:-1] - lengths_to_bounds(doc_lengths)[doc_indices]

        bucket_ids = np.bitwise_count(seq_lengths - 1)
        bucket_counts = np.bincount(bucket_ids, minlength=len(bucket_offsets))
        seq_numbers = np.empty_like(seq_lengths)
        seq_numbers[np.argsort(bucket_ids, kind="stable")] = concat_ranges(
            bucket_offsets, bucket_counts
        )
        bucket_offsets += bucket_counts

        doc_ids = batch["doc_id"].take(doc_indices)
        columns = [
            doc_ids,
            seq_starts,
            seq_lengths,
            doc_lengths[doc_indices],
            to_binary_array(token_ids, seq_bounds),
            seq_numbers,
        ]
        yield pa.record_batch(columns, _PIECE_SCHEMA)


def _compute_offsets(sequences_df: DataFrame, sequences_per_batch: Column) -> DataFrame:
    """Compute each bucket's first sequence and batch ids, and each partition's offset within it."""
    counts_df = sequences_df.groupBy("length", "task").agg(F.count("*").alias("pieces"))
    num_sequences = F.col("pieces")
    num_batches = integer_divide(
        num_sequences + sequences_per_batch - 1, sequences_per_batch
    )
    length_window = Window.orderBy(F.desc("length"))
    buckets_df = counts_df.groupBy("length").agg(F.sum(num_sequences).alias("pieces"))
    bucket_offsets_df = buckets_df.select(
        "length",
        (F.sum(num_sequences).over(length_window) - num_sequences).alias(
            "first_sequence"
        ),
        (F.sum(num_batches).over(length_window) - num_batches).alias("first_batch"),
    )
    partition_offset = (
        F.sum(num_sequences).over(Window.partitionBy("length").orderBy("task"))
        - num_sequences
    )
    return counts_df.select(
        "length", "task", partition_offset.alias("earlier_pieces")
    ).join(bucket_offsets_df, "length")
