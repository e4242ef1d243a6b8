"""From raw documents to training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
but the last preserve the input columns. Each stage's output is materialized as Parquet, so losing
an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py --tables /data/tables --output /data/sequences
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfmart.llm.languages import filter_by_language_score, train_language_models
from shelfmart.llm.mixing import mix_documents
from shelfmart.llm.near_duplicates import drop_near_duplicates
from shelfmart.llm.queries import pack_with_default_tokenizer
from shelfmart.llm.repeats import drop_repeated_passages
from shelfmart.llm.tables import DOCUMENTS
from shelfmart.scratch import materialize, scratch_scope
from shelfmart.session import build_session
from shelfmart.sources import files
from shelfmart.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language models on the document labels and assign each document its predicted language.

    Drops documents whose text is null, contains no letters or has no clear language match.
    """
    return filter_by_language_score(docs, train_language_models(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingle similarity >= 0.8).

    Exact duplicate rows also form a cluster. Texts with no words are never clustered and are kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of at least 100 bytes and drop documents left blank.

    Documents whose text was already null or empty are kept.
    """
    return drop_repeated_passages(docs, window=100)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until all are exhausted.

    Each document appears once, in interleaved order; an exhausted source's share is redistributed.
    A null source is treated as its own source, and null text is sized as empty text.
    """
    return mix_documents(docs, temperature=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into sequences with power-of-two lengths up to 2,048.

    Null or empty text produces only the end-of-document token.
    """
    return pack_with_default_tokenizer(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training sequences."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline as a job that writes the sequences to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    files.require_empty_folder(spark, args.output)
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
