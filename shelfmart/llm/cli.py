"""Run a corpus operator on Parquet input and write to a new folder. Exits with 1 on failure."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.archive_reader import read_packages, resolve_revisits
from shelfmart.llm.archive_writer import write_packages
from shelfmart.llm.fingerprints import fingerprint_documents
from shelfmart.llm.languages import identify_languages, train_language_models
from shelfmart.llm.mixing import mix_documents
from shelfmart.llm.near_duplicates import drop_near_duplicates
from shelfmart.llm.packing import pack_documents
from shelfmart.llm.repeats import drop_repeated_passages
from shelfmart.llm.sharding import assign_shards, write_shards
from shelfmart.llm.toxicity import train_toxicity_model, score_toxicity
from shelfmart.llm.vector_search import find_nearest_neighbors
from shelfmart.scratch import scratch_scope
from shelfmart.session import build_session
from shelfmart.sources import files

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]

# Option definitions shared by all jobs. Options without a default are required.
OPTIONS = {
    "input": {
        "help": "Parquet table, or for read-archives a package or a folder of them"
    },
    "output": {"help": "new folder for the result"},
    "queries": {"help": "Parquet table of vec_id and embedding"},
    "k": {"type": int, "default": 20, "help": "results per query"},
    "metric": {
        "choices": ("inner_product", "squared_distance"),
        "default": "inner_product",
    },
    "labels": {"help": "Parquet table of doc_id and toxic"},
    "words": {"type": int, "default": 5, "help": "words per shingle"},
    "threshold": {
        "type": float,
        "default": 0.8,
        "help": "least Jaccard similarity of a link",
    },
    "window": {
        "type": int,
        "default": 100,
        "help": "bytes of the shortest repeat that goes",
    },
    "weights": {
        "type": json.loads,
        "default": None,
        "help": "JSON object from source to weight",
    },
    "epochs": {"type": int, "default": 1, "help": "most passes through a source"},
    "tokenizer": {"help": "JSON file of a tokenizer"},
    "end-id": {"type": int, "help": "token id that ends every document"},
    "max-length": {
        "type": int,
        "default": 2048,
        "help": "tokens of the longest sequence",
    },
    "shards": {"type": int, "help": "number of shards"},
    "seed": {"type": int, "default": 0},
}

JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def job(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a function as the job ``name``. Any DataFrame it returns is written as output."""

    def register(job_fn: Job) -> Job:
        JOBS[name] = (job_fn, ("input", "output", *options))
        return job_fn

    return register


@job("write-archives")
def _write_archives(spark: SparkSession, args: Arguments) -> None:
    """Archive web pages as WARC records in ZIP packages."""
    write_packages(spark.read.parquet(args.input), args.output)


@job("read-archives")
def _read_archives(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read ZIP-packaged web archives and resolve revisit records to their payloads."""
    return resolve_revisits(read_packages(spark, args.input), F.col("payload"))


@job("identify-languages")
def _identify_languages(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict each document's language using models trained on the labelled documents."""
    docs = spark.read.parquet(args.input)
    return identify_languages(docs, train_language_models(docs))


@job("score-toxicity", "labels")
def _score_toxicity(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score each document's toxicity from its nearest labelled examples."""
    docs = spark.read.parquet(args.input)
    return score_toxicity(
        docs, train_toxicity_model(docs, spark.read.parquet(args.labels))
    )


@job("fingerprint")
def _fingerprint(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute every document's Order MinHash signature."""
    return fingerprint_documents(spark.read.parquet(args.input)).select(
        "doc_id", "signature"
    )


@job("drop-near-duplicates", "words", "threshold")
def _drop_near_duplicates(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(
        spark.read.parquet(args.input), args.words, args.threshold
    )


@job("drop-repeats", "window")
def _drop_repeats(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence."""
    return drop_repeated_passages(spark.read.parquet(args.input), args.window)


@job("mix", "weights", "epochs", "seed")
def _mix(spark: SparkSession, args: Arguments) -> DataFrame:
    """Interleave documents according to the target weight of each source."""
    docs = spark.read.parquet(args.input)
    return mix_documents(docs, weights=args.weights, epochs=args.epochs, seed=args.seed)


@job("pack", "tokenizer", "end-id", "max-length")
def _pack(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tokenize documents into sequences whose lengths are powers of two."""
    docs = spark.read.parquet(args.input)
    return pack_documents(docs, args.tokenizer, args.end_id, args.max_length)


@job("shard", "shards", "seed")
def _shard(spark: SparkSession, args: Arguments) -> None:
    """Write documents to stratified shards that each preserve the corpus mixture."""
    write_shards(
        assign_shards(spark.read.parquet(args.input), args.shards, args.seed),
        args.output,
    )


@job("search", "queries", "k", "metric")
def _search(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the exact k nearest neighbors of each query."""
    queries, vectors = map(spark.read.parquet, (args.queries, args.input))
    return find_nearest_neighbors(queries, vectors, args.k, args.metric)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    parser = argparse.ArgumentParser(prog="shelfmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, (job_fn, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job_fn.__doc__, description=job_fn.__doc__
        )
        for option in options:
            settings = OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in settings, **settings
            )
    args = parser.parse_args(argv)
    job_fn, _ = JOBS[args.job]
    try:
        spark = build_session(f"shelfmart {args.job}")
        files.require_empty_folder(spark, args.output)
        with scratch_scope(spark):
            if (result := job_fn(spark, args)) is not None:
                result.write.parquet(args.output)
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    return 0
