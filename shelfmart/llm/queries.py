"""Queries that run the corpus operators with production settings on a directory of tables.

Each query processes full tables and reports sizes and digests in place of texts, tokens or files.
The ``<QUERY>_SQL`` constants hold equivalent DuckDB queries that the tests use as a reference.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.archive_reader import read_packages, resolve_revisits
from shelfmart.llm.archive_writer import write_packages
from shelfmart.llm.expressions import assign_fold, utf8
from shelfmart.llm.languages import identify_languages, train_language_models
from shelfmart.llm.mixing import mix_sources
from shelfmart.llm.near_duplicates import find_near_duplicate_groups
from shelfmart.llm.packing import pack_documents
from shelfmart.llm.repeats import remove_repeats
from shelfmart.llm.sharding import assign_shards
from shelfmart.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from shelfmart.llm.toxicity import train_toxicity_model, score_toxicity
from shelfmart.llm.vector_search import find_nearest_neighbors
from shelfmart.scratch import new_scratch_path
from shelfmart.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for every 20th vector, excluding itself.

    Components are quantized to floor(64x) so that scores are exact integers.
    """

    def quantize(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(64 * x.cast("double")))

    embeddings_df = read_table(spark, data_dir, EMBEDDINGS)
    quantized_df = embeddings_df.withColumn(
        "embedding", F.transform("embedding", quantize)
    )
    return find_nearest_neighbors(
        quantized_df.filter("vec_id % 20 = 0"), quantized_df, k=20
    )


EXACT_TOP_K_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, training on four of five label folds."""
    docs_df = read_table(spark, data_dir, DOCUMENTS)
    is_held_out = assign_fold("doc_id", 5) == 0
    model = train_toxicity_model(
        docs_df, read_table(spark, data_dir, LABELS).filter(~is_held_out)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "terms",
        "neighbours",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, DOCUMENTS), words=3, threshold=0.85
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in ZIP packages, then read them back and summarize each record."""
    archive_path = new_scratch_path(spark, "packages")
    write_packages(read_table(spark, data_dir, PAGES), archive_path)
    page_id = F.col("fields")["warc-page-id"].cast("long").alias("page_id")
    content = F.struct(
        page_id,
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    return resolve_revisits(read_packages(spark, archive_path), content).select(
        page_id,
        "content.payload_bytes",
        "content.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("content.page_id")).alias(
            "refers_to"
        ),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
), marked AS (
    SELECT *, payload_bytes >= 100 AND page_id > first_id AS revisit FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(revisit, 'revisit', 'response') AS record_type,
       if(revisit, first_id, NULL) AS refers_to
FROM marked
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and summarize each document's removed and retained text."""
    deduplicated_df = remove_repeats(read_table(spark, data_dir, DOCUMENTS), window=100)
    zero = F.lit(0).cast("long")
    removed_bytes = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return deduplicated_df.select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a mixture that weights each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, DOCUMENTS))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training sequences of up to 2,048 tokens, with a checksum in place of token ids."""
    return pack_with_default_tokenizer(read_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_id",
    )


def pack_with_default_tokenizer(docs_df: DataFrame) -> DataFrame:
    """Pack documents with the byte-level tokenizer in the local ``TOKENIZER_DIR`` directory."""
    tokenizer_path = os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return pack_documents(docs_df, f"file://{tokenizer_path}", END_OF_DOCUMENT)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three folds and holding out the fourth."""
    docs_df = read_table(spark, data_dir, DOCUMENTS).withColumn(
        "held_out", assign_fold("doc_id", 4) == 2
    )
    predictions_df = identify_languages(
        docs_df, train_language_models(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by row count and source mix."""
    digests_df = read_table(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        (F.octet_length(utf8()).cast("long") + 1).alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        "source",
    )
    return assign_shards(digests_df, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
