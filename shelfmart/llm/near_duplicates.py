"""Near-duplicate detection with HyperMinHash.

A single pass sketches every text, and documents with identical shingle sets are deduplicated. LSH
banding over the sketch registers then generates candidates. Those whose estimated similarity could
reach the threshold form candidate clusters, and only the texts in these clusters are read again,
to verify links against the full shingle sets.

Thousands of texts may share a bucket or cluster without being linked, such as pages generated from
the same template. To avoid comparing all pairs, these oversized groups are first partitioned by
their rare shingles, which loses no links.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm import hyperminhash
from shelfmart.llm.arrays import to_binary_array, lengths_to_bounds, flatten_bytes, mix
from shelfmart.llm.components import connected_components
from shelfmart.llm.expressions import utf8
from shelfmart.llm.group_linking import LinkResult, link_within_groups
from shelfmart.llm.hyperminhash import BUCKETS, REGISTER
from shelfmart.llm.identity import filter_by_id, with_unique_key
from shelfmart.llm.rare_shingles import cluster_by_rare_shingles
from shelfmart.llm.shingles import intersection_sizes, shingle_sets
from shelfmart.llm.workers import Batches, map_batches, portions
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.scratch import materialize

BAND_MISS_RATE = 1e-5
ALLOWED_STANDARD_ERRORS = 6
SHINGLES_PER_TILE = 1 << 19
# Above this limit, replicating a group to every tile of its unmatched members costs more than
# ranking its shingles.
MAX_STRAY_CHUNKS = 8

_SKETCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "registers": pa.binary(),
    }
)


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    documents_per_tile: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked if their shingle sets (``words`` words per shingle) have a Jaccard
    similarity of at least ``threshold``, interpreted as an exact decimal. ``component_id`` is the
    smallest id in the connected component, and that document is kept. There are no false
    positives, and the false negative rate for pairs exactly at the threshold is at most about
    :data:`BAND_MISS_RATE`.

    Texts that are null or contain no words are never linked. Neither are rows with a null id,
    which get a null component and are kept. Duplicate rows each get the same result. Other columns
    are ignored, and empty input returns no rows.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError("words must be positive and the threshold in (0, 1]")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), utf8().alias("payload")
    )
    sketches = materialize(
        map_batches(texts, partial(_sketch_batches, words), _SKETCHES), "sketches"
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    distinct_sets = sketches.filter(is_linkable).groupBy(
        "digest", "n_shingles", "registers"
    )
    distinct_sets = materialize(
        distinct_sets.agg(F.min("doc_id").alias("id")), "distinct-sets"
    )

    min_load = F.lit(1 / documents_per_tile)
    buckets = materialize(
        _find_lsh_candidate_groups(distinct_sets, threshold), "buckets"
    )
    bucket_members = buckets.withColumns(
        {"load": min_load, "centrality": F.bitwise_not("id")}
    )
    min_estimate = threshold - ALLOWED_STANDARD_ERRORS * hyperminhash.standard_error(
        threshold
    )
    registers = distinct_sets.select("id", F.col("registers").alias("payload"))
    candidate_mask_fn = partial(_estimated_similarity_mask, min_estimate)
    estimated = link_within_groups(
        bucket_members, registers, candidate_mask_fn, MAX_STRAY_CHUNKS
    )

    # Use total bucket size as centrality: an original shares the bands most of its copies retain.
    centrality = buckets.groupBy("id").agg(F.sum("size").alias("centrality"))
    load = F.least(
        F.greatest(F.col("n_shingles") / SHINGLES_PER_TILE, min_load), F.lit(1.0)
    )
    members = centrality.join(distinct_sets.select("id", load.alias("load")), "id")
    exact_threshold = Fraction(threshold).limit_denominator()
    components = _verify_components(estimated, members, texts, words, exact_threshold)

    digest_map = distinct_sets.join(components, "id", "left")
    digest_map = digest_map.select(
        "digest", F.coalesce("component", "id").alias("component")
    )
    labeled = join_lookups(
        sketches.drop("registers"), Lookup(digest_map, ["digest"]), row_id="doc_id"
    )
    component = F.when(is_linkable, F.col("component")).otherwise(F.col("doc_id"))
    is_kept = component.eqNullSafe(F.col("doc_id")).alias("kept")
    return labeled.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the first document in each near-duplicate group, preserving all columns.

    Repeated rows are deduplicated like any other duplicate, and null ids sort first. Texts with
    no words are always kept.
    """
    keyed = with_unique_key(docs)
    texts = keyed.select(F.col("key").alias("doc_id"), "row.text")
    duplicate_ids = (
        find_near_duplicate_groups(texts, words, threshold)
        .filter("NOT kept")
        .select("doc_id")
    )
    return filter_by_id(keyed, "key", duplicate_ids, "anti").select("row.*")


def _sketch_batches(words: int, batches: Batches) -> Batches:
    """Yield batches with the size, 128-bit digest and sketch of each text's shingle set."""
    for batch in portions(batches, "payload"):
        hashes, sizes = shingle_sets(batch["payload"], words)
        prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(hashes), np.cumsum(
            mix(hashes)
        )
        offsets = np.arange(len(batch) + 1)
        digests = to_binary_array(
            np.diff(prefix_sums[lengths_to_bounds(sizes)], axis=0).ravel(), 2 * offsets
        )
        registers = to_binary_array(
            hyperminhash.compute_sketches(hashes, sizes).ravel(), BUCKETS * offsets
        )
        yield pa.record_batch([batch["id"], sizes, digests, registers], _SKETCHES)


def _find_lsh_candidate_groups(distinct_sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``group``, ``size`` and ``id`` for shingle sets that share an LSH band.

    The group key is a hash of its member ids, so a group that matches on several bands is compared
    only once.
    """
    band_length = hyperminhash.registers_per_band(threshold, BAND_MISS_RATE)
    band_bytes = band_length * REGISTER.itemsize
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(BUCKETS // band_length)
    ]
    bands = distinct_sets.select("id", F.explode(F.array(band_keys)).alias("band"))
    band_groups = bands.groupBy("band").agg(
        F.bit_xor(F.xxhash64("id")).alias("group"), F.count("*").alias("size")
    )
    shared_bands = Lookup(
        materialize(band_groups.filter("size > 1"), "shared-bands"), ["band"]
    )
    return (
        join_lookups(bands, shared_bands, how="inner", row_id="id")
        .drop("band")
        .distinct()
    )


def _verify_components(
    estimated: LinkResult,
    members: DataFrame,
    texts: DataFrame,
    words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the connected components of links verified against the full shingle sets.

    Links are checked within both candidate clusters and oversized groups.
    """

    def verify_links(
        clusters: DataFrame, max_stray_chunks: float = math.inf
    ) -> LinkResult:
        cluster_members = clusters.withColumnRenamed("component", "group").join(
            members, "id"
        )
        return link_within_groups(
            materialize(cluster_members, "families"),
            materialize(
                filter_by_id(texts, "id", clusters.select("id")), "family-texts"
            ),
            partial(_exact_similarity_mask, words, threshold),
            max_stray_chunks,
        )

    verified = verify_links(estimated.components, MAX_STRAY_CHUNKS)
    oversized_ids = [
        result.crowd for result in (estimated, verified) if result.crowd is not None
    ]
    if not oversized_ids:
        return verified.components
    oversized_texts = filter_by_id(
        texts, "id", reduce(DataFrame.union, oversized_ids).distinct()
    )
    verified_oversized = verify_links(
        cluster_by_rare_shingles(oversized_texts, words, threshold)
    )
    return connected_components(
        verified.components.union(verified_oversized.components)
    )


def _estimated_similarity_mask(least_estimate: float, sketches: pa.Array) -> np.ndarray:
    registers = flatten_bytes(sketches)[0].view(REGISTER).reshape(-1, BUCKETS)
    return hyperminhash.estimate_pairwise_jaccard(registers) >= least_estimate


def _exact_similarity_mask(
    words: int, threshold: Fraction, texts: pa.Array
) -> np.ndarray:
    hashes, sizes = shingle_sets(texts, words)
    overlap = intersection_sizes(hashes, sizes)
    return threshold.denominator * overlap >= threshold.numerator * (
        sizes[:, None] + sizes - overlap
    )
