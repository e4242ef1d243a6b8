"""Split oversized candidate groups into clusters by lossless prefix filtering (Xiao et al., 2008).

Pages from the same template overlap enough for their sketches to collide, although few are near
duplicates. Rare shingles distinguish them. Sort all shingles by descending document frequency. If
two sets share n shingles, the last shared shingle has rank at least n in both. At Jaccard
similarity t, n is at least t times the size of the larger set and 2t / (1 + t) times that of the
smaller. Only shingles that reach these ranks in both sets can therefore link a candidate pair,
which excludes most template shingles.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.arrays import lengths_to_bounds
from shelfmart.llm.components import connected_components
from shelfmart.llm.shingles import shingle_sets
from shelfmart.llm.workers import Batches, map_batches, portions
from shelfmart.operators.joins import Lookup, join_lookups
from shelfmart.scratch import materialize

_SHINGLE_SET_SCHEMA = pa.schema(
    {"id": pa.int64(), "size": pa.int64(), "shingles": pa.list_(pa.int64())}
)


def cluster_by_rare_shingles(
    texts_df: DataFrame, words: int, threshold: Fraction
) -> DataFrame:
    """Return ``id`` and ``component``; any two texts that meet the threshold share a component.

    ``texts_df`` must have ``id`` and ``payload`` columns. Texts omitted from the result have no
    match. To avoid enumerating all pairs, each text is linked to one leader per rare shingle.
    """
    sets_df = materialize(
        map_batches(texts_df, partial(_list_shingles, words), _SHINGLE_SET_SCHEMA),
        "shingle-sets",
    )
    shingles_df = sets_df.select("id", "size", F.explode("shingles").alias("shingle"))
    doc_frequencies_df = (
        shingles_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )

    frequency_window = Window.partitionBy("id").orderBy(F.desc("holders"), "shingle")
    rank = F.dense_rank().over(frequency_window).cast("long")
    ranked_df = _join_by_shingle(
        shingles_df, doc_frequencies_df, "shared-shingles"
    ).withColumn("rank", rank)
    is_leader_candidate = _rank_reaches_fraction(2 * threshold / (1 + threshold)).alias(
        "may_lead"
    )
    rare_shingles_df = ranked_df.filter(_rank_reaches_fraction(threshold)).select(
        "id", "shingle", is_leader_candidate
    )
    rare_shingles_df = materialize(rare_shingles_df, "rare-shingles")

    leaders_df = (
        rare_shingles_df.filter("may_lead")
        .groupBy("shingle")
        .agg(F.min("id").alias("leader"))
    )
    edges_df = _join_by_shingle(rare_shingles_df, leaders_df, "shingle-leaders").select(
        "id", "leader"
    )
    return connected_components(edges_df.distinct())


def _rank_reaches_fraction(fraction: Fraction) -> Column:
    return fraction.denominator * F.col("rank") >= fraction.numerator * F.col("size")


def _join_by_shingle(
    df: DataFrame, lookup_df: DataFrame, scratch_name: str
) -> DataFrame:
    lookup = Lookup(materialize(lookup_df, scratch_name), ["shingle"])
    return join_lookups(df, lookup, how="inner", row_id="id")


def _list_shingles(words: int, batches: Batches) -> Batches:
    for batch in portions(batches, "payload"):
        shingle_hashes, set_sizes = shingle_sets(batch["payload"], words)
        shingles = pa.ListArray.from_arrays(
            lengths_to_bounds(set_sizes), shingle_hashes.view(np.int64)
        )
        yield pa.record_batch([batch["id"], set_sizes, shingles], _SHINGLE_SET_SCHEMA)
