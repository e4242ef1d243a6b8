"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

A byte is removed if it lies in a window that also occurs earlier in the corpus. A global suffix
array would find these, but would be many times the size of the corpus. Only suffixes that start
with the same window need to be sorted together, and those share an anchor (see ``segments``):

1. Shuffle the anchors and digests of all segments, without the text. A segment with a unique anchor
   cannot match another, and identical segments are deduplicated to their first occurrence.
2. Extract the remaining segments from the texts and partition them by anchor. Each task builds
   suffix arrays over its segments; adjacent suffixes with a long enough common prefix are repeats.
3. Split hot anchors, which have too many segments, across several suffix arrays. The first
   occurrences of windows in each array are then deduplicated across arrays by digest.

Where hashes are compared instead of bytes, both anchor and digest must match (about 120 bits).
"""

from __future__ import annotations

from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.llm.arrays import (
    flatten_bytes,
    parent_indices,
    run_start_mask,
    hash_spans,
)
from shelfmart.llm.expressions import let, integer_divide, utf8
from shelfmart.llm.identity import with_unique_key
from shelfmart.llm.segments import split_into_segments
from shelfmart.llm.suffix_array import lcp_array, suffix_array, suffix_lengths
from shelfmart.llm.workers import Batches, map_batches, portions, rebatch_by_group
from shelfmart.scratch import materialize

BYTES_PER_SCAN = 4 << 20
STEPS_PER_BATCH = 128
HOT_ANCHOR_THRESHOLD = 64

_SPAN_FIELDS = {
    "key": pa.int64(),
    "start": pa.int32(),
    "windows": pa.int32(),
    "repeated": pa.bool_(),
}
_RUN_SCHEMA = pa.schema({"anchor": pa.int64(), "digest": pa.int64(), **_SPAN_FIELDS})
_SEGMENT_SCHEMA = pa.schema(
    [
        *_RUN_SCHEMA,
        ("periodic", pa.bool_()),
        ("crowded", pa.bool_()),
        ("salt", pa.int64()),
    ]
)


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    whole_characters: bool = False,
    segments_per_array: int = 2048,
) -> DataFrame:
    """Remove repeats, replacing ``text`` with ``kept`` (the remaining UTF-8 bytes) and ``spans``.

    A byte is removed if it is covered by a substring of ``window`` bytes that also starts earlier,
    either in a document with a smaller id or in the same document. Matches may overlap, never cross
    documents and are evaluated against the original input. ``spans`` lists the maximal removed
    ranges as ``start`` and ``end``. With ``whole_characters``, partly covered characters are kept.

    Null text is treated as empty. Among duplicate rows, one counts as the first occurrence, and
    null ids sort first. No rows are dropped. Existing ``kept`` or ``spans`` columns are replaced.
    """
    if min(window, segments_per_array) < 1:
        raise ValueError("window and segments_per_array must be positive")
    keyed = with_unique_key(docs.drop("kept", "spans"))
    texts = keyed.select("key", utf8("row.text").alias("text"))
    segments = map_batches(texts, partial(_scan_segments, window), _SEGMENT_SCHEMA)
    candidates = materialize(
        _find_candidate_segments(segments, segments_per_array), "shared-segments"
    )

    # Nothing is materialized after this point, so both joins reuse a single shuffle of the texts.
    unresolved = _with_bytes(candidates.filter("NOT repeated"), texts, window)
    partitioned = unresolved.repartition("array").sortWithinPartitions("array")
    runs = map_batches(
        partitioned, partial(_match_suffixes, window, segments_per_array), _RUN_SCHEMA
    )
    occurrence = F.row_number().over(
        Window.partitionBy("anchor", "digest").orderBy("key", "start")
    )
    runs = runs.withColumn("repeated", F.col("repeated") | (occurrence > 1))

    repeats = (
        runs.select(*_SPAN_FIELDS)
        .union(candidates.select(*_SPAN_FIELDS))
        .filter("repeated")
    )
    spans = F.coalesce("spans", F.array())
    deduplicated = texts.join(_merge_spans(repeats, window), "key", "left").select(
        "key",
        let(
            F.col("text"), lambda text: _remove_spans(text, spans, whole_characters)
        ).alias("kept"),
        spans.alias("spans"),
    )
    metadata = keyed.select("key", F.col("row").dropFields("text").alias("row"))
    return deduplicated.join(metadata, "key").select("row.*", "kept", "spans")


def drop_repeated_passages(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove passages that occur earlier in the corpus, preserving all document columns.

    Texts remain valid UTF-8, and ``n_chars`` is updated if present. A document is dropped if the
    removal leaves only whitespace. Documents with nothing removed are kept, even if null or empty.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    placeholder = F.when(F.col("text").isNotNull(), "")
    packed = packed.withColumn(
        "document", F.col("document").withField("text", placeholder)
    )
    deduplicated = remove_repeats(packed, window, whole_characters=True)

    text = F.when(F.col("document.text").isNotNull(), F.col("kept").cast("string"))
    document = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", F.coalesce(length, "document.n_chars"))
    retained_doc = F.when((F.size("spans") == 0) | text.rlike(r"\S"), F.array(document))
    return deduplicated.select(F.inline(retained_doc))


def find_repeated_windows(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the positions in concatenated strings whose window also occurs earlier."""
    lengths = suffix_lengths(bounds)
    order = suffix_array(data, lengths)
    order = order[lengths[order] >= window]
    is_new_window = lcp_array(data, lengths, order, window) < window
    repeated = lengths >= window
    repeated[np.minimum.reduceat(order, np.flatnonzero(is_new_window))] = False
    return repeated


def _scan_segments(window: int, batches: Batches) -> Batches:
    """Yield all segments, salting in-batch duplicates and hot anchors to reduce skew.

    A duplicate of an earlier segment in the batch is marked ``repeated``. An anchor with many
    distinct segments in the batch is marked ``crowded``. Only its first segment is left unsalted,
    so that the flag reaches the task that handles the anchor.
    """
    for batch in portions(batches, "text", BYTES_PER_SCAN):
        for chunks in batched(
            split_into_segments(*flatten_bytes(batch["text"]), window), STEPS_PER_BATCH
        ):
            anchor, digest, text_idx, start, windows, periodic = map(
                np.concatenate, zip(*chunks)
            )
            anchor = anchor.view(np.int64)
            digest = digest.view(np.int64)
            key = batch["key"].to_numpy()[text_idx]
            order = np.lexsort((key, digest, anchor))
            is_new_anchor = run_start_mask(anchor[order])
            is_new_segment = run_start_mask(anchor[order], digest[order])
            group_ids = np.cumsum(is_new_anchor) - 1
            is_hot = (
                np.bincount(group_ids, is_new_segment)[group_ids] > HOT_ANCHOR_THRESHOLD
            )

            repeated, crowded, salted = flags = np.empty((3, len(order)), bool)
            flags[:, order] = (
                ~is_new_segment,
                is_hot,
                (~is_new_segment | is_hot) & ~is_new_anchor,
            )
            salt = salted * (key[:1] ^ start[:1] ^ digest[:1] | 1)
            columns = [
                anchor,
                digest,
                key,
                start,
                windows,
                repeated,
                periodic,
                crowded,
                salt,
            ]
            yield pa.record_batch(columns, _SEGMENT_SCHEMA)


def _find_candidate_segments(segments: DataFrame, segments_per_array: int) -> DataFrame:
    """Return duplicate segments, plus candidates with their suffix array id in ``array``."""
    anchor_window = Window.partitionBy("anchor", "salt").orderBy(
        "digest", "key", "start"
    )
    running_frame = anchor_window.rowsBetween(Window.unboundedPreceding, 0)
    full_frame = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_digest = F.lag("digest").over(anchor_window)
    next_digest = F.lead("digest").over(anchor_window)
    candidates = (
        segments.withColumns({"before": prev_digest, "after": next_digest})
        .filter(
            "repeated OR periodic OR crowded OR before IS NOT NULL OR after IS NOT NULL"
        )
        .withColumn("repeated", F.expr("repeated OR before <=> digest"))
    )
    distinct_count = F.count_if(~F.col("repeated"))
    bucket = integer_divide(distinct_count.over(running_frame) - 1, segments_per_array)
    is_hot = F.max("crowded").over(full_frame) | (
        distinct_count.over(full_frame) > segments_per_array
    )
    assigned = candidates.select(
        *_SPAN_FIELDS,
        (F.col("periodic") | (distinct_count.over(full_frame) > 1)).alias("contested"),
        F.when(~F.col("repeated"), F.xxhash64("anchor", "salt", bucket)).alias("array"),
        F.when(~F.col("repeated") & is_hot, F.col("anchor")).alias("spread_anchor"),
    )
    return assigned.filter("repeated OR contested OR spread_anchor IS NOT NULL").drop(
        "contested"
    )


def _with_bytes(segments: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    def with_content(text: Column, segment: Column) -> Column:
        content = text.substr(segment["start"] + 1, segment["windows"] + window - 1)
        return segment.withField("content", content).dropFields("windows")

    segment_list = F.collect_list(
        F.struct("array", "spread_anchor", "start", "windows")
    )
    with_text = texts.join(
        segments.groupBy("key").agg(segment_list.alias("wanted")), "key"
    )
    contents = let(
        F.col("text"),
        lambda text: F.transform("wanted", lambda segment: with_content(text, segment)),
    )
    return with_text.select("key", F.inline(contents))


def _match_suffixes(window: int, segments_per_array: int, batches: Batches) -> Batches:
    """Yield runs of repeated windows, plus each first-seen hot-anchor window with its digest."""
    for batch in rebatch_by_group(batches, "array", segments_per_array):
        batch = batch.sort_by([("key", "ascending"), ("start", "ascending")])
        data, bounds = flatten_bytes(batch["content"])
        segment_idx = parent_indices(np.diff(bounds))
        repeated = find_repeated_windows(data, bounds, window)
        is_hot = batch["spread_anchor"].is_valid().to_numpy(False)[segment_idx]
        unresolved = is_hot & ~repeated & (suffix_lengths(bounds) >= window)

        starts = np.flatnonzero(
            run_start_mask(repeated, unresolved, segment_idx) | unresolved
        )
        should_emit = (repeated | unresolved)[starts]
        starts, windows = (
            starts[should_emit],
            np.diff(starts, append=len(data))[should_emit],
        )
        rows = segment_idx[starts]
        is_repeat = repeated[starts]
        key = batch["key"].to_numpy()[rows]
        # Known repeats need no further matching, so distribute them by document key.
        digest = key.copy()
        digest[~is_repeat] = hash_spans(
            data, starts[~is_repeat], window * windows[~is_repeat]
        )
        anchor = batch["spread_anchor"].take(pa.array(rows, mask=is_repeat))
        start = batch["start"].to_numpy()[rows] + starts - bounds[rows]
        yield pa.record_batch(
            [anchor, digest, key, start, windows, is_repeat], _RUN_SCHEMA
        )


def _merge_spans(repeats: DataFrame, window: int) -> DataFrame:
    """Merge each document's overlapping or adjacent repeated windows into sorted byte spans."""
    doc_window = Window.partitionBy("key").orderBy("start")
    end = F.col("start") + F.col("windows") + window - 1
    has_gap = F.col("start") > F.lag("end").over(doc_window)
    return (
        repeats.select("key", "start", end.alias("end"))
        .withColumn("gap", has_gap)
        .withColumn("span", F.count_if("gap").over(doc_window))
        .groupBy("key", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes of ``text`` that lie outside ``spans``."""

    def is_char_boundary(position: Column) -> Column:
        return ~text.substr(position + 1, F.lit(1)).between(b"\x80", b"\xbf")

    def align_to_char_boundary(position: Column, direction: int) -> Column:
        candidates = F.array(*(position + direction * step for step in range(4)))
        return F.coalesce(F.get(F.filter(candidates, is_char_boundary), 0), position)

    def shrink_span(span: Column) -> Column:
        start = align_to_char_boundary(span["start"], 1)
        end = align_to_char_boundary(span["end"], -1)
        return F.struct(start.alias("start"), end.alias("end"))

    def concat_gaps(removed_spans: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = F.coalesce(F.get(removed_spans, index - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(removed_spans, index)["start"], F.length(text))
            return text.substr(start + 1, end - start).cast("string")

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(removed_spans)), extract_gap), ""
        )

    if whole_characters:
        spans = F.filter(
            F.transform(spans, shrink_span), lambda span: span["start"] < span["end"]
        )
    return let(spans, concat_gaps).cast("binary")
