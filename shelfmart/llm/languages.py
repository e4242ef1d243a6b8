"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language model is a suffix automaton built from a text sample. A document is greedily parsed
into the longest phrases that occur in that sample. Encoding a phrase takes about log2(sample
length) bits, so the phrase count, scaled accordingly, estimates the document's cross entropy under
the model. The language that needs the fewest bits is predicted.

Only letters are used: text is lowercased, and each run of other characters collapses to one space.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.errors import InputError
from shelfmart.llm.arrays import flatten_bytes
from shelfmart.llm.expressions import uniform
from shelfmart.llm.suffix_automaton import Lanes, SuffixAutomaton
from shelfmart.llm.workers import prepare_workers, make_text_udf

LanguageModels = Mapping[str, SuffixAutomaton]

UNDETERMINED = "und"
MAX_LANGUAGES = 256
PASSAGE_CHARACTERS = 128
BITS_PER_PHRASE_LENGTH = 8
BYTES_PER_PARSE = 4 << 20

_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def train_language_models(
    labelled: DataFrame,
    texts_per_language: int = 512,
    passages_per_language: int = 1024,
) -> LanguageModels:
    """Build one automaton per ``lang`` from a bounded sample of the labelled ``text`` values.

    The sample is the ``texts_per_language`` distinct texts with the lowest hashes. Random passages
    of at most one line are drawn from them round-robin, so long or heavily duplicated texts cannot
    dominate a model. Passages that appear in multiple languages, such as licence lines, are
    excluded, as are rows with a null language or no letters.
    """
    valid_docs = labelled.filter(F.col("lang").isNotNull() & _has_letter("text"))
    texts = valid_docs.select("lang", "text", uniform(0, "text").alias("draw"))
    lang_counts = (
        texts.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise InputError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return {}
    # Pre-filter by hash, with a wide safety margin, so only likely candidates are shuffled.
    languages, counts = (F.lit(list(column)) for column in zip(*lang_counts))
    fraction = (2 * texts_per_language + 50) / F.map_from_arrays(languages, counts)[
        F.col("lang")
    ]
    candidates = texts.filter(F.col("draw") < fraction).distinct()
    sample = _limit_per_language(candidates, texts_per_language, "draw")

    chunks = F.regexp_extract_all("text", F.lit(rf"(?d).{{1,{PASSAGE_CHARACTERS}}}"), 0)
    passages = sample.select(
        "lang", "draw", F.explode(chunks).alias("passage")
    ).groupBy("passage")
    language_specific = passages.agg(
        F.min("lang").alias("lang"),
        F.max("lang").alias("last_lang"),
        F.min("draw").alias("draw"),
    ).filter((F.col("lang") == F.col("last_lang")) & _has_letter("passage"))
    text_window = Window.partitionBy("lang", "draw").orderBy(
        F.xxhash64("passage", "draw")
    )
    ranked = language_specific.withColumn("turn", F.row_number().over(text_window))
    selected = _limit_per_language(ranked, passages_per_language, "turn", "draw")

    prepare_workers(labelled.sparkSession)
    automata = selected.groupBy("lang").applyInArrow(
        _build_automaton, "lang string, edges binary, size long"
    )
    return {
        lang: SuffixAutomaton(np.frombuffer(edges, np.int32).reshape(-1, 3), size)
        for lang, edges, size in sorted(automata.collect())
    }


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, computed from each document's full text.

    The score is the predicted language's normalized weight, where a language's weight halves for
    each extra phrase it needs: near 1 when unambiguous, and 1/n if n languages fit equally well.
    Ties go to the language that sorts first. Text that is null or has no letters gets ``und`` with
    score 0 and null bits, as does all text if ``models`` is empty. All rows are preserved,
    including duplicates. Existing columns with these three names are replaced.
    """
    predict = partial(_predict_languages, models)
    prediction = make_text_udf(
        docs.sparkSession, predict, _PREDICTION_SCHEMA, BYTES_PER_PARSE
    )("text")
    base_docs = docs.drop("lang_pred", "score", "bits_per_byte")
    predictions = base_docs.select(
        F.struct("*").alias("row"), prediction.alias("found")
    )
    return predictions.select("row.*", "found.*")


def filter_by_language_score(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.65
) -> DataFrame:
    """Keep documents identified with at least ``min_score`` and set ``lang`` to the prediction.

    If ``models`` is empty, all documents that contain a letter are returned unchanged.
    """
    if not models:
        return docs.filter(_has_letter("text"))
    packed = docs.select(F.struct("*").alias("document"), "text")
    predictions = identify_languages(packed, models)
    confident = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    relabelled = F.col("document").withField("lang", F.col("lang_pred"))
    return confident.select(relabelled.alias("document")).select("document.*")


def normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase words as bytes, each followed by at most one space, and per-text lengths."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    in_word = (data >= ord("a")) & (data <= ord("z"))
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    in_word[non_ascii] = _word_character_mask()[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]

    after_word = np.concatenate([[False], in_word])
    after_word[bounds] = False
    keep_mask = in_word | after_word[:-1]
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), bounds)
    return np.where(in_word, data, np.uint8(ord(" ")))[keep_mask], np.diff(
        bounds - dropped_before
    )


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask, indexed by code point, that is true for letters and combining marks."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter((category[0] in "LM" for category in categories), bool)


def _has_letter(column: str) -> Column:
    return F.col(column).rlike(r"\p{L}")


def _limit_per_language(df: DataFrame, limit: int, *order_by: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def _build_automaton(passages: pa.Table) -> pa.Table:
    sample_text = " ".join(passages.sort_by("place")["passage"].to_pylist())
    automaton = SuffixAutomaton.of(
        normalize_texts(pa.array([sample_text]))[0].tobytes()
    )
    edges = [automaton.edges.tobytes()]
    size = [automaton.text_bytes]
    return pa.table({"lang": passages["lang"][:1], "edges": edges, "size": size})


def _predict_languages(models: LanguageModels, texts: pa.Array) -> pa.Array:
    data, lengths = normalize_texts(texts)
    scorable = (
        pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        & (lengths > 0)
        & bool(models)
    )
    lang_index = np.full(len(texts), len(models))
    score, bits_per_byte = np.zeros((2, len(texts)))
    if scorable.any():
        lanes = Lanes.of(data, lengths)
        sample_sizes = np.array([model.text_bytes for model in models.values()])
        phrase_costs = np.log2(sample_sizes + 1) + BITS_PER_PHRASE_LENGTH
        phrase_counts = np.column_stack(
            [model.count_phrases(lanes) for model in models.values()]
        )
        bits = phrase_counts[scorable] * phrase_costs
        min_bits = bits.min(axis=1)
        lang_index[scorable] = bits.argmin(axis=1)
        score[scorable] = 1 / np.exp2(
            (min_bits[:, None] - bits) / phrase_costs.max()
        ).sum(axis=1)
        bits_per_byte[scorable] = min_bits / lengths[scorable]
    columns = [
        pa.array([*models, UNDETERMINED]).take(lang_index),
        score,
        pa.array(bits_per_byte, mask=~scorable),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "bits_per_byte"])
