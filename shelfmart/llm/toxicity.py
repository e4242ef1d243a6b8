"""Toxicity scoring with k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

Toxicity depends on a few words, while the rest of a text determines its topic. If every word were
a feature, the nearest neighbours would simply be texts on the same topic. The vocabulary is
therefore limited to terms associated with the label (Yang and Pedersen, 1997), and all other words
map to one out-of-vocabulary term. Inverse document frequencies come from the whole corpus.

Examples are stored in a block-max inverted index. A document's neighbours cast a distance-weighted
vote, which is calibrated to a probability by Platt scaling (Platt, 1999) fitted on the examples'
leave-one-out votes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import lengths_to_bounds, parent_indices
from shelfmart.llm.block_max import BlockMaxIndex, SparseRows
from shelfmart.llm.expressions import text_or_empty
from shelfmart.llm.identity import filter_by_id
from shelfmart.llm.shingles import shingle_sets
from shelfmart.llm.terms import Terms
from shelfmart.llm.workers import Batches, map_batches, portions, make_text_udf
from shelfmart.scratch import materialize

MIN_DOCUMENT_FREQUENCY = 3
MIN_ODDS_RATIO = 4
WORDS_PER_SHINGLE = 5
# Added to every distance, so that an identical example has a large but finite weight.
DISTANCE_FLOOR = 0.05

_PREDICTION_SCHEMA = """
    score double, predicted int, terms array<string>,
    neighbours array<struct<doc_id: long, cosine: double, toxic: int>>
"""
_LABEL_COUNT_SCHEMA = pa.schema(
    {"term": pa.string(), "texts": pa.int64(), "toxic": pa.int64()}
)
_FREQUENCY_SCHEMA = pa.schema({"term": pa.int64(), "texts": pa.int64()})
_EXAMPLE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "toxic": pa.int32(),
        "draw": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier whose size is bounded by the number of examples and vocabulary terms."""

    vocabulary: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def votes(self, positions: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the weighted fraction of toxic neighbours, or 0 if there are no neighbours."""
        weights = cosines / (1 - cosines + DISTANCE_FLOOR)
        toxic_weight = (weights * np.append(self.toxic, 0)[positions]).sum(axis=1)
        return toxic_weight / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the score, predicted label, matched terms and neighbours for each text."""
        counts = Terms(texts).counts(self.vocabulary)
        positions, cosines = self.index.search(
            tf_idf(counts, self.idf), self.neighbours
        )
        score = _logistic(self.slope * self.votes(positions, cosines) + self.intercept)

        in_vocab = counts.terms < len(self.vocabulary)
        found = positions >= 0
        terms = self.vocabulary.take(counts.terms[in_vocab])
        examples = [
            self.doc_ids[positions[found]],
            cosines[found],
            self.toxic[positions[found]],
        ]
        neighbours = pa.StructArray.from_arrays(examples, ["doc_id", "cosine", "toxic"])
        columns = {
            "score": score,
            "predicted": (score >= 0.5).astype(np.int32),
            "terms": pa.ListArray.from_arrays(
                lengths_to_bounds(in_vocab)[counts.bounds], terms
            ),
            "neighbours": pa.ListArray.from_arrays(
                lengths_to_bounds(found.sum(axis=1)), neighbours
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 9,
    max_examples: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the corpus ``docs`` and ``labels`` (columns ``doc_id`` and ``toxic``).

    Training uses a seeded sample of at most ``max_examples`` labelled documents and keeps every
    discriminative term in them. Labels other than 0 and 1 are ignored. Exact duplicates and most
    near-duplicates are removed within each label, as their rare words would otherwise appear
    discriminative.
    """
    text = F.make_valid_utf8(text_or_empty()).alias("text")
    corpus = docs.select(F.col("doc_id").cast("long"), text)
    examples = materialize(
        _sample_examples(corpus, labels, max_examples, seed), "examples"
    )
    vocabulary = _select_discriminative_terms(examples)
    idf = _inverse_document_frequencies(corpus.select("text"), vocabulary)

    counts_df = map_batches(
        examples, partial(_count_example_terms, vocabulary), _EXAMPLE_SCHEMA
    )
    table = counts_df.toArrow().sort_by("draw")
    terms, counts = (table[name].combine_chunks() for name in ("terms", "counts"))
    bounds = lengths_to_bounds(terms.value_lengths().to_numpy())
    count_matrix = SparseRows(
        bounds, terms.flatten().to_numpy(), counts.flatten().to_numpy()
    )
    ids = table["doc_id"].to_numpy()
    toxic = table["toxic"].to_numpy()
    return build_model(
        vocabulary, idf, tf_idf(count_matrix, idf), ids, toxic, neighbours
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, ``predicted`` and the supporting ``terms`` and ``neighbours`` to ``docs``.

    Results depend only on each document's full text. A text that is null or contains no words has
    no neighbours and scores the same as one with only non-toxic neighbours. A model with no
    examples never predicts toxic. All rows are preserved, including duplicates. Existing columns
    with any of the four output names are replaced.
    """
    predict_udf = make_text_udf(docs.sparkSession, model.judge, _PREDICTION_SCHEMA)
    input_df = docs.drop("score", "predicted", "terms", "neighbours")
    scored_df = input_df.select(
        F.struct("*").alias("row"), predict_udf("text").alias("judgement")
    )
    return scored_df.select("row.*", "judgement.*")


def build_model(
    vocabulary: pa.Array,
    idf: np.ndarray,
    vectors: SparseRows,
    doc_ids: np.ndarray,
    toxic: np.ndarray,
    neighbours: int,
) -> ToxicityModel:
    """Index the examples and calibrate the model on their leave-one-out votes."""
    # Examples with the same highest-weighted term share blocks, which tightens the upper bounds.
    by_weight = np.lexsort((vectors.values, parent_indices(vectors.sizes)))
    top_terms = np.append(vectors.terms[by_weight], 0)[vectors.bounds[1:] - 1]
    order = np.lexsort((vectors.sizes, top_terms))
    vectors = vectors.take(order)
    index = BlockMaxIndex(vectors, len(idf))
    model = ToxicityModel(
        vocabulary, idf, index, doc_ids[order], toxic[order], neighbours
    )

    positions, cosines = index.search(vectors, neighbours + 1)
    excluded = positions == np.arange(len(order))[:, None]
    excluded[:, -1] |= ~excluded.any(axis=1)
    slope, intercept = _fit_logistic(
        model.votes(positions, cosines * ~excluded), model.toxic
    )
    return replace(model, slope=slope, intercept=intercept)


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors with weights proportional to (1 + ln count) * idf."""
    weights = (1 + np.log(counts.values)) * idf[counts.terms]
    row = parent_indices(counts.sizes)
    return counts._replace(values=weights / np.sqrt(np.bincount(row, weights**2))[row])


def _sample_examples(
    corpus: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    typed_df = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    valid_df = (
        typed_df.filter("toxic IN (0, 1)").distinct().join(corpus, "doc_id", "semi")
    )
    sample_df = valid_df.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id", "toxic"
    ).limit(size)
    sample_df = materialize(sample_df, "drawn-labels")
    texts = filter_by_id(corpus, "doc_id", sample_df.select("doc_id")).join(
        sample_df, "doc_id"
    )
    minhash = make_text_udf(corpus.sparkSession, _min_shingle_hashes, "long")("text")
    example = F.struct(F.xxhash64("text").alias("draw"), "doc_id", "text")
    duplicate_groups = texts.withColumn("family", minhash).groupBy("toxic", "family")
    return duplicate_groups.agg(F.min(example).alias("example")).select(
        "toxic", "example.*"
    )


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    hashes, sizes = shingle_sets(texts, WORDS_PER_SHINGLE)
    return pa.array(hashes.view(np.int64)).take(
        pa.array(lengths_to_bounds(sizes)[:-1], mask=sizes == 0)
    )


def _select_discriminative_terms(examples: DataFrame) -> pa.Array:
    """Select the terms most associated with the label, using the log-likelihood ratio (G-test).

    Among n terms independent of the label, the largest G is about 2 ln n, so a term must exceed
    that. It must also change the odds by at least :data:`MIN_ODDS_RATIO` in either direction.
    Otherwise a large sample would admit very common words, which carry little signal and loosen
    every upper bound in the index.
    """
    total, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not total or toxic in (0, total):
        return pa.array([], pa.string())
    counts = map_batches(examples, _count_terms_by_label, _LABEL_COUNT_SCHEMA).groupBy(
        "term"
    )
    counts = counts.agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    candidates = materialize(
        counts.filter(F.col("texts") >= MIN_DOCUMENT_FREQUENCY), "term-counts"
    )

    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    toxic_rate = toxic / total
    observed = [
        toxic_freq,
        doc_freq - toxic_freq,
        toxic - toxic_freq,
        total - toxic - doc_freq + toxic_freq,
    ]
    expected = [
        n * p
        for n in (doc_freq, total - doc_freq)
        for p in (toxic_rate, 1 - toxic_rate)
    ]
    g = 2 * sum(
        F.when(n > 0, n * F.log(n / m)).otherwise(0) for n, m in zip(observed, expected)
    )
    log_odds_ratio = sum(
        sign * F.log(n + 0.5) for sign, n in zip((1, -1, -1, 1), observed)
    )
    has_large_effect = F.abs(log_odds_ratio) >= math.log(MIN_ODDS_RATIO)
    selected_df = candidates.filter(
        has_large_effect & (g > 2 * math.log(candidates.count() + 1))
    )
    return pa.array(
        sorted(row.term for row in selected_df.select("term").collect()), pa.string()
    )


def _inverse_document_frequencies(
    corpus: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    partial_counts = map_batches(
        corpus, partial(_count_texts_with_terms, vocabulary), _FREQUENCY_SCHEMA
    )
    counts = np.zeros(len(vocabulary) + 2)
    for term, doc_freq in partial_counts.groupBy("term").sum("texts").collect():
        counts[term] = doc_freq
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _count_terms_by_label(batches: Batches) -> Batches:
    for batch in portions(batches, "text"):
        terms = Terms(batch["text"])
        distinct_terms = terms.distinct()
        counts = terms.counts(distinct_terms)
        is_toxic = np.repeat(batch["toxic"].to_numpy() == 1, counts.sizes)
        doc_freq = np.bincount(counts.terms, minlength=len(distinct_terms))
        toxic_freq = np.bincount(counts.terms[is_toxic], minlength=len(distinct_terms))
        yield pa.record_batch(
            [distinct_terms, doc_freq, toxic_freq], _LABEL_COUNT_SCHEMA
        )


def _count_texts_with_terms(vocabulary: pa.Array, batches: Batches) -> Batches:
    """Yield the partition's document frequency per term, followed by its total document count."""
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    for batch in portions(batches, "text"):
        counts += np.bincount(
            Terms(batch["text"]).counts(vocabulary).terms, minlength=len(counts)
        )
        counts[-1] += len(batch)
    yield pa.record_batch([np.arange(len(counts)), counts], _FREQUENCY_SCHEMA)


def _count_example_terms(vocabulary: pa.Array, batches: Batches) -> Batches:
    for batch in portions(batches, "text"):
        bounds, *columns = Terms(batch["text"]).counts(vocabulary)
        lists = [
            pa.ListArray.from_arrays(bounds, column.astype(np.int32))
            for column in columns
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["toxic"], batch["draw"], *lists], _EXAMPLE_SCHEMA
        )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_logistic(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its slope and intercept.

    Two pseudo-observations (votes 0 and 1, with targets 1/3 and 2/3) keep the coefficients finite
    when the real examples are few, all alike or perfectly separable.
    """
    inputs = np.column_stack([np.append(votes, [0, 1]), np.ones(len(votes) + 2)])
    targets = np.append(toxic, [1 / 3, 2 / 3])
    coefficients = np.zeros(2)
    for _ in range(100):
        fitted = _logistic(inputs @ coefficients)
        hessian = inputs.T @ (inputs * (fitted * (1 - fitted))[:, None])
        step = np.linalg.lstsq(hessian, inputs.T @ (targets - fitted))[0]
        coefficients += step / max(1, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
