"""Small synthetic corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.queries import TOKENIZER_FILE
from shelfmart.llm.tables import DOCUMENTS
from shelfmart.schemas import create_local_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ("ka", "to", "mi", "ra", "su", "ne", "ko", "ta", "ri", "mo"),
    "el": ("el", "ost", "ün", "ir", "ank", "em", "ört", "us", "ak", "in"),
    "да": ("да", "но", "ви", "ру", "ше", "ко", "ля", "ту", "ми", "за"),
}

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id key row rank size slice place offset total turn payload document found draw group digest "
    "component kept spans start length task score terms shard slot block weight signature"
).split()


def random_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholder tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    full_rows = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return create_local_df(spark, full_rows, DOCUMENTS.columns)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each conflicting name, with the name as its value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def tokenizer_path(name: str = TOKENIZER_FILE) -> Path:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"]) / name


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


def word_shingles(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return the exact set of word shingles, without hashing."""
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> list[tuple]:
    """Return ``(doc_id, shingle count, component, kept)`` rows using all-pairs Jaccard."""
    shingles = {
        doc_id: word_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    min_jaccard = Fraction(threshold)

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return (
            overlap > 0
            and Fraction(overlap, len(left) + len(right) - overlap) >= min_jaccard
        )

    edges = (
        pair
        for pair in combinations(shingles, 2)
        if is_similar(*map(shingles.get, pair))
    )
    roots = brute_force_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    )


def brute_force_remove_repeats(
    texts: Sequence[str | None], window: int
) -> list[tuple[bytes, list]]:
    """Remove previously seen byte windows and return each text's kept bytes and removed spans."""
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(content[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results.append(
            (kept_bytes, [match.span() for match in re.finditer(b"x+", removal_mask)])
        )
    return results
