"""Order MinHash fingerprints (Marçais et al., 2019), using only DataFrame functions.

Standard MinHash treats a text as a set. Order MinHash numbers the occurrences of each k-mer, which
makes it sensitive to repetition. Each signature entry hashes the few lowest-ranked k-mers in text
order, which also makes it sensitive to reordering. The fraction of matching entries therefore
decreases as edit distance increases.

The (k-mer, occurrence) pairs are placed on a hash ring and sorted once. Entry j selects the pairs
that follow the jth of a set of evenly spaced points on the ring. This gives every entry a uniformly
random ordering at the cost of one sort per text. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.expressions import count_below, let, text_or_empty

WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"(?s)."

# A sort key packs a hash into the upper 32 bits and a text position into the lower 32 bits.
_POSITION_MASK = (1 << 32) - 1
_HASH_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class OrderMinHash:
    """Hashes ``entries`` tuples of ``picks`` k-mers per text; ``token`` is the token regex."""

    k: int = 2
    picks: int = 2
    entries: int = 64
    token: str = WORD_PATTERN
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.picks, self.entries) < 1:
            raise ValueError("k, picks and entries must be positive")

    def signature(self, text: Column | str) -> Column:
        """Compute the text's signature as an array of ``entries`` integers.

        Null is treated as an empty string. A text with fewer than k tokens, including zero, forms a
        single k-mer. If there are fewer than ``picks`` k-mers, some are selected more than once.
        """
        tokens = F.regexp_extract_all(text_or_empty(text), F.lit(self.token), 0)
        return let(let(tokens, self._kmers), self._hashed_tuples)

    def _kmers(self, tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - self.k, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(tokens, start + i) for i in range(self.k))
            ),
        )

    def _circle(self, sorted_keys: Column) -> Column:
        """Build the hash ring of (k-mer, occurrence) keys from the sorted k-mer keys."""

        def hash_occurrence(key: Column, index: Column) -> Column:
            kmer = key.bitwiseAND(_HASH_MASK)
            is_repeat = F.get(sorted_keys, index - 1) >= kmer
            occurrence = F.when(
                is_repeat, index - count_below(sorted_keys, kmer)
            ).otherwise(0)
            rank = F.xxhash64(kmer, occurrence, F.lit(self.seed))
            return _sort_key(rank, key.bitwiseAND(_POSITION_MASK))

        return F.sort_array(F.transform(sorted_keys, hash_occurrence))

    def _hashed_tuples(self, kmers: Column) -> Column:
        def hash_entry(ring: Column, start: Column) -> Column:
            selected = (
                F.get(ring, (start + i) % F.size(ring)) for i in range(self.picks)
            )
            positions = F.sort_array(
                F.array(*(key.bitwiseAND(_POSITION_MASK) for key in selected))
            )
            return F.hash(
                F.transform(positions, lambda pos: F.get(kmers, pos.cast("int")))
            )

        def build_signature(ring: Column) -> Column:
            points = [
                (j << 64) // self.entries - (1 << 63) for j in range(self.entries)
            ]
            starts = F.transform(F.lit(points), lambda point: count_below(ring, point))
            return F.transform(starts, lambda start: hash_entry(ring, start))

        return let(
            let(F.sort_array(F.transform(kmers, _sort_key)), self._circle),
            build_signature,
        )


def fingerprint_documents(
    docs: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the ``signature`` column, computed from each document's full text.

    All rows are preserved, including duplicates. Identical texts get identical signatures.
    """
    return docs.withColumn("signature", hasher.signature("text"))


def signature_to_hex(signature: Column | str) -> Column:
    """Format a signature as a lowercase hex string with eight digits per entry."""
    hex_entries = F.transform(
        signature,
        lambda entry: F.lpad(
            F.hex(entry.cast("long").bitwiseAND(_POSITION_MASK)), 8, "0"
        ),
    )
    return F.lower(F.array_join(hex_entries, ""))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two signatures, from 0 to 1."""
    matches = F.filter(
        F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(left)


def _sort_key(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(_HASH_MASK).bitwiseOR(position.cast("long"))
