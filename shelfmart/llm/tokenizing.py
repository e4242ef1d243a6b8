"""Batch tokenization that calls the tokenizer only once per distinct word.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern and never merges across those
splits. Texts are split at positions where that pattern always splits, and the token ids of each
piece are cached. The result is identical to tokenizing each whole text, but several times faster.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfmart.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    hash_spans,
)

REMEMBERED_BYTES = 8 << 20

_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_MARKS = (0x80, 0x81, 0x9A, 0xC2)
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ϵЀ-ҁ]+")
# A byte-level vocabulary maps non-printable bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_SPELLINGS = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE)}


class Encoder:
    """A tokenizer loaded from a JSON string, with a size-bounded word cache.

    A special token that appears literally in a text gets its special id, unless ``plain_specials``.
    """

    def __init__(self, definition: str, plain_specials: bool = False) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        config = json.loads(definition)
        self._splits_words = _has_byte_level_pretokenizer(config)
        self._model = self._tokenizer.model
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._added_tokens = "|".join(rf"\Q{token}\E" for token in added_tokens)
        self._adds_words = any(
            token == " " or _PLAIN_WORD.fullmatch(token) for token in added_tokens
        )
        self._words = pa.array([], pa.binary())
        self._ids, self._bounds = self._ask(self._words)
        self._hashes = np.empty(0, np.uint64)
        self._place_of_hash = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null texts and the bounds of each text's ids."""
        if not self._splits_words:
            return self._ask(texts)
        data, bounds = flatten_bytes(texts)
        splits = _safe_split_mask(data)
        if self._added_tokens:
            has_added_token = pc.match_substring_regex(texts, self._added_tokens)
            for row in pc.indices_nonzero(has_added_token).tolist():
                splits[bounds[row] : bounds[row + 1]] = False
        splits[bounds] = True
        splits = np.flatnonzero(splits)

        words = to_binary_array(data, splits).dictionary_encode()
        cache_idx = self._places(words.dictionary)
        word_idx = words.indices.to_numpy()
        starts = self._bounds[cache_idx][word_idx]
        ends = self._bounds[cache_idx + 1][word_idx]
        lengths = ends - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[np.searchsorted(splits, bounds)],
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if self._words.total_values_length > REMEMBERED_BYTES:
            self._forget_later_half()
        data, bounds = flatten_bytes(words)
        hashes = hash_spans(data, bounds[:-1], np.diff(bounds))
        hash_order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[hash_order])
        cache_idx = np.empty(len(words), np.int64)
        cache_idx[hash_order] = np.append(self._place_of_hash, -1)[slots]
        is_hit = pc.equal(
            words, self._words.take(pa.array(cache_idx, mask=cache_idx < 0))
        )
        is_miss = ~is_hit.fill_null(False).to_numpy(False)[hash_order]

        miss_idx = hash_order[is_miss]
        cache_idx[miss_idx] = len(self._words) + np.arange(len(miss_idx))
        ids, bounds = self._ask(words.take(miss_idx))
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[miss_idx])
        self._place_of_hash = np.insert(
            self._place_of_hash, slots[is_miss], cache_idx[miss_idx]
        )
        self._words = pa.concat_arrays([self._words, words.take(miss_idx)])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + bounds[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_idx

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached early."""
        self._words = self._words[: len(self._words) // 2]
        self._bounds = self._bounds[: len(self._words) + 1]
        self._ids = self._ids[: self._bounds[-1]]
        is_retained = self._place_of_hash < len(self._words)
        self._hashes, self._place_of_hash = (
            self._hashes[is_retained],
            self._place_of_hash[is_retained],
        )

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, bounds = array("I"), [0]
        for text in texts.cast(pa.binary()).to_numpy(False):
            ids.fromlist(self._ids_of(text))
            bounds.append(len(ids))
        return np.array(ids, "<u4"), np.array(bounds)

    def _ids_of(self, content: bytes) -> list[int]:
        """Tokenize ``content``. Plain words skip pre-tokenization, which is most of the cost."""
        text = content.decode(errors="replace")
        if self._splits_words and _PLAIN_WORD.fullmatch(text) and not self._adds_words:
            byte_level_text = content.decode("latin-1").translate(_BYTE_SPELLINGS)
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def shared_encoder(definition: str, plain_specials: bool) -> Encoder:
    """Return this worker process's encoder, so that its cache is reused across tasks."""
    return Encoder(definition, plain_specials)


def _has_byte_level_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not config["model"].get("dropout")
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Mark where non-alphanumeric ASCII follows an alphanumeric, or a space follows a non-space."""
    alphanumeric = _ALPHANUMERIC[data]
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = alphanumeric[:-1] & ~alphanumeric[1:] & (data[1:] < 0x80)
    maybe_space = np.logical_or.reduce(
        [data[:-2] == marker for marker in _WIDE_SPACE_MARKS]
    )
    splits[2:-1] |= (data[2:] == ord(" ")) & (data[1:-1] > ord(" ")) & ~maybe_space
    return splits
