"""Extract terms from texts: lowercase words and their prefix stems.

Truncating a word is a language-independent form of stemming. It lets a rare word form share
statistics with related forms. Stems end in an asterisk, as in ``insul*``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmart.llm.arrays import to_binary_array, lengths_to_bounds, flatten_bytes
from shelfmart.llm.block_max import SparseRows

STEM_LENGTHS = (4, 5)

# Non-ASCII quotation marks, dashes and other punctuation to trim from words.
_WIDE_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›"
_ASCII_PUNCTUATION_AS_SPACE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


class Terms:
    """Terms extracted from an array of non-null texts. Each distinct word is processed once."""

    def __init__(self, texts: pa.Array) -> None:
        data, bounds = flatten_bytes(pc.utf8_lower(texts))
        normalized = to_binary_array(_ASCII_PUNCTUATION_AS_SPACE[data], bounds).view(
            pa.string()
        )
        tokens = pc.utf8_split_whitespace(normalized)
        encoded = tokens.flatten().dictionary_encode()
        words = pc.utf8_trim(encoded.dictionary, _WIDE_PUNCTUATION)
        lengths = pc.utf8_length(words).to_numpy()

        is_nonempty = lengths[encoded.indices.to_numpy()] > 0
        self._texts = len(texts)
        self._text = tokens.value_parent_indices().to_numpy()[is_nonempty]
        self._word = encoded.indices.to_numpy()[is_nonempty]
        self._forms = [words]
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            )
            self._forms.append(pc.if_else(lengths >= length, stems, None))

    def distinct(self) -> pa.Array:
        """Return the distinct terms across all texts."""
        return pa.concat_arrays(self._forms).drop_null().unique()

    def counts(self, vocabulary: pa.Array) -> SparseRows:
        """Return each text's term frequencies, indexed by position in ``vocabulary``.

        Words with no term in the vocabulary share the out-of-vocabulary id ``len(vocabulary)``.
        """
        oov_id = len(vocabulary)
        ids_by_form = [
            pc.index_in(form, vocabulary).fill_null(-1).to_numpy()
            for form in self._forms
        ]
        ids_by_form.append(np.where(np.max(ids_by_form, axis=0) < 0, oov_id, -1))
        flat_idx = []
        for word_to_term in ids_by_form:
            term_ids = word_to_term[self._word]
            flat_idx.append(
                self._text[term_ids >= 0] * (oov_id + 1) + term_ids[term_ids >= 0]
            )
        flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
        text_idx, term_ids = np.divmod(flat_idx, oov_id + 1)
        return SparseRows(
            lengths_to_bounds(np.bincount(text_idx, minlength=self._texts)),
            term_ids,
            counts,
        )
