"""Encode texts as token ids with a given tokenizer."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from reelatlas.kernels.arrays import concat_ranges
from reelatlas.llm.words import TokenizedTexts

_WORD_SEPARATOR = "\n"
_WORDS_PER_CALL = 64
_PROBE_TEXT = "Two  words,\tit's 42.\n\n  Été ́(x)\r\n\x0b\x0cend. "


class Encoder:
    """Encodes text without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Words are then encoded
    once and cached in a hash table with ``slots`` entries, which is cleared when the token id buffer fills up.
    """

    def __init__(self, tokenizer_json: str, slots: int = 1 << 22) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = np.array_equal(
            self._ids_of([_PROBE_TEXT])[0], self._ids_of(_PROBE_TEXT.split())[0]
        )
        if self._by_word:
            self._tokenizer.add_special_tokens(
                [AddedToken(_WORD_SEPARATOR, normalized=False)]
            )
            self._hashes = np.zeros(slots, np.uint64)
            self._starts = np.zeros(slots, np.int32)
            self._lengths = np.zeros(slots, np.int32)
            self._store = np.empty(3 * slots, np.uint32)
            self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._ids_of(texts.fill_null("").to_pylist())
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        slots = (hashes % np.uint64(len(self._hashes))).astype(np.intp)
        starts = self._starts[slots]
        lengths = self._lengths[slots]

        cache_misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_starts, new_lengths = self._add(words, cache_misses[first_indices])
        starts[cache_misses], lengths[cache_misses] = (
            new_starts[inverse],
            new_lengths[inverse],
        )
        ids = self._store[concat_ranges(starts, lengths)]

        if self._used > 2 * len(self._hashes):
            self._hashes[:], self._used = 0, 0
        else:
            to_cache = cache_misses[first_indices][
                np.unique(slots[cache_misses[first_indices]], return_index=True)[1]
            ]
            new_slots = slots[to_cache]
            (
                self._hashes[new_slots],
                self._starts[new_slots],
                self._lengths[new_slots],
            ) = (hashes[to_cache], starts[to_cache], lengths[to_cache])
        return ids, np.diff(np.r_[0, np.cumsum(lengths)][words.bounds])

    def _add(
        self, words: TokenizedTexts, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words at ``indices`` into the token id buffer and return the offset and length of each."""
        counts = np.bincount(np.arange(len(indices)) // _WORDS_PER_CALL)
        chunks = words.join(indices, counts, _WORD_SEPARATOR).to_pylist()
        ids, _ = self._ids_of([chunk + _WORD_SEPARATOR for chunk in chunks])
        is_separator = ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        lengths = np.diff(np.r_[-1, np.flatnonzero(is_separator)]) - 1
        ids = ids[~is_separator]

        offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._store):
            self._store = np.resize(self._store, self._used)
        self._store[offset : self._used] = ids
        return offset + np.cumsum(lengths) - lengths, lengths

    def _ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_arrays = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *id_arrays]), np.array(
            [len(ids) for ids in id_arrays], np.int64
        )
