"""Vectorized tokenization and word hashing for batches of texts, backed by NumPy arrays."""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelatlas.kernels.arrays import concat_ranges, find_run_starts

_SPACE_BYTE = 0x20
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def make_translation_table(separator_pattern: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that optionally lowercases A-Z, then maps ``separator_pattern`` to spaces."""
    table = bytes(range(256))
    return re.sub(separator_pattern, b" ", table.lower() if fold_case else table)


CASE_SENSITIVE_TABLE = make_translation_table(rb"[\x20\x09-\x0D]", fold_case=False)
CASE_FOLDED_TABLE = make_translation_table(rb"[\x20\x09-\x0D]", fold_case=True)
ALPHANUMERIC_TABLE = make_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", fold_case=True
)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, stored as word offsets into a shared byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` covers the word indices ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation: bytes = CASE_SENSITIVE_TABLE
    ) -> TokenizedTexts:
        data, offsets = concat_utf8(texts)
        # Pad the buffer so that any word can be read in 8-byte chunks.
        data = data.translate(translation) + b" " * 8
        is_word_byte = np.frombuffer(b" " + data, np.uint8) != _SPACE_BYTE
        word_boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = word_boundaries[::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            lengths.astype(np.uint64),
            uint64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)],
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending_indices] - offset
            chunk = (
                uint64_view[self.starts[pending_indices] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending_indices] = combine_hashes(hashes[pending_indices], chunk)
            pending_indices = pending_indices[remaining > 8]
        for word_idx in pending_indices:
            digest = hashlib.blake2b(
                self.data[self.starts[word_idx] : self.ends[word_idx]], digest_size=8
            ).digest()
            hashes[word_idx] = int.from_bytes(digest, "little")
        return hashes

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at ``indices`` as an Arrow string array."""
        offsets = np.zeros(2 * len(self.starts) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        gaps_and_words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return gaps_and_words.take(2 * indices + 1)

    def join(
        self, indices: np.ndarray, counts: np.ndarray, separator: str = " "
    ) -> pa.Array:
        """Join the words at ``indices`` into texts, with ``counts[i]`` words in text ``i``."""
        return pc.binary_join(to_list_array(self.strings(indices), counts), separator)

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each maximal run of selected words within a text."""
        word_indices = np.flatnonzero(mask)
        text_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
        run_starts = find_run_starts(
            text_indices, word_indices - np.arange(len(word_indices))
        )
        return (
            text_indices[run_starts],
            word_indices[run_starts],
            np.diff(np.r_[run_starts, len(word_indices)]),
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's ``runs`` as ``start`` and exclusive ``end`` word offsets relative to that text."""
        text_indices, first_word_indices, lengths = self.runs(mask)
        starts = (first_word_indices - self.bounds[text_indices]).astype(np.int32)
        spans = to_struct_array(start=starts, end=starts + lengths.astype(np.int32))
        return to_list_array(
            spans, np.bincount(text_indices, minlength=len(self.counts))
        )


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as UTF-8, each followed by a space, and return the bytes and text offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each running hash with its next value, using the SplitMix64 mixing function."""
    mixed = hashes * _SPLITMIX_INCREMENT
    mixed += values
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values starting at each position, zero-padding past the end."""
    padded = np.r_[hashes, np.zeros(length - 1, np.uint64)]
    prefix_hashes = np.zeros(len(hashes), np.uint64)
    for shift in range(length - 1):
        prefix_hashes *= _SPLITMIX_INCREMENT
        prefix_hashes += padded[shift : shift + len(hashes)]
    return combine_hashes(prefix_hashes, padded[length - 1 :])


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def to_list_array(items: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``items`` into consecutive lists with lengths given by ``counts``."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), items)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
