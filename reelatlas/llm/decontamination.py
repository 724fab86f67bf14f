"""Detect benchmark contamination in documents using word-level Wu-Manber multi-pattern search.

Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, octet_length, pmod, xxhash64

from reelatlas.kernels.arrays import concat_ranges, iter_row_slices
from reelatlas.llm.frames import unwrap_row, broadcast_lazy, make_text_udf, wrap_row
from reelatlas.llm.words import (
    ALPHANUMERIC_TABLE,
    TokenizedTexts,
    to_struct_array,
    combine_hashes,
    span_coverage_mask,
)
from reelatlas.sources.scratch import delete_materialized, materialize
from reelatlas.sources.tables import require_columns

_WORDS_PER_LANE = 256
_CONTAMINATION_SCHEMA = "n_words bigint, n_hit bigint, hits array<struct<start: int, end: int>>, item_ids array<string>"


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the items (``item_id``, ``text``) in ``benchmark``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. The patterns are all n-grams of
    ``window`` words in an item; a shorter item is a single pattern, and an item with no words is ignored. Adds the columns
    ``n_words``, ``n_hit`` (words covered by any match), ``hits`` (matched spans, as word offsets), ``item_ids`` (matched
    items, as sorted strings) and ``contaminated`` (``n_hit`` is positive and at least ``min_percent`` of ``n_words``).

    Null text has no words. An item with a null id produces hits but is not listed. Documents are evaluated row by row
    without a shuffle. The benchmark is broadcast in shards of about ``shard_bytes`` of text, with one pass per shard.
    """
    require_columns(docs, ["text"], "documents")
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
    num_shards = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0)
            / shard_bytes
        ),
    )

    annotated_df = docs.select(
        wrap_row(docs),
        from_json(lit('{"hits": [], "item_ids": []}'), _CONTAMINATION_SCHEMA).alias(
            "added"
        ),
    )
    materialized_dfs = []
    for shard in range(num_shards):
        if shard:
            annotated_df = materialize(annotated_df)
            delete_materialized(*materialized_dfs)
            materialized_dfs = [annotated_df]
        shard_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        broadcast_index = broadcast_lazy(
            docs.sparkSession, partial(BenchmarkIndex, shard_items, window)
        )
        search_udf = make_text_udf(
            partial(_search_benchmark_index, broadcast_index), _CONTAMINATION_SCHEMA
        )
        annotated_df = annotated_df.withColumn(
            "added", search_udf("row.text", "added.hits", "added.item_ids")
        )

    result_col = col("added")
    is_contaminated = (result_col.n_hit > 0) & (
        100 * result_col.n_hit >= min_percent * result_col.n_words
    )
    return unwrap_row(
        annotated_df.withColumn(
            "added", result_col.withField("contaminated", is_contaminated)
        )
    )


class WuManber:
    """Wu-Manber shift table and suffix buckets for patterns of similar length, given as spans of ``symbols``."""

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        # Only the first ``reach`` symbols of each pattern are indexed.
        self.reach = int(min(lengths.min(), 255))
        self.block = min(3, (self.reach + 1) // 2)
        self.mask = np.uint64((1 << (32 * (len(starts) + self.reach)).bit_length()) - 1)

        self.shifts = np.full(int(self.mask) + 1, self.reach - self.block + 1, np.uint8)
        for end in range(self.block - 1, self.reach):
            self.shifts[self._block_hashes(symbols, starts + end) & self.mask] = (
                self.reach - 1 - end
            )

        suffixes = self._bucket_keys(symbols, starts + self.reach - 1)
        self.by_suffix = np.argsort(suffixes, kind="stable")
        self.suffixes = suffixes[self.by_suffix]

    def candidates(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate start positions and their patterns, taking the next entry of every bucket per iteration."""
        ends = self._stops(symbols)
        keys = self._bucket_keys(symbols, ends)
        entry = np.searchsorted(self.suffixes, keys)
        bucket_end = np.searchsorted(self.suffixes, keys, "right")
        while (has_next := entry < bucket_end).any():
            ends = ends[has_next]
            entry = entry[has_next]
            bucket_end = bucket_end[has_next]
            yield ends - self.reach + 1, self.by_suffix[entry]
            entry = entry + 1

    def _stops(self, symbols: np.ndarray) -> np.ndarray:
        """Return the positions with a zero shift. The text is split into lanes to vectorize the cursor updates."""
        cursor = np.arange(self.reach - 1, len(symbols), _WORDS_PER_LANE)
        lane_end = np.minimum(cursor + _WORDS_PER_LANE, len(symbols))
        positions = [cursor[:0]]
        while len(cursor):
            shift = self.shifts[self._block_hashes(symbols, cursor) & self.mask]
            positions.append(cursor[shift == 0])
            cursor = cursor + np.maximum(shift, 1)
            active = cursor < lane_end
            cursor = cursor[active]
            lane_end = lane_end[active]
        return np.concatenate(positions)

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = symbols[ends]
        for offset in range(1, self.block):
            hashes = combine_hashes(hashes, symbols[ends - offset])
        return hashes

    def _bucket_keys(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the last block together with the first symbol, so that a common suffix does not skew the buckets."""
        return combine_hashes(
            self._block_hashes(symbols, ends), symbols[ends - self.reach + 1]
        )


class BenchmarkIndex:
    """A search index over the distinct patterns in a set of benchmark items."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.item_ids = items["item_id"].to_pylist()
        self.words = words = TokenizedTexts.of(
            items["text"].combine_chunks(), ALPHANUMERIC_TABLE
        )
        self.symbols = words.hashes()

        is_short = (words.counts > 0) & (words.counts < window)
        starts = np.r_[words.window_starts(window), words.bounds[:-1][is_short]]
        item_idx = words.owners()[starts]
        lengths = np.minimum(words.counts[item_idx], window)
        pattern_strings = [
            words.join(concat_ranges(starts[chunk], lengths[chunk]), lengths[chunk])
            for chunk in iter_row_slices(np.arange(len(starts)), 8 * window)
        ]
        pattern_ids = (
            pa.chunked_array(pattern_strings, pa.string())
            .dictionary_encode()
            .combine_chunks()
            .indices.to_numpy()
        )

        _, first_idx, self.n_items = np.unique(
            pattern_ids, return_index=True, return_counts=True
        )
        self.starts = starts[first_idx]
        self.lengths = lengths[first_idx]
        self.items = item_idx[np.argsort(pattern_ids, kind="stable")]
        self.first_item = np.cumsum(self.n_items) - self.n_items

        # The shortest pattern limits every shift, so build separate tables for each power-of-two length range.
        length_classes = np.where(self.lengths == window, 0, np.frexp(self.lengths)[1])
        groups = [
            np.flatnonzero(length_classes == length_class)
            for length_class in np.unique(length_classes)
        ]
        self.searches = [
            (group, WuManber(self.symbols, self.starts[group], self.lengths[group]))
            for group in groups
        ]

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match that lies within a single text."""
        symbols = words.hashes()
        matches = [np.empty((2, 0), np.int64)]
        for group, matcher in self.searches:
            for positions, candidate_idx in matcher.candidates(symbols):
                matches.append(
                    self._confirm(words, symbols, positions, group[candidate_idx])
                )
        return tuple(np.concatenate(matches, axis=1))

    def items_of(self, pattern_ids: np.ndarray) -> set[str]:
        pattern_ids = np.unique(pattern_ids)
        items = np.unique(
            self.items[
                concat_ranges(self.first_item[pattern_ids], self.n_items[pattern_ids])
            ]
        )
        return {self.item_ids[item] for item in items} - {None}

    def _confirm(
        self,
        words: TokenizedTexts,
        symbols: np.ndarray,
        positions: np.ndarray,
        pattern_ids: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates that match their pattern by exact string comparison."""
        in_bounds = (
            positions + self.lengths[pattern_ids]
            <= words.bounds[np.searchsorted(words.bounds, positions, "right")]
        )
        positions = positions[in_bounds]
        pattern_ids = pattern_ids[in_bounds]
        last_offset = self.lengths[pattern_ids] - 1
        last_symbol_matches = (
            symbols[positions + last_offset]
            == self.symbols[self.starts[pattern_ids] + last_offset]
        )
        positions = positions[last_symbol_matches]
        pattern_ids = pattern_ids[last_symbol_matches]

        lengths = self.lengths[pattern_ids]
        text_words = words.strings(concat_ranges(positions, lengths))
        pattern_words = self.words.strings(
            concat_ranges(self.starts[pattern_ids], lengths)
        )
        is_equal = pc.equal(text_words, pattern_words).to_numpy(zero_copy_only=False)
        return np.stack([positions, pattern_ids])[
            :, np.logical_and.reduceat(is_equal, np.cumsum(lengths) - lengths)
        ]


def _search_benchmark_index(
    index: Callable[[], BenchmarkIndex],
    texts: pa.Array,
    hits: pa.Array,
    item_ids: pa.Array,
) -> pa.Array:
    """Search a batch of texts and merge the matches with the ``hits`` and ``item_ids`` from earlier shards."""
    benchmark_index = index()
    words = TokenizedTexts.of(texts, ALPHANUMERIC_TABLE)
    positions, pattern_ids = benchmark_index.occurrences(words)

    previous_hits = hits.flatten()
    text_offsets = np.repeat(words.bounds[:-1], hits.value_lengths().to_numpy())
    starts = np.r_[positions, text_offsets + previous_hits.field("start").to_numpy()]
    ends = np.r_[
        positions + benchmark_index.lengths[pattern_ids],
        text_offsets + previous_hits.field("end").to_numpy(),
    ]
    is_hit = span_coverage_mask(len(words.starts), starts, ends)

    merged_item_ids = item_ids.to_pylist()
    order = np.argsort(positions)
    match_offsets = np.searchsorted(positions[order], words.bounds)
    for text_idx in np.flatnonzero(np.diff(match_offsets)):
        merged_item_ids[text_idx] = sorted(
            benchmark_index.items_of(
                pattern_ids[
                    order[match_offsets[text_idx] : match_offsets[text_idx + 1]]
                ]
            ).union(merged_item_ids[text_idx])
        )

    return to_struct_array(
        n_words=words.counts,
        n_hit=words.count_per_text(is_hit),
        hits=words.spans(is_hit),
        item_ids=pa.array(merged_item_ids, pa.list_(pa.string())),
    )
