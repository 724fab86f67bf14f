"""Task-level kernels for the partitioned suffix tree. Symbols are words, and paths end at depth ``window``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelatlas.kernels.arrays import concat_ranges, find_run_starts, values
from reelatlas.llm.words import (
    TokenizedTexts,
    to_struct_array,
    combine_hashes,
    span_coverage_mask,
    ngram_hashes,
)

# Fixed size of the hot-prefix bitmap. A hash collision only makes a prefix longer than necessary.
PREFIX_BITS = 1 << 24
_MAX_SEGMENT_LENGTH = 4096


def seed_runs(window: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Find runs of consecutive suffixes that share a seed: the minimum half-window n-gram hash (minimizer)."""
    words = TokenizedTexts.of(docs["text"])
    seed_length = window // 2 + 1
    hashes = ngram_hashes(words.hashes(), seed_length)
    suffixes = words.window_starts(window)
    min_hashes = hashes.copy()
    for shift in range(1, window - seed_length + 1):
        np.minimum(min_hashes[:-shift], hashes[shift:], out=min_hashes[:-shift])
    seeds = min_hashes[suffixes]
    doc_indices = words.owners()[suffixes]
    starts = find_run_starts(doc_indices, seeds)
    runs = _build_location_columns(
        docs, doc_indices[starts], suffixes[starts] - words.bounds[doc_indices[starts]]
    )
    lengths = np.diff(np.r_[starts, len(suffixes)]).astype(np.int32)
    return pa.record_batch(
        runs | {"suffixes": lengths, "seed": seeds[starts].view(np.int64)}
    )


def stretches(window: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's ``runs`` into segments of bounded length, including the words their paths cover."""
    words = TokenizedTexts.of(docs["text"])
    doc_indices, starts, lengths = words.runs(
        _covered_words_mask(words, docs["runs"], 1)
    )
    n_segments = -(-lengths // _MAX_SEGMENT_LENGTH)
    offsets = concat_ranges(np.zeros_like(n_segments), n_segments) * _MAX_SEGMENT_LENGTH
    doc_indices = np.repeat(doc_indices, n_segments)
    starts = np.repeat(starts, n_segments) + offsets
    lengths = np.minimum(np.repeat(lengths, n_segments) - offsets, _MAX_SEGMENT_LENGTH)
    text = words.join(concat_ranges(starts, lengths + window - 1), lengths + window - 1)
    locations = _build_location_columns(
        docs, doc_indices, starts - words.bounds[doc_indices]
    )
    return pa.record_batch(
        locations | {"suffixes": lengths.astype(np.int32), "text": text}
    )


def sampled_prefixes(window: int, one_in: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sample one in ``one_in`` suffixes from a batch of segments and return the hashes of all their prefixes."""
    words, suffixes, _, location_hashes = _extract_suffixes(window, rows)
    hashes = words.hashes()
    suffixes = suffixes[location_hashes % np.uint64(one_in) == 0]
    prefixes = [hashes[suffixes]]
    for depth in range(1, window):
        prefixes.append(combine_hashes(prefixes[-1], hashes[suffixes + depth]))
    return pa.record_batch({"prefix": np.concatenate(prefixes).view(np.int64)})


def partition(
    window: int, crowded: np.ndarray, groups: range, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the suffixes in a batch of segments that are assigned to ``groups``, a strided range over all groups.

    Each suffix is partitioned by its shortest prefix that is not in ``crowded``, the hot-prefix bitmap. If even its
    full path is hot, the node is flagged as ``scattered`` and its leaves are salted across all groups.
    """
    words, suffixes, locations, location_hashes = _extract_suffixes(window, rows)
    hashes = words.hashes()

    def filter_hot(indices: np.ndarray) -> np.ndarray:
        bits = (prefixes[indices] % np.uint64(PREFIX_BITS)).astype(np.int64)
        return indices[crowded[bits >> 6] >> (bits & 63) & 1 == 1]

    prefixes = hashes[suffixes]
    hot_indices = filter_hot(np.arange(len(suffixes)))
    for depth in range(1, window):
        prefixes[hot_indices] = combine_hashes(
            prefixes[hot_indices], hashes[suffixes[hot_indices] + depth]
        )
        hot_indices = filter_hot(hot_indices)
    prefixes[hot_indices] = location_hashes[hot_indices]
    is_salted = np.zeros(len(suffixes), bool)
    is_salted[hot_indices] = True

    group = (prefixes % np.uint64(groups.stop)).astype(np.int64)
    selected = np.flatnonzero(group % groups.step == groups.start)
    starts = words.starts[suffixes[selected]].tolist()
    ends = words.ends[suffixes[selected] + window - 1].tolist()
    data = words.data
    paths = pa.array([data[start:end] for start, end in zip(starts, ends)], pa.binary())
    return (
        pa.record_batch(locations | {"group": group, "scattered": is_salted})
        .take(selected)
        .append_column("path", paths)
    )


def repeated_leaves(window: int, group: pa.Table) -> pa.Table:
    """Build a group's subtrees top-down and return the leaves below their deepest internal nodes.

    A leaf is returned with a null ``path`` if its node also has a leaf in an earlier document. The other leaves of a
    salted (``scattered``) node keep their path, since an earlier document may be in another group.
    """
    path_words = pc.split_pattern(group["path"].combine_chunks(), b" ").flatten()
    symbols = path_words.dictionary_encode().indices.to_numpy().reshape(-1, window)
    is_salted = values(group, "scattered")

    leaves = np.arange(len(group))
    nodes = np.zeros(len(group), np.int64)
    for depth in range(window):
        nodes = (
            pa.array(nodes << 32 | symbols[leaves, depth])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        is_internal = (np.bincount(nodes)[nodes] > 1) | is_salted[leaves]
        leaves = leaves[is_internal]
        nodes = nodes[is_internal]

    doc_ids = values(group, "doc_id")[leaves]
    min_doc_ids = np.full(len(group), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, nodes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[nodes]
    output_mask = is_duplicate | is_salted[leaves]
    paths = group["path"].take(
        pa.array(leaves[output_mask], mask=is_duplicate[output_mask])
    )
    return (
        group.select(["doc_id", "variant", "start"])
        .take(leaves[output_mask])
        .append_column("path", paths)
    )


def cut_out(window: int, texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Remove from each text the words covered by the suffix paths in its ``runs``."""
    words = TokenizedTexts.of(texts)
    is_removed = _covered_words_mask(words, runs, window)
    n_removed = words.count_per_text(is_removed)
    return to_struct_array(
        n_words=words.counts,
        n_removed=n_removed,
        repeats=words.spans(is_removed),
        kept_text=words.join(np.flatnonzero(~is_removed), words.counts - n_removed),
    )


def _covered_words_mask(
    words: TokenizedTexts, runs: pa.Array, depth: int
) -> np.ndarray:
    """Return a mask of the first ``depth`` words of every suffix in each text's ``runs``."""
    flat = runs.flatten()
    starts = (
        np.repeat(words.bounds[:-1], runs.value_lengths().fill_null(0).to_numpy())
        + flat.field("start").to_numpy()
    )
    return span_coverage_mask(
        len(words.starts),
        starts,
        starts + flat.field("suffixes").to_numpy() + depth - 1,
    )


def _extract_suffixes(
    window: int, rows: pa.RecordBatch
) -> tuple[TokenizedTexts, np.ndarray, dict, np.ndarray]:
    """Return the tokenized segments, plus the first word index, location and location hash of each suffix."""
    words = TokenizedTexts.of(rows["text"])
    suffixes = words.window_starts(window)
    row_indices = words.owners()[suffixes]
    starts = values(rows, "start")[row_indices] + suffixes - words.bounds[row_indices]
    location_hashes = combine_hashes(
        values(rows, "doc_id")[row_indices].view(np.uint64), starts.view(np.uint64)
    )
    return (
        words,
        suffixes,
        _build_location_columns(rows, row_indices, starts),
        location_hashes,
    )


def _build_location_columns(
    rows: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray
) -> dict:
    return {name: rows[name].take(row_indices) for name in ("doc_id", "variant")} | {
        "start": starts.astype(np.int32)
    }
