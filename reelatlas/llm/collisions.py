"""Executor-side kernels for the MinHash join: signatures, posting list merging and exact Jaccard verification."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelatlas.kernels.arrays import concat_ranges, find_run_starts, values
from reelatlas.kernels.islands import merge_components
from reelatlas.llm.frames import iter_text_slices
from reelatlas.llm.words import (
    CASE_FOLDED_TABLE,
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    combine_hashes,
    ngram_hashes,
)

SIGNATURE_LENGTH = 128
_SHINGLES_PER_BATCH = 256


class SimilarityConfig(NamedTuple):
    """Near-duplicate settings. Texts match if their shingle sets have Jaccard similarity of at least ``min_percent``.

    ``miss_chance`` is the allowed probability that a pair exactly at the threshold has too few collisions to be compared.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_chance: float = 1e-6

    def min_collisions(self) -> int:
        """Return the highest collision threshold that keeps the false negative rate within ``miss_chance``."""
        p, n = self.min_percent / 100, SIGNATURE_LENGTH
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. Fewer than ``width`` words form a single shingle."""
    words = TokenizedTexts.of(texts, CASE_FOLDED_TABLE)
    ngrams = ngram_hashes(
        np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0), width
    )
    offsets = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _deduplicate_sorted(ngrams[offset : offset + size])
        for offset, size in zip(offsets.tolist(), sizes.tolist())
    ]


def sketch(width: int, texts: pa.Array) -> pa.Array:
    """Compute a MinHash sketch for each text.

    A sketch contains the size and digest of the shingle set, the signature's coordinate-value pairs (``tokens``) and
    one byte of each signature value (``marks``).
    """
    shingle_sets = compute_shingle_sets(texts, width)
    coordinates = np.arange(SIGNATURE_LENGTH, dtype=np.uint64)
    # Multiplying by an odd number permutes the 64-bit hashes.
    permutations = combine_hashes(coordinates + np.uint64(1), coordinates) | np.uint64(
        1
    )
    signatures = np.full((len(shingle_sets), SIGNATURE_LENGTH), np.iinfo(np.uint64).max)
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            permuted = (
                shingles[start : start + _SHINGLES_PER_BATCH, None] * permutations
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)

    tokens = (signatures * np.uint64(SIGNATURE_LENGTH) + coordinates).view(np.int64)
    return to_struct_array(
        n_shingles=np.array([len(shingles) for shingles in shingle_sets], np.int64),
        digest=pa.array(
            [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            pa.binary(),
        ),
        tokens=to_list_array(
            tokens.ravel(), np.full(len(shingle_sets), SIGNATURE_LENGTH)
        ),
        marks=pa.array(
            [row.tobytes() for row in (signatures >> np.uint64(24)).astype(np.uint8)],
            pa.binary(),
        ),
    )


def merge_posting_lists(
    tokens: np.ndarray,
    members: np.ndarray,
    roots: np.ndarray,
    filter_pairs: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge the components in ``roots`` for every pair of members that shares a token and passes ``filter_pairs``.

    Each iteration compares the head of every posting list with the rest of that list, then removes the head. Pairs that
    are already connected are skipped, as are lists within one component, so a list of near-duplicates takes one iteration.
    """
    order = np.lexsort((members, tokens))
    for iteration in count(1):
        tokens, members = tokens[order], members[order]
        if not len(tokens):
            return roots
        list_starts = find_run_starts(tokens)
        lengths = np.diff(np.r_[list_starts, len(tokens)])
        heads = np.repeat(members[list_starts], lengths)
        disconnected = roots[heads] != roots[members]
        left, right = np.divmod(
            _deduplicate_sorted(
                heads[disconnected] * len(roots) + members[disconnected]
            ),
            len(roots),
        )
        matched = filter_pairs(left, right)
        roots = merge_components(roots, left[matched], right[matched])

        pending = np.repeat(
            np.logical_or.reduceat(roots[heads] != roots[members], list_starts), lengths
        )
        pending[list_starts] = False
        order = np.flatnonzero(pending)
        if iteration.bit_count() == 1:
            # Sort members of small components first, so a list can finish as soon as they have been processed.
            order = order[
                np.lexsort((np.bincount(roots)[roots[members[order]]], tokens[order]))
            ]


def find_colliding_pairs(
    signatures: np.ndarray, needed: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs whose signatures match in at least ``needed`` coordinates.

    A pair is pruned once it can no longer reach that count. Comparing a coordinate replaces a posting list lookup.
    Using one byte per value can only overcount collisions.
    """
    candidates = np.arange(len(left))
    mismatches = np.zeros(len(left), np.int64)
    for segment in np.split(
        signatures, [SIGNATURE_LENGTH // 2, 3 * SIGNATURE_LENGTH // 4], axis=1
    ):
        mismatches += np.count_nonzero(
            segment[left[candidates]] != segment[right[candidates]], axis=1
        )
        viable = mismatches <= SIGNATURE_LENGTH - needed
        candidates = candidates[viable]
        mismatches = mismatches[viable]
    return candidates


def link_postings(needed: int, postings: pa.Table) -> pa.Table:
    """Return enough edges to connect all documents that share a posting list and have at least ``needed`` collisions."""
    # Sort so that a retried task produces the same edges.
    postings = postings.sort_by(
        [(name, "ascending") for name in ("token", "doc_id", "marks")]
    )
    signatures = _signature_matrix(postings)
    row_idx = np.arange(len(postings))
    roots = merge_posting_lists(
        values(postings, "token"),
        row_idx,
        row_idx,
        lambda *pairs: find_colliding_pairs(signatures, needed, *pairs),
    )
    return _build_spanning_forest(values(postings, "doc_id"), roots)


def link_block(similarity: SimilarityConfig, block: pa.Table) -> pa.Table:
    """Return enough edges to connect the components of a block's documents that collide and pass the exact Jaccard check.

    Documents with the same non-negative ``side`` are not compared with each other.
    """
    block = block.sort_by([("centrality", "descending"), ("doc_id", "ascending")])
    texts = block["text"].combine_chunks()
    prefixes = block["prefix"].combine_chunks()
    shingle_sets = [
        shingle_set
        for chunk in iter_text_slices(texts)
        for shingle_set in compute_shingle_sets(texts[chunk], similarity.shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.cumsum(sizes) - sizes
    shingles = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    in_head = np.zeros(len(shingles), bool)

    signatures = _signature_matrix(block)
    min_collisions = similarity.min_collisions()
    side = values(block, "side")
    compared = (side[:, None] == side) & (side >= 0)

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(~compared[left, right])
        compared[left, right] = compared[right, left] = True
        candidates = candidates[
            find_colliding_pairs(
                signatures, min_collisions, left[candidates], right[candidates]
            )
        ]
        verified = [candidates[:0]]
        for pairs in np.split(candidates, find_run_starts(left[candidates]))[1:]:
            head, others = left[pairs[0]], right[pairs]
            head_shingles = shingles[offsets[head] : offsets[head] + sizes[head]]
            in_head[head_shingles] = True
            is_shared = in_head[shingles[concat_ranges(offsets[others], sizes[others])]]
            in_head[head_shingles] = False
            intersection = np.add.reduceat(
                is_shared, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64
            )
            verified.append(
                pairs[
                    100 * intersection
                    >= similarity.min_percent
                    * (sizes[head] + sizes[others] - intersection)
                ]
            )
        return np.concatenate(verified)

    component_ids = values(block, "component_id")
    _, first_row, component_idx = np.unique(
        component_ids, return_index=True, return_inverse=True
    )
    members = np.repeat(np.arange(len(block)), prefixes.value_lengths().to_numpy())
    return _build_spanning_forest(
        component_ids,
        merge_posting_lists(
            prefixes.flatten().to_numpy(),
            members,
            first_row[component_idx],
            verify_pairs,
        ),
    )


def _deduplicate_sorted(numbers: np.ndarray) -> np.ndarray:
    numbers = np.sort(numbers)
    return np.concatenate((numbers[:1], numbers[1:][numbers[1:] != numbers[:-1]]))


def _signature_matrix(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint8).reshape(
        -1, SIGNATURE_LENGTH
    )


def _build_spanning_forest(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    non_root = ids != ids[roots]
    edges = pa.table({"src": ids[non_root], "dst": ids[roots][non_root]})
    return edges.group_by(["src", "dst"], use_threads=False).aggregate([])
