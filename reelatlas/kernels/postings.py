"""Candidate pair generation for cosine similarity search over a tile of sparse vectors with L2 norm 1 or 0.

With terms ordered from least to most frequent, a vector's suffix norm at a term is its L2 norm from that term onward.
The cosine similarity of two vectors is at most the product of their suffix norms at their first shared term (Anastasiu
and Karypis, L2AP: Fast Cosine Similarity Search with Prefix L-2 Norm Bounds, ICDE 2014). Assigning terms to buckets
round-robin and summing that product over the buckets gives a much tighter bound for the pairs that pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from reelatlas.kernels.arrays import (
    Vectors,
    find_run_starts,
    iter_row_slices,
    sparse_entries,
    infer_dimension,
)

_NUM_TERM_BUCKETS = 128
# Allows for rounding error in the bounds, which are computed in single precision.
_COSINE_TOLERANCE = 1e-4
_PAIRS_PER_BATCH = 1 << 17


def generate_candidate_pairs(
    left: Vectors, right: Vectors, get_min_cosines: Callable[[], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield batches containing every pair that shares a term and meets the left row's cosine threshold.

    Batches may include false positives. A pair is encoded as ``left_row * len(right) + right_row``. Each batch is
    strictly ascending, but may repeat pairs from earlier batches. ``get_min_cosines`` is called again after every
    batch, since processing its pairs can raise the thresholds.
    """
    dim = infer_dimension(left, right)
    thresholds = (get_min_cosines() - _COSINE_TOLERANCE).astype(np.float32)
    left_index = _InvertedIndex(left, dim)
    right_index = _InvertedIndex(right, dim)
    buffered, num_buffered = [], 0
    for rank, term in enumerate(np.argsort(-left_index.lengths * right_index.lengths)):
        if not left_index.lengths[term] or not right_index.lengths[term]:
            break
        (left_rows, left_norms), (right_rows, right_norms) = left_index.add(
            term, rank % _NUM_TERM_BUCKETS
        ), right_index.add(term, rank % _NUM_TERM_BUCKETS)
        min_norms = thresholds[left_rows] / left_norms
        order = np.argsort(-right_norms)
        # Each left row is compared only to right rows with a large enough suffix norm, which sort first.
        counts = np.searchsorted(-right_norms[order], -min_norms, "right")
        right_rows = right_rows[order[: counts.max()]]
        right_bucket_norms = right_index.folds[right_rows]
        for chunk in iter_row_slices(
            np.argsort(-counts)[: np.count_nonzero(counts)],
            16 * max(len(right_rows), 1024),
        ):
            chunk_rows = left_rows[chunk]
            count = counts[chunk[0]]
            upper_bounds = left_index.folds[chunk_rows] @ right_bucket_norms[:count].T
            left_idx, right_idx = np.divmod(
                np.flatnonzero(upper_bounds >= thresholds[chunk_rows, None]), count
            )
            buffered.append(chunk_rows[left_idx] * len(right) + right_rows[right_idx])
            if (num_buffered := num_buffered + len(left_idx)) >= _PAIRS_PER_BATCH:
                yield _merge_unique(buffered)
                buffered = []
                num_buffered = 0
                thresholds = (get_min_cosines() - _COSINE_TOLERANCE).astype(np.float32)
    if num_buffered:
        yield _merge_unique(buffered)


def _merge_unique(arrays: list[np.ndarray]) -> np.ndarray:
    sorted_values = np.sort(np.concatenate(arrays))
    return sorted_values[find_run_starts(sorted_values)]


class _InvertedIndex:
    """Posting lists by term, plus each row's L2 norm over the terms added so far, both overall and per bucket."""

    def __init__(self, vectors: Vectors, dim: int) -> None:
        rows, terms, weights = sparse_entries(vectors)
        order = np.argsort(terms.astype(np.min_scalar_type(dim)), kind="stable")
        self.lengths = np.bincount(terms, minlength=dim)
        self.folds = np.zeros((len(vectors), _NUM_TERM_BUCKETS), np.float32)
        self._rows = rows.astype(np.int32)[order]
        self._weights = weights.astype(np.float32)[order]
        self._ends = self.lengths.cumsum()
        self._mass = np.full(len(vectors), np.finfo(np.float64).tiny)

    def add(self, term: int, bucket: int) -> tuple[np.ndarray, np.ndarray]:
        """Add ``term`` to the running norms and return the rows that contain it, with their suffix norms."""
        entries = slice(self._ends[term] - self.lengths[term], self._ends[term])
        rows = self._rows[entries].astype(np.int64)
        weights = self._weights[entries]
        self._mass[rows] += weights * weights
        self.folds[rows, bucket] = np.sqrt(
            np.square(self.folds[rows, bucket]) + weights * weights
        )
        return rows, np.sqrt(self._mass[rows])
