"""Distance and k-nearest-neighbour kernels for one tile of queries and candidates."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import iadd

import numpy as np
import pyarrow as pa

from reelatlas.kernels.arrays import (
    Vectors,
    is_sparse,
    find_run_starts,
    iter_row_slices,
    sparse_entries,
    to_matrix,
    values,
    infer_dimension,
)
from reelatlas.kernels.postings import generate_candidate_pairs

# Distances are rounded to multiples of 1e-9 so that floating-point noise cannot affect tie-breaking.
ROUNDING_SCALE = 1e9
# Up to this many dimensions, subtracting coordinates is as fast as a matrix product and loses no precision.
_MAX_DIRECT_DIMENSION = 4
# Single-precision squared distances between unit vectors that differ by less than this count as tied.
_TIE_TOLERANCE = 2e-6
_NEAR_THRESHOLD = 1e-3
_NUM_BANDS = 8
_MAX_BUFFERED_PAIRS = 1 << 18

_SEARCH_RADIUS_SCHEMA = pa.schema({"id": pa.int64(), "reach": pa.float64()})
_CLOSER_COUNTS_SCHEMA = pa.schema(
    {"src": pa.int64(), "dst": pa.int64(), "closer": pa.int64()}
)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the pairwise squared Euclidean distances between the rows of two matrices."""
    if left.shape[1] <= _MAX_DIRECT_DIMENSION:
        differences = (
            np.subtract.outer(a, b)
            for a, b in zip(left.T, np.ascontiguousarray(right.T))
        )
        return reduce(
            iadd, (np.square(difference, out=difference) for difference in differences)
        )
    sq_dist = (-2 * left) @ right.T
    sq_dist += _squared_norms(right)
    sq_dist += _squared_norms(left)[:, None]
    return sq_dist


def add_rounding_margin(distance: np.ndarray) -> np.ndarray:
    """Return an upper bound on any distance that is at most ``distance`` after both are rounded."""
    return distance * (1 + 1e-12) + 2 / ROUNDING_SCALE


def bound_reach(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Compute a search radius (``reach``) for each query that contains ``k`` candidates from this tile alone."""
    results = [_SEARCH_RADIUS_SCHEMA.empty_table()]
    for batch, sq_dist, error in _iter_approx_distances(queries, candidates):
        results.append(
            pa.table(
                [
                    batch["id"],
                    add_rounding_margin(np.sqrt(_kth_smallest(sq_dist, k) + error)),
                ],
                _SEARCH_RADIUS_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def bound_reach_in_cells(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Like ``bound_reach``, but limited to each query's ``cells``. Omits queries with fewer than ``k`` candidates."""
    radius = np.full(len(queries), np.inf)
    for query_rows, _, _, _, current_radius in _iter_approx_cell_distances(
        queries, candidates, k
    ):
        radius[query_rows] = add_rounding_margin(current_radius)
    return pa.table([queries["id"], radius], _SEARCH_RADIUS_SCHEMA).filter(
        np.isfinite(radius)
    )


def find_nearest(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest candidates in this tile, within its search radius (``reach``) if it has one.

    Fast approximate distances produce a shortlist that is guaranteed to contain the true neighbours. Exact distances
    are computed only for that shortlist.
    """
    ids = values(candidates, "id")
    tie_breakers = values(candidates, "tie")
    empty = np.empty(0, np.int32)
    results = [
        _build_neighbour_table(queries, empty, candidates, empty, empty, np.empty(0))
    ]
    for batch, sq_dist, error in _iter_approx_distances(queries, candidates):
        radius = np.sqrt(_kth_smallest(sq_dist, k) + error)
        if "reach" in batch.column_names:
            radius = np.minimum(radius, values(batch, "reach"))
        query_idx, cand_idx = _find_pairs_within_radius(sq_dist, error, radius)

        distance = _compute_exact_distances(
            batch["vector"], query_idx, candidates["vector"], cand_idx
        )
        top_k, rank = _select_top_k(
            query_idx, distance, tie_breakers[cand_idx], ids[cand_idx], k
        )
        results.append(
            _build_neighbour_table(
                batch,
                query_idx[top_k],
                candidates,
                cand_idx[top_k],
                rank,
                distance[top_k],
            )
        )
    return pa.concat_tables(results)


def locate_nearest(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Run ``find_nearest`` on each slice of the candidates, using the candidate's ``cell`` as its payload."""
    with_payload = candidates.select(["id", "vector", "group", "tie"]).append_column(
        "payload", candidates["cell"]
    )
    batches = iter_row_slices(
        with_payload, infer_dimension(queries["vector"], with_payload["vector"])
    )
    return pa.concat_tables(find_nearest(queries, batch, k) for batch in batches)


def find_nearest_far_off(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Run ``find_nearest`` for the queries whose search radius (``reach``) is at least 1."""
    return find_nearest(queries.filter(values(queries, "reach") >= 1), candidates, k)


def find_nearest_in_cells(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Like ``find_nearest``, but limited to candidates whose ``cell`` is in the query's ``cells``."""
    top_k = _TopKBuffer(queries, candidates, k)
    pending_pairs = []
    num_pending = 0
    for query_rows, cand_rows, sq_dist, error, radius in _iter_approx_cell_distances(
        queries, candidates, k
    ):
        query_idx, cand_idx = _find_pairs_within_radius(sq_dist, error, radius)
        pending_pairs.append(
            query_rows[query_idx] * len(candidates) + cand_rows[cand_idx]
        )
        if (num_pending := num_pending + len(query_idx)) >= _MAX_BUFFERED_PAIRS:
            top_k.offer(np.sort(np.concatenate(pending_pairs)))
            pending_pairs, num_pending = [], 0
    if num_pending:
        top_k.offer(np.sort(np.concatenate(pending_pairs)))
    return top_k.hits()


def find_nearest_by_terms(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Like ``find_nearest``, but limited to candidates that share a term with the query and are within ``reach``."""
    top_k = _TopKBuffer(queries, candidates, k)

    def get_min_cosines() -> np.ndarray:
        return np.maximum(1 - top_k.reach * top_k.reach / 2, 0)

    for pairs in generate_candidate_pairs(
        queries["vector"], candidates["vector"], get_min_cosines
    ):
        top_k.offer(pairs)
    return top_k.hits()


def squared_pair_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute the square of the rounded distance between the two vectors in each row."""
    rows = np.arange(len(left))
    return pa.array(_compute_exact_distances(left, rows, right, rows) ** 2)


def count_closer(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """For each query and each of its ``targets``, count the candidates that are closer, breaking ties by lower id.

    Each target has an ``id`` and a ``level``, which is its squared distance from the query.
    """
    candidates = candidates.sort_by("id")
    results = [_CLOSER_COUNTS_SCHEMA.empty_table()]
    for batch, sq_dist, _ in _iter_approx_distances(queries, candidates):
        targets = batch["targets"].combine_chunks()
        query_idx = np.repeat(np.arange(len(batch)), targets.value_lengths().to_numpy())
        dst, thresholds = (targets.flatten().field(name) for name in ("id", "level"))
        splits = np.searchsorted(values(candidates, "id"), dst.to_numpy())
        closer_counts = [
            np.count_nonzero(sq_dist[row, :split] <= threshold + _TIE_TOLERANCE)
            + np.count_nonzero(sq_dist[row, split:] < threshold - _TIE_TOLERANCE)
            for row, split, threshold in zip(query_idx, splits, thresholds.tolist())
        ]
        results.append(
            pa.table(
                [values(batch, "id")[query_idx], dst, closer_counts],
                _CLOSER_COUNTS_SCHEMA,
            )
        )
    return pa.concat_tables(results)


class _TopKBuffer:
    """Tracks each query's running top ``k`` candidates and the search radius (``reach``) for finding better ones."""

    def __init__(self, queries: pa.Table, candidates: pa.Table, k: int) -> None:
        self._queries = queries
        self._candidates = candidates
        self._k = k
        has_radius = "reach" in queries.column_names
        self.reach = (
            add_rounding_margin(values(queries, "reach"))
            if has_radius
            else np.full(len(queries), np.inf)
        )
        self._by_tie = np.lexsort((values(candidates, "id"), values(candidates, "tie")))
        self._turns = np.argsort(self._by_tie)
        # Indexed by (query, rank): the distance and the candidate's tie-break rank, which is -1 for an empty slot.
        self._distance = np.zeros((len(queries), k))
        self._turn = np.full((len(queries), k), -1, np.int32)

    def offer(self, pairs: np.ndarray) -> None:
        """Update the top k from sorted ``pairs`` encoded as ``query * len(candidates) + candidate``. Duplicates are allowed."""
        query_idx, cand_idx = np.divmod(pairs, len(self._candidates))
        distance = _compute_exact_distances(
            self._queries["vector"], query_idx, self._candidates["vector"], cand_idx
        )
        is_other_group = (
            values(self._queries, "group")[query_idx]
            != values(self._candidates, "group")[cand_idx]
        )
        for pair_idx in iter_row_slices(
            np.flatnonzero(is_other_group & (distance <= self.reach[query_idx])),
            16 * self._k,
        ):
            self._enter(
                query_idx[pair_idx], distance[pair_idx], self._turns[cand_idx[pair_idx]]
            )

    def hits(self) -> pa.Table:
        query_idx, slot = np.nonzero(self._turn >= 0)
        cand_idx = self._by_tie[self._turn[query_idx, slot]]
        return _build_neighbour_table(
            self._queries,
            query_idx,
            self._candidates,
            cand_idx,
            slot + 1,
            self._distance[query_idx, slot],
        )

    def _enter(
        self, query_idx: np.ndarray, distance: np.ndarray, tie_rank: np.ndarray
    ) -> None:
        updated_queries = query_idx[find_run_starts(query_idx)]
        row, slot = np.nonzero(self._turn[updated_queries] >= 0)
        entries = updated_queries[row], slot
        unique_dists, dist_rank = np.unique(
            np.r_[distance, self._distance[entries]], return_inverse=True
        )
        # Sorting one packed integer key per pair is several times faster than sorting by three keys.
        shape = len(self._queries), len(unique_dists), len(self._candidates)
        keys = np.sort(
            np.ravel_multi_index(
                (
                    np.r_[query_idx, entries[0]],
                    dist_rank,
                    np.r_[tie_rank, self._turn[entries]],
                ),
                shape,
            )
        )
        query_idx, dist_rank, tie_rank = np.unravel_index(
            keys[find_run_starts(keys)], shape
        )
        slot = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        in_top_k = slot < self._k
        is_kth = slot == self._k - 1
        entries = query_idx[in_top_k], slot[in_top_k]
        self._distance[entries], self._turn[entries] = (
            unique_dists[dist_rank[in_top_k]],
            tie_rank[in_top_k],
        )
        self.reach[query_idx[is_kth]] = add_rounding_margin(
            unique_dists[dist_rank[is_kth]]
        )


def _select_top_k(
    query_idx: np.ndarray,
    distance: np.ndarray,
    tie_breakers: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each query's top ``k`` pairs. ``query_idx`` must be sorted ascending."""
    rank = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
    return (
        np.lexsort((ids, tie_breakers, distance, query_idx))[rank <= k],
        rank[rank <= k],
    )


def _build_neighbour_table(
    queries: pa.Table,
    src: np.ndarray,
    candidates: pa.Table,
    dst: np.ndarray,
    rank: np.ndarray,
    distance: np.ndarray,
) -> pa.Table:
    columns = {
        "src": queries["id"].take(src),
        "dst": candidates["id"].take(dst),
        "neighbour_rank": rank.astype(np.int32),
        "distance": distance,
        "tie": candidates["tie"].take(dst),
    }
    for name, table, rows in (
        ("src_payload", queries, src),
        ("dst_payload", candidates, dst),
    ):
        if "payload" in table.column_names:
            columns[name] = table["payload"].take(rows)
    return pa.table(columns)


def _iter_approx_distances(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield query batches with their approximate squared distances to all candidates and an error bound.

    Candidates in the same group as the query are excluded by setting their distance to infinity.
    """
    if not len(queries) or not len(candidates):
        return
    dim = infer_dimension(queries["vector"], candidates["vector"])
    dtype = (
        np.float32
        if is_sparse(candidates["vector"]) and dim > _MAX_DIRECT_DIMENSION
        else np.float64
    )
    cand_matrix = to_matrix(candidates["vector"], dim, dtype)
    relative_error = (
        0.0 if dim <= _MAX_DIRECT_DIMENSION else (dim + 8) * float(np.finfo(dtype).eps)
    )
    max_sq_norm = _squared_norms(cand_matrix).max()
    groups = values(candidates, "group")
    # Matrix multiplication benefits from large batches, while direct subtraction needs batches that fit the CPU cache.
    for batch in iter_row_slices(
        queries, max(len(candidates), dim) * (16 if dim <= _MAX_DIRECT_DIMENSION else 1)
    ):
        query_matrix = to_matrix(batch["vector"], dim, dtype)
        sq_dist = squared_distances(query_matrix, cand_matrix)
        sq_dist[values(batch, "group")[:, None] == groups] = np.inf
        yield batch, sq_dist, relative_error * (
            _squared_norms(query_matrix).astype(np.float64) + max_sq_norm
        )


def _iter_approx_cell_distances(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run ``_iter_approx_distances`` on each candidate ``cell`` for the queries that list it in their ``cells``.

    Yields the query and candidate row indices, the squared distances, their error bound, and a radius per query that
    contains ``k`` of the candidates seen so far. Each query's most likely cell is probed first.
    """
    query_cells = queries["cells"].combine_chunks()
    cand_cells = values(candidates, "cell")
    probe_queries = np.repeat(
        np.arange(len(queries)), query_cells.value_lengths().to_numpy()
    )
    probe_cells = query_cells.flatten().to_numpy()
    local_probes = np.flatnonzero(np.isin(probe_cells, cand_cells))
    first_probes = find_run_starts(probe_queries[local_probes])
    top_k_sq_dist = np.full((len(queries), k), np.inf)
    queries, candidates = (
        table.select(["vector", "group"]) for table in (queries, candidates)
    )
    for probes in (local_probes[first_probes], np.delete(local_probes, first_probes)):
        probes = probes[np.argsort(probe_cells[probes], kind="stable")]
        for probe_group in np.split(probes, find_run_starts(probe_cells[probes]))[1:]:
            pending_rows = probe_queries[probe_group]
            cand_rows = np.flatnonzero(cand_cells == probe_cells[probe_group[0]])
            for batch, sq_dist, error in _iter_approx_distances(
                queries.take(pending_rows), candidates.take(cand_rows)
            ):
                query_rows, pending_rows = np.split(pending_rows, [len(batch)])
                cell_top_k = (
                    np.partition(sq_dist, min(k, len(cand_rows)) - 1, axis=1)[:, :k]
                    + error[:, None]
                )
                top_k_sq_dist[query_rows] = np.sort(
                    np.hstack([top_k_sq_dist[query_rows], cell_top_k]), axis=1
                )[:, :k]
                yield query_rows, cand_rows, sq_dist, error, np.sqrt(
                    top_k_sq_dist[query_rows, -1]
                )


def _find_pairs_within_radius(
    sq_dist: np.ndarray, error: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the approximate distances that may be within their row's ``radius``."""
    threshold = np.minimum(
        add_rounding_margin(radius) ** 2 + error, np.finfo(sq_dist.dtype).max
    ).astype(sq_dist.dtype)
    return np.divmod(np.flatnonzero(sq_dist <= threshold[:, None]), sq_dist.shape[1])


def _kth_smallest(sq_dist: np.ndarray, k: int) -> np.ndarray:
    if k > sq_dist.shape[1]:
        return np.full(len(sq_dist), np.inf)
    return (
        sq_dist.min(axis=1)
        if k == 1
        else np.partition(sq_dist, k - 1, axis=1)[:, k - 1]
    )


def _compute_exact_distances(
    left: Vectors, left_rows: np.ndarray, right: Vectors, right_rows: np.ndarray
) -> np.ndarray:
    """Compute rounded double-precision distances for the given pairs.

    Distances are symmetric and exactly 0 for equal vectors. ``left_rows`` must be sorted ascending.
    """
    dim = infer_dimension(left, right)
    distance = np.empty(len(left_rows))
    for rows in iter_row_slices(left_rows[find_run_starts(left_rows)], 8 * dim):
        pair_slice = slice(*np.searchsorted(left_rows, [rows[0], rows[-1] + 1]))
        local_rows = np.searchsorted(rows, left_rows[pair_slice])
        distance[pair_slice] = _compute_exact_distances_slice(
            left.take(rows), local_rows, right, right_rows[pair_slice], dim
        )
    return distance


def _compute_exact_distances_slice(
    left: Vectors,
    left_rows: np.ndarray,
    right: Vectors,
    right_rows: np.ndarray,
    dim: int,
) -> np.ndarray:
    matrix = to_matrix(left, dim)
    sq_dist = np.zeros(len(left_rows))
    if is_sparse(left):
        rows, _, weights = sparse_entries(left)
        left_sq_norms = np.bincount(rows, weights * weights, len(left))
        for pairs in iter_row_slices(np.arange(len(sq_dist)), dim):
            pair, index, weight = sparse_entries(right.take(right_rows[pairs]))
            dots = np.bincount(
                pair, weight * matrix[left_rows[pairs][pair], index], len(pairs)
            )
            sq_dist[pairs] = (
                left_sq_norms[left_rows[pairs]]
                + np.bincount(pair, weight * weight, len(pairs))
                - 2 * dots
            )
    # That formula suffers catastrophic cancellation for close pairs, so subtract those and all dense pairs elementwise.
    for pairs in iter_row_slices(np.flatnonzero(sq_dist < _NEAR_THRESHOLD), 16 * dim):
        sq_dist[pairs] = _squared_norms(
            matrix[left_rows[pairs]] - to_matrix(right.take(right_rows[pairs]), dim)
        )

    distance = np.sqrt(sq_dist)
    # Skip rounding from 2 ** 22 upwards, where a double no longer has nine decimal places of precision.
    return np.where(
        distance < 2**22,
        np.floor(distance * ROUNDING_SCALE + 0.5) / ROUNDING_SCALE,
        distance,
    )


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
