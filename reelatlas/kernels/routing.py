"""Kernels for splitting a cell of a cell tree and routing rows from a cell to its children."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelatlas.kernels.arrays import (
    from_matrix,
    is_sparse,
    rebatch,
    find_run_starts,
    iter_row_slices,
    to_matrix,
    values,
    infer_dimension,
)
from reelatlas.kernels.distances import squared_distances, add_rounding_margin
from reelatlas.kernels.seeding import refine_centroids

# The children of cell c are numbered from c * MAX_CHILDREN.
MAX_CHILDREN = 512
_PIVOT_ITERATIONS = 5
# Routing keeps several rows-by-children matrices in memory at once, so its slices are smaller by this factor.
_NUM_MATRICES = 16


def fit_pivots(sample: pa.Table, rows_per_pivot: float) -> pa.Table:
    """Fit pivots for the children of the cell that ``sample`` was drawn from. Denser regions get more pivots."""
    sample = sample.sort_by([("draw", "ascending"), ("id", "ascending")])
    sparse = is_sparse(sample["vector"])
    points = to_matrix(
        sample["vector"],
        infer_dimension(sample["vector"]),
        np.float32 if sparse else np.float64,
    )
    pivots = points[
        : int(np.clip(round(len(points) / rows_per_pivot), 1, MAX_CHILDREN))
    ]
    for _ in range(_PIVOT_ITERATIONS):
        pivots = refine_centroids(points, np.ones(len(points)), pivots, 1)
        if sparse:
            # Normalize: the mean of dissimilar texts has a small norm and would attract every text with no close pivot.
            pivots = pivots / np.maximum(
                np.linalg.norm(pivots, axis=1, keepdims=True), 1e-9
            )
    parent_ids = np.repeat(sample["cell"][0].as_py(), len(pivots))
    child_ids = parent_ids * MAX_CHILDREN + np.arange(len(pivots))
    return pa.table(
        {"cell": parent_ids, "id": child_ids, "vector": from_matrix(pivots, sparse)}
    )


def route_batches(
    batches: Iterable[pa.RecordBatch],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    children: pa.Table,
    rows: int,
) -> Iterator[pa.RecordBatch]:
    """Apply one of this module's routing kernels to a partition, in batches of about ``rows`` rows."""
    for table in rebatch(batches, rows):
        yield from kernel(table, children).to_batches()


def to_nearest_children(rows: pa.Table, children: pa.Table, beam: int) -> pa.Table:
    """Route each row to the ``beam`` children with the nearest pivots, adding the squared distance as ``gap``."""
    if not len(rows) or not len(children):
        return _assign_to_cells(
            rows, values(rows, "cell") * MAX_CHILDREN, np.zeros(len(rows))
        )
    dim = infer_dimension(rows["vector"], children["vector"])
    children = children.sort_by("id")
    pivots = to_matrix(children["vector"], dim)
    routed = []
    for chunk in iter_row_slices(rows, _NUM_MATRICES * max(len(children), dim)):
        sq_distances = squared_distances(to_matrix(chunk["vector"], dim), pivots)
        sq_distances[_same_group_mask(chunk, children)] = np.inf
        nearest = (
            sq_distances.argmin(axis=1)[:, None]
            if beam == 1
            else sq_distances.argsort(axis=1, kind="stable")[:, :beam]
        )
        row_idx = np.repeat(np.arange(len(chunk)), nearest.shape[1])
        child_idx = nearest.ravel()
        if beam == 1 and not is_sparse(rows["vector"]):
            # Recompute directly: these distances set cell radii, and a matrix product loses precision far from the origin.
            sq_distances[row_idx, child_idx] = np.square(
                to_matrix(chunk["vector"], dim) - pivots[child_idx]
            ).sum(axis=1)
        routed.append(
            _assign_to_cells(
                chunk.take(row_idx),
                values(children, "id")[child_idx],
                sq_distances[row_idx, child_idx],
                nearest.shape[1],
            )
        )
    return pa.concat_tables(routed)


def route_through_levels(
    batches: Iterable[pa.RecordBatch], levels: list[pa.Table], rows: int
) -> Iterator[pa.RecordBatch]:
    """Route a partition's rows down through ``levels``, choosing the nearest child of the current cell at each one."""
    for table in rebatch(batches, rows):
        columns = table.column_names
        for children in levels:
            table, parent_ids = table.select(columns).sort_by("cell"), values(
                children, "cell"
            )
            cell_ids = values(table, "cell")
            starts = find_run_starts(cell_ids).tolist()
            table = pa.concat_tables(
                to_nearest_children(
                    table[start:end],
                    children.take(np.flatnonzero(parent_ids == cell_ids[start])),
                    1,
                )
                for start, end in zip(starts, [*starts[1:], len(table)])
            )
        yield from table.combine_chunks().to_batches()


def order_cells_by_similarity(cells: pa.Table) -> np.ndarray:
    """Return sibling cell ids ordered by average-linkage clustering, which keeps cells with nearby pivots together."""
    cells = cells.sort_by("id")
    pivots = to_matrix(cells["vector"], infer_dimension(cells["vector"]))
    sq_distances = np.nan_to_num(squared_distances(pivots, pivots))
    clusters = [[i] for i in range(len(cells))]
    np.fill_diagonal(sq_distances, np.nan)
    for _ in range(len(cells) - 1):
        target, source = sorted(divmod(int(np.nanargmin(sq_distances)), len(cells)))
        weight = len(clusters[target]) / (len(clusters[target]) + len(clusters[source]))
        sq_distances[target] = sq_distances[:, target] = (
            weight * sq_distances[target] + (1 - weight) * sq_distances[source]
        )
        sq_distances[source] = sq_distances[:, source] = np.nan
        clusters[target] += clusters[source]
    return values(cells, "id")[clusters[0]]


def with_nearest_leaves(rows: pa.Table, leaves: pa.Table, beam: int) -> pa.Table:
    """Add a ``cells`` column listing the ``beam`` leaves with the nearest pivots, nearest first."""
    dim = infer_dimension(rows["vector"], leaves["vector"])
    beam = min(beam, len(leaves))
    leaves = leaves.sort_by("id")
    pivots = to_matrix(leaves["vector"], dim)
    leaf_ids = []
    for chunk in iter_row_slices(rows, 4 * max(len(leaves), dim)):
        sq_distances = squared_distances(to_matrix(chunk["vector"], dim), pivots)
        sq_distances[_same_group_mask(chunk, leaves)] = np.inf
        nearest = sq_distances.argpartition(beam - 1, axis=1)[:, :beam]
        order = np.lexsort((nearest, np.take_along_axis(sq_distances, nearest, axis=1)))
        leaf_ids.append(
            values(leaves, "id")[np.take_along_axis(nearest, order, axis=1).ravel()]
        )
    offsets = pa.array(np.arange(len(rows) + 1) * beam, pa.int32())
    return rows.append_column(
        "cells", pa.ListArray.from_arrays(offsets, np.concatenate(leaf_ids))
    )


def to_children_in_reach(rows: pa.Table, children: pa.Table) -> pa.Table:
    """Route each row to every child whose bounding box and bounding ball both intersect its search radius, ``reach``."""
    dim = infer_dimension(rows["vector"], children["low"])
    low, high, pivots = (
        to_matrix(children[name], dim) for name in ("low", "high", "vector")
    )
    routed = [_assign_to_cells(rows.slice(0, 0), np.empty(0, np.int64), np.empty(0))]
    for chunk in iter_row_slices(rows, _NUM_MATRICES * len(children) * dim):
        points = to_matrix(chunk["vector"], dim)[:, None, :]
        box_offsets = points - np.clip(points, low, high)
        sq_distances = np.einsum("ijk,ijk->ij", box_offsets, box_offsets)
        search_radius = values(chunk, "reach")[:, None]
        pivot_distances = np.linalg.norm(points - pivots, axis=2)
        in_range = (np.sqrt(sq_distances) <= add_rounding_margin(search_radius)) & (
            pivot_distances
            <= add_rounding_margin(search_radius + values(children, "radius"))
        )
        row_idx, child_idx = np.nonzero(in_range & ~_same_group_mask(chunk, children))
        routed.append(
            _assign_to_cells(
                chunk.take(row_idx),
                values(children, "id")[child_idx],
                sq_distances[row_idx, child_idx],
            )
        )
    return pa.concat_tables(routed)


def _same_group_mask(rows: pa.Table, children: pa.Table) -> np.ndarray:
    """Return a rows-by-children mask of children that contain only the row's own group and so can be skipped."""
    if "sole_group" not in children.column_names:
        return np.zeros((len(rows), len(children)), bool)
    sole_group = children["sole_group"]
    return (
        values(rows, "group")[:, None] == sole_group.fill_null(0).to_numpy()
    ) & sole_group.is_valid().to_numpy()


def _assign_to_cells(
    rows: pa.Table,
    cell_ids: np.ndarray,
    sq_distances: np.ndarray,
    cells_per_row: int = 1,
) -> pa.Table:
    rows = rows.set_column(
        rows.column_names.index("cell"), "cell", pa.array(cell_ids, pa.int64())
    )
    ranks = pa.array(np.arange(len(rows)) % cells_per_row + 1, pa.int32())
    return rows.append_column(
        "gap", pa.array(sq_distances, pa.float64())
    ).append_column("rank", ranks)
