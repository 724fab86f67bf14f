"""In-memory layout and clustering for a single crawl, whose small page count bounds its number of films."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from reelatlas.kernels.arrays import to_matrix, values, infer_dimension
from reelatlas.kernels.distances import find_nearest, squared_distances
from reelatlas.kernels.forces import START_JITTER, Sweep, move_block
from reelatlas.kernels.seeding import (
    find_farthest_point,
    refine_centroids,
    init_centroid_candidates,
)


def find_crawl_neighbours(texts: pa.Table, k: int) -> pa.Table:
    """Return the exact ``k`` nearest neighbours of each distinct vector in a crawl, excluding the vector itself."""
    rows = texts.append_column("group", texts["id"]).append_column(
        "tie", pa.array(np.zeros(len(texts)))
    )
    return find_nearest(rows.combine_chunks(), rows.combine_chunks(), k).select(
        ["src", "dst", "distance"]
    )


def compute_crawl_layout(
    texts: pa.Table, edges: pa.Table, sweep: Sweep, side_length: float
) -> pa.Table:
    """Compute 2D positions for a crawl's distinct vectors, initialized by PCA scaled to a square of ``side_length``."""
    texts = texts.sort_by("id")
    matrix = to_matrix(texts["vector"], infer_dimension(texts["vector"]))
    centred = np.vstack([matrix - matrix.mean(axis=0), np.zeros_like(matrix[:1])])
    initial_xy = np.linalg.eigh(centred @ centred.T)[1][:-1, -2:].round(6)
    initial_xy = (
        side_length
        * (initial_xy - initial_xy.min(axis=0))
        / np.maximum(np.ptp(initial_xy, axis=0), 1e-9)
    )
    x, y = (
        initial_xy
        + START_JITTER * np.random.default_rng(sweep.seed).random(initial_xy.shape)
    ).T
    points = pa.table(
        {"id": texts["id"], "x": x, "y": y, "landmark": np.zeros(len(texts), bool)}
    )
    layout = (
        move_block(edges, points, sweep._replace(n_points=len(texts)))
        if len(edges)
        else points
    )
    return layout.select(["id", "x", "y"])


def assign_crawl_clusters(
    films: pa.Table, k: int, max_iterations: int, seed: int
) -> pa.Table:
    """Add each film's k-means ``cluster`` and its centroid.

    With fewer than ``k`` distinct positions, films at duplicate positions form the remaining clusters.
    """
    films = films.sort_by("row_idx")
    points = np.c_[values(films, "x"), values(films, "y")]
    unique_points, first_idx, counts = np.unique(
        points, axis=0, return_index=True, return_counts=True
    )
    candidates = init_centroid_candidates(
        unique_points, counts.astype(float), min(k, len(unique_points)), seed
    )
    centres = min(
        candidates,
        key=lambda candidate: counts
        @ squared_distances(unique_points, candidate).min(axis=1),
    )
    while True:
        centres = refine_centroids(unique_points, counts, centres, max_iterations)
        labels = squared_distances(points, centres).argmin(axis=1)
        if not len(empty_clusters := np.setdiff1d(np.arange(len(centres)), labels)):
            break
        centres[empty_clusters[0]] = find_farthest_point(unique_points, centres)

    duplicate_idx = np.setdiff1d(np.arange(len(points)), first_idx)[: k - len(centres)]
    labels[duplicate_idx] = np.arange(len(centres), k)
    x, y = np.vstack([centres, points[duplicate_idx]])[labels].T
    cluster_columns = {"cluster": labels.astype(np.int32), "centre_x": x, "centre_y": y}
    return pa.table(
        {name: films[name] for name in films.column_names} | cluster_columns
    )
