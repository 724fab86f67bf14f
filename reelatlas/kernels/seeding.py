"""Centroid initialization from a bounded set of weighted points (Arthur and Vassilvitskii, k-means++, SODA 2007)."""

from __future__ import annotations

import numpy as np

from reelatlas.kernels.distances import squared_distances

_NUM_RESTARTS = 5
_MAX_ITERATIONS = 50


def init_centroid_candidates(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> list[np.ndarray]:
    """Return the refined centroids of several k-means++ restarts. Requires at least ``k`` distinct points."""
    rng = np.random.default_rng([seed, k])
    return [
        refine_centroids(
            points, weights, _kmeans_plus_plus(points, weights, k, rng), _MAX_ITERATIONS
        )
        for _ in range(_NUM_RESTARTS)
    ]


def refine_centroids(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Run weighted Lloyd's algorithm until the centroids converge or ``max_iterations`` is reached."""
    for _ in range(max_iterations):
        assignments = np.zeros((len(centres), len(points)), points.dtype)
        assignments[
            squared_distances(centres, points).argmin(axis=0), np.arange(len(points))
        ] = weights
        cluster_weights = assignments.sum(axis=1, keepdims=True)
        new_centres = np.where(
            cluster_weights > 0,
            (assignments / np.where(cluster_weights > 0, cluster_weights, 1)) @ points,
            centres,
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def find_farthest_point(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the point farthest from its nearest centroid, which is the best place to reseed an empty cluster."""
    return points[squared_distances(centres, points).min(axis=0).argmax()]


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    selected = []
    min_sq_distances = np.inf
    sampling_weights = weights
    for _ in range(k):
        selected.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_distances = np.minimum(
            min_sq_distances, squared_distances(points[selected[-1:]], points)[0]
        )
        sampling_weights = weights * np.maximum(
            min_sq_distances, np.finfo(np.float64).tiny
        )
        sampling_weights[selected] = 0
    return points[selected]
