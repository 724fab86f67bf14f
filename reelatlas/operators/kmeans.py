"""k-means clustering of map positions and text vectors.

Initialization uses k-means|| (Bahmani et al., Scalable K-Means++, VLDB 2012): a few passes over all rows sample
candidates, which are weighted by the number of rows nearest to them and reduced to several sets of initial centres. The
set with the lowest inertia on the full data is refined with one aggregation per iteration. Sampling is hash-based, so a
seed gives the same clusters regardless of input partitioning. MLlib's k-means lacks that guarantee, and can neither
start from given centres nor fit several cluster counts in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    col,
    count,
    desc,
    first,
    get,
    lit,
    pmod,
)

from reelatlas.errors import TooFewFilmsError
from reelatlas.functions.expressions import typed_literal
from reelatlas.functions.geometry import Centroid, distances_to_centroids
from reelatlas.functions.ordering import deterministic_uniform
from reelatlas.functions.vectors import digest, has_terms
from reelatlas.kernels.arrays import to_matrix, values
from reelatlas.kernels.moments import (
    label_vectors,
    nearest_candidates,
    partial_cluster_sums,
)
from reelatlas.kernels.seeding import find_farthest_point, init_centroid_candidates
from reelatlas.operators.grouping import lookup_join
from reelatlas.operators.matrices import sum_over_tasks
from reelatlas.settings import Settings
from reelatlas.sources.scratch import materialize

_SEEDING_PASSES, _DRAWS_PER_PASS = 4, 256
# A fit has converged when the sum of squared centre shifts is below this fraction of the data's variance.
CONVERGENCE_TOLERANCE = 5e-5
_CHECKSUM_MODULUS = 1 << 20


class ClusteringResult(NamedTuple):
    """Cluster centres, with the mean, count and checksum of the rows assigned to each.

    ``inertia`` is each cluster's sum of squared distances to its centre. An empty cluster's mean is its centre.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: np.ndarray
    checksums: np.ndarray

    def moved_to_means(self) -> ClusteringResult:
        """Return a copy with each centre moved to its cluster mean and the inertia updated."""
        inertia_reduction = self.sizes * np.square(self.means - self.centres).sum(
            axis=1
        )
        return self._replace(
            centres=self.means, inertia=np.maximum(0, self.inertia - inertia_reduction)
        )

    def has_settled(self) -> bool:
        offsets = self.means - np.average(self.means, axis=0, weights=self.sizes)
        total_scatter = self.moved_to_means().inertia.sum() + self.sizes @ np.square(
            offsets
        ).sum(axis=1)
        return (
            self.sizes.all()
            and np.square(self.means - self.centres).sum()
            <= CONVERGENCE_TOLERANCE * total_scatter / self.sizes.sum()
        )

    def summary(self) -> list[tuple]:
        """Return each cluster's centre coordinates, size and inertia."""
        return list(
            zip(*self.centres.T.tolist(), self.sizes.tolist(), self.inertia.tolist())
        )


def with_nearest_centroid(points: DataFrame, centres: Sequence[Centroid]) -> DataFrame:
    """Add the nearest centre as ``cluster``, ``centre_x``, ``centre_y`` and ``to_centre``. Ties go to the lowest id."""
    centres = sorted(centres)
    centre_array = typed_literal(
        [centre._asdict() for centre in centres],
        "array<struct<cluster:bigint,x:double,y:double>>",
    )
    with_distances = points.withColumn(
        "distances", distances_to_centroids(centres)
    ).withColumn("to_centre", array_min("distances"))
    centre = get(
        centre_array, array_position("distances", col("to_centre")).cast("int") - 1
    )
    cluster_cols = {
        "cluster": centre.cluster,
        "centre_x": centre.x,
        "centre_y": centre.y,
    }
    return with_distances.withColumns(cluster_cols).drop("distances")


def fit_clusterings(
    points: DataFrame, cluster_counts: Sequence[int], settings: Settings
) -> dict[int, ClusteringResult]:
    """Fit all ``cluster_counts`` in the same passes, skipping counts above the number of distinct points."""
    distinct_points = _deduplicate_points(points)
    candidates, weights = _candidates(
        distinct_points, max(cluster_counts), 2, settings.seed
    )
    return _fit_kmeans(
        distinct_points,
        candidates,
        weights,
        [k for k in cluster_counts if k <= len(candidates)],
        settings,
    )


def fit_cluster_centres(
    points: DataFrame, settings: Settings, allow_fewer: bool = False
) -> list[Centroid]:
    """Fit ``settings.clusters`` clusters and return their centres, numbered left to right from 0.

    Raises ``TooFewFilmsError`` if there are too few distinct points, unless ``allow_fewer`` makes each one a centre.
    """
    distinct_points = _deduplicate_points(points)
    candidates, weights = _candidates(
        distinct_points, settings.clusters, 2, settings.seed
    )
    k = min(settings.clusters, len(candidates))
    if k < (1 if allow_fewer else settings.clusters):
        raise TooFewFilmsError(
            f"{settings.clusters} clusters need at least as many distinct points"
        )
    return _to_sorted_centres(
        _fit_kmeans(distinct_points, candidates, weights, [k], settings)[k].centres
    )


def get_duplicate_points(points: DataFrame, limit: int) -> list[Row]:
    """Return the first ``limit`` films that duplicate an earlier film's position. Each can form a zero-inertia cluster."""
    first_ids = (
        points.groupBy("x", "y")
        .agg(F.min("film_id").alias("film_id"))
        .select("film_id")
    )
    return points.join(first_ids, "film_id", "left_anti").orderBy("film_id").take(limit)


def refine_centres(
    points: DataFrame, centres: Sequence[Centroid], max_iterations: int
) -> list[tuple]:
    """Run k-means from the given centres until assignments stop changing. Empty clusters keep their centres.

    Returns each cluster's id, position, point count and inertia.
    """
    distinct_points, centres = _deduplicate_points(points), sorted(centres)
    positions = np.reshape([centre[1:] for centre in centres], (-1, 2))
    fingerprint = None
    for _ in range(max_iterations):
        [clustering] = _run_lloyd_step(distinct_points, [positions])
        previous_fingerprint = fingerprint
        fingerprint = np.c_[clustering.sizes, clustering.checksums]
        if np.array_equal(previous_fingerprint, fingerprint):
            break
        positions = clustering.means
    return [
        (centre.cluster, *stats)
        for centre, stats in zip(centres, clustering.moved_to_means().summary())
    ]


def cluster_texts(vectors: DataFrame, settings: Settings) -> DataFrame:
    """Return each materialized vector's ``cluster`` and ``distance`` to the cluster mean; both are null for zero vectors."""
    k = settings.clusters
    keyed = vectors.withColumn("digest", digest())
    by_digest = keyed.filter(has_terms()).groupBy("digest")
    distinct_vectors = materialize(
        by_digest.agg(first("vector").alias("vector"), count("*").alias("copies"))
    )
    candidates, weights = _candidates(
        distinct_vectors, k, settings.max_terms, settings.seed
    )
    if len({vector.tobytes() for vector in candidates.round(12)}) < k:
        raise TooFewFilmsError(
            f"{k} clusters need at least as many distinct non-zero vectors"
        )

    fitted = _fit_kmeans(distinct_vectors, candidates, weights, [k], settings)[k]
    schema = "digest struct<high:bigint,low:bigint>, cluster int, distance double"
    labels = distinct_vectors.mapInArrow(
        partial(label_vectors, centres=fitted.centres, means=fitted.means), schema
    )
    return lookup_join(
        keyed.select("film_id", "digest"), labels, ["digest"], "left"
    ).drop("digest")


def _fit_kmeans(
    rows: DataFrame,
    candidates: np.ndarray,
    weights: np.ndarray,
    cluster_counts: Sequence[int],
    settings: Settings,
) -> dict[int, ClusteringResult]:
    """Refine the best initialization per cluster count on all ``rows``, reseeding empty clusters at the farthest candidate."""

    def update_centres(clustering: ClusteringResult) -> np.ndarray:
        return np.where(
            clustering.sizes[:, None] > 0,
            clustering.means,
            find_farthest_point(candidates, clustering.means),
        )

    fitted = {}
    active_models = [
        initial
        for k in cluster_counts
        for initial in init_centroid_candidates(candidates, weights, k, settings.seed)
    ]
    for _ in range(settings.max_iterations):
        if not active_models:
            break
        results_by_k = groupby(
            _run_lloyd_step(rows, active_models),
            lambda clustering: len(clustering.centres),
        )
        # Round to seven significant digits so that summation order cannot break ties between equally good initializations.
        best_by_k = {
            k: min(results, key=lambda result: float(f"{result.inertia.sum():.7g}"))
            for k, results in results_by_k
        }
        fitted |= best_by_k
        active_models = [
            update_centres(clustering)
            for clustering in best_by_k.values()
            if not clustering.has_settled()
        ]
    return fitted


def _run_lloyd_step(
    rows: DataFrame, models: Sequence[np.ndarray]
) -> list[ClusteringResult]:
    """Run one Lloyd iteration for several sets of centres in a single pass over rows with ``vector`` and ``copies``."""
    hashed = rows.select(
        "vector", "copies", pmod(F.hash("vector"), lit(_CHECKSUM_MODULUS)).alias("mark")
    )
    centres = np.vstack(models)
    totals = sum_over_tasks(
        hashed,
        partial(partial_cluster_sums, models=models),
        (len(centres), centres.shape[1] + 3),
    )
    sizes, inertia, checksums = totals[:, -3:].T
    means = np.divide(
        totals[:, :-3], sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
    )

    split_indices = np.cumsum([len(model) for model in models])[:-1]
    columns = (
        np.split(column, split_indices)
        for column in (centres, means, sizes.astype(np.int64), inertia, checksums)
    )
    return [ClusteringResult(*fields) for fields in zip(*columns)]


def _deduplicate_points(points: DataFrame) -> DataFrame:
    distinct_points = materialize(
        points.groupBy("x", "y").agg(count("*").alias("copies"))
    )
    return distinct_points.withColumn("vector", array("x", "y"))


def _to_sorted_centres(positions: np.ndarray) -> list[Centroid]:
    return [
        Centroid(cluster, x, y)
        for cluster, (x, y) in enumerate(sorted(positions.tolist()))
    ]


def _candidates(
    rows: DataFrame, k: int, n_features: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centres in passes, weighted by squared distance to earlier samples, and count the rows nearest each."""
    sample_size = max(_DRAWS_PER_PASS, 2 * k)
    candidates = np.empty((0, n_features))
    sampling_weight = col("copies")
    for pass_idx in range(_SEEDING_PASSES):
        ranked = rows.select(
            "vector",
            (
                sampling_weight / deterministic_uniform(f"{seed} {pass_idx}", "vector")
            ).alias("priority"),
        )
        sample = ranked.orderBy(desc("priority")).limit(sample_size).toArrow()
        candidates = np.vstack(
            [
                candidates,
                to_matrix(sample["vector"], n_features)[values(sample, "priority") > 0],
            ]
        )
        if len(candidates) < (pass_idx + 1) * sample_size:
            break
        sampling_weight = col("copies") * _nearest_candidate_column(candidates)["gap"]

    weights = np.zeros(len(candidates))
    assignments = rows.select(
        _nearest_candidate_column(candidates)["place"].alias("place"), "copies"
    )
    for index, n_rows in assignments.groupBy("place").sum("copies").collect():
        weights[index] = n_rows
    return candidates[weights > 0], weights[weights > 0]


def _nearest_candidate_column(candidates: np.ndarray) -> Column:
    return arrow_udf(
        lambda vectors: nearest_candidates(vectors, candidates),
        "place bigint, gap double",
    )("vector")
