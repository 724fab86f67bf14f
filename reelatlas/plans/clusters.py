"""Jobs that fit k-means clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reelatlas.functions.geometry import Centroid
from reelatlas.operators import kmeans
from reelatlas.operators.points import get_invalid_points, get_valid_points
from reelatlas.plans.charts import load_map_points
from reelatlas.plans.graph import stored_vectors
from reelatlas.settings import YEAR_END_SETTINGS, Settings
from reelatlas.sources.tables import (
    centres_to_dataframe,
    collect_centres,
    create_small_dataframe,
    read_centres,
    read_table,
)
from reelatlas.sources.workspace import Workspace


def stage_centres(
    workspace: Workspace,
    points: DataFrame,
    settings: Settings,
    allow_fewer: bool = False,
) -> list[Centroid]:
    """Fit centroids and publish them as ``centres``, so that new points can be labelled without refitting.

    If ``allow_fewer`` is set, there may be fewer distinct points than clusters. The remaining centroids are then
    placed on duplicate points.
    """

    def fit_centres() -> DataFrame:
        centres = kmeans.fit_cluster_centres(points, settings, allow_fewer)
        duplicate_points = kmeans.get_duplicate_points(
            points, settings.clusters - len(centres)
        )
        centres += [
            Centroid(cluster, film.x, film.y)
            for cluster, film in enumerate(duplicate_points, len(centres))
        ]
        return centres_to_dataframe(workspace.spark, centres)

    return collect_centres(workspace.stage("centres", fit_centres))


def assign_film_clusters(points: DataFrame, centres: Sequence[Centroid]) -> DataFrame:
    """Add the nearest centroid's ID as ``cluster``. Each duplicate centroid is assigned one film at its coordinates."""
    n_distinct = len({centre[1:] for centre in centres})
    cluster = col("cluster")
    for centre, film in zip(
        centres[n_distinct:],
        kmeans.get_duplicate_points(points, len(centres) - n_distinct),
    ):
        cluster = when(col("film_id") == film.film_id, centre.cluster).otherwise(
            cluster
        )
    return kmeans.with_nearest_centroid(points, centres).select(
        *points.columns, cluster.cast("int").alias("cluster")
    )


def cluster_map_points(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit clusters to the stored map and label every point. Writes ``labels``, ``centres`` and ``rejected_points``."""
    workspace = Workspace(spark, out_dir)
    raw_points = read_table(spark, data_dir, "map_points", "film_id", "embedding")
    points = get_valid_points(raw_points)
    labelled_points = kmeans.with_nearest_centroid(
        points, stage_centres(workspace, points, settings)
    )
    workspace.publish("rejected_points", get_invalid_points(raw_points))
    labels = labelled_points.select(
        *points.columns, col("cluster").cast("int"), "centre_x", "centre_y"
    )
    return workspace.publish("labels", labels)


def kmeans_from_given_centres(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Run k-means to convergence from manually chosen initial centroids, preserving their IDs. Writes ``centres``."""
    rows = kmeans.refine_centres(
        load_map_points(spark, data_dir),
        read_centres(spark, data_dir),
        settings.max_iterations,
    )
    fitted_centres = create_small_dataframe(
        spark,
        rows,
        "cluster bigint, x double, y double, n_points bigint, inertia double",
    )
    return Workspace(spark, out_dir).publish("centres", fitted_centres)


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    counts: Sequence[int] = range(2, 21, 2),
) -> DataFrame:
    """Fit k-means for each k in ``counts``, so that k can be chosen with the elbow method."""
    clusterings = kmeans.fit_clusterings(
        load_map_points(spark, data_dir), counts, settings
    )
    rows = [
        (k, cluster, *summary)
        for k in clusterings
        for cluster, summary in enumerate(clusterings[k].summary())
    ]
    return create_small_dataframe(
        spark,
        rows,
        "k int, cluster int, x double, y double, n_points bigint, inertia double",
    )


def cluster_text_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Cluster films directly on their text vectors, as a baseline for the map-based clusters."""
    return kmeans.cluster_texts(stored_vectors(spark, data_dir, settings), settings)
