"""Jobs on the chart data: catalogue films joined to their stored map coordinates and nearest stored centroid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelatlas.operators import chart
from reelatlas.operators.kmeans import with_nearest_centroid
from reelatlas.operators.points import get_valid_points
from reelatlas.plans.catalog import load_catalog_members
from reelatlas.plans.text import fit_film_text_model
from reelatlas.session import run_concurrently
from reelatlas.settings import YEAR_END_SETTINGS, Settings
from reelatlas.sources.tables import read_centres, read_table
from reelatlas.sources.workspace import Workspace


def load_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored map points that have valid coordinates."""
    return get_valid_points(
        read_table(spark, data_dir, "map_points", "film_id", "embedding")
    )


def load_mapped_members(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the catalogue films that have valid map coordinates."""
    return load_catalog_members(spark, data_dir, settings).join(
        load_map_points(spark, data_dir), "film_id"
    )


def load_chart(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Load the mapped catalogue films with their cluster assignments."""
    return with_nearest_centroid(
        load_mapped_members(spark, data_dir, settings), read_centres(spark, data_dir)
    )


def scatter_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the scatter plot data. Writes ``chart``, ``chart_json`` and ``films_without_point``."""
    workspace = Workspace(spark, out_dir)
    catalog_films = load_catalog_members(spark, data_dir, settings)
    points = load_map_points(spark, data_dir)
    unmapped_films = catalog_films.join(points, "film_id", "left_anti").select(
        "film_id", "title", "category"
    )
    labelled_films = with_nearest_centroid(
        catalog_films.join(points, "film_id"), read_centres(spark, data_dir)
    )
    published_chart, _ = run_concurrently(
        spark,
        lambda: workspace.publish("chart", labelled_films.select(*chart.CHART_COLUMNS)),
        lambda: workspace.publish("films_without_point", unmapped_films),
    )
    workspace.table("chart_json", "json").replace(published_chart)
    return published_chart


def cluster_silhouette(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Compute silhouette scores for each cluster on the map."""
    return chart.compute_silhouette_scores(load_chart(spark, data_dir, settings))


def cluster_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Profile each cluster by size, feed breakdown, rating, release date range and film nearest the centroid."""
    centres = read_centres(spark, data_dir)
    return chart.build_cluster_profiles(
        with_nearest_centroid(load_mapped_members(spark, data_dir, settings), centres),
        centres,
    )


def cluster_top_terms(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    limit: int = 10,
) -> DataFrame:
    """Return the most distinctive terms for each cluster."""
    return chart.get_top_cluster_terms(
        load_chart(spark, data_dir, settings),
        fit_film_text_model(spark, data_dir, settings),
        limit,
    )


def cluster_genre_purity(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Compute cluster purity against the genre labels from the film API."""
    return chart.compute_genre_purity(load_chart(spark, data_dir, settings))


def map_density_grid(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    cell_side: float = 0.25,
) -> DataFrame:
    """Bin a map that is too large to plot into a grid of counts, with a colour and a hover label per cell."""
    return chart.build_density_grid(load_chart(spark, data_dir, settings), cell_side)


def scatter_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    per_group: int = 25,
) -> DataFrame:
    """Return a reproducible stratified sample of chart points that covers every marker colour and symbol."""
    return chart.stratified_sample(
        load_chart(spark, data_dir, settings), per_group, settings.seed
    )
