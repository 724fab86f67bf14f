"""Test k-means against a NumPy reference implementation, and validate the chart output tables."""

import numpy as np
import pytest

from reelatlas import TooFewFilmsError
from reelatlas.operators import chart, kmeans
from reelatlas.plans import charts, clusters
from reelatlas.plans.catalog import full_catalog
from reelatlas.settings import YEAR_END_SETTINGS
from reelatlas.sources.tables import collect_centres, read_centres, read_table
from reelatlas.sources.workspace import Workspace
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    best_inertia,
    run_lloyd_kmeans,
    collect_matrix,
    collect_sorted_rows,
    fraction_nearest_own_centroid,
    slow_param,
    squared_distances,
    compute_tfidf_matrix,
)


@pytest.fixture(scope="module")
def outliers_dir(tmp_path_factory):
    """A dataset larger than the k-means candidate sample, with a few outliers of very different magnitudes."""
    positions = np.random.default_rng(0).normal(0, 3, (12_000, 2)).tolist()
    positions += [[1e30, 0.0], [0.0, -1e15], [1e6, 1e6], [-3e3, 0.0]]
    return write_tables(
        tmp_path_factory.mktemp("outliers"), map_points=list(enumerate(positions))
    )


def assert_good_centres(points, centres):
    distances = squared_distances(points, centres)
    labels = distances.argmin(axis=1)
    spread = np.sqrt(points.var(axis=0).sum())
    assert set(labels) == set(range(len(centres)))
    for label, centre in enumerate(centres):
        assert (
            np.linalg.norm(points[labels == label].mean(axis=0) - centre)
            <= 0.02 * spread
        )
    assert distances.min(axis=1).sum() <= 1.3 * best_inertia(
        points, len(centres), runs=3
    )
    return labels


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "outliers_dir"])
def test_map_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clustered_pdf = clusters.cluster_map_points(spark, data_dir).toPandas()
    centres = (
        clustered_pdf[["cluster", "centre_x", "centre_y"]]
        .drop_duplicates()
        .sort_values("cluster")
    )
    assert (
        centres.cluster.tolist() == list(range(10))
        and len(clustered_pdf) == charts.load_map_points(spark, data_dir).count()
    )
    assert (
        assert_good_centres(
            clustered_pdf[["x", "y"]].to_numpy(), centres.to_numpy()[:, 1:]
        )
        == clustered_pdf.cluster
    ).all()


def test_saved_centres_reproduce_labels_and_invalid_points_are_quarantined(
    spark, odd_dir, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    labelled_df = clusters.cluster_map_points(spark, odd_dir, out_dir=workspace.folder)
    relabelled_df = kmeans.with_nearest_centroid(
        charts.load_map_points(spark, odd_dir),
        collect_centres(workspace.read("centres")),
    )
    assert collect_sorted_rows(
        relabelled_df, "film_id", "cluster"
    ) == collect_sorted_rows(labelled_df, "film_id", "cluster")

    rejected_pdf = workspace.read("rejected_points").toPandas()
    assert set(rejected_pdf.reason) == {
        "no_embedding",
        "too_short",
        "null_coordinate",
        "not_finite",
    }
    assert (
        len(rejected_pdf) + labelled_df.count()
        == read_table(spark, odd_dir, "map_points").count()
    )


def test_clusters_are_independent_of_partitioning(spark, medium_dir):
    points_df = charts.load_map_points(spark, medium_dir)
    assert_same_rows(
        kmeans.fit_cluster_centres(points_df.repartition(7), YEAR_END_SETTINGS),
        kmeans.fit_cluster_centres(points_df, YEAR_END_SETTINGS),
    )


def test_too_few_distinct_points(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, map_points=[(film_id, [film_id % 5, 0]) for film_id in range(50)]
    )
    with pytest.raises(TooFewFilmsError):
        clusters.cluster_map_points(spark, data_dir)
    assert collect_sorted_rows(
        clusters.cluster_count_sweep(spark, data_dir).groupBy("k").sum("n_points")
    ) == [(2, 50), (4, 50)]


@pytest.mark.parametrize("tables", [slow_param("medium_dir"), "small_dir", "odd_dir"])
def test_cluster_count_sweep(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = collect_matrix(charts.load_map_points(spark, data_dir), "x", "y")
    fits = (
        clusters.cluster_count_sweep(spark, data_dir)
        .toPandas()
        .sort_values("cluster")
        .groupby("k")
    )
    assert list(fits.groups) == list(range(2, 21, 2))
    for k, fit in fits:
        centres = fit[["x", "y"]].to_numpy()
        labels = assert_good_centres(points, centres)
        assert (
            fit.cluster.tolist() == list(range(k))
            and fit.n_points.tolist() == np.bincount(labels).tolist()
        )
        assert np.allclose(
            fit.inertia,
            np.bincount(labels, np.square(points - centres[labels]).sum(axis=1)),
        )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_kmeans_from_given_centres_matches_lloyd_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = collect_matrix(charts.load_map_points(spark, data_dir), "x", "y")
    initial_centres = read_centres(spark, data_dir)
    centres, labels = run_lloyd_kmeans(
        points, np.array([centre[1:] for centre in initial_centres])
    )
    members_by_cluster = [
        points[labels == index] for index in range(len(initial_centres))
    ]
    expected = [
        (
            initial_centre.cluster,
            *centre.tolist(),
            len(members),
            float(np.square(members - centre).sum()),
        )
        for initial_centre, centre, members in zip(
            initial_centres, centres, members_by_cluster
        )
    ]
    assert_same_rows(
        clusters.kmeans_from_given_centres(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize("tables", [slow_param("tiny_dir"), "small_dir", "odd_dir"])
def test_text_clusters(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assignments = collect_matrix(
        clusters.cluster_text_vectors(spark, data_dir), "cluster", "distance"
    )
    vectors = compute_tfidf_matrix(data_dir)[1]
    has_terms = vectors.any(axis=1)
    assert np.isnan(assignments[~has_terms]).all()

    vectors, labels, distances = (
        vectors[has_terms],
        assignments[has_terms, 0].astype(int),
        assignments[has_terms, 1],
    )
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(10)])
    assert np.allclose(distances, np.linalg.norm(vectors - centroids[labels], axis=1))
    assert fraction_nearest_own_centroid(vectors, labels) >= 0.99
    assert np.square(distances).sum() <= 1.04 * best_inertia(vectors, 10, runs=5)


def test_too_few_distinct_texts(spark, tmp_path):
    films = [
        (film_id, "", f"mot{film_id % 9} " * (film_id + 1)) for film_id in range(30)
    ]
    with pytest.raises(TooFewFilmsError):
        clusters.cluster_text_vectors(
            spark, write_tables(tmp_path, films=films, stop_words=[])
        )


def test_chart_export_round_trips_in_both_formats_and_reports_missing_films(
    spark, odd_dir, tiny_dir, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    charts.scatter_export(spark, tiny_dir, out_dir=workspace.folder)
    exported_df = charts.scatter_export(spark, odd_dir, out_dir=workspace.folder)
    assert_same_rows(workspace.read("chart").collect(), exported_df.collect())
    assert_same_rows(
        workspace.table("chart_json", "json").read().collect(), exported_df.collect()
    )

    film_ids_df = (
        workspace.read("films_without_point")
        .select("film_id")
        .union(exported_df.select("film_id"))
    )
    assert collect_sorted_rows(film_ids_df) == collect_sorted_rows(
        full_catalog(spark, odd_dir), "film_id"
    )


def test_stratified_sample_is_unbiased_deterministic_and_covers_all_strata(
    spark, medium_dir
):
    films_df = charts.load_chart(spark, medium_dir, YEAR_END_SETTINGS).select(
        *chart.CHART_COLUMNS
    )
    sample_df = charts.scatter_sample(spark, medium_dir)
    assert sample_df.drop("stands_for").exceptAll(films_df).isEmpty()
    assert collect_sorted_rows(
        chart.stratified_sample(films_df.repartition(5), 25, 42)
    ) == collect_sorted_rows(sample_df)

    population_pdf = films_df.toPandas().sort_values("film_id")
    sample_pdf = sample_df.toPandas()
    strata_columns = ["cluster", "category"]
    assert (
        sample_pdf.groupby(strata_columns)
        .size()
        .equals(population_pdf.groupby(strata_columns).size().clip(upper=25))
    )
    assert sample_pdf.stands_for.sum() == pytest.approx(len(population_pdf))
    for column in ("film_id", "x", "y"):
        by_stratum = population_pdf.groupby(strata_columns)[column]
        quantile = (by_stratum.rank(method="first") - 0.5) / by_stratum.transform(
            "size"
        )
        assert abs(
            quantile[population_pdf.film_id.isin(sample_pdf.film_id)].mean() - 0.5
        ) <= 1.5 / np.sqrt(len(sample_pdf))
