"""Result comparison helpers and brute-force reference implementations of the library's distributed algorithms."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pytest

from reelatlas.plans.text_sql import build_text_ctes


def slow_param(*values):
    """Return a pytest parameter set that only runs with ``-m slow``."""
    return pytest.param(*values, marks=pytest.mark.slow)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, data_dir, sql):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (field.name, field.type.id) for field in expected.schema
    ]
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_same_rows(actual, expected):
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_exact_sort_key), sorted(expected, key=_exact_sort_key)
    ):
        assert _is_close(tuple(got), tuple(wanted)), f"{tuple(got)} != {tuple(wanted)}"


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_matrix(df, *columns):
    """Collect the given columns as a NumPy array ordered by ``film_id``."""
    return (
        df.select("film_id", *columns)
        .toPandas()
        .sort_values("film_id")[list(columns)]
        .to_numpy()
    )


def compute_tfidf_matrix(data_dir, documents_sql="SELECT * FROM films"):
    """Return the sorted document IDs and their TF-IDF vectors, computed with DuckDB."""
    sql = f"WITH chosen AS ({documents_sql}), {build_text_ctes('chosen')} SELECT * FROM vectors ORDER BY film_id"
    vectors = run_sql(data_dir, sql)
    return vectors["film_id"].to_numpy(), np.array(vectors["features"].to_pylist())


def pairwise_distances(left, right):
    return np.array([np.linalg.norm(right - row, axis=1) for row in left]).round(9)


def trustworthiness(vectors, positions, k=14, stride=1):
    """Compute the trustworthiness of an embedding, excluding zero vectors and evaluating one film in every ``stride``."""
    nonzero_mask = vectors.any(axis=1)
    vectors = vectors[nonzero_mask]
    positions = positions[nonzero_mask]
    n = nonzero_mask.sum()
    anchors = np.arange(0, n, stride)
    text_distances = (-vectors[anchors] @ vectors.T).round(12)
    map_distances = pairwise_distances(positions[anchors], positions)
    text_distances[np.arange(len(anchors)), anchors] = map_distances[
        np.arange(len(anchors)), anchors
    ] = -np.inf
    text_ranks = text_distances.argsort(axis=1, kind="stable").argsort(axis=1)
    ranks = np.take_along_axis(
        text_ranks, map_distances.argsort(axis=1, kind="stable")[:, 1 : k + 1], axis=1
    )
    return 1 - 2 * np.maximum(ranks - k, 0).sum() / (
        len(anchors) * k * (2 * n - 3 * k - 1)
    )


def squared_distances(points, centres):
    return np.stack(
        [np.square(points - centre).sum(axis=1) for centre in centres], axis=1
    )


def run_lloyd_kmeans(points, centres):
    """Run Lloyd's algorithm until no label changes and return the centres and labels."""
    labels = None
    while True:
        previous_labels, labels = labels, np.sqrt(
            squared_distances(points, centres)
        ).round(9).argmin(axis=1)
        centres = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else centre
                for j, centre in enumerate(centres)
            ]
        )
        if np.array_equal(previous_labels, labels):
            return centres, labels


def best_inertia(points, k, runs):
    """Return the lowest inertia (sum of squared distances) over ``runs`` k-means fits with k-means++ initialisation."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(runs):
        centres = [rng.choice(points)]
        while len(centres) < k:
            min_sq_distances = squared_distances(points, centres).min(axis=1)
            centres.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        inertias.append(
            squared_distances(points, run_lloyd_kmeans(points, centres)[0])
            .min(axis=1)
            .sum()
        )
    return min(inertias)


def fraction_nearest_own_centroid(points, labels):
    """Return the fraction of points at least as close to their own cluster's centroid as to any other."""
    centroids = [
        points[labels == label].mean(axis=0) for label in range(labels.max() + 1)
    ]
    distances = squared_distances(points, centroids)
    return (
        distances[np.arange(len(points)), labels] <= distances.min(axis=1) + 1e-18
    ).mean()


def _exact_sort_key(row):
    return [repr(value) for value in row if not isinstance(value, (float, list))]


def _is_close(got, wanted):
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
