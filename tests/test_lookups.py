"""Tests for title lookup rules and suggestions for misspelled titles."""

import random

import numpy as np
import pytest

from reelatlas.functions.messages import format_recommendation_message
from reelatlas.operators import recommend
from reelatlas.operators.spelling import suggest_titles
from reelatlas.plans import lookups
from reelatlas.plans.catalog_sql import FULL_CATALOG
from reelatlas.plans.charts_sql import SCATTER_EXPORT
from reelatlas.plans.lookups_sql import CLOSEST_RECENT_FOR_ALL_FILMS
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    run_sql,
    compute_tfidf_matrix,
)

SCHEMA = "feed_key double, film_id bigint, title string, category string, x double, y double, cluster int"
FILMS = [
    (0.0, 1, "Orbite", "popular", 0.0, 0.0, 0),
    (1.0, 2, "Marée", "popular", 0.0, 1.0625, 0),
    (2.0, 3, "Orbite", "recent", 0.0, 1.0, 0),
    (3.0, 9, "Comète", "recent", 3.0, 4.0, 1),
    (4.0, 5, "Sable", "recent", 4.0, 3.0, 1),
    (5.0, 6, "Écho", "recent", 4.0, 3.0, 1),
    (6.0, 7, None, "recent", 20.0, 20.0, 2),
    (7.0, 8, "Phare", "recent", 20.0, 21.0, 2),
]


def run_lookups(spark, films, *titles):
    films = spark.createDataFrame(films, SCHEMA)
    requests = spark.createDataFrame([[title] for title in titles], "title string")
    title_answers = recommend.build_title_answers(
        recommend.find_anchors(films, requests), films
    )
    answers = recommend.answer_requests(requests, title_answers)
    return {
        row.title: row
        for row in answers.withColumn(
            "message", format_recommendation_message()
        ).collect()
    }


def edit_distance(left, right):
    previous_costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        costs = [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    previous_costs[j + 1] + 1,
                    previous_costs[j] + (left_char != right_char),
                )
            )
        previous_costs = costs
    return previous_costs[-1]


def test_lookups_match_worked_example(spark):
    answers = run_lookups(
        spark, FILMS, "Orbite", "Marée", "Sable", "Phare", "orbite", None
    )
    assert {
        title: (row.status, row.anchor_id, row.match_id, row.distance)
        for title, row in answers.items()
    } == {
        "Orbite": ("found", 1, 9, 5.0),
        "Marée": ("found", 2, 3, 0.0625),
        "Sable": ("found", 5, 6, 0.0),
        "Phare": ("found", 8, 7, 1.0),
        "orbite": ("not_found", None, None, None),
        None: ("not_found", None, None, None),
    }
    assert [answers[title].message for title in ("Marée", "Phare", None)] == [
        "Le film le plus proche de 'Marée' est 'Orbite' dans le cluster 0 à une distance de 0.062",
        "Le film le plus proche de 'Phare' est 'None' dans le cluster 2 à une distance de 1.000",
        "Le film 'None' n'a pas été trouvé dans le dataset.",
    ]


def test_no_candidate_when_only_recent_film_has_same_title(spark):
    row = run_lookups(spark, FILMS[:3], "Orbite")["Orbite"]
    assert (row.status, row.match_id, row.message) == ("no_candidate", None, None)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_approximate_text_search_has_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids, vectors = compute_tfidf_matrix(data_dir, FULL_CATALOG)
    films = run_sql(
        data_dir, f"SELECT title, category FROM ({FULL_CATALOG}) ORDER BY film_id"
    ).to_pandas()
    nonzero = vectors.any(axis=1)
    ids = ids[nonzero]
    titles = films.title.to_numpy()[nonzero]
    distances = pairwise_distances(vectors[nonzero], vectors[nonzero])
    same_title = (titles[:, None] == titles) & films.title.notna().to_numpy()[nonzero]
    distances[
        same_title
        | np.eye(len(ids), dtype=bool)
        | (films.category.to_numpy()[nonzero] != "recent")
    ] = np.inf

    result = (
        lookups.closest_recent_by_text_approx(spark, data_dir)
        .toPandas()
        .sort_values("film_id")
    )
    match_indices = np.searchsorted(ids, result.match_id)
    assert (
        result.film_id.tolist() == ids.tolist()
        and result.match_title.tolist() == titles[match_indices].tolist()
    )
    assert np.allclose(result.distance, distances[np.arange(len(ids)), match_indices])
    assert np.isclose(result.distance, distances.min(axis=1)).mean() >= 0.9


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_distance_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    matches_sql = (
        f"({CLOSEST_RECENT_FOR_ALL_FILMS}) JOIN ({SCATTER_EXPORT}) own USING (film_id)"
    )
    by_cluster = (
        run_sql(data_dir, f"SELECT own.cluster, distance FROM {matches_sql}")
        .to_pandas()
        .groupby("cluster")
    )
    result = lookups.match_distance_quantiles(spark, data_dir).collect()
    assert {row.cluster for row in result} == set(by_cluster.groups)
    for row in result:
        distances = by_cluster.get_group(row.cluster).distance.to_numpy()
        assert (row.n_films, row.max_distance) == (len(distances), distances.max())
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in distances
            assert (
                (distances < estimate).mean() - 0.001
                <= quantile
                <= (distances <= estimate).mean() + 0.001
            )


@pytest.mark.parametrize(
    "crowd", [1000, 1], ids=["compared at once", "narrowed to single letters"]
)
def test_suggestions_match_brute_force_for_similar_titles(spark, crowd):
    rng = random.Random(0)

    def generate_title():
        return rng.choice(["", "", "sans titre "]) + "".join(
            rng.choices("abé海🎬", k=rng.randint(1, 6))
        )

    titles = [generate_title() for _ in range(150)]
    queries = {
        generate_title()[rng.randint(0, 1) :] + rng.choice(["", "", "z"])
        for _ in range(200)
    } - {"", *titles}
    best_matches = {
        query: min(
            (edit_distance(query, title), film_id)
            for film_id, title in enumerate(titles)
        )
        for query in queries
    }
    expected = [
        (query, film_id, titles[film_id], edits, 1)
        for query, (edits, film_id) in best_matches.items()
        if edits <= 2
    ]

    films = [(film_id, title, "recent", 0.0) for film_id, title in enumerate(titles)]
    catalog_df = spark.createDataFrame(
        films, "film_id bigint, title string, category string, feed_key double"
    )
    requests_df = spark.createDataFrame(
        [(query, 1) for query in queries], "title string, n_requests bigint"
    )
    assert_same_rows(suggest_titles(requests_df, catalog_df, crowd).collect(), expected)
