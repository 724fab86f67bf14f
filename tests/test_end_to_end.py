"""End-to-end pipeline tests through the Python API and the CLI."""

from dataclasses import replace
from itertools import groupby, product

import numpy as np
import pytest

from reelatlas import EmptyVocabularyError, MissingColumnsError, TooFewFilmsError, cli
from reelatlas.plans import end_to_end
from reelatlas.plans.catalog_sql import FULL_CATALOG
from reelatlas.plans.ingest import read_crawl
from reelatlas.plans.ingest_sql import CATALOG_FROM_PAGES, CATALOG_PER_CRAWL
from reelatlas.plans.text_sql import build_text_ctes
from reelatlas.settings import YEAR_END_SETTINGS
from reelatlas.sources.tables import read_table
from reelatlas.sources.workspace import Workspace
from tests.odd_tables import STOP_WORDS, make_response, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_matrix,
    collect_sorted_rows,
    run_sql,
    fraction_nearest_own_centroid,
    slow_param,
    compute_tfidf_matrix,
    trustworthiness,
)


def brute_force_lookup(films, title):
    """Return the anchor, nearest match and distance for a title. `films` must be in catalog order."""
    anchor = next(
        (film for film in films if title is not None and film.title == title), None
    )
    candidates = [
        film
        for film in films
        if anchor and film.category == "recent" and film.title != title
    ]
    distances = [
        round(float(np.hypot(film.x - anchor.x, film.y - anchor.y)), 9)
        for film in candidates
    ]
    return (
        (anchor, candidates[np.argmin(distances)], min(distances))
        if candidates
        else (anchor, None, None)
    )


def assert_answers_match_brute_force(films):
    for film in films:
        anchor, match, distance = brute_force_lookup(films, film.title)
        expected_match = (
            (match.film_id, match.title, match.cluster) if match else (None, None, None)
        )
        assert_same_rows(
            [film[-5:]], [(anchor and anchor.film_id, *expected_match, distance)]
        )


def write_pages_with_overviews(directory, overviews):
    records = [
        {"id": film_id, "title": f"film {film_id}", "overview": text}
        for film_id, text in enumerate(overviews)
    ]
    return write_tables(
        directory,
        feed_responses=[make_response(1, "popular", 1, records)],
        stop_words=STOP_WORDS,
    )


@pytest.mark.parametrize(
    ("tables", "least"),
    [slow_param("tiny_dir", 0.7), ("small_dir", 0.92), ("odd_dir", 0.6)],
)
def test_map_and_recommendations_from_pages(spark, request, tmp_path, tables, least):
    data_dir = request.getfixturevalue(tables)
    film_map = end_to_end.film_map_from_pages(spark, data_dir, out_dir=str(tmp_path))
    hover_columns_sql = (
        f"SELECT * EXCLUDE (row_idx, overview) FROM ({CATALOG_FROM_PAGES})"
    )
    assert_matches_sql(film_map.drop("x", "y", "cluster"), data_dir, hover_columns_sql)
    positions = collect_matrix(film_map, "x", "y")
    labels = collect_matrix(film_map, "cluster")[:, 0]
    assert (
        trustworthiness(
            compute_tfidf_matrix(data_dir, CATALOG_FROM_PAGES)[1], positions
        )
        >= least
    )
    assert (
        set(labels) == set(range(10))
        and fraction_nearest_own_centroid(positions, labels) >= 0.98
    )

    answers = end_to_end.recommend_from_pages(spark, data_dir, out_dir=str(tmp_path))
    assert np.array_equal(collect_matrix(answers, "x", "y"), positions)
    assert_answers_match_brute_force(answers.orderBy("row_idx").collect())


@pytest.mark.parametrize(("tables", "least"), [("small_dir", 0.65), ("odd_dir", None)])
def test_builds_model_map_and_answers_per_crawl(
    spark, request, tmp_path, tables, least
):
    data_dir = request.getfixturevalue(tables)
    answers = end_to_end.recommend_per_crawl(spark, data_dir, out_dir=str(tmp_path))
    columns = ["crawl_id", "film_id", "row_idx", "title", "category"]
    assert_matches_sql(
        answers.select(columns),
        data_dir,
        f"SELECT {', '.join(columns)} FROM ({CATALOG_PER_CRAWL})",
    )

    for crawl_id, films in groupby(
        answers.orderBy("crawl_id", "row_idx").collect(), lambda film: film.crawl_id
    ):
        films, crawl_sql = (
            list(films),
            f"SELECT * FROM ({CATALOG_PER_CRAWL}) WHERE crawl_id = {crawl_id}",
        )
        assert_answers_match_brute_force(films)
        film_map = np.array([(film.x, film.y, film.cluster) for film in sorted(films)])
        positions = film_map[:, :2]
        labels = film_map[:, 2].astype(int)
        assert (
            set(labels) == set(range(10))
            and fraction_nearest_own_centroid(positions, labels) >= 0.98
        )
        assert (
            least is None
            or trustworthiness(compute_tfidf_matrix(data_dir, crawl_sql)[1], positions)
            >= least
        )
    vocabulary = read_crawl(spark, str(tmp_path), crawl_id, "crawl_vocabularies").drop(
        "crawl_id"
    )
    assert_matches_sql(
        vocabulary,
        data_dir,
        f"WITH own AS ({crawl_sql}), {build_text_ctes('own')} SELECT * FROM vocabulary",
    )


def test_reports_skipped_crawls_and_processes_crawls_independently(spark, tmp_path):
    varied = [f"mot{n % 7} mot{n % 5} mot{n}" for n in range(20)]
    overviews = {
        1: varied,
        2: ["à venir"] * 12,
        3: ["the"] * 12,
        4: varied[:9],
        5: varied,
        6: varied,
    }
    responses = [
        make_response(-crawl_id, "recent", 1, [], crawl_id) for crawl_id in range(1, 6)
    ]
    for crawl_id, texts in overviews.items():
        records = [
            {"id": film_id, "overview": text} for film_id, text in enumerate(texts)
        ]
        responses.append(make_response(crawl_id, "popular", 1, records, crawl_id))
    data_dir = write_tables(
        tmp_path / "in", feed_responses=responses, stop_words=STOP_WORDS
    )
    workspace = Workspace(spark, str(tmp_path / "out"))
    answers = end_to_end.recommend_per_crawl(
        spark, data_dir, replace(YEAR_END_SETTINGS, pages=1), out_dir=workspace.folder
    )

    assert collect_sorted_rows(workspace.read("skipped_crawls")) == [
        (3, "empty_vocabulary"),
        (4, "too_few_films"),
        (6, "missing_page"),
    ]
    assert collect_sorted_rows(
        answers.select("crawl_id", "cluster").distinct()
    ) == list(product((1, 2, 5), range(10)))
    original, duplicate = (
        collect_sorted_rows(answers.filter(f"crawl_id = {crawl_id}").drop("crawl_id"))
        for crawl_id in (1, 5)
    )
    assert original == duplicate


@pytest.mark.parametrize(
    ("tables", "lift"), [slow_param("tiny_dir", 2), ("small_dir", 4), ("odd_dir", 1)]
)
def test_recommend_from_films(spark, request, tmp_path, tables, lift):
    data_dir = request.getfixturevalue(tables)
    workspace = Workspace(spark, str(tmp_path))
    answers = end_to_end.recommend_from_films(
        spark, data_dir, out_dir=workspace.folder
    ).collect()

    ordered_ids = run_sql(
        data_dir, f"SELECT film_id FROM ({FULL_CATALOG}) ORDER BY row_idx"
    )["film_id"].to_pylist()
    films = sorted(
        workspace.read("map").collect(),
        key=lambda film: ordered_ids.index(film.film_id),
    )
    requested_titles = {
        title
        for (title,) in read_table(spark, data_dir, "title_lookups", "title")
        .dropna()
        .collect()
    }
    expected_by_title = {
        title: brute_force_lookup(films, title) for title in requested_titles
    }
    expected = [
        (
            title,
            anchor.film_id,
            anchor.x,
            anchor.y,
            match.film_id,
            match.title,
            match.x,
            match.y,
            distance,
            match.cluster,
        )
        for title, (anchor, match, distance) in expected_by_title.items()
        if match
    ]
    assert_same_rows(answers, expected)
    unknown_titles = {
        title for title, (anchor, _, _) in expected_by_title.items() if anchor is None
    }
    assert {
        row.title for row in workspace.read("titles_not_found").collect()
    } == unknown_titles

    vectors = dict(zip(*compute_tfidf_matrix(data_dir, FULL_CATALOG)))
    recent_centroid = np.mean(
        [vectors[film.film_id] for film in films if film.category == "recent"], axis=0
    )
    mean_match_similarity = np.mean(
        [vectors[row.anchor_id] @ vectors[row.match_id] for row in answers]
    )
    assert mean_match_similarity >= lift * np.mean(
        [vectors[row.anchor_id] @ recent_centroid for row in answers]
    )


def test_resumes_interrupted_run_and_recomputes_when_settings_change(
    spark, tiny_dir, tmp_path, monkeypatch
):
    workspace = Workspace(spark, str(tmp_path))

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "stage_centres", raise_interrupted)
        end_to_end.recommend_from_pages(spark, tiny_dir, out_dir=workspace.folder)
    assert workspace.table("points").latest() and not workspace.table("map").latest()

    table_names = ["catalog", "vocabulary", "points", "centres", "map", "answers"]
    resumed = end_to_end.recommend_from_pages(spark, tiny_dir, out_dir=workspace.folder)
    assert [workspace.table(name).latest().number for name in table_names] == [1] * 6
    assert collect_sorted_rows(resumed) == collect_sorted_rows(
        end_to_end.recommend_from_pages(spark, tiny_dir)
    )

    end_to_end.recommend_from_pages(
        spark,
        tiny_dir,
        replace(YEAR_END_SETTINGS, clusters=3),
        out_dir=workspace.folder,
    )
    assert collect_sorted_rows(
        workspace.read("answers").select("cluster").distinct()
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    ("overviews", "error"),
    [
        (["the"] * 12, EmptyVocabularyError),
        ([f"mot{n}" for n in range(9)], TooFewFilmsError),
    ],
)
def test_unusable_catalog_raises_specific_error(spark, tmp_path, overviews, error):
    with pytest.raises(error):
        end_to_end.recommend_from_pages(
            spark, write_pages_with_overviews(tmp_path, overviews)
        )


def test_handles_identical_overviews_and_no_recent_films(spark, tmp_path):
    answers = end_to_end.recommend_from_pages(
        spark, write_pages_with_overviews(tmp_path, ["à venir"] * 12)
    )
    assert answers.select("cluster").distinct().count() == 10
    assert (
        answers.filter(
            "anchor_id = film_id AND match_id IS NULL AND distance IS NULL"
        ).count()
        == 12
    )


def test_missing_column_raises_error_with_column_name(spark, tiny_dir, tmp_path):
    data_dir = write_tables(tmp_path, title_lookups=[], stop_words=[])
    read_table(spark, tiny_dir, "films").drop("title").write.parquet(
        f"{data_dir}/films.parquet"
    )
    with pytest.raises(MissingColumnsError, match="title"):
        end_to_end.recommend_from_films(spark, data_dir)


def test_cli_run_and_lookup(spark, tiny_dir, tmp_path, capsys):
    workspace = Workspace(spark, str(tmp_path))
    assert cli.main(["lookup", "Orbite", "--out", workspace.folder]) == 1
    options = [
        "--data",
        tiny_dir,
        "--out",
        workspace.folder,
        "--run-date",
        "2025-12-31",
    ]
    assert (
        cli.main(
            [
                "run",
                "recommend_from_films",
                *options,
                "--clusters",
                "4",
                "--stop-languages",
                "en,fr",
            ]
        )
        == 0
    )
    assert cli.main(["run", "popular_feed", *options, "--pages", "1"]) == 0
    assert (
        workspace.read("centres").count(),
        workspace.read("popular_feed").count(),
    ) == (4, 20)

    answer = workspace.read("answers").dropna().orderBy("anchor_id").first()
    capsys.readouterr()
    assert (
        cli.main(
            ["lookup", "Pas un film", answer.query_title, "--out", workspace.folder]
        )
        == 0
    )
    not_found_line, match_line = capsys.readouterr().out.splitlines()
    assert not_found_line == "Le film 'Pas un film' n'a pas été trouvé dans le dataset."
    assert match_line.startswith(
        f"Le film le plus proche de '{answer.query_title}' est '{answer.match_title}'"
    )
    assert workspace.table("map").latest().number == 1
