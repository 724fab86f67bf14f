"""Check reports against hand-computed results, independently of their reference SQL."""

from datetime import timedelta
from math import log

import pytest

from reelatlas import Settings
from reelatlas.plans import charts, ingest, lookups, text
from reelatlas.sources.workspace import Workspace
from tests.odd_tables import START_TIME, make_response, write_tables
from tests.support import assert_same_rows, collect_sorted_rows

NEXT_DAY = START_TIME + timedelta(days=1)


@pytest.fixture(scope="module")
def crawls_dir(tmp_path_factory):
    responses = [
        make_response(
            1, "popular", 1, [{"id": 1}, {"id": 2}, {"id": 3}, {"id": 5}], crawl_id=8
        ),
        make_response(
            2,
            "popular",
            1,
            [{"id": 9}],
            crawl_id=7,
            fetched_at=NEXT_DAY,
            http_status=500,
        ),
        make_response(
            3,
            "popular",
            1,
            [{"id": 2, "saga": None}, {"id": 1, "saga": {"a": 1}}],
            crawl_id=7,
            fetched_at=NEXT_DAY,
        ),
        make_response(
            4,
            "popular",
            2,
            [{"id": 2}, {"id": 3}, {"id": 4}],
            crawl_id=7,
            fetched_at=NEXT_DAY,
        ),
    ]
    return write_tables(tmp_path_factory.mktemp("crawls"), feed_responses=responses)


@pytest.fixture(scope="module")
def chart_dir(tmp_path_factory):
    """Write four films at x = 0, 2, 10 and 11. An update renames film 2, then an older record arrives out of order."""
    films = [
        (1, "A", "mer", None, 5.0, 1000, 0.0, [7]),
        (2, "B", "mer", "2025-1-1", 5.0, 0, 0.0, [7]),
        (3, "C", "lune", "2025-1-1", 5.0, 0, 0.0, [7]),
        (4, "D", "", "2025-1-1", 5.0, 0, 0.0, [8]),
    ]
    update = {"film_id": 2, "overview": "ciel ciel ciel lune", "vote_count": 1000}
    return write_tables(
        tmp_path_factory.mktemp("chart"),
        films=films,
        map_points=[(1, [0, 0]), (2, [2, 0]), (3, [10, 0]), (4, [11, 0])],
        map_centres=[(0, 0.0, 0.0), (1, 10.0, 0.0)],
        stop_words=[],
        feed_records=[
            update
            | {
                "record_id": 1,
                "title": "Z",
                "fetched_at": NEXT_DAY,
                "landed_at": NEXT_DAY,
            },
            update
            | {
                "record_id": 2,
                "title": "B",
                "fetched_at": START_TIME,
                "landed_at": NEXT_DAY + timedelta(hours=1),
            },
        ],
        title_lookups=[
            (1, "A", START_TIME),
            (2, "A", NEXT_DAY),
            (3, "Z", START_TIME),
            (4, "B", NEXT_DAY + timedelta(days=1)),
        ],
        description_searches=[
            (3, "LUNE, lune"),
            (3, "LUNE, lune"),
            (4, None),
            (5, "inconnu"),
        ],
    )


def test_feed_rank_changes(spark, crawls_dir):
    changes_df = ingest.feed_rank_changes(spark, crawls_dir)
    assert set(collect_sorted_rows(changes_df, "crawl_id", "prev_crawl_id")) == {(7, 8)}
    assert collect_sorted_rows(
        changes_df, "film_id", "prev_rank", "feed_rank", "change"
    ) == [
        (1, 1, 2, "down"),
        (2, 2, 1, "up"),
        (3, 3, 3, "same"),
        (4, None, 4, "entered"),
        (5, 4, None, "left"),
    ]


def test_record_field_census(spark, crawls_dir):
    assert collect_sorted_rows(ingest.record_field_census(spark, crawls_dir)) == [
        ("popular", "id", 9, 0, 0, START_TIME, True),
        ("popular", "saga", 2, 1, 7, NEXT_DAY, False),
    ]


def test_crawl_health(spark, crawls_dir):
    assert collect_sorted_rows(ingest.crawl_health(spark, crawls_dir)) == [
        (7, NEXT_DAY, NEXT_DAY, 3, 1, 1, 10, 2),
        (8, START_TIME, START_TIME, 1, 0, 0, 10, 1),
    ]


def test_cluster_silhouette(spark, chart_dir):
    left_scores = (1 - 4 / 110.5, 1 - 4 / 72.5)
    right_scores = (1 - 1 / 82, 1 - 1 / 101)
    expected = [
        (0, 2, sum(left_scores) / 2, min(left_scores)),
        (1, 2, sum(right_scores) / 2, min(right_scores)),
    ]
    assert_same_rows(charts.cluster_silhouette(spark, chart_dir).collect(), expected)


def test_cluster_top_terms(spark, chart_dir):
    expected = [(0, 1, "mer", 2, 1.0, 0.5), (1, 1, "lune", 1, 0.5, 0.25)]
    assert_same_rows(charts.cluster_top_terms(spark, chart_dir).collect(), expected)


def test_vocabulary_drift(spark, chart_dir):
    idf_one_doc = log(5 / 2) + 1
    idf_two_docs = log(5 / 3) + 1
    expected = [
        ("mer", "left", 2, 1, idf_two_docs, None),
        ("lune", "kept", 1, 2, idf_one_doc, idf_two_docs),
    ]
    expected.append(("ciel", "entered", 0, 3, None, idf_one_doc))
    assert_same_rows(
        text.vocabulary_drift(spark, chart_dir, Settings(max_terms=2)).collect(),
        expected,
    )


def test_match_genre_agreement(spark, chart_dir):
    expected = [(7, 3, 2 / 3, 2 / 3), (8, 1, 0.0, 1 / 3)]
    assert_same_rows(
        lookups.match_genre_agreement(spark, chart_dir).collect(), expected
    )


def test_backtest_lookups(spark, chart_dir):
    answers_df = lookups.backtest_lookups(spark, chart_dir)
    assert collect_sorted_rows(
        answers_df,
        "lookup_id",
        "status",
        "anchor_id",
        "match_id",
        "distance",
        "differs",
    ) == [
        (1, "found", 1, 2, 2.0, False),
        (2, "found", 1, 3, 10.0, True),
        (3, "not_found", None, None, None, False),
        (4, "not_found", None, None, None, True),
    ]


def test_description_search_deduplicates_requests_and_reuses_saved_model(
    spark, chart_dir, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    for _ in range(2):
        answers_df = lookups.closest_recent_to_description(
            spark, chart_dir, out_dir=workspace.folder
        )
        assert collect_sorted_rows(answers_df) == [
            (3, 1, 3, "C", 0.0),
            (3, 2, 2, "B", 1.414213562),
        ]
    assert collect_sorted_rows(workspace.read("unanswered_searches")) == [
        (4, "empty"),
        (5, "no_known_term"),
    ]

    new_answers_df, _ = lookups.answer_descriptions(
        spark.sql("SELECT 9L AS request_id, 'mer' AS description"), workspace.folder, 1
    )
    assert (
        collect_sorted_rows(new_answers_df) == [(9, 1, 2, "B", 0.0)]
        and workspace.table("vocabulary").latest().number == 1
    )
