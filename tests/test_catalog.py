"""Test the business rules and job outputs for page ingestion, feeds, catalogues and the record log."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from reelatlas import BadResponseError, MissingColumnsError, Settings
from reelatlas.operators import feeds
from reelatlas.plans import catalog, ingest, records, steps
from reelatlas.plans.records_sql import UPSERT_FILMS
from reelatlas.settings import YEAR_END_SETTINGS
from reelatlas.sources.pages import decode_responses
from reelatlas.sources.tables import read_table
from reelatlas.sources.workspace import Workspace
from tests.odd_tables import make_response, write_tables
from tests.support import collect_sorted_rows


@pytest.fixture
def pages_dir(tmp_path):
    original = {
        "id": 1,
        "title": "Orbite",
        "overview": "Un robot",
        "release_date": "2014-11-05",
        "vote_average": 8.4,
    }
    remake = {"id": 3, "title": "Orbite", "release_date": "2023-02-30"}
    responses = [
        make_response(1, "recent", 1, [remake, {**original, "overview": "Autre"}]),
        make_response(
            2,
            "recent",
            2,
            [
                {"title": "Sans id"},
                {"id": 9, "title": "Comète", "release_date": "2024-1-5"},
            ],
        ),
        make_response(
            3,
            "popular",
            2,
            [
                {
                    "id": 2,
                    "title": "Marée",
                    "overview": "Doublon",
                    "release_date": "2001-01-01",
                }
            ],
        ),
        make_response(
            4,
            "popular",
            1,
            [
                {**original, "extra": True},
                {"id": 2, "title": "Marée", "vote_average": 8},
            ],
        ),
        make_response(5, "popular", 3, [{"id": 4}], http_status=503),
        make_response(6, "popular", 3, [], body=' {"success": false}'),
    ]
    return write_tables(tmp_path / "in", feed_responses=responses)


def test_keeps_first_record_per_film_and_quarantines_invalid_input(
    spark, pages_dir, tmp_path
):
    workspace = Workspace(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(
        ingest.catalog_from_pages(spark, pages_dir, out_dir=workspace.folder)
    ) == [
        (0, 1, "Orbite", "Un robot", date(2014, 11, 5), 8.4, "popular"),
        (1, 2, "Marée", "", None, 8.0, "popular"),
        (2, 3, "Orbite", "", None, None, "recent"),
        (3, 9, "Comète", "", date(2024, 1, 5), None, "recent"),
    ]
    assert collect_sorted_rows(
        workspace.read("rejected_responses"), "response_id", "verdict"
    ) == [(5, "http_error"), (6, "no_results")]
    rejected_df = workspace.read("rejected_records")
    assert collect_sorted_rows(
        rejected_df, "response_id", "pos", "title", "reason"
    ) == [(2, 0, "Sans id", "no_id")]


def test_strict_mode_failure_writes_no_output(spark, pages_dir, tmp_path):
    with pytest.raises(BadResponseError, match="response 5 is unusable: http_error"):
        ingest.catalog_from_pages(
            spark, pages_dir, Settings(strict=True), out_dir=str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_every_response_is_accepted_or_quarantined(spark, odd_dir, tmp_path):
    verdicts_df = ingest.validate_responses(spark, odd_dir, out_dir=str(tmp_path))
    responses_df = read_table(spark, odd_dir, "feed_responses")
    rejected_df = responses_df.join(
        verdicts_df.filter("verdict = 'ok'"), "response_id", "left_anti"
    )
    assert collect_sorted_rows(
        Workspace(spark, str(tmp_path)).read("rejected_responses").drop("verdict")
    ) == collect_sorted_rows(rejected_df)


def test_body_must_be_exactly_one_json_value(spark):
    # Synthetic bodies that lenient parsers accept.
    expected_verdicts = {
        ' \n{ "results" :\t[ ] }\r\n': "ok",
        '{"results":[],}': "not_json",
        '{"results":[{"vote_average":NaN}]}': "not_json",
        '{"results":[{"id":01}]}': "not_json",
        '{"results":[]} // done': "not_json",
        '{"results":[]},{"results":[]}': "not_json",
        '{"error":1,"error":2}': "no_results",
        '"results"': "no_results",
        "null": "no_results",
    }
    responses_df = spark.createDataFrame(
        [(200, body) for body in expected_verdicts], "http_status int, body string"
    )
    assert (
        dict(collect_sorted_rows(decode_responses(responses_df), "body", "verdict"))
        == expected_verdicts
    )


def test_json_files_and_response_table_yield_same_records(spark, tiny_dir, tmp_path):
    for row in (
        read_table(spark, tiny_dir, "feed_responses")
        .filter("http_status < 400")
        .collect()
    ):
        partition_dir = (
            tmp_path
            / f"crawl_id={row.crawl_id}"
            / f"feed={row.feed}"
            / f"page={row.page}"
        )
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{row.response_id}.json").write_text(
            row.body, encoding="utf-8"
        )
    file_records_df = ingest.flatten_pages(spark, tiny_dir, page_files=str(tmp_path))
    assert collect_sorted_rows(file_records_df) == collect_sorted_rows(
        ingest.flatten_pages(spark, tiny_dir)
    )


def test_reads_single_crawl_and_reports_failed_crawls(spark, tmp_path):
    pages = [(feed, page) for feed in ("popular", "recent") for page in (1, 2)]
    crawled_pages = (
        [(7, *page) for page in pages]
        + [(-9, *page) for page in pages]
        + [(8, "popular", 1), (8, "recent", 2)]
    )
    responses = [
        make_response(index, feed, page, [{"id": index}], crawl_id)
        for index, (crawl_id, feed, page) in enumerate(crawled_pages)
    ]
    data_dir = write_tables(tmp_path / "in", feed_responses=responses)
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        assert (
            ingest.catalog_per_crawl(
                spark, data_dir, Settings(pages=2), out_dir=out_dir
            ).count()
            == 8
        )

    crawl_df = ingest.read_crawl(spark, out_dir, -9)
    assert collect_sorted_rows(crawl_df, "row_idx", "film_id") == [
        (0, 4),
        (1, 5),
        (2, 6),
        (3, 7),
    ]
    assert ingest.read_crawl(spark, out_dir, 8).count() == 0
    assert collect_sorted_rows(
        Workspace(spark, out_dir).read("failed_crawls"), "crawl_id", "feed", "page"
    ) == [(8, "popular", 2)]


@pytest.mark.parametrize("column", ["overview", "vote_count"])
def test_missing_column_error_includes_column_name(spark, tiny_dir, tmp_path, column):
    read_table(spark, tiny_dir, "films").drop(column).write.parquet(
        str(tmp_path / "films.parquet")
    )
    with pytest.raises(MissingColumnsError, match=column):
        catalog.catalog_from_films(spark, str(tmp_path))


def test_pagination_min_votes_and_run_date_are_configurable(spark, tmp_path):
    films = [
        (1, "a", "", "2001-1-1", 9.0, 5),
        (2, "b", "", "2001-10-1", 8.0, 10),
        (3, "c", "", "2001-9-1", 1.0, 0),
    ]
    settings = Settings(run_date=date(2001, 6, 1), pages=2, page_size=1, min_votes=10)
    catalog_df = catalog.catalog_from_films(
        spark, write_tables(tmp_path, films=films), settings
    )
    assert collect_sorted_rows(catalog_df, "row_idx", "film_id", "category") == [
        (0, 2, "popular"),
        (1, 3, "recent"),
    ]


def test_second_feed_supports_sort_order_and_optional_year_filter(spark, tmp_path):
    films = [
        (1, "a", "", None, 9.0, 1000, 9.0),
        (2, "b", "", "2025-1-1", 1.0, 0, 2.0),
        (3, "c", "", None, 1.0, 0, 5.0),
    ]
    data_dir = write_tables(
        tmp_path, films=[*films, (4, "d", "", "2025-2-1", 1.0, 0, 1.0)]
    )

    def get_film_ids(**feed_options):
        catalog_df = catalog.catalog_with_popularity_feed(
            spark, data_dir, Settings(pages=1, page_size=3), **feed_options
        )
        return [
            film_id
            for _, film_id in collect_sorted_rows(catalog_df, "row_idx", "film_id")
        ]

    assert (
        get_film_ids(),
        get_film_ids(year=2025),
        get_film_ids(order="release_date"),
    ) == ([1, 3, 2], [1, 2, 4], [1, 4, 2])
    full_catalog_df = catalog.full_catalog(
        spark, data_dir, Settings(recent_order="popularity", recent_any_year=True)
    )
    assert collect_sorted_rows(full_catalog_df, "row_idx", "film_id") == [
        (0, 1),
        (1, 3),
        (2, 2),
        (3, 4),
    ]


@pytest.mark.parametrize("job", [steps.scan_pages, steps.records_to_table])
def test_strict_scan_raises_on_invalid_response(spark, tmp_path, job):
    valid_response = make_response(1, "popular", 1, [{"id": 1}])
    strict_settings = Settings(strict=True)
    assert (
        job(
            spark,
            write_tables(tmp_path, feed_responses=[valid_response]),
            strict_settings,
        ).count()
        == 1
    )
    data_dir = write_tables(
        tmp_path,
        feed_responses=[
            valid_response,
            make_response(2, "popular", 2, [], http_status=500),
        ],
    )
    assert job(spark, data_dir).count() == 1
    with pytest.raises(BadResponseError, match="response 2 is unusable: http_error"):
        job(spark, data_dir, strict_settings)


def test_run_date_defaults_to_today(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        films=[(1, "old", "", "2001-1-1"), (2, "new", "", date.today().isoformat())],
    )
    assert collect_sorted_rows(
        feeds.build_recent_feed(read_table(spark, data_dir, "films")), "title"
    ) == [("new",)]


def test_overwriting_one_year_preserves_other_partitions(spark, tmp_path):
    films = [
        (1, "a", "", "2024-1-1"),
        (2, "b", "", "2024-2-1"),
        (3, "c", "", "2025-1-1"),
        (4, "d", "", "2025-2-1"),
    ]
    data_dir = write_tables(tmp_path / "in", films=films)
    out_dir = tmp_path / "out"
    catalog.recent_feed_by_year(spark, data_dir, out_dir=str(out_dir))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in out_dir.rglob("part=2024/*")
    }

    single_film_settings = replace(YEAR_END_SETTINGS, pages=1, page_size=1)
    rewritten_df = catalog.recent_feed_by_year(
        spark, data_dir, single_film_settings, out_dir=str(out_dir), years=[2025]
    )
    assert collect_sorted_rows(rewritten_df, "film_id") == [(1,), (2,), (4,)]
    assert original_mtimes and original_mtimes == {
        file: file.stat().st_mtime_ns for file in out_dir.rglob("part=2024/*")
    }


def test_upsert_after_film_table_change_matches_fresh_run(spark, tmp_path):
    fetched_at = datetime(2025, 11, 1)
    feed_records = [
        {
            "record_id": 1,
            "film_id": 2,
            "title": "b",
            "fetched_at": fetched_at,
            "landed_at": fetched_at,
        }
    ]

    def upsert(*films):
        data_dir = write_tables(tmp_path / "in", films=films, feed_records=feed_records)
        return collect_sorted_rows(
            records.upsert_films(spark, data_dir, out_dir=str(tmp_path / "out")),
            "film_id",
            "action",
        )

    assert upsert((1, "a")) == [(1, "unchanged"), (2, "inserted")]
    assert upsert((2, "old"), (3, "c")) == [(2, "updated"), (3, "unchanged")]


def test_reverted_edit_creates_new_version(spark, tmp_path):
    def make_record(record_id, day, overview):
        fetched_at = datetime(2025, 11, day)
        return {
            "record_id": record_id,
            "film_id": 1,
            "overview": overview,
            "fetched_at": fetched_at,
            "landed_at": fetched_at,
        }

    feed_records = [
        make_record(9, 1, None),
        make_record(2, 2, ""),
        make_record(3, 3, "b"),
        make_record(3, 3, "b"),
        make_record(4, 3, ""),
    ]
    history_df = records.film_text_history(
        spark, write_tables(tmp_path, feed_records=feed_records)
    )
    changed_at = datetime(2025, 11, 3)
    assert collect_sorted_rows(
        history_df, "version", "overview", "valid_to", "n_records"
    ) == [
        (1, "", changed_at, 2),
        (2, "b", changed_at, 1),
        (3, "", None, 1),
    ]
