"""Test streaming jobs with out-of-order input across multiple micro-batches and restarts."""

from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelatlas import Settings, streaming
from reelatlas.operators.catalog import categorize
from reelatlas.operators.recommend import closest_recent
from reelatlas.plans.charts import load_map_points
from reelatlas.plans.ingest import validate_responses
from reelatlas.plans.records import upsert_films
from reelatlas.plans.records_sql import UPSERT_FILMS
from reelatlas.plans.text_sql import VOCABULARY_IDF
from reelatlas.sources.files import Location
from reelatlas.sources.workspace import Workspace
from reelatlas.streaming import Pace, results_sql
from tests.odd_tables import (
    START_TIME,
    generate_edge_case_tables,
    write_table,
    write_tables,
)
from tests.support import assert_matches_sql, collect_sorted_rows

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# (job, input table, reference SQL, table versions committed per micro-batch)
STREAM_CASES = [
    (
        streaming.stream_catalog_from_pages,
        "feed_responses",
        results_sql.STREAM_CATALOG_FROM_PAGES,
        3,
    ),
    (streaming.stream_popular_feed, "feed_records", results_sql.STREAM_POPULAR_FEED, 3),
    (streaming.stream_vocabulary, "feed_records", results_sql.STREAM_VOCABULARY, 3),
    (streaming.stream_film_vectors, "feed_records", results_sql.STREAM_FILM_VECTORS, 1),
    (
        streaming.stream_answer_lookups,
        "title_lookups",
        results_sql.STREAM_ANSWER_LOOKUPS,
        1,
    ),
    (
        streaming.stream_daily_lookups,
        "title_lookups",
        results_sql.STREAM_DAILY_LOOKUPS,
        2,
    ),
]
parametrize_streams = pytest.mark.parametrize(
    ("job", "table", "sql", "commits"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)


class IncrementalFileSource:
    """A directory of input tables, one of which is written a file at a time to simulate a stream."""

    def __init__(self, data_dir, stream_table, tables, n_files):
        self._table, self._numbers = stream_table, count()
        self._files = [tables[stream_table][start::n_files] for start in range(n_files)]
        self.data_dir = write_tables(
            data_dir,
            **{name: rows for name, rows in tables.items() if name != stream_table},
        )
        (Path(data_dir) / f"{stream_table}.parquet").mkdir(parents=True)

    def deliver(self, rows=None):
        path = f"{self.data_dir}/{self._table}.parquet/{next(self._numbers)}.parquet"
        write_table(path, self._table, self._files.pop() if rows is None else rows)


def run_until_commit(monkeypatch, n_commits, run_stream):
    """Run a stream and inject a failure right after it has committed ``n_commits`` table versions."""
    original_create_text = Location.create_text
    commit_counter = count(1)

    def commit_and_maybe_fail(location, text):
        original_create_text(location, text)
        if next(commit_counter) == n_commits:
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Location, "create_text", commit_and_maybe_fail)
        run_stream()


@parametrize_streams
@pytest.mark.slow
def test_stream_is_exactly_once_with_failure_after_any_commit(
    spark, tmp_path, monkeypatch, job, table, sql, commits
):
    source = IncrementalFileSource(
        tmp_path / "in", table, generate_edge_case_tables(), commits + 2
    )
    workspace = Workspace(spark, str(tmp_path / "out"))

    def run_stream():
        return job(
            spark, source.data_dir, out_dir=workspace.folder, pace=ONE_FILE_PER_BATCH
        )

    source.deliver()
    source.deliver()
    assert_matches_sql(run_stream(), source.data_dir, sql)
    for n_commits in range(1, commits + 1):
        source.deliver()
        run_until_commit(monkeypatch, n_commits, run_stream)
        assert_matches_sql(run_stream(), source.data_dir, sql)

    if table == "title_lookups":
        assert "RocksDB" in Path(workspace.path("_progress/offsets/0")).read_text()
    if table == "feed_responses":
        rejected_df = validate_responses(spark, source.data_dir).filter(
            "verdict != 'ok'"
        )
        assert collect_sorted_rows(
            workspace.read("rejected_responses"), "response_id"
        ) == collect_sorted_rows(rejected_df, "response_id")


@parametrize_streams
def test_stream_starts_empty_and_resumes_after_failure(
    spark, tmp_path, monkeypatch, job, table, sql, commits
):
    source = IncrementalFileSource(
        tmp_path / "in", table, generate_edge_case_tables(), 2
    )
    run_stream = partial(
        job,
        spark,
        source.data_dir,
        out_dir=str(tmp_path / "out"),
        pace=ONE_FILE_PER_BATCH,
    )
    assert run_stream().count() == 0
    source.deliver()
    source.deliver()
    run_until_commit(monkeypatch, commits + 1, run_stream)
    assert_matches_sql(run_stream(), source.data_dir, sql)


def test_films_drop_out_of_and_reenter_ranking(spark, tmp_path):
    source = IncrementalFileSource(
        tmp_path / "in", "feed_records", {"feed_records": []}, 1
    )
    record_ids = count()

    def update_ranking(*updates):
        fields = ("record_id", "fetched_at", "film_id", "vote_average", "vote_count")
        source.deliver(
            [
                dict(zip(fields, (next(record_ids), START_TIME, *update)))
                for update in updates
            ]
        )
        top_two_settings = Settings(pages=1, page_size=2)
        ranking_df = streaming.stream_popular_feed(
            spark, source.data_dir, top_two_settings, out_dir=str(tmp_path / "out")
        )
        return [
            film_id
            for _, film_id in collect_sorted_rows(ranking_df, "feed_rank", "film_id")
        ]

    assert update_ranking(
        *((film_id, 100.0 - film_id, 1000) for film_id in range(40))
    ) == [0, 1]
    assert update_ranking((0, 100.0, None), (39, 98.5, 1000)) == [1, 39]
    assert update_ranking(
        *((film_id, 1.0, 1000) for film_id in [*range(2, 20), 39])
    ) == [1, 20]
    assert update_ranking((0, 100.0, 1000)) == [0, 1]
