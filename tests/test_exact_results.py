"""Compare every job that has an exact, deterministic result with its reference SQL."""

import pytest

from reelatlas import streaming
from reelatlas.plans import (
    catalog,
    catalog_sql,
    charts,
    charts_sql,
    ingest,
    ingest_sql,
    lookups,
    lookups_sql,
    records,
    records_sql,
    steps,
    steps_sql,
    text,
    text_sql,
)
from reelatlas.streaming import results_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [
    (ingest.validate_responses, ingest_sql.VALIDATE_RESPONSES),
    (ingest.flatten_pages, ingest_sql.FLATTEN_PAGES),
    (ingest.record_field_census, ingest_sql.RECORD_FIELD_CENSUS),
    (ingest.pages_to_refetch, ingest_sql.PAGES_TO_REFETCH),
    (ingest.crawl_health, ingest_sql.CRAWL_HEALTH),
    (ingest.feed_rank_changes, ingest_sql.FEED_RANK_CHANGES),
    (ingest.catalog_from_pages, ingest_sql.CATALOG_FROM_PAGES),
    (ingest.catalog_per_crawl, ingest_sql.CATALOG_PER_CRAWL),
    (catalog.clean_films, catalog_sql.CLEAN_FILMS),
    (catalog.popular_feed, catalog_sql.POPULAR_FEED),
    (catalog.recent_feed, catalog_sql.RECENT_FEED),
    (catalog.feed_by_popularity, catalog_sql.FEED_BY_POPULARITY),
    (catalog.recent_feed_by_year, catalog_sql.RECENT_FEED_BY_YEAR),
    (catalog.catalog_from_films, catalog_sql.CATALOG_FROM_FILMS),
    (catalog.catalog_with_popularity_feed, catalog_sql.CATALOG_WITH_POPULARITY_FEED),
    (catalog.full_catalog, catalog_sql.FULL_CATALOG),
    (catalog.film_quality_report, catalog_sql.FILM_QUALITY_REPORT),
    (catalog.ambiguous_titles, catalog_sql.AMBIGUOUS_TITLES),
    (records.merge_feed_records, records_sql.MERGE_FEED_RECORDS),
    (records.feed_overlap, records_sql.FEED_OVERLAP),
    (records.film_text_history, records_sql.FILM_TEXT_HISTORY),
    (records.upsert_films, records_sql.UPSERT_FILMS),
    (text.overview_tokens, text_sql.OVERVIEW_TOKENS),
    (text.vocabulary_idf, text_sql.VOCABULARY_IDF),
    (text.term_counts, text_sql.TERM_COUNTS),
    (text.tfidf_vectors, text_sql.TFIDF_VECTORS),
    (text.tfidf_french_stop_words, text_sql.TFIDF_FRENCH_STOP_WORDS),
    (text.dense_vectors, text_sql.DENSE_VECTORS),
    (text.film_keywords, text_sql.FILM_KEYWORDS),
    (text.vocabulary_coverage, text_sql.VOCABULARY_COVERAGE),
    (text.vocabulary_drift, text_sql.VOCABULARY_DRIFT),
    (charts.scatter_export, charts_sql.SCATTER_EXPORT),
    (charts.cluster_silhouette, charts_sql.CLUSTER_SILHOUETTE),
    (charts.cluster_profiles, charts_sql.CLUSTER_PROFILES),
    (charts.cluster_top_terms, charts_sql.CLUSTER_TOP_TERMS),
    (charts.cluster_genre_purity, charts_sql.CLUSTER_GENRE_PURITY),
    (charts.map_density_grid, charts_sql.MAP_DENSITY_GRID),
    (lookups.closest_recent_film, lookups_sql.CLOSEST_RECENT_FILM),
    (lookups.ten_closest_recent, lookups_sql.TEN_CLOSEST_RECENT),
    (lookups.closest_recent_for_all_films, lookups_sql.CLOSEST_RECENT_FOR_ALL_FILMS),
    (lookups.closest_recent_in_cluster, lookups_sql.CLOSEST_RECENT_IN_CLUSTER),
    (lookups.answer_lookups, lookups_sql.ANSWER_LOOKUPS),
    (lookups.backtest_lookups, lookups_sql.BACKTEST_LOOKUPS),
    (lookups.resolve_titles, lookups_sql.RESOLVE_TITLES),
    (lookups.missing_title_suggestions, lookups_sql.MISSING_TITLE_SUGGESTIONS),
    (lookups.recommendation_exposure, lookups_sql.RECOMMENDATION_EXPOSURE),
    (lookups.match_genre_agreement, lookups_sql.MATCH_GENRE_AGREEMENT),
    (lookups.explain_matches, lookups_sql.EXPLAIN_MATCHES),
    (lookups.closest_recent_by_text, lookups_sql.CLOSEST_RECENT_BY_TEXT),
    (lookups.closest_recent_to_description, lookups_sql.CLOSEST_RECENT_TO_DESCRIPTION),
    (steps.scan_pages, steps_sql.SCAN_PAGES),
    (steps.records_to_table, steps_sql.RECORDS_TO_TABLE),
    (steps.parse_release_date, steps_sql.PARSE_RELEASE_DATE),
    (steps.filter_min_votes, steps_sql.FILTER_MIN_VOTES),
    (steps.filter_release_year, steps_sql.FILTER_RELEASE_YEAR),
    (steps.tag_category, steps_sql.TAG_CATEGORY),
    (steps.union_feeds, catalog_sql.BOTH_FEEDS),
    (steps.tokenize, steps_sql.TOKENIZE),
    (steps.split_coordinates, steps_sql.SPLIT_COORDINATES),
    (steps.kmeans_assign, steps_sql.KMEANS_ASSIGN),
    (steps.attach_model_columns, steps_sql.ATTACH_MODEL_COLUMNS),
    (steps.title_exists, steps_sql.TITLE_EXISTS),
    (steps.resolve_anchor, steps_sql.RESOLVE_ANCHOR),
    (steps.filter_candidates, steps_sql.FILTER_CANDIDATES),
    (steps.exclude_same_title, steps_sql.EXCLUDE_SAME_TITLE),
    (steps.closest_item, steps_sql.CLOSEST_ITEM),
    (streaming.stream_catalog_from_pages, results_sql.STREAM_CATALOG_FROM_PAGES),
    (streaming.stream_popular_feed, results_sql.STREAM_POPULAR_FEED),
    (streaming.stream_vocabulary, results_sql.STREAM_VOCABULARY),
    (streaming.stream_film_vectors, results_sql.STREAM_FILM_VECTORS),
    (streaming.stream_answer_lookups, results_sql.STREAM_ANSWER_LOOKUPS),
    (streaming.stream_daily_lookups, results_sql.STREAM_DAILY_LOOKUPS),
]

parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOBS_WITH_SQL, ids=[job.__name__ for job, _ in JOBS_WITH_SQL]
)


@pytest.mark.slow
@parametrize_jobs
def test_job_matches_sql_on_sample_tables(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@parametrize_jobs
def test_job_matches_sql_on_edge_case_tables(spark, odd_dir, many_partitions, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)
