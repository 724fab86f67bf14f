"""End-to-end pipelines: catalogue, text vectors, map, clusters and recommendations.

Each stage is persisted as a table in ``out_dir``. A rerun with the same inputs and settings resumes after the last
completed stage; if the inputs or settings differ, all stages are overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, when

from reelatlas.errors import TooFewFilmsError
from reelatlas.functions.messages import format_recommendation_message
from reelatlas.operators import catalog, chart, crawl_maps, crawls, feeds, recommend
from reelatlas.operators.layout import lay_out
from reelatlas.plans.catalog import load_catalog_members
from reelatlas.plans.clusters import assign_film_clusters, stage_centres
from reelatlas.plans.ingest import (
    decode_and_materialize,
    publish_by_crawl,
    stage_catalog,
)
from reelatlas.plans.text import stage_vectors
from reelatlas.session import run_concurrently
from reelatlas.settings import YEAR_END_SETTINGS, Settings
from reelatlas.sources.scratch import materialize
from reelatlas.sources.tables import read_responses, read_stop_words, read_table
from reelatlas.sources.workspace import Workspace

_PAGE_INPUTS = ["feed_responses", "stop_words"]


def film_map_from_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Build the cluster chart data from saved feed pages, with one labelled point per film.

    Writes ``catalog``, ``vocabulary``, ``centres`` and the chart table ``map``, among other stages.
    """
    workspace = Workspace.resumable(spark, out_dir, data_dir, _PAGE_INPUTS, settings)
    return _build_map_from_pages(workspace, data_dir, settings).select(
        *chart.CHART_COLUMNS
    )


def recommend_from_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend the nearest recent film for each film's title, starting from saved feed pages.

    Writes ``answers`` after the stages of ``film_map_from_pages``.
    """
    workspace = Workspace.resumable(spark, out_dir, data_dir, _PAGE_INPUTS, settings)
    films = _build_map_from_pages(workspace, data_dir, settings)

    def build_recommendations() -> DataFrame:
        recommendations = recommend.build_title_answers(
            recommend.find_anchors(films), films
        )
        requests = films.select(
            "film_id", "row_idx", "title", "category", "x", "y", "cluster"
        )
        results = recommend.answer_requests(
            requests, recommendations.withColumnRenamed("cluster", "match_cluster")
        )
        return results.select(
            *requests.columns,
            "anchor_id",
            "match_id",
            "match_title",
            "match_cluster",
            "distance",
        )

    return workspace.stage("answers", build_recommendations)


def recommend_from_films(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Recommend the nearest recent film for each requested title, starting from the film table.

    Writes ``catalog``, ``vocabulary``, ``centres``, ``map``, ``titles_not_found`` and ``answers``, among other stages.
    """
    workspace = Workspace.resumable(
        spark, out_dir, data_dir, ["films", "title_lookups", "stop_words"], settings
    )
    lookups = read_table(spark, data_dir, "title_lookups", "lookup_id", "title")
    catalog_films = load_catalog_members(spark, data_dir, settings).select(
        *catalog.CATALOG_ORDER, *feeds.FEATURE_COLUMNS
    )
    films = _stage_map(
        workspace, workspace.stage("catalog", lambda: catalog_films), data_dir, settings
    )

    def find_unmatched_titles() -> DataFrame:
        return recommend.count_requests(lookups).join(
            films.select("title").distinct(), "title", "left_anti"
        )

    def build_recommendations() -> DataFrame:
        matches = recommend.closest_recent(
            recommend.find_anchors(films, lookups), films
        )
        anchor_cols = ["anchor_id", "anchor_x", "anchor_y"]
        match_cols = ["match_id", "match_title", "match_x", "match_y"]
        return matches.select(
            "query_title", *anchor_cols, *match_cols, "distance", "cluster"
        )

    workspace.stage("titles_not_found", find_unmatched_titles)
    return workspace.stage("answers", build_recommendations)


def recommend_per_crawl(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline independently for each complete crawl: vocabulary, map, clusters and recommendations.

    Writes ``crawl_vocabularies``, ``crawl_maps``, ``crawl_centres`` and ``crawl_answers``; use ``read_crawl`` to read
    a single crawl from them. Also writes ``skipped_crawls``, with the reason each skipped crawl produced no rows.
    """
    workspace = Workspace(spark, out_dir)
    decoded = decode_and_materialize(read_responses(spark, data_dir))
    n_films = count("*").over(Window.partitionBy("crawl_id"))
    catalog_films = materialize(
        crawls.build_catalog_per_crawl(decoded, settings.pages).withColumn(
            "n_films", n_films
        )
    )
    catalog_films = catalog_films.filter(col("n_films") >= settings.clusters)

    term_counts = materialize(
        crawl_maps.term_counts(
            catalog_films, read_stop_words(spark, data_dir, settings.stop_languages)
        )
    )
    vocabulary = crawl_maps.build_vocabularies(term_counts, settings.max_terms)
    vocabulary = publish_by_crawl(
        workspace, "crawl_vocabularies", vocabulary, "term_idx"
    )
    fitted_crawl_ids = vocabulary.select("crawl_id").distinct()
    maps = crawl_maps.build_crawl_maps(
        catalog_films.join(fitted_crawl_ids, "crawl_id"),
        crawl_maps.build_distinct_vectors(term_counts, vocabulary),
        settings,
    )
    maps = publish_by_crawl(workspace, "crawl_maps", materialize(maps), "row_idx")

    skipped = (
        decoded.select("crawl_id")
        .distinct()
        .join(fitted_crawl_ids, "crawl_id", "left_anti")
    )
    skipped = skipped.join(
        crawls.failed_crawls(decoded, settings.pages).select("crawl_id", "page"),
        "crawl_id",
        "left",
    )
    skipped = skipped.join(
        catalog_films.select("crawl_id", "n_films").distinct(), "crawl_id", "left"
    )
    reason = when(col("page").isNotNull(), "missing_page").when(
        col("n_films").isNull(), "too_few_films"
    )
    skipped = skipped.select(
        "crawl_id", reason.otherwise("empty_vocabulary").alias("reason")
    )
    centres = maps.select(
        "crawl_id", "cluster", col("centre_x").alias("x"), col("centre_y").alias("y")
    ).distinct()
    recommendations, *_ = run_concurrently(
        spark,
        lambda: materialize(crawl_maps.answers(maps)),
        lambda: publish_by_crawl(workspace, "crawl_centres", centres, "cluster"),
        lambda: workspace.publish("skipped_crawls", skipped),
    )
    return publish_by_crawl(workspace, "crawl_answers", recommendations, "row_idx")


def answer_titles(requests: DataFrame, out_dir: str) -> DataFrame:
    """Recommend a film for each ``title`` in ``requests`` using the map saved in ``out_dir``, without refitting."""
    films = Workspace(requests.sparkSession, out_dir).read("map")
    recommendations = recommend.build_title_answers(
        recommend.find_anchors(films, requests), films
    )
    return recommend.answer_requests(requests, recommendations).withColumn(
        "message", format_recommendation_message()
    )


def _build_map_from_pages(
    workspace: Workspace, data_dir: str, settings: Settings
) -> DataFrame:
    catalog_films = stage_catalog(
        workspace, read_responses(workspace.spark, data_dir), settings.strict
    )
    return _stage_map(
        workspace,
        catalog_films.withColumn("feed_key", col("row_idx").cast("double")),
        data_dir,
        settings,
    )


def _stage_map(
    workspace: Workspace, catalog_films: DataFrame, data_dir: str, settings: Settings
) -> DataFrame:
    """Publish ``map``: the persisted ``catalog_films`` with coordinates and clusters fitted on those films only."""

    def build_map() -> DataFrame:
        if (n_films := catalog_films.count()) < settings.clusters:
            raise TooFewFilmsError(
                f"the catalogue has {n_films} films, fewer than the {settings.clusters} clusters"
            )
        points = lay_out(
            stage_vectors(workspace, catalog_films, data_dir, settings),
            settings,
            workspace,
        )
        centres = stage_centres(workspace, points, settings, allow_fewer=True)
        return catalog_films.drop("overview").join(
            assign_film_clusters(points, centres), "film_id"
        )

    return workspace.stage("map", build_map)
