"""Jobs that answer title lookups from the stored map or from the text vectors. None of them fits a map."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from reelatlas.functions.cleaning import fill_null_text
from reelatlas.functions.messages import format_recommendation_message
from reelatlas.functions.vectors import has_terms
from reelatlas.operators import catalog, history, recommend
from reelatlas.operators.grouping import lookup_join
from reelatlas.operators.kmeans import with_nearest_centroid
from reelatlas.operators.spelling import suggest_titles
from reelatlas.operators.tfidf import TextModel
from reelatlas.plans.catalog import load_catalog_members
from reelatlas.plans.charts import load_mapped_members, load_chart, load_map_points
from reelatlas.plans.text import fit_film_text_model
from reelatlas.search import approximate_nearest
from reelatlas.session import run_concurrently
from reelatlas.settings import YEAR_END_SETTINGS, Settings
from reelatlas.sources.scratch import materialize
from reelatlas.sources.tables import (
    read_centres,
    read_repartitioned,
    read_stop_words,
    read_table,
)
from reelatlas.sources.workspace import Workspace

_MATCH_COLUMNS = ("match_id", "match_title", "distance")


def load_lookup_films(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load and materialize the chart columns needed for lookups."""
    return materialize(
        load_chart(spark, data_dir, settings).select(
            *catalog.CATALOG_ORDER, "title", "x", "y", "cluster"
        )
    )


def closest_recent_film(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Find the nearest recent film on the map for each requested title."""
    films = load_lookup_films(spark, data_dir, settings)
    matches = recommend.closest_recent(_find_requested_anchors(films, data_dir), films)
    return matches.select("query_title", "anchor_id", *_MATCH_COLUMNS, "cluster")


def ten_closest_recent(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    limit: int = 10,
) -> DataFrame:
    """Return up to ``limit`` nearest recent films for each requested title, ranked by distance."""
    films = load_lookup_films(spark, data_dir, settings)
    matches = recommend.closest_recent(
        _find_requested_anchors(films, data_dir), films, limit
    )
    return matches.select("query_title", "match_rank", *_MATCH_COLUMNS, "cluster")


def closest_recent_for_all_films(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Precompute the nearest recent film for every film on the map. Writes ``matches``."""
    films = load_lookup_films(spark, data_dir, settings)
    matches = recommend.closest_recent(films, films).select(
        col("anchor_id").alias("film_id"), *_MATCH_COLUMNS, "cluster"
    )
    return Workspace(spark, out_dir).publish(
        "matches", films.select("film_id").join(matches, "film_id", "left")
    )


def closest_recent_in_cluster(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Recommend within the anchor's cluster; ``differs`` flags disagreement with the unrestricted search."""
    films = load_lookup_films(spark, data_dir, settings)
    anchors = _find_requested_anchors(films, data_dir)
    search_fns = (recommend.closest_recent, recommend.closest_in_own_cluster)
    global_matches, cluster_matches = run_concurrently(
        spark, *(partial(fn, anchors, films) for fn in search_fns)
    )
    joined = cluster_matches.join(
        global_matches.select("anchor_id", col("match_id").alias("free_match_id")),
        "anchor_id",
    )
    differs = col("match_id") != col("free_match_id")
    return joined.select(
        "query_title", "anchor_id", *_MATCH_COLUMNS, "cluster", differs.alias("differs")
    )


def answer_lookups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the match and French-language message for each distinct logged request. Writes ``answers``."""
    films = load_lookup_films(spark, data_dir, settings)
    title_answers = recommend.build_title_answers(
        _find_requested_anchors(films, data_dir), films
    )
    request_answers = recommend.answer_requests(
        _read_lookups(spark, data_dir).distinct(), title_answers
    )
    columns = [
        "lookup_id",
        "title",
        "status",
        "match_id",
        "distance",
        "cluster",
        format_recommendation_message().alias("message"),
    ]
    return Workspace(spark, out_dir).publish(
        "answers", request_answers.select(*columns)
    )


def backtest_lookups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Run point-in-time lookups using the records that had landed by each request time. Writes ``answers_as_known``.

    ``differs`` flags requests whose match differs from the one based on the film table alone, without feed updates.
    """
    requests = read_table(
        spark, data_dir, "title_lookups", "lookup_id", "title", "requested_at"
    ).distinct()
    requests = materialize(requests.withColumn("at", history.moment("requested_at")))

    def compute_as_of_matches() -> DataFrame:
        states = history.known_states(
            read_table(spark, data_dir, "films"),
            read_table(spark, data_dir, "feed_records"),
        )
        points = with_nearest_centroid(
            load_map_points(spark, data_dir), read_centres(spark, data_dir)
        )
        catalog_history = catalog.categorize(
            states.withColumn("overview", lit("")), settings
        )
        catalog_history = catalog_history.select(
            *catalog.CATALOG_ORDER, "title", "since", "until"
        )
        mapped_history = lookup_join(
            materialize(catalog_history),
            points.select("film_id", "x", "y", "cluster"),
            ["film_id"],
        )
        return history.answer_as_of(requests, mapped_history)

    def compute_stale_matches() -> DataFrame:
        matches = closest_recent_film(spark, data_dir, settings)
        return materialize(
            matches.select("query_title", "match_id").toDF("title", "stale_id")
        )

    as_of_matches, stale_matches = run_concurrently(
        spark, compute_as_of_matches, compute_stale_matches
    )
    answers = lookup_join(
        materialize(lookup_join(requests, stale_matches, ["title"], "left")),
        as_of_matches,
        ["title", "at"],
        "left",
    )
    status = when(col("anchor_id").isNull(), "not_found").when(
        col("match_id").isNull(), "no_candidate"
    )
    differs = ~col("match_id").eqNullSafe(col("stale_id"))
    answers_with_status = answers.withColumns(
        {"status": status.otherwise("found"), "differs": differs}
    )
    columns = [
        "lookup_id",
        "title",
        "requested_at",
        "status",
        "anchor_id",
        *_MATCH_COLUMNS,
        "cluster",
        "differs",
    ]
    return Workspace(spark, out_dir).publish(
        "answers_as_known", answers_with_status.select(columns)
    )


def resolve_titles(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Resolve each requested title to a film, or report why it was not found."""
    return recommend.resolve_titles(
        recommend.count_requests(_read_lookups(spark, data_dir)),
        on_map=load_chart(spark, data_dir, settings),
        in_feeds=load_catalog_members(spark, data_dir, settings),
        films=read_table(spark, data_dir, "films", "title"),
    )


def missing_title_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Suggest fuzzy matches for requested titles that have no exact match."""
    request_counts = recommend.count_requests(_read_lookups(spark, data_dir))
    return suggest_titles(
        request_counts, load_catalog_members(spark, data_dir, settings)
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Count recommendations per recent film to identify overexposed and never-recommended films."""
    films = load_lookup_films(spark, data_dir, settings)
    matches = recommend.closest_recent(_find_requested_anchors(films, data_dir), films)
    return recommend.compute_exposure(
        films, matches, recommend.count_requests(_read_lookups(spark, data_dir))
    )


def match_distance_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Estimate per-cluster quantiles of the distance to the nearest recent film to find poorly covered regions."""
    films = load_lookup_films(spark, data_dir, settings)
    return recommend.compute_distance_quantiles(recommend.closest_recent(films, films))


def match_genre_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Evaluate recommendations against the service's primary genres, which are not used to fit any model."""
    members = load_mapped_members(spark, data_dir, settings).withColumn(
        "genre", get("genre_ids", 0)
    )
    films = materialize(
        members.select(*catalog.CATALOG_ORDER, "title", "x", "y", "genre")
    )
    return recommend.compute_genre_agreement(
        films, recommend.closest_recent(films, films)
    )


def explain_matches(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    limit: int = 3,
) -> DataFrame:
    """Explain each recommendation using the terms shared by the anchor and match overviews."""
    model = fit_film_text_model(spark, data_dir, settings)
    members = load_mapped_members(spark, data_dir, settings)
    vectors = materialize(
        model.vectorize(members, "title", "category", "feed_key", "x", "y")
    )
    films = vectors.drop("vector")
    matches = recommend.closest_recent(_find_requested_anchors(films, data_dir), films)
    return recommend.explain(matches, vectors, model, limit)


def closest_recent_by_text(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Find the nearest recent film by text vector for each requested title, without using the map."""
    films = _build_catalog_vectors(spark, data_dir, settings)
    anchors = _find_requested_anchors(films, data_dir).filter(has_terms())
    matches = recommend.closest_recent(
        anchors, films.filter(has_terms()), vector=col("vector")
    )
    return matches.select("query_title", "anchor_id", *_MATCH_COLUMNS)


def closest_recent_by_text_approx(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Precompute each catalogue film's approximate nearest recent film by text. Use when exact search is too costly."""
    films = _build_catalog_vectors(spark, data_dir, settings).filter(has_terms())
    matches = recommend.closest_recent(
        films, films, search=approximate_nearest, vector=col("vector")
    )
    return matches.select(col("anchor_id").alias("film_id"), *_MATCH_COLUMNS)


def closest_recent_to_description(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Find the recent films whose overviews are most similar to each free-text search.

    Writes ``vocabulary`` and ``recent_vectors``, which ``answer_descriptions`` reuses for later requests, followed by
    ``unanswered_searches`` and ``search_answers``.
    """
    workspace = Workspace.resumable(
        spark, out_dir, data_dir, ["films", "stop_words"], settings
    )
    vocabulary = workspace.stage(
        "vocabulary", lambda: fit_film_text_model(spark, data_dir, settings).vocabulary
    )

    def build_recent_vectors() -> DataFrame:
        members = catalog.categorize(
            read_repartitioned(spark, data_dir, "films", "film_id"), settings
        )
        vectors = TextModel.load(vocabulary).vectorize(
            recommend.find_candidates(members), "title", "feed_key"
        )
        return vectors.filter(has_terms())

    workspace.stage("recent_vectors", build_recent_vectors)
    searches = read_table(
        spark, data_dir, "description_searches", "request_id", "description"
    )
    answers, unanswered = answer_descriptions(searches, workspace.folder, limit)
    workspace.publish("unanswered_searches", unanswered)
    return workspace.publish("search_answers", answers)


def answer_descriptions(
    searches: DataFrame, out_dir: str, limit: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Match searches (``request_id``, ``description``) to recent films using a saved model.

    Returns the matches and the searches that could not be answered, the latter with a ``reason`` column.
    """
    workspace = Workspace(searches.sparkSession, out_dir)
    texts = searches.select(
        col("request_id").alias("film_id"), col("description").alias("overview")
    ).distinct()
    texts = texts.withColumn(
        "reason",
        when(fill_null_text("overview") == "", "empty").otherwise("no_known_term"),
    )
    vectors = TextModel.load(workspace.read("vocabulary")).vectorize(texts, "reason")
    requests = materialize(vectors.withColumnRenamed("film_id", "request_id"))
    answers = recommend.find_nearest_by_vector(
        requests.filter(has_terms()), workspace.read("recent_vectors"), limit
    )
    return answers, requests.filter(~has_terms()).select("request_id", "reason")


def _read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_lookups", "lookup_id", "title")


def _find_requested_anchors(films: DataFrame, data_dir: str) -> DataFrame:
    return recommend.find_anchors(films, _read_lookups(films.sparkSession, data_dir))


def _build_catalog_vectors(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Fit a text model on the catalogue films only and materialize their vectors."""
    members = catalog.categorize(
        read_repartitioned(spark, data_dir, "films", "film_id"), settings
    )
    model = TextModel.fit(
        members,
        read_stop_words(spark, data_dir, settings.stop_languages),
        settings.max_terms,
    )
    return materialize(model.vectorize(members, "title", "category", "feed_key"))
