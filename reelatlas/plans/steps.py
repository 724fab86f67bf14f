"""Individual steps of the larger jobs, for inspecting each transformation in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, from_json, lit, posexplode, size

from reelatlas.functions import text
from reelatlas.functions.cleaning import parse_date
from reelatlas.operators import catalog, feeds, recommend
from reelatlas.operators.kmeans import with_nearest_centroid
from reelatlas.plans.catalog import load_catalog_members
from reelatlas.plans.charts import load_mapped_members, load_chart, load_map_points
from reelatlas.plans.lookups import closest_recent_film
from reelatlas.settings import RECENT, YEAR_END_SETTINGS, Settings
from reelatlas.sources.pages import (
    OK,
    PAGE_HEADER_SCHEMA,
    RECORD_ID_SCHEMA,
    FULL_RECORD_SCHEMA,
    decode_responses,
    explode_page_records,
    require_valid_responses,
)
from reelatlas.sources.tables import (
    read_centres,
    read_overviews,
    read_responses,
    read_table,
)


def scan_pages(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Extract pagination metadata from each valid page. In strict mode, fail on any invalid page."""
    valid_pages = _decode_valid_pages(
        read_responses(spark, data_dir), RECORD_ID_SCHEMA, settings
    )
    pages = valid_pages.withColumn("header", from_json("body", PAGE_HEADER_SCHEMA))
    return pages.select(
        "response_id",
        "crawl_id",
        "feed",
        "header.*",
        size("results").alias("n_records"),
    )


def records_to_table(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Flatten the records of all valid pages into film table rows. In strict mode, fail on any invalid page."""
    responses = read_responses(spark, data_dir).select(
        "response_id", "http_status", "body"
    )
    return explode_page_records(
        _decode_valid_pages(responses, FULL_RECORD_SCHEMA, settings)
    ).drop("http_status")


def parse_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's raw and parsed release date."""
    films = read_table(spark, data_dir, "films", "film_id", "release_date").toDF(
        "film_id", "as_written"
    )
    return films.withColumn("release_date", parse_date("as_written"))


def filter_min_votes(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """List all films that meet the popular feed's minimum vote count."""
    films = read_table(
        spark, data_dir, "films", "film_id", "title", "vote_average", "vote_count"
    )
    return films.filter(feeds.has_enough_votes(settings))


def filter_release_year(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """List all films released in the run date's year."""
    films = feeds.clean(read_table(spark, data_dir, "films"))
    return films.filter(feeds.is_released_in_run_year(settings)).select(
        "film_id", "title", "release_date"
    )


def tag_category(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Assign a category to each film in either feed, with no page limit."""
    return load_catalog_members(spark, data_dir, settings).select(
        "film_id", "title", "category"
    )


def union_feeds(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Return the union of both feeds' pages before deduplication."""
    return catalog.union_feeds(read_table(spark, data_dir, "films"), settings)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each overview into tokens with their positions, including stop words."""
    tokens = posexplode(text.tokenize("overview"))
    return read_overviews(spark, data_dir).select(
        "film_id", tokens.alias("pos", "token")
    )


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid embedding in the stored map into ``x`` and ``y``."""
    return load_map_points(spark, data_dir)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored point to its nearest stored centroid and include the distance."""
    assignments = with_nearest_centroid(
        load_map_points(spark, data_dir), read_centres(spark, data_dir)
    )
    return assignments.select(
        "film_id", "x", "y", "cluster", col("to_centre").alias("distance")
    )


def attach_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join coordinates and cluster onto every film; they are null for films not on the map."""
    films = read_table(spark, data_dir, "films", "film_id", "title")
    return films.join(
        kmeans_assign(spark, data_dir).drop("distance"), "film_id", "left"
    )


def title_exists(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Check whether each requested title exactly matches the title of a film on the map."""
    titles = (
        load_mapped_members(spark, data_dir, settings)
        .select("title", lit(True).alias("found"))
        .distinct()
    )
    return (
        _read_requested_titles(spark, data_dir)
        .join(titles, "title", "left")
        .fillna(False)
        .toDF("query_title", "found")
    )


def resolve_anchor(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Resolve each requested title on the map to its anchor film and coordinates."""
    films = load_mapped_members(spark, data_dir, settings).select(
        *catalog.CATALOG_ORDER, "title", "x", "y"
    )
    anchors = recommend.find_anchors(films, _read_requested_titles(spark, data_dir))
    return anchors.select("title", "film_id", "x", "y").toDF(
        "query_title", "anchor_id", "x", "y"
    )


def filter_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """List the films on the map that can be recommended."""
    candidates = recommend.find_candidates(load_chart(spark, data_dir, settings))
    return candidates.select("film_id", "title", "x", "y", "cluster")


def exclude_same_title(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """For each requested title on the map, count the recent films excluded for sharing it and the remaining candidates."""
    films = load_mapped_members(spark, data_dir, settings)
    n_recent = recommend.find_candidates(films).count()
    excluded_counts = films.groupBy("title").agg(
        count_if(col("category") == RECENT).alias("n_excluded")
    )
    requested = excluded_counts.join(
        _read_requested_titles(spark, data_dir), "title"
    ).withColumnRenamed("title", "query_title")
    return requested.withColumn("n_candidates", n_recent - col("n_excluded"))


def closest_item(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Return only the title, distance and cluster of each requested title's nearest match."""
    matches = closest_recent_film(spark, data_dir, settings)
    return matches.select(
        "query_title", col("match_title").alias("title"), "distance", "cluster"
    )


def _read_requested_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_lookups", "title").dropna().distinct()


def _decode_valid_pages(
    responses: DataFrame, record_schema: str, settings: Settings
) -> DataFrame:
    decoded = decode_responses(responses, record_schema)
    if settings.strict:
        require_valid_responses(decoded)
    return decoded.filter(col("verdict") == OK)
