"""Clean film records and rank them into feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, floor, lit, year

from reelatlas.functions.cleaning import fill_null_text, parse_date
from reelatlas.functions.ordering import desc_number_key, desc_date_key
from reelatlas.operators.grouping import top_n_per_key, top_n_rows
from reelatlas.settings import Settings
from reelatlas.sources.tables import require_columns

FEATURE_COLUMNS = ("title", "overview", "release_date", "vote_average")


def clean(films: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``film_id``, the feature columns and ``extra_columns``, filling null overviews and parsing dates."""
    require_columns(
        films,
        [
            "film_id",
            *FEATURE_COLUMNS,
            *(name for name in extra_columns if isinstance(name, str)),
        ],
        "films",
    )
    return films.select(
        "film_id",
        "title",
        fill_null_text("overview").alias("overview"),
        parse_date("release_date").alias("release_date"),
        "vote_average",
        *extra_columns,
    )


def has_enough_votes(settings: Settings) -> Column:
    """Return a predicate for films that qualify for the popular feed."""
    return col("vote_count") >= settings.min_votes


def is_released_in_run_year(settings: Settings) -> Column:
    """Return a predicate for cleaned films released in the run date's year."""
    return year("release_date") == settings.run_date.year


def is_recent(settings: Settings) -> Column:
    """Return a predicate for cleaned films that qualify for the recent feed."""
    return lit(True) if settings.recent_any_year else is_released_in_run_year(settings)


def recent_sort_key(settings: Settings) -> Column:
    """Return the ascending sort key for the recent feed."""
    return (
        desc_number_key("popularity")
        if settings.recent_order == "popularity"
        else desc_date_key("release_date")
    )


def popular_feed(films: DataFrame, settings: Settings) -> DataFrame:
    """Build a paginated feed of the top-rated films that meet the minimum vote count."""
    eligible_films = clean(films, "vote_count").filter(has_enough_votes(settings))
    return _take_first_pages(eligible_films, desc_number_key("vote_average"), settings)


def build_recent_feed(films: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Build the paginated recent feed, by default from the newest films of the run date's year.

    If ``settings`` is omitted, the run date is today.
    """
    settings = settings or Settings()
    extra_sort_columns = {settings.recent_order} - set(FEATURE_COLUMNS)
    eligible_films = clean(films, *extra_sort_columns).filter(is_recent(settings))
    return _take_first_pages(eligible_films, recent_sort_key(settings), settings).drop(
        *extra_sort_columns
    )


def build_feed_by_popularity(films: DataFrame, settings: Settings) -> DataFrame:
    """Build a paginated feed of the films with the highest ``popularity``, regardless of release year."""
    return _take_first_pages(
        clean(films, "popularity"), desc_number_key("popularity"), settings
    )


def build_recent_feed_by_year(films: DataFrame, settings: Settings) -> DataFrame:
    """Build the recent feed for each ``release_year``, without overviews."""
    dated_films = clean(films).drop("overview").filter(col("release_date").isNotNull())
    with_year = dated_films.withColumn("release_year", year("release_date"))
    ranked = top_n_per_key(
        with_year,
        ["release_year"],
        [desc("release_date"), "film_id"],
        settings.feed_length,
    )
    return ranked.select(
        "film_id",
        "release_year",
        *_pagination_columns(settings),
        "title",
        "release_date",
        "vote_average",
    )


def _take_first_pages(films: DataFrame, key: Column, settings: Settings) -> DataFrame:
    ranked = top_n_rows(films, [key, "film_id"], settings.feed_length)
    return ranked.select(
        "film_id", *_pagination_columns(settings), *films.drop("film_id").columns
    )


def _pagination_columns(settings: Settings) -> tuple[Column, Column]:
    offset = col("rank") - 1
    page = (floor(offset / settings.page_size) + 1).cast("int")
    return page.alias("page"), (offset % settings.page_size).alias("pos")
