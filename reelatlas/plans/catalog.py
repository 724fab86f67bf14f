"""Jobs that derive feeds and catalogues from the film table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelatlas.operators import catalog, feeds
from reelatlas.settings import YEAR_END_SETTINGS, Settings
from reelatlas.sources.tables import read_table
from reelatlas.sources.workspace import Workspace


def load_catalog_members(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Load the films in the full catalogue, with a sort key instead of a row index."""
    return catalog.categorize(read_table(spark, data_dir, "films"), settings)


def clean_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the film feature columns, fill null overviews and parse release dates."""
    return feeds.clean(read_table(spark, data_dir, "films"))


def popular_feed(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Build a paginated feed of the top-rated films that meet the minimum vote count."""
    return feeds.popular_feed(read_table(spark, data_dir, "films"), settings)


def recent_feed(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Build a paginated feed of the latest films released in the run date's year."""
    return feeds.build_recent_feed(read_table(spark, data_dir, "films"), settings)


def feed_by_popularity(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Build a paginated feed of the films with the highest popularity score across all years."""
    return feeds.build_feed_by_popularity(
        read_table(spark, data_dir, "films"), settings
    )


def recent_feed_by_year(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Backfill the recent feed for every release year. Writes ``recent_feeds``, partitioned by year.

    If ``years`` is given, only those partitions are overwritten.
    """
    yearly_feeds = feeds.build_recent_feed_by_year(
        read_table(spark, data_dir, "films"), settings
    )
    table = Workspace(spark, out_dir).table("recent_feeds")
    return table.replace_parts(
        yearly_feeds, part=col("release_year"), sort_by=["page", "pos"], only=years
    )


def catalog_from_films(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the first pages of both feeds into the default catalogue. Writes ``catalog``."""
    merged = catalog.build_paged_catalog(read_table(spark, data_dir, "films"), settings)
    return Workspace(spark, out_dir).publish("catalog", merged)


def catalog_with_popularity_feed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
    order: str = "popularity",
    year: int | None = None,
) -> DataFrame:
    """Build the catalogue with the most popular films of any year as its second feed. Writes ``catalog``.

    Use ``order`` to change that feed's sort order and ``year`` to filter it to one release year.
    """
    run_date = settings.run_date if year is None else date(year, 12, 31)
    feed_settings = replace(
        settings, recent_order=order, recent_any_year=year is None, run_date=run_date
    )
    return catalog_from_films(spark, data_dir, feed_settings, out_dir=out_dir)


def full_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Merge both feeds without a page limit and assign row indices in feed order."""
    return catalog.build_full_catalog(read_table(spark, data_dir, "films"), settings)


def film_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Count, per category, the missing and invalid values that cleaning would mask."""
    return catalog.build_quality_report(read_table(spark, data_dir, "films"), settings)


def ambiguous_titles(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Find titles shared by multiple catalogue films, for which a lookup silently returns the first match."""
    return catalog.find_ambiguous_titles(
        load_catalog_members(spark, data_dir, settings)
    )
