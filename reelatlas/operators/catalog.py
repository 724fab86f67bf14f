"""Merge the two feeds into one catalogue and build reports on it.

Deduplication keeps each film's first row and the popular feed sorts first, so a film in both feeds is categorised
as popular. Catalogue order also resolves ambiguous titles and breaks ties between matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnan, lit, min_by, struct, when

from reelatlas.functions.cleaning import fill_null_text
from reelatlas.functions.ordering import desc_number_key
from reelatlas.operators import feeds
from reelatlas.operators.grouping import first_per_key, top_n_rows
from reelatlas.operators.numbering import add_row_number
from reelatlas.settings import FEEDS, POPULAR, RECENT, Settings

CATALOG_COLUMNS = ("row_idx", "film_id", *feeds.FEATURE_COLUMNS, "category")
# Same ordering as row_idx. Jobs that only compare films use it to avoid a global sort.
CATALOG_ORDER = ("category", "feed_key", "film_id")
# Sort order for records from saved pages.
PAGE_ORDER = ("category", "crawl_id", "page", "response_id", "pos")


def categorize(films: DataFrame, settings: Settings) -> DataFrame:
    """Return the cleaned films that qualify for either feed, with ``category`` and the sort key ``feed_key``.

    No page limit is applied. The other columns of ``films`` are preserved.
    """
    extra_columns = films.drop("film_id", "vote_count", *feeds.FEATURE_COLUMNS).columns
    is_popular = feeds.has_enough_votes(settings)
    is_eligible = is_popular | feeds.is_recent(settings)
    sort_key = when(is_popular, desc_number_key("vote_average")).otherwise(
        feeds.recent_sort_key(settings)
    )
    cleaned = feeds.clean(films, "vote_count", *extra_columns)
    return cleaned.filter(is_eligible).withColumns(
        {"category": _category_column(settings), "feed_key": sort_key}
    )


def build_full_catalog(films: DataFrame, settings: Settings) -> DataFrame:
    """Merge both feeds without a page limit and assign ``row_idx``."""
    categorized = categorize(films, settings).select(
        *feeds.FEATURE_COLUMNS, *CATALOG_ORDER
    )
    return add_row_number(categorized, CATALOG_ORDER).select(*CATALOG_COLUMNS)


def union_feeds(films: DataFrame, settings: Settings) -> DataFrame:
    """Union both paginated feeds, tagged with their ``category``. A film in both feeds appears twice."""
    popular = (
        feeds.popular_feed(films, settings)
        .drop("vote_count")
        .withColumn("category", lit(POPULAR))
    )
    return popular.unionByName(
        feeds.build_recent_feed(films, settings).withColumn("category", lit(RECENT))
    )


def build_paged_catalog(films: DataFrame, settings: Settings) -> DataFrame:
    """Merge both feeds up to their page limit, deduplicate by film and assign ``row_idx``."""
    order_by = ["category", "page", "pos"]
    deduplicated = first_per_key(union_feeds(films, settings), ["film_id"], order_by)
    ranked = top_n_rows(deduplicated, order_by, len(FEEDS) * settings.feed_length)
    return ranked.withColumn("row_idx", (col("rank") - 1).cast("bigint")).select(
        *CATALOG_COLUMNS
    )


def get_valid_feed_entries(records: DataFrame) -> DataFrame:
    """Return the cleaned page records with a known feed and a ``film_id``, including the ``PAGE_ORDER`` columns."""
    valid_records = records.filter(
        col("feed").isin(*FEEDS) & col("film_id").isNotNull()
    )
    return feeds.clean(valid_records.withColumnRenamed("feed", "category"), *PAGE_ORDER)


def first_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by ``film_id``, keeping the entire first row in ``PAGE_ORDER``."""
    return first_per_key(entries, ["film_id"], PAGE_ORDER)


def build_catalog_from_records(records: DataFrame) -> DataFrame:
    """Deduplicate the valid records from all saved pages and assign ``row_idx``."""
    return add_row_number(
        first_entries(get_valid_feed_entries(records)), PAGE_ORDER
    ).select(*CATALOG_COLUMNS)


def build_quality_report(films: DataFrame, settings: Settings) -> DataFrame:
    """Count the missing and invalid values that cleaning hides, per category (``none`` for films in neither feed)."""
    cleaned = feeds.clean(
        films, "vote_count", (fill_null_text("release_date") != "").alias("has_date")
    )
    return cleaned.groupBy(_category_column(settings).alias("category")).agg(
        count("*").alias("n_films"),
        count_if(fill_null_text("title") == "").alias("n_no_title"),
        count_if(col("overview") == "").alias("n_no_overview"),
        count_if(~col("has_date")).alias("n_no_date"),
        count_if(col("has_date") & col("release_date").isNull()).alias("n_bad_date"),
        count_if(col("vote_average").isNull() | isnan("vote_average")).alias(
            "n_no_rating"
        ),
        count_if(col("vote_count").isNull()).alias("n_no_votes"),
    )


def find_ambiguous_titles(categorized_films: DataFrame) -> DataFrame:
    """Find titles shared by multiple films, along with the film that a title lookup resolves to."""
    film_struct = struct(
        col("film_id").alias("first_id"),
        col("category").alias("first_category"),
        col("release_date").alias("first_release_date"),
    )
    title_stats = (
        categorized_films.filter(col("title").isNotNull())
        .groupBy("title")
        .agg(
            count("*").alias("n_films"),
            count_if(col("category") == RECENT).alias("n_recent"),
            min_by(film_struct, struct(*CATALOG_ORDER)).alias("first"),
        )
    )
    return title_stats.filter(col("n_films") > 1).select(
        "title", "n_films", "n_recent", "first.*"
    )


def _category_column(settings: Settings) -> Column:
    popular_case = when(feeds.has_enough_votes(settings), POPULAR)
    return popular_case.when(feeds.is_recent(settings), RECENT).otherwise("none")
