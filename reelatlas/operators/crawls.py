"""Replay and audit crawls from their saved responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    is_variant_null,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    sequence,
    struct,
    when,
)

from reelatlas.operators import catalog, feeds
from reelatlas.operators.grouping import first_per_key, lookup_join
from reelatlas.operators.numbering import add_row_number_by_key
from reelatlas.settings import FEEDS
from reelatlas.sources.pages import (
    OK,
    RECORD_ID_SCHEMA,
    decode_responses,
    explode_page_records,
)
from reelatlas.sources.scratch import materialize

REQUIRED_FIELDS = ("id", *feeds.FEATURE_COLUMNS)

_PAGE_KEYS = ["crawl_id", "feed", "page"]
_SERIES_KEYS = ["market_id", "feed"]
_LISTING_KEYS = [*_SERIES_KEYS, "crawl_id"]


def classify_responses(decoded: DataFrame) -> DataFrame:
    """Return each response's ``verdict`` and, for valid responses, the counts of records and of missing ids."""
    records_without_id = F.filter("results", lambda record: record.id.isNull())
    return decoded.select(
        "response_id",
        *_PAGE_KEYS,
        "verdict",
        array_size("results").alias("n_records"),
        array_size(records_without_id).alias("n_without_id"),
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count present, null and absent values per feed and top-level field, including fields outside the schema."""
    decoded = decode_responses(responses, "map<string,variant>")
    records = decoded.select("feed", "fetched_at", explode("results").alias("record"))
    fields = records.select(
        "feed",
        "fetched_at",
        posexplode_outer("record").alias("place", "field_name", "value"),
    )
    # Each record yields exactly one row at position 0 (null if it is empty), so the same pass also counts records.
    counts = materialize(
        fields.groupBy("feed", "field_name").agg(
            count("*").alias("n_present"),
            count_if(col("value").isNull() | is_variant_null("value")).alias("n_null"),
            F.min("fetched_at").alias("first_seen"),
            count_if(coalesce("place", lit(0)) == 0).alias("n_leading"),
        )
    )
    totals = counts.groupBy("feed").agg(F.sum("n_leading").alias("n_records"))
    return lookup_join(
        counts.filter(col("field_name").isNotNull()), totals, ["feed"]
    ).select(
        "feed",
        "field_name",
        "n_present",
        "n_null",
        (col("n_records") - col("n_present")).alias("n_absent"),
        "first_seen",
        col("field_name").isin(*REQUIRED_FIELDS).alias("required"),
    )


def find_missing_pages(decoded: DataFrame, n_pages: int | None = None) -> DataFrame:
    """Find pages without a valid response, up to ``n_pages`` (by default each crawl's ``pages_wanted``)."""
    last_page = F.max("pages_wanted") if n_pages is None else lit(n_pages)
    expected_pages = (
        decoded.groupBy("crawl_id")
        .agg(last_page.alias("last_page"))
        .withColumn("feed", explode(lit(list(FEEDS))))
        .select(
            "crawl_id", "feed", explode(sequence(lit(1), "last_page")).alias("page")
        )
    )
    attempted_pages = decoded.groupBy(*_PAGE_KEYS).agg(
        count("*").alias("attempts"),
        max_by("http_status", struct("fetched_at", "response_id")).alias("last_status"),
        bool_or(col("verdict") == OK).alias("done"),
    )
    page_status = expected_pages.join(attempted_pages, _PAGE_KEYS, "left").fillna(
        {"attempts": 0, "done": False}
    )
    return page_status.filter(~col("done")).select(
        *_PAGE_KEYS, "attempts", "last_status"
    )


def find_pages_to_refetch(responses: DataFrame) -> DataFrame:
    """Find the pages that interrupted or failed crawls still need to fetch."""
    decoded = decode_responses(responses, RECORD_ID_SCHEMA)
    attempts = decoded.select(
        *_PAGE_KEYS,
        "pages_wanted",
        "response_id",
        "fetched_at",
        "http_status",
        "verdict",
    )
    return find_missing_pages(materialize(attempts))


def summarize_crawl_health(responses: DataFrame) -> DataFrame:
    """Summarise each crawl's time range, request, failure and retry counts, and expected and completed pages."""
    is_ok = col("verdict") == OK
    page_stats = (
        decode_responses(responses, RECORD_ID_SCHEMA)
        .filter(col("feed").isin(*FEEDS))
        .groupBy(*_PAGE_KEYS)
        .agg(
            count("*").alias("attempts"),
            count_if(is_ok).alias("successes"),
            F.max("pages_wanted").alias("pages_wanted"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
    )
    # Each crawl now has one row per page regardless of retries, so the window partitions are small.
    page_stats = page_stats.withColumn(
        "last_page", F.max("pages_wanted").over(Window.partitionBy("crawl_id"))
    )
    return page_stats.groupBy("crawl_id").agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        F.sum("attempts").alias("n_requests"),
        F.sum(col("attempts") - col("successes")).alias("n_failed"),
        F.sum(col("attempts") - 1).alias("n_repeated"),
        (len(FEEDS) * F.max("last_page")).cast("bigint").alias("n_pages_wanted"),
        count_if((col("successes") > 0) & (col("page") <= col("last_page"))).alias(
            "n_pages_done"
        ),
    )


def failed_crawls(decoded: DataFrame, n_pages: int) -> DataFrame:
    """Return the first missing page of each crawl that lacks any of the first ``n_pages`` pages of a feed."""
    return first_per_key(
        find_missing_pages(decoded, n_pages), ["crawl_id"], ["feed", "page"]
    )


def build_catalog_per_crawl(decoded: DataFrame, n_pages: int) -> DataFrame:
    """Build an independent catalogue for each complete crawl."""
    valid_responses = decoded.filter(
        (col("verdict") == OK)
        & col("feed").isin(*FEEDS)
        & col("page").between(1, n_pages)
    )
    # Deduplicate retries to one response per page, which keeps the per-crawl window partitions small.
    pages = first_per_key(
        valid_responses.select(*_PAGE_KEYS, "response_id", "results"),
        _PAGE_KEYS,
        ["response_id"],
    )
    crawl_window = Window.partitionBy("crawl_id")
    complete_crawls = pages.withColumn("n_pages", count("*").over(crawl_window)).filter(
        col("n_pages") == len(FEEDS) * n_pages
    )
    entries = catalog.get_valid_feed_entries(explode_page_records(complete_crawls))
    deduplicated = first_per_key(entries, ["crawl_id", "film_id"], catalog.PAGE_ORDER)
    row_idx = row_number().over(crawl_window.orderBy(*catalog.PAGE_ORDER)) - 1
    return deduplicated.withColumn("row_idx", row_idx.cast("bigint")).select(
        "crawl_id", *catalog.CATALOG_COLUMNS
    )


def compute_rank_changes(responses: DataFrame) -> DataFrame:
    """Compare each film's feed rank between consecutive crawls of a market and classify the change."""
    records = explode_page_records(
        decode_responses(responses, RECORD_ID_SCHEMA)
    ).filter(col("film_id").isNotNull())
    positions = records.groupBy(*_LISTING_KEYS, "film_id").agg(
        F.min(struct("page", "response_id", "pos")).alias("place"),
        F.min("fetched_at").alias("fetched_at"),
    )
    ranked = materialize(
        add_row_number_by_key(positions, _LISTING_KEYS, ["place"], "ahead").drop(
            "place"
        )
    )
    with_adjacent = lookup_join(
        ranked.drop("fetched_at"), _with_adjacent_crawls(ranked), _LISTING_KEYS
    )

    # Each listing is used in two comparisons: once as the current crawl and once as the previous crawl.
    rank = (col("ahead") + 1).cast("int")
    null_rank = lit(None).cast("int")
    comparison_schema = (
        "struct<crawl_id:bigint,prev_crawl_id:bigint,prev_rank:int,feed_rank:int>"
    )
    as_current = struct("crawl_id", "prev_crawl_id", null_rank, rank).cast(
        comparison_schema
    )
    as_previous = struct("next_crawl_id", "crawl_id", rank, null_rank).cast(
        comparison_schema
    )
    comparisons = (
        with_adjacent.select(
            *_SERIES_KEYS, "film_id", inline(array(as_current, as_previous))
        )
        .dropna(subset=["crawl_id", "prev_crawl_id"])
        .groupBy(*_LISTING_KEYS, "film_id", "prev_crawl_id")
        .agg(
            F.max("prev_rank").alias("prev_rank"), F.max("feed_rank").alias("feed_rank")
        )
    )
    prev_rank = col("prev_rank")
    current_rank = col("feed_rank")
    change = (
        when(prev_rank.isNull(), "entered")
        .when(current_rank.isNull(), "left")
        .when(current_rank < prev_rank, "up")
        .when(current_rank > prev_rank, "down")
        .otherwise("same")
    )
    return comparisons.withColumn("change", change)


def _with_adjacent_crawls(ranked: DataFrame) -> DataFrame:
    """Return each listing with its previous and next crawl ids.

    Uses self-joins on row number instead of a window to avoid skew, as one market may hold most of the crawls.
    """
    listings = ranked.groupBy(*_LISTING_KEYS).agg(
        F.min("fetched_at").alias("fetched_at")
    )
    numbered = materialize(
        add_row_number_by_key(
            listings, _SERIES_KEYS, ["fetched_at", "crawl_id"], "turn"
        ).drop("fetched_at")
    )
    joined = numbered
    for name, offset in (("prev_crawl_id", 1), ("next_crawl_id", -1)):
        shifted = numbered.select(
            *_SERIES_KEYS,
            (col("turn") + offset).alias("turn"),
            col("crawl_id").alias(name),
        )
        joined = joined.join(shifted, [*_SERIES_KEYS, "turn"], "left")
    return joined.drop("turn")
