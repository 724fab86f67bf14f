"""Jobs that ingest saved responses from the film API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from reelatlas.operators import catalog, crawls, feeds
from reelatlas.session import run_concurrently
from reelatlas.settings import YEAR_END_SETTINGS, Settings
from reelatlas.sources.pages import (
    OK,
    RECORD_ID_SCHEMA,
    RECORD_SCHEMA,
    decode_responses,
    explode_page_records,
    read_page_files,
    require_valid_responses,
)
from reelatlas.sources.scratch import materialize
from reelatlas.sources.tables import read_responses
from reelatlas.sources.workspace import Workspace

# Per-crawl catalogues are bucketed into this many partitions; one per crawl would create millions of small files.
NUM_CRAWL_BUCKETS = 16


def decode_and_materialize(
    responses: DataFrame, record_schema: str = RECORD_SCHEMA
) -> DataFrame:
    """Decode and materialize responses so each body is parsed only once. Only rejected responses keep their body."""
    decoded = decode_responses(responses, record_schema)
    return materialize(
        decoded.withColumn("body", when(col("verdict") != OK, col("body")))
    )


def rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return the raw responses that failed validation, with their ``verdict``."""
    return decoded.filter(col("verdict") != OK).drop("results")


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return the records with a null ``film_id``, tagged with a rejection ``reason``."""
    return (
        explode_page_records(decoded)
        .filter(col("film_id").isNull())
        .withColumn("reason", lit("no_id"))
    )


def stage_catalog(
    workspace: Workspace, responses: DataFrame, strict: bool
) -> DataFrame:
    """Publish ``rejected_responses`` and ``rejected_records``, then ``catalog``.

    If ``strict`` is set, an invalid response raises ``BadResponseError`` before anything is published.
    """

    def build_catalog() -> DataFrame:
        decoded = decode_and_materialize(responses)
        if strict:
            require_valid_responses(decoded)
        catalog_films, *_ = run_concurrently(
            workspace.spark,
            lambda: catalog.build_catalog_from_records(explode_page_records(decoded)),
            lambda: workspace.publish(
                "rejected_responses", rejected_responses(decoded)
            ),
            lambda: workspace.publish("rejected_records", rejected_records(decoded)),
        )
        return catalog_films

    return workspace.stage("catalog", build_catalog)


def validate_responses(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate saved responses. Writes ``verdicts`` for every response and ``rejected_responses`` with raw bodies."""
    workspace = Workspace(spark, out_dir)
    decoded = decode_and_materialize(read_responses(spark, data_dir), RECORD_ID_SCHEMA)
    workspace.publish("rejected_responses", rejected_responses(decoded))
    return workspace.publish("verdicts", crawls.classify_responses(decoded))


def flatten_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    page_files: str | None = None,
) -> DataFrame:
    """Flatten saved pages into raw, typed film records with their feed positions. Writes ``records``.

    Pages are read from the JSON files in the ``page_files`` directory if given, otherwise from the response table.
    """
    responses = (
        read_page_files(spark, page_files)
        if page_files
        else read_responses(spark, data_dir)
    )
    records = explode_page_records(decode_responses(responses))
    columns = [
        "response_id",
        "pos",
        "crawl_id",
        "feed",
        "page",
        "film_id",
        *feeds.FEATURE_COLUMNS,
        "vote_count",
    ]
    return Workspace(spark, out_dir).publish("records", records.select(columns))


def record_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fields present in the raw records to detect schema drift before a build."""
    return crawls.profile_fields(read_responses(spark, data_dir))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing pages needed to resume interrupted or failed crawls."""
    return crawls.find_pages_to_refetch(read_responses(spark, data_dir))


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, failures, repeated requests and completed pages per crawl to identify API degradation."""
    return crawls.summarize_crawl_health(read_responses(spark, data_dir))


def feed_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the films that entered, left or changed rank in each feed between consecutive crawls of a market."""
    return crawls.compute_rank_changes(read_responses(spark, data_dir))


def catalog_from_pages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Build one cleaned, deduplicated catalogue from all saved pages. Writes ``catalog`` and the reject tables."""
    return stage_catalog(
        Workspace(spark, out_dir), read_responses(spark, data_dir), settings.strict
    )


def catalog_per_crawl(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the catalogue of every complete crawl. Writes ``crawl_catalogs`` and ``failed_crawls``."""
    workspace = Workspace(spark, out_dir)
    decoded = decode_and_materialize(read_responses(spark, data_dir))
    workspace.publish("failed_crawls", crawls.failed_crawls(decoded, settings.pages))
    return publish_by_crawl(
        workspace,
        "crawl_catalogs",
        crawls.build_catalog_per_crawl(decoded, settings.pages),
        "row_idx",
    )


def publish_by_crawl(
    workspace: Workspace, table_name: str, rows: DataFrame, order: str
) -> DataFrame:
    """Overwrite an entire table, bucketed and sorted by ``crawl_id`` so that ``read_crawl`` avoids a full scan."""
    return workspace.table(table_name).replace_parts(
        rows, pmod("crawl_id", lit(NUM_CRAWL_BUCKETS)), ["crawl_id", order]
    )


def read_crawl(
    spark: SparkSession, out_dir: str, crawl_id: int, table_name: str = "crawl_catalogs"
) -> DataFrame:
    """Read one crawl from a table written by ``publish_by_crawl``, pruning all other partitions and row groups."""
    bucket_rows = (
        Workspace(spark, out_dir)
        .table(table_name)
        .read(part=crawl_id % NUM_CRAWL_BUCKETS)
    )
    return bucket_rows.filter(col("crawl_id") == crawl_id)
