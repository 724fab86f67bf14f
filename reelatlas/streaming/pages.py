"""Streaming job that incrementally updates the catalog from saved API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelatlas.operators import catalog, feeds
from reelatlas.plans.ingest import (
    decode_and_materialize,
    rejected_records,
    rejected_responses,
)
from reelatlas.sources.pages import explode_page_records
from reelatlas.sources.workspace import Workspace
from reelatlas.streaming.runner import Pace, run_stream


def stream_catalog_from_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Merge responses into ``catalog``, quarantining invalid data in ``rejected_responses`` and ``rejected_records``.

    Deduplication keeps each film's first record in page order, regardless of arrival order, so a film's category can
    change from recent to popular.
    """
    workspace = Workspace(spark, out_dir)
    catalog_table = workspace.merged_table("catalog", "film_id", catalog.first_entries)
    rejected_responses_table = workspace.appended_table("rejected_responses")
    rejected_records_table = workspace.appended_table("rejected_records")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = decode_and_materialize(batch_df)
        rejected_responses_table.merge(rejected_responses(decoded_df), batch_id)
        rejected_records_table.merge(rejected_records(decoded_df), batch_id)
        catalog_table.merge(
            catalog.get_valid_feed_entries(explode_page_records(decoded_df)), batch_id
        )

    run_stream(workspace, data_dir, "feed_responses", process_batch, pace)
    return catalog_table.read().select(
        "film_id", *feeds.FEATURE_COLUMNS, "category", "response_id"
    )
