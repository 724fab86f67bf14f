"""Jobs that process the feed record log."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reelatlas.operators import records
from reelatlas.sources.tables import read_table
from reelatlas.sources.workspace import Workspace


def merge_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the logged records of both feeds into a catalogue, keeping each film's first record intact."""
    return records.merge_records(read_table(spark, data_dir, "feed_records"))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recent films that also appeared in the popular feed and therefore can never be recommended."""
    return records.feed_overlap(read_table(spark, data_dir, "feed_records"))


def film_text_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of titles and overviews to show when vectors became stale. Writes ``history``."""
    history = records.text_history(read_table(spark, data_dir, "feed_records"))
    return Workspace(spark, out_dir).publish("history", history)


def upsert_films(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Upsert feed records into a persisted copy of the film table. Writes ``films`` and ``rejected_records``.

    The log is merged in up to ``batches`` landing-date ranges, each producing a complete table version. The most
    recently fetched record takes precedence, so late-arriving records never overwrite newer data and batches are
    idempotent. The copy is rebuilt whenever the source film table changes.
    """
    workspace = Workspace.resumable(spark, out_dir, data_dir, ["films"], None)
    films = read_table(spark, data_dir, "films", "film_id", *records.STATE)
    feed_records = read_table(spark, data_dir, "feed_records")
    workspace.publish(
        "rejected_records",
        feed_records.filter(col("film_id").isNull()).withColumn("reason", lit("no_id")),
    )

    target_table = workspace.merged_table("films", "film_id", records.latest_per_film)
    base_records = records.as_oldest_records(films)
    workspace.stage(
        "films_copied",
        lambda: target_table.replace(base_records).agg(count("*").alias("n_films")),
    )
    for batch in split_into_daily_batches(feed_records, batches):
        target_table.merge(batch.select(base_records.columns))
    return records.with_action(target_table.read(), films)


def split_into_daily_batches(
    feed_records: DataFrame, batches: int
) -> Iterator[DataFrame]:
    """Yield batches covering whole landing days, oldest first, using filters that support predicate pushdown."""

    def landed_before(day: date) -> Column:
        return col("landed_at") < lit(day.isoformat()).cast("timestamp_ntz")

    start_date, max_date = feed_records.agg(
        F.min("landed_at").cast("date"), F.max("landed_at").cast("date")
    ).first()
    if start_date is None:
        return
    batch_interval = timedelta(days=(max_date - start_date).days // batches + 1)
    while max_date - start_date >= batch_interval:
        yield feed_records.filter(
            ~landed_before(start_date) & landed_before(start_date + batch_interval)
        )
        start_date += batch_interval
    yield feed_records.filter(~landed_before(start_date))
