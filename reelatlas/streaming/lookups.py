"""Streaming jobs that answer title lookups and maintain daily request metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, to_date, when

from reelatlas.operators import recommend
from reelatlas.operators.grouping import last_per_key
from reelatlas.plans.catalog import load_catalog_members
from reelatlas.plans.lookups import load_lookup_films
from reelatlas.settings import YEAR_END_SETTINGS, Settings
from reelatlas.sources.scratch import materialize
from reelatlas.sources.workspace import Workspace
from reelatlas.streaming.runner import Pace, run_stream

LATENESS_THRESHOLD = "1 HOUR"


def stream_answer_lookups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append exactly one row to ``answers`` per request, regardless of late or duplicate delivery.

    Answers are precomputed for every title on the map (``build_title_answers``), so each batch needs only a join.
    """
    workspace = Workspace.resumable(
        spark, out_dir, data_dir, ["films", "map_points", "map_centres"], settings
    )

    def precompute_answers() -> DataFrame:
        films_df = load_lookup_films(spark, data_dir, settings)
        return recommend.build_title_answers(recommend.find_anchors(films_df), films_df)

    title_answers_df = workspace.stage("title_answers", precompute_answers)
    answers_table = workspace.appended_table("answers")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = materialize(batch_df.select("lookup_id", "title", "requested_at"))
        columns = [
            *requests_df.columns,
            "status",
            "match_id",
            "match_title",
            "distance",
            "cluster",
        ]
        answers_table.merge(
            recommend.answer_requests(requests_df, title_answers_df).select(columns),
            batch_id,
        )

    run_stream(
        workspace,
        data_dir,
        "title_lookups",
        process_batch,
        pace,
        unique_key="lookup_id",
    )
    return answers_table.read()


def stream_daily_lookups(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain daily request counts, catalog misses and the most requested title in ``daily_figures``.

    Counts per day and title accumulate in ``title_counts``. Each batch recomputes only the affected days, so a
    late-arriving request updates the metrics for its event date.
    """
    workspace = Workspace(spark, out_dir)
    titles_df = materialize(
        load_catalog_members(spark, data_dir, settings).select("title").distinct()
    )
    counts_table = workspace.merged_table(
        "title_counts", "request_day", _sum_request_counts
    )
    get_latest_per_day = partial(last_per_key, keys=["request_day"], order=["batch_id"])
    metrics_table = workspace.merged_table(
        "daily_figures", "request_day", get_latest_per_day
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_late = col("landed_at") - col("requested_at") > expr(
            f"INTERVAL {LATENESS_THRESHOLD}"
        )
        day = to_date("requested_at").alias("request_day")
        requests_df = batch_df.select(
            day,
            "title",
            lit(1).alias("n_requests"),
            is_late.cast("int").alias("n_late"),
        )
        batch_counts_df = materialize(_sum_request_counts(requests_df))
        counts_table.merge(batch_counts_df, batch_id)
        affected_df = counts_table.rows_for(
            batch_counts_df.select("request_day").distinct()
        )
        metrics_table.merge(
            _compute_daily_metrics(affected_df, titles_df).withColumn(
                "batch_id", lit(batch_id).cast("bigint")
            ),
            batch_id,
        )

    run_stream(
        workspace,
        data_dir,
        "title_lookups",
        process_batch,
        pace,
        unique_key="lookup_id",
    )
    return metrics_table.read().drop("batch_id")


def _sum_request_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("request_day", "title").agg(
        *(F.sum(name).alias(name) for name in ("n_requests", "n_late"))
    )


def _compute_daily_metrics(counts: DataFrame, titles_df: DataFrame) -> DataFrame:
    has_title = col("title").isNotNull()
    n_requests = col("n_requests")
    return (
        counts.join(titles_df.withColumn("known", lit(True)), "title", "left")
        .groupBy("request_day")
        .agg(
            F.sum(n_requests).alias("n_requests"),
            F.sum(when(col("known"), 0).otherwise(n_requests)).alias("n_missing"),
            F.sum("n_late").alias("n_late"),
            count("title").alias("n_titles"),
            min_by("title", when(has_title, struct(-n_requests, "title"))).alias(
                "top_title"
            ),
            F.max(when(has_title, n_requests).otherwise(0)).alias("top_requests"),
        )
    )
