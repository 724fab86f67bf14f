"""Streaming jobs that incrementally update the ranking, text model and vectors from feed records.

A film's state is its most recently fetched record. Late records are never dropped, so there is no watermark, and
state is stored in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, struct

from reelatlas.functions.ordering import desc_number_key
from reelatlas.operators.feeds import has_enough_votes
from reelatlas.operators.grouping import top_n_rows
from reelatlas.operators.records import READ_ORDER, latest_per_film, with_film
from reelatlas.operators.tfidf import TextModel
from reelatlas.plans.text import vocabulary_idf
from reelatlas.settings import YEAR_END_SETTINGS, Settings
from reelatlas.sources.scratch import materialize
from reelatlas.sources.tables import read_stop_words
from reelatlas.sources.workspace import Workspace
from reelatlas.streaming.corpus import RunningCorpus
from reelatlas.streaming.runner import Pace, run_stream

# Retain this multiple of the published ranking length, so that films that drop out can be replaced without a full scan.
_RESERVE_FACTOR = 10


def stream_popular_feed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish the top-rated films to ``ranking`` after each batch, as ratings and vote counts change.

    Only ``leaders`` and the films in the batch are re-ranked, falling back to a full scan of ``films`` if too few
    candidates remain.
    """
    workspace = Workspace(spark, out_dir)
    films_table = workspace.merged_table("films", "film_id", latest_per_film)
    leaders_table = workspace.table("leaders")
    ranking_table = workspace.table("ranking")
    output_columns = ["title", "vote_average", "vote_count", "fetched_at"]
    sort_keys = [desc_number_key("vote_average"), "film_id"]

    def get_candidates(updated_ids_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
        """Return all eligible films at or above the cutoff set by the lowest-ranked previous leader."""
        cutoff = leaders_df.orderBy(desc("feed_rank")).select(*sort_keys).first()
        if cutoff is None:
            return leaders_df
        candidates_df = (
            leaders_df.drop("feed_rank")
            .join(updated_ids_df, "film_id", "left_anti")
            .unionByName(films_table.rows_for(updated_ids_df))
        )
        meets_cutoff = struct(*sort_keys) <= struct(
            lit(cutoff[0]), lit(cutoff[1]).cast("bigint")
        )
        return materialize(
            candidates_df.filter(has_enough_votes(settings) & meets_cutoff)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        films_table.merge(
            batch_df.select("film_id", *output_columns, "record_id"), batch_id
        )
        updated_ids_df = with_film(batch_df).select("film_id").distinct()
        candidates_df = (
            get_candidates(updated_ids_df, leaders_table.read())
            if leaders_table.latest()
            else None
        )
        if candidates_df is None or candidates_df.count() < settings.feed_length:
            candidates_df = films_table.read().filter(has_enough_votes(settings))
        ranked_df = leaders_table.replace(
            top_n_rows(
                candidates_df,
                sort_keys,
                _RESERVE_FACTOR * settings.feed_length,
                "feed_rank",
            ),
            batch_id,
        )
        ranking_table.replace(
            ranked_df.filter(col("feed_rank") <= settings.feed_length).select(
                "film_id", "feed_rank", *output_columns
            )
        )

    run_stream(workspace, data_dir, "feed_records", process_batch, pace)
    return ranking_table.read()


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Publish the text model to ``vocabulary`` after each batch, as films are added and overviews are updated."""
    workspace = Workspace(spark, out_dir)
    corpus = RunningCorpus(
        workspace, read_stop_words(spark, data_dir, settings.stop_languages)
    )
    vocabulary_table = workspace.table("vocabulary")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        corpus.merge(batch_df.select("film_id", "overview", *READ_ORDER), batch_id)
        vocabulary_table.replace(
            corpus.fit_model(settings.max_terms).vocabulary, batch_id
        )

    run_stream(workspace, data_dir, "feed_records", process_batch, pace)
    return vocabulary_table.read()


def stream_film_vectors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert film vectors into ``vectors`` using a frozen ``vocabulary``, fitted on the film table in the first run."""
    workspace = Workspace(spark, out_dir)
    if workspace.table("vocabulary").latest() is None:
        vocabulary_idf(spark, data_dir, settings, out_dir=workspace.folder)
    model = TextModel.load(workspace.read("vocabulary"))
    vectors_table = workspace.merged_table("vectors", "film_id", latest_per_film)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_film(batch_df.select("film_id", "overview", *READ_ORDER))
        vectors_table.merge(model.vectorize(latest_df, *READ_ORDER), batch_id)

    run_stream(workspace, data_dir, "feed_records", process_batch, pace)
    return model.term_weights(vectors_table.read())
