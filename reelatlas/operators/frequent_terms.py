"""Estimate the most frequent terms (heavy hitters) with bounded memory and shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from reelatlas.functions.text import tokenize
from reelatlas.kernels.counters import summarize_terms
from reelatlas.operators.grouping import top_n_rows

MAX_COUNTERS = 20_000


def find_frequent_terms(
    documents: DataFrame,
    stop_words: Sequence[str],
    limit: int,
    counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Return the top ``limit`` terms by estimated frequency, with ``est_total`` and ``term_rank``.

    Each task tracks and emits at most ``counters`` terms, regardless of term cardinality. Estimates never overcount,
    and undercount by at most the total token count divided by ``counters``.
    """
    terms = documents.select(explode(tokenize("overview")).alias("term")).filter(
        ~col("term").isin(*stop_words)
    )
    summaries = terms.mapInArrow(
        partial(summarize_terms, counters=counters), "term string, seen bigint"
    )
    estimates = summaries.groupBy("term").agg(F.sum("seen").alias("est_total"))
    return top_n_rows(estimates, [-col("est_total"), "term"], limit, "term_rank")
