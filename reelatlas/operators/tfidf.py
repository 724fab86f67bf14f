"""TF-IDF text model: a vocabulary of the most frequent terms and L2-normalised vectors.

Documents are rows with a unique ``film_id`` and an ``overview``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from reelatlas.errors import EmptyVocabularyError
from reelatlas.functions.cleaning import fill_null_text
from reelatlas.functions.expressions import (
    typed_literal,
    with_pushdown_barrier,
    bind_once,
    make_index_lookup,
)
from reelatlas.functions.geometry import round_for_comparison
from reelatlas.functions.text import remove_stop_words, tokenize
from reelatlas.functions.vectors import sparse_vector_entries, array_value_counts
from reelatlas.settings import MAX_VOCABULARY_SIZE
from reelatlas.sources.scratch import materialize
from reelatlas.sources.tables import collect_bounded, create_small_dataframe

VOCABULARY_SCHEMA = (
    "term string, term_idx int, total bigint, doc_freq bigint, idf double"
)


@dataclass(frozen=True)
class TextModel:
    """A fitted vocabulary of at most ``MAX_VOCABULARY_SIZE`` terms, held as a DataFrame and as lists in index order."""

    vocabulary: DataFrame
    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(
        cls, documents: DataFrame, stop_words: Sequence[str], max_terms: int
    ) -> TextModel:
        """Fit the model on ``documents``. Raises ``EmptyVocabularyError`` if they contain no terms."""
        model = cls.from_totals(
            compute_term_totals(documents, stop_words), documents.count(), max_terms
        )
        if not model.terms:
            raise EmptyVocabularyError(
                "empty vocabulary: the overviews hold no words besides stop words"
            )
        return model

    @classmethod
    def from_totals(
        cls, totals: DataFrame, n_documents: int, max_terms: int
    ) -> TextModel:
        """Select the most frequent terms, index them in code-point order and compute their smoothed IDF."""
        top_terms = sorted(
            totals.select("term", "total", "doc_freq")
            .orderBy(desc("total"), "term")
            .take(max_terms)
        )
        idf = [
            math.log((1 + n_documents) / (1 + row.doc_freq)) + 1 for row in top_terms
        ]
        rows = [
            (row.term, index, row.total, row.doc_freq, idf[index])
            for index, row in enumerate(top_terms)
        ]
        return cls(
            create_small_dataframe(totals.sparkSession, rows, VOCABULARY_SCHEMA),
            [row.term for row in top_terms],
            idf,
        )

    @classmethod
    def load(cls, vocabulary: DataFrame) -> TextModel:
        """Load a model from its saved ``vocabulary`` table."""
        rows = sorted(
            collect_bounded(
                vocabulary.select("term_idx", "term", "idf"),
                MAX_VOCABULARY_SIZE,
                "terms",
            )
        )
        return cls(vocabulary, [row.term for row in rows], [row.idf for row in rows])

    def term_at(self, index: Column) -> Column:
        """Look up a term by its vocabulary index."""
        return typed_literal(self.terms, "array<string>")[index]

    def term_counts(self, documents: DataFrame) -> DataFrame:
        """Count the occurrences of vocabulary terms in each overview, returning one row per film and term."""
        counts = documents.select("film_id", inline(self._counts()))
        return counts.select(
            "film_id",
            self.term_at(col("term_idx")).alias("term"),
            "term_idx",
            "term_count",
        )

    def vectorize(self, documents: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``film_id``, ``extra_cols`` and a sparse TF-IDF ``vector`` for each document.

        Documents with no vocabulary terms get a zero vector, and identical overviews get bitwise-identical vectors.
        No shuffle is required.
        """
        idf = typed_literal(self.idf, "array<double>")

        def l2_normalize(scores: Column) -> Column:
            norm_expr = sqrt(
                aggregate(scores, lit(0.0), lambda acc, score: acc + score * score)
            )
            return bind_once(
                norm_expr, lambda norm: transform(scores, lambda score: score / norm)
            )

        def to_sparse_vector(counts: Column) -> Column:
            scores = transform(
                counts, lambda entry: entry.term_count * idf[entry.term_idx]
            )
            return struct(
                counts.term_idx.alias("indices"),
                bind_once(scores, l2_normalize).alias("weights"),
            )

        return documents.select(
            "film_id",
            *extra_cols,
            with_pushdown_barrier(bind_once(self._counts(), to_sparse_vector)).alias(
                "vector"
            ),
        )

    def term_weights(self, vectors: DataFrame) -> DataFrame:
        """Explode vectors into long format, with one row per film and term."""
        exploded = vectors.select("film_id", inline(sparse_vector_entries()))
        return exploded.select(
            "film_id", self.term_at(col("term_idx")).alias("term"), "term_idx", "weight"
        )

    def keywords(self, vectors: DataFrame, limit: int) -> DataFrame:
        """Return each film's top ``limit`` terms by weight, breaking ties by lowest term index."""
        sortable_entries = transform(
            sparse_vector_entries(),
            lambda entry: struct(
                -round_for_comparison(entry.weight), entry.alias("entry")
            ),
        )
        top_terms = vectors.select(
            "film_id", posexplode(F.slice(sort_array(sortable_entries), 1, limit))
        )
        term = self.term_at(col("col.entry.term_idx"))
        return top_terms.select(
            "film_id",
            (col("pos") + 1).alias("term_rank"),
            term.alias("term"),
            "col.entry.weight",
        )

    def coverage(self, documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
        """Compute vocabulary coverage of each film's tokens, with a ``status`` that explains any zero vector."""
        counts = documents.withColumn("words", tokenize("overview")).withColumns(
            {
                "n_tokens": size(remove_stop_words(col("words"), stop_words)),
                "n_known": size(self._indices_of(col("words"))),
            }
        )
        status = (
            when(fill_null_text("overview") == "", "empty")
            .when(col("n_tokens") == 0, "no_tokens")
            .when(col("n_known") == 0, "out_of_vocabulary")
            .otherwise("ok")
        )
        coverage_ratio = try_divide("n_known", "n_tokens")
        return counts.select(
            "film_id",
            "n_tokens",
            "n_known",
            coverage_ratio.alias("coverage"),
            status.alias("status"),
        )

    def _indices_of(self, tokens: Column) -> Column:
        return array_compact(transform(tokens, make_index_lookup(self.terms)))

    def _counts(self) -> Column:
        """Count the overview's vocabulary terms, as ``array<struct<term_idx, term_count>>`` sorted by index."""
        counts = array_value_counts(self._indices_of(tokenize("overview")))
        return counts.cast("array<struct<term_idx:int,term_count:bigint>>")


def tokenize_overviews(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each film's space-separated tokens after stop word removal, with counts of kept and removed tokens."""
    tokenized = documents.select("film_id", tokenize("overview").alias("words"))
    return tokenized.withColumn(
        "kept", remove_stop_words(col("words"), stop_words)
    ).select(
        "film_id",
        array_join("kept", " ").alias("tokens"),
        size("kept").alias("n_tokens"),
        (size("words") - size("kept")).alias("n_stopped"),
    )


def compute_term_totals(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute each term's ``total`` occurrences and ``doc_freq``. Only partial aggregates per term are shuffled."""
    tokenized = documents.select(tokenize("overview").alias("words")).withColumn(
        "unique", array_distinct("words")
    )
    # Explode each document's distinct terms followed by all its tokens to compute both counts in a single pass.
    explode_expr = posexplode(concat("unique", "words")).alias("place", "term")
    terms = tokenized.select(
        size("unique").alias("n_unique"), "unique", "words"
    ).select("n_unique", explode_expr)
    is_token = col("place") >= col("n_unique")
    return (
        terms.filter(~col("term").isin(*stop_words))
        .groupBy("term")
        .agg(count_if(is_token).alias("total"), count_if(~is_token).alias("doc_freq"))
    )


def compute_vocabulary_drift(
    old_docs: DataFrame, new_docs: DataFrame, stop_words: Sequence[str], max_terms: int
) -> DataFrame:
    """Fit a model on each set of documents and compare the two vocabularies term by term."""

    def fit_model(documents: DataFrame) -> tuple[DataFrame, TextModel]:
        totals = materialize(compute_term_totals(documents, stop_words))
        return totals, TextModel.from_totals(totals, documents.count(), max_terms)

    (old_totals, old_model), (new_totals, new_model) = fit_model(old_docs), fit_model(
        new_docs
    )
    combined_terms = create_small_dataframe(
        old_docs.sparkSession,
        [[term] for term in {*old_model.terms, *new_model.terms}],
        "term string",
    )

    def get_term_stats(totals: DataFrame, model: TextModel, prefix: str) -> DataFrame:
        term_totals = totals.select("term", "total").join(
            broadcast(combined_terms), "term"
        )
        term_stats = term_totals.join(
            broadcast(model.vocabulary.select("term", "idf")), "term", "left"
        )
        return term_stats.toDF("term", f"{prefix}_total", f"{prefix}_idf")

    terms = get_term_stats(old_totals, old_model, "old").join(
        get_term_stats(new_totals, new_model, "new"), "term", "full"
    )
    change = (
        when(col("old_idf").isNull(), "entered")
        .when(col("new_idf").isNull(), "left")
        .otherwise("kept")
    )
    return terms.fillna(0, ["old_total", "new_total"]).select(
        "term", change.alias("change"), "old_total", "new_total", "old_idf", "new_idf"
    )
