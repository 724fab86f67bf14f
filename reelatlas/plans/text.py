"""Jobs that fit and apply the text model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from reelatlas.functions.vectors import densify
from reelatlas.operators import records, tfidf
from reelatlas.operators.frequent_terms import find_frequent_terms
from reelatlas.operators.tfidf import TextModel
from reelatlas.settings import YEAR_END_SETTINGS, Settings
from reelatlas.sources.scratch import materialize
from reelatlas.sources.tables import read_overviews, read_stop_words, read_table
from reelatlas.sources.workspace import Workspace


def fit_film_text_model(
    spark: SparkSession, data_dir: str, settings: Settings
) -> TextModel:
    """Fit the text model on all film overviews."""
    return TextModel.fit(*_read_corpus(spark, data_dir, settings), settings.max_terms)


def build_film_vectors(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[TextModel, DataFrame]:
    """Fit the text model on all film overviews and return it with each film's TF-IDF vector."""
    overviews, stop_words = _read_corpus(spark, data_dir, settings)
    model = TextModel.fit(overviews, stop_words, settings.max_terms)
    return model, model.vectorize(overviews)


def stage_vectors(
    workspace: Workspace, documents: DataFrame, data_dir: str, settings: Settings
) -> DataFrame:
    """Publish the ``vocabulary`` fitted on ``documents`` and return their published ``vectors``."""

    def fit_vocabulary() -> DataFrame:
        stop_words = read_stop_words(workspace.spark, data_dir, settings.stop_languages)
        return TextModel.fit(documents, stop_words, settings.max_terms).vocabulary

    vocabulary = workspace.stage("vocabulary", fit_vocabulary)
    return workspace.stage(
        "vectors", lambda: TextModel.load(vocabulary).vectorize(documents)
    )


def overview_tokens(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Tokenize the overviews into lowercase words and remove stop words."""
    return tfidf.tokenize_overviews(*_read_corpus(spark, data_dir, settings))


def vocabulary_idf(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Fit the text model. Writes ``vocabulary``, which can be reloaded with ``TextModel.load``."""
    return Workspace(spark, out_dir).publish(
        "vocabulary", fit_film_text_model(spark, data_dir, settings).vocabulary
    )


def vocabulary_approx(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Estimate the most frequent terms when high cardinality makes exact counts expensive."""
    return find_frequent_terms(
        *_read_corpus(spark, data_dir, settings), settings.max_terms
    )


def term_counts(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Count each vocabulary term in each overview."""
    overviews, stop_words = _read_corpus(spark, data_dir, settings)
    return TextModel.fit(overviews, stop_words, settings.max_terms).term_counts(
        overviews
    )


def tfidf_vectors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute an L2-normalized TF-IDF vector for each overview. Writes ``vocabulary`` and ``term_weights``."""
    workspace = Workspace(spark, out_dir)
    model, vectors = build_film_vectors(spark, data_dir, settings)
    workspace.publish("vocabulary", model.vocabulary)
    return workspace.publish("term_weights", model.term_weights(vectors))


def tfidf_french_stop_words(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Compute TF-IDF weights with French stop words also excluded from the features."""
    model, vectors = build_film_vectors(
        spark,
        data_dir,
        replace(settings, stop_languages=(*settings.stop_languages, "fr")),
    )
    return model.term_weights(vectors)


def dense_vectors(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one fixed-length array per film, including zero vectors. Writes ``dense_vectors``."""
    model, vectors = build_film_vectors(spark, data_dir, settings)
    features = densify(len(model.terms))
    n_terms = size("vector.indices")
    dense_df = vectors.select(
        "film_id", features.alias("features"), n_terms.alias("n_terms")
    )
    return Workspace(spark, out_dir).publish("dense_vectors", dense_df)


def film_keywords(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = YEAR_END_SETTINGS,
    *,
    limit: int = 5,
) -> DataFrame:
    """Return each film's top terms by TF-IDF weight, for chart labels and explanations."""
    model, vectors = build_film_vectors(spark, data_dir, settings)
    return model.keywords(vectors, limit)


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Report the vocabulary coverage of each overview and the reason for any zero vector."""
    overviews, stop_words = _read_corpus(spark, data_dir, settings)
    return TextModel.fit(overviews, stop_words, settings.max_terms).coverage(
        overviews, stop_words
    )


def vocabulary_drift(
    spark: SparkSession, data_dir: str, settings: Settings = YEAR_END_SETTINGS
) -> DataFrame:
    """Compare the text model before and after the logged updates to show whether it needs refitting."""
    overviews, stop_words = _read_corpus(spark, data_dir, settings)
    current_films = records.current_films(
        read_table(spark, data_dir, "films"),
        read_table(spark, data_dir, "feed_records"),
    )
    updated_overviews = materialize(current_films.select("film_id", "overview"))
    return tfidf.compute_vocabulary_drift(
        overviews, updated_overviews, stop_words, settings.max_terms
    )


def _read_corpus(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, list[str]]:
    return read_overviews(spark, data_dir), read_stop_words(
        spark, data_dir, settings.stop_languages
    )
