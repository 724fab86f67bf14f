"""Tests for the TF-IDF model on a worked example and for approximate frequent term counts."""

import math
from collections import Counter

import numpy as np
import pytest

from reelatlas import EmptyVocabularyError
from reelatlas.operators.frequent_terms import find_frequent_terms
from reelatlas.operators.tfidf import TextModel, tokenize_overviews
from reelatlas.plans import text
from reelatlas.plans.text_sql import VOCABULARY_IDF
from reelatlas.sources.workspace import Workspace
from tests.odd_tables import STOP_WORDS, write_tables
from tests.support import assert_matches_sql, collect_sorted_rows

OVERVIEWS = [
    "The robot, the ROBOT, robot et la lune",
    "L'été et la lune",
    "La mer en été",
    "",
    "the a I",
]


def make_documents(spark, overviews):
    return spark.createDataFrame(
        list(enumerate(overviews, 1)), "film_id bigint, overview string"
    )


def test_tfidf_matches_worked_example(spark):
    model = TextModel.fit(make_documents(spark, OVERVIEWS), ["the"], 5)
    vocabulary = model.vocabulary.toPandas()
    assert (
        vocabulary.term.tolist() == model.terms == ["et", "la", "lune", "robot", "été"]
    )
    assert (vocabulary.total.tolist(), vocabulary.doc_freq.tolist()) == (
        [2, 3, 2, 3, 2],
        [2, 3, 2, 1, 2],
    )
    assert vocabulary.idf.tolist() == pytest.approx(
        [1.693147, 1.405465, 1.693147, 2.098612, 1.693147]
    )

    vectors = dict(model.vectorize(make_documents(spark, OVERVIEWS)).collect())
    assert vectors[1].weights == pytest.approx(
        [0.246066, 0.204257, 0.246066, 0.914977], abs=1e-6
    )
    assert vectors[3].indices == [1, 4]
    assert vectors[4] == vectors[5] == ([], [])


@pytest.mark.parametrize(
    ("size", "terms"), [(2, ["la", "robot"]), (3, ["et", "la", "robot"])]
)
def test_terms_are_selected_by_total_count_then_alphabetically(spark, size, terms):
    assert TextModel.fit(make_documents(spark, OVERVIEWS), ["the"], size).terms == terms


def test_tokenizer_handles_unicode_and_does_not_truncate_long_texts(spark):
    overviews = [
        "Cœur BRISÉ, ΟΔΟΣ x_1 été d'or",
        "ab " * 200_000 + "fin",
        "a𝒜" * 100_000,
    ]
    rows = collect_sorted_rows(
        tokenize_overviews(make_documents(spark, overviews), []),
        "film_id",
        "tokens",
        "n_tokens",
    )
    assert rows[0][1] == "cœur brisé οδος x_1 te or"
    assert rows[1][1].endswith("ab fin") and rows[1][2] == 200_001
    assert rows[2][1] == overviews[2]


def test_term_counts_include_very_long_terms(spark):
    documents_df = make_documents(spark, ["mer " + "a" * 100_000, "mer"])
    counts_df = TextModel.fit(documents_df, [], 5).term_counts(documents_df)
    assert collect_sorted_rows(counts_df, "film_id", "term_idx", "term_count") == [
        (1, 0, 1),
        (1, 1, 1),
        (2, 1, 1),
    ]


@pytest.mark.parametrize("job", [text.vocabulary_idf, text.tfidf_vectors])
def test_empty_vocabulary_raises_error(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path, films=[(1, "a", "The... of"), (2, "b", None)], stop_words=STOP_WORDS
    )
    with pytest.raises(EmptyVocabularyError):
        job(spark, data_dir)


def test_saved_model_reproduces_weights(spark, tmp_path):
    films = [(film_id, "", overview) for film_id, overview in enumerate(OVERVIEWS, 1)]
    data_dir = write_tables(tmp_path / "in", films=films, stop_words=STOP_WORDS)
    out_dir = str(tmp_path / "out")
    weights_df = text.tfidf_vectors(spark, data_dir, out_dir=out_dir)
    model = TextModel.load(Workspace(spark, out_dir).read("vocabulary"))
    reworded_df = make_documents(
        spark,
        [
            " ".join(reversed(overview.upper().split())) + " inconnu"
            for overview in OVERVIEWS
        ],
    )
    assert collect_sorted_rows(
        model.term_weights(model.vectorize(reworded_df))
    ) == collect_sorted_rows(weights_df)


def test_approximate_counts_are_exact_when_terms_fit_counter_capacity(spark, small_dir):
    select_list = "term, total AS est_total, row_number() OVER (ORDER BY total DESC, term)::INT AS term_rank"
    assert_matches_sql(
        text.vocabulary_approx(spark, small_dir),
        small_dir,
        f"SELECT {select_list} FROM ({VOCABULARY_IDF})",
    )


def test_approximate_counts_stay_within_error_bound_when_terms_exceed_counter_capacity(
    spark,
):
    words = [f"w{rank}" for rank in np.random.default_rng(0).zipf(1.15, 60_000)]
    overviews = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    estimates = dict(
        collect_sorted_rows(
            find_frequent_terms(make_documents(spark, overviews), [], 30, counters=100),
            "term",
            "est_total",
        )
    )

    totals = Counter(words)
    error_bound = math.ceil(len(words) / 100)
    assert len(estimates) == 30
    assert all(
        0 <= totals[term] - estimate <= error_bound
        for term, estimate in estimates.items()
    )
    assert (
        max(totals[term] for term in totals.keys() - estimates.keys())
        <= min(map(totals.get, estimates)) + error_bound
    )


def test_find_frequent_terms_returns_full_top_k_when_all_terms_are_rare(spark):
    unique_terms_df = make_documents(spark, [" ".join(f"w{i}" for i in range(5000))])
    assert (
        collect_sorted_rows(
            find_frequent_terms(unique_terms_df, [], 10, counters=20), "est_total"
        )
        == [(1,)] * 10
    )
