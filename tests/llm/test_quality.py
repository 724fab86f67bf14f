"""Test the quality model's gradients, attention and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from reelatlas.llm import quality
from reelatlas.llm.quality import fit_quality_model, score_quality
from reelatlas.llm.queries import quality_scores, train_and_score_quality
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, label int"


def make_text_with_spam(seed, n_before, n_after):
    """Generate text with one spam passage between ``n_before`` and ``n_after`` clean passages."""
    return " ".join(
        [
            generate_text(seed, 64 * n_before),
            "BUY!! NOW$$ " * 32,
            generate_text(-seed, 64 * n_after),
        ]
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 64 * (3 + n % 6))
                if n % 2
                else make_text_with_spam(n, 1 + n % 3, 1 + n % 5)
            ),
        )
        for n in range(160)
    ]
    labels = [(n, n % 2) for n in range(160)] + [
        (1, 1),
        (3, None),
        (None, 0),
        (9001, 1),
        (123456, 0),
    ]
    return spark.createDataFrame(
        rows + make_edge_case_documents("some text"), DOCS_SCHEMA
    ), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_attention_finds_spam_passage_at_any_position(spark, model):
    rows = [
        (0, make_text_with_spam(901, 0, 9)),
        (5, make_text_with_spam(902, 5, 4)),
        (9, make_text_with_spam(903, 9, 0)),
        (20, generate_text(904, 640)),
    ]
    scored = collect_sorted_rows(
        score_quality(spark.createDataFrame(rows, DOCS_SCHEMA), model),
        "doc_id",
        "predicted",
        "key_passage",
    )
    assert scored[:3] == [(0, 0, 0), (5, 0, 5), (9, 0, 9)] and scored[3][1] == 1


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = make_edge_case_documents(generate_text(1, 50))
    scored = collect_sorted_rows(
        score_quality(spark.createDataFrame(rows, DOCS_SCHEMA), model),
        "text",
        "score",
        "predicted",
    )
    assert len(scored) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored
    )
    assert len({(text or "", score) for text, score, _ in scored}) == len(
        {text or "" for _, text in rows}
    )


def test_bounded_training_sample_is_independent_of_partitioning(training):
    docs, labels = training
    limits = {"max_documents": 50, "max_passages": 200, "steps": 20}
    weights_a, weights_b = (
        fit_quality_model(docs.repartition(n), labels.repartition(n), **limits).weights
        for n in (1, 5)
    )
    assert all(np.array_equal(weights_a[name], weights_b[name]) for name in weights_a)


def test_held_out_labels_are_excluded_from_training(spark):
    held_out_ids = [n for n in range(100) if zlib.crc32(str(n).encode()) % 5 == 0]
    docs = spark.createDataFrame(
        [(n, generate_text(n, 20)) for n in range(100)], DOCS_SCHEMA
    )
    labels = spark.createDataFrame(
        [(n, 0) for n in held_out_ids], "doc_id bigint, quality int"
    )
    assert set(collect_sorted_rows(train_and_score_quality(docs, labels), "score")) == {
        (0.5,)
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.random((9, quality.N_FEATURES))
    passage_counts = np.array([1, 3, 5])
    labels = np.array([1.0, 0.0, 1.0])
    initial_weights = quality.train(features, passage_counts, labels, 0, 0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in initial_weights.items()
    }

    def compute_loss(overrides):
        score = quality.forward(weights | overrides, features, passage_counts).score
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in quality.compute_gradients(
        weights, features, passage_counts, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    scored = quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    for label, min_recall in ((0, 0.95), (1, 0.995)):
        is_correct = [
            row.predicted == label
            for row in scored
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall
