"""Test the PII patterns against a reference implementation, and the tagger on held-out texts.

All addresses and numbers in this module are synthetic.
"""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from reelatlas.llm import tagger
from reelatlas.llm.pii import (
    SPANS_SCHEMA,
    find_pii,
    fit_pii_tagger,
    redact,
    sample_windows,
    predict_spans,
)
from reelatlas.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from reelatlas.llm.queries import personal_data
from tests.llm.corpora import (
    DOCS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def find_reference_spans(text):
    def get_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match):
        return (
            sum(get_digits(match)[::-2])
            + sum(2 * d - 9 * (d > 4) for d in get_digits(match)[-2::-2])
        ) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 14 <= len(get_digits(match)) <= 19 and is_luhn_valid(match),
        ),
        (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(get_digits(match)) <= 15,
        ),
    ]
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
    )
    return sorted(
        Span(match.start(), kind, match.end())
        for kind, match, is_valid in matches
        if is_valid(match[0])
    )


def labelled_text(seed):
    """Return a text containing one PII value, and that value's span. Phone numbers use a local format that no pattern matches."""
    rng = random.Random(seed)
    randrange = rng.randrange
    value = [
        f"{generate_text(seed, 1).replace('é', 'e').replace('ü', 'u')}.{randrange(99)}@mail{randrange(9)}.example.org",
        ".".join(str(randrange(256)) for _ in range(4)),
        str(randrange(10**15, 10**16)),
        f"({randrange(100, 999)}) 555-{randrange(1000, 9999)}",
    ][seed % 4]
    prefix = f"{generate_text(seed, randrange(1, 150))} in {randrange(2030)} {generate_text(-seed, 3)} "
    return f"{prefix}{value} {generate_text(seed + 1, 20)}", Span(
        len(prefix), seed % 4, len(prefix) + len(value)
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [
        (text, [(PII_KINDS[span.kind], span.start, span.end)])
        for text, span in map(labelled_text, range(400))
    ]
    rows += [(None, None), ("", []), ("no labels", None)]
    return fit_pii_tagger(
        spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
    )


def test_pattern_spans_match_reference_implementation():
    rng = random.Random(0)
    fragments = ["a", "_", "@", "@b.c", ".", ".", "-", " ", "+1", "("]
    fragments += ["0", "25", "256", "1.2.3", "4111111111111111", "é", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_pattern_spans(text) == find_reference_spans(text), text


def test_samples_top_rows_per_stratum_in_hash_order(spark, many_partitions):
    stratum = (
        when(col("id") < 3, 0).when(col("id") < 23, 1).otherwise(2).alias("stratum")
    )
    windows = spark.range(0, 5000, 1, 7).select(
        stratum, (col("id") % 2000).alias("codes"), lit(0).alias("tags")
    )
    sorted_rows = sorted(
        set(
            collect_sorted_rows(
                windows.select("stratum", xxhash64("codes", lit(5)), "codes")
            )
        )
    )
    top_by_stratum = [
        [codes for stratum_id, _, codes in sorted_rows if stratum_id == n][:20]
        for n in range(3)
    ]
    expected = [
        (n, rank, codes)
        for n, top in enumerate(top_by_stratum)
        for rank, codes in enumerate(top, start=1)
    ]
    assert (
        sorted(
            collect_sorted_rows(
                sample_windows(windows, 20, seed=5), "stratum", "rank", "codes"
            )
        )
        == expected
    )


def test_exact_match_accuracy_on_held_out_spans(weights):
    texts, spans = zip(*map(labelled_text, range(1000, 1400)))
    predictions = predict_spans(weights, pa.array(texts))
    assert (
        np.mean([predicted == [span] for predicted, span in zip(predictions, spans)])
        >= 0.97
    )


def test_spans_are_not_split_at_window_boundaries(weights):
    texts = [
        f"{('😀 ' + generate_text(0, 200))[:length]} (212) 555-0199 {generate_text(1, 9)}"
        for length in range(290, 350)
    ]
    assert predict_spans(weights, pa.array(texts)) == [
        [Span(length + 1, 3, length + 15)] for length in range(290, 350)
    ]


def test_tagger_supplements_patterns_and_preserves_non_pii_text(spark, weights):
    text = "é write to ann.4@mail1.example.org or call (212) 555-0199 today"
    result = find_pii(
        spark.createDataFrame(make_edge_case_documents(text), DOCS_SCHEMA), weights
    )
    result = result.withColumn("safe", redact(col("text"), col("spans")))
    email = ("email", 11, 34)
    phone = ("phone", 43, 57)
    for original, *actual in collect_sorted_rows(
        result, "text", "base_spans", "spans", "safe"
    ):
        expected_with_pii = [
            [email],
            [email, phone],
            "é write to <email> or call <phone> today",
        ]
        assert actual == (expected_with_pii if original == text else [[], [], original])


def test_ignores_invalid_spans_and_redacts_unsorted_spans(spark):
    invalid_spans = [
        None,
        (None, 0, 1),
        ("ip", None, 1),
        ("ip", 0, None),
        ("ip", -3, 1),
        ("ip", 2, 2),
        ("ip", 50, 60),
    ]
    rows = [
        ("ab cd ef", [("card", 6, 8), *invalid_spans, ("name", 0, 2)]),
        (None, [("ip", 0, 1)]),
        ("", invalid_spans),
    ]
    labelled_docs = spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")
    assert collect_sorted_rows(labelled_docs, redact(col("text"), col("spans"))) == [
        ("",),
        ("<name> cd <card>",),
        (None,),
    ]

    valid_docs = spark.createDataFrame(
        [("ab cd ef", [("card", 6, 8)])], labelled_docs.schema
    )
    np.testing.assert_equal(
        fit_pii_tagger(labelled_docs, steps=3), fit_pii_tagger(valid_docs, steps=3)
    )


def test_tagger_learns_context_words_names_and_obfuscated_emails(spark):
    def make_example(seed):
        rng = random.Random(seed)
        name = "".join(rng.choices("abcdefghijklmnop", k=5))
        number = str(rng.randrange(10**6, 10**7))
        cases = [
            ("tel", number, "phone"),
            ("lot", number, None),
            ("dear", name.title(), "name"),
        ]
        context_word, value, kind = [
            *cases,
            ("write:", f"{name} at mail dot com", "email"),
        ][seed % 4]
        prefix = f"{generate_text(seed, 12)} {context_word} "
        return f"{prefix}{value}, {generate_text(-seed, 12)}", (
            [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        )

    labelled_docs = spark.createDataFrame(
        list(map(make_example, range(800))), f"text string, spans {SPANS_SCHEMA}"
    )
    held_out = dict(map(make_example, range(1000, 1200)))
    result = find_pii(
        spark.createDataFrame(list(enumerate(held_out)), DOCS_SCHEMA),
        fit_pii_tagger(labelled_docs, kinds=["name"]),
    )
    assert (
        np.mean(
            [
                spans == held_out[text]
                for text, spans in collect_sorted_rows(result, "text", "spans")
            ]
        )
        >= 0.97
    )


def test_decoding_finds_highest_scoring_path():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(5, 3, 300))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += np.linspace(0, 8, 300)
    paths = np.array(list(product(range(3), repeat=5)))
    path_scores = (
        scores[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    assert np.array_equal(
        tagger.decode_tags(scores, transitions), paths[path_scores.argmax(axis=0)].T
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    codes = rng.integers(30, size=(7, 4))
    tags = rng.integers(5, size=(7, 4))
    weights = {
        name: rng.normal(0, 0.5, initial.shape)
        for name, initial in tagger.train(codes, tags, 2, 0, 0).items()
    }
    for name, gradient in tagger.compute_loss_and_gradients(weights, codes, tags)[
        1
    ].items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_weights = (
            weights | {name: weights[name] + delta} for delta in (step, -step)
        )
        result_plus, result_minus = (
            tagger.compute_loss_and_gradients(perturbed, codes, tags)
            for perturbed in perturbed_weights
        )
        assert (result_plus[0] - result_minus[0]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_detects_pii_in_sample_documents(spark, small_dir):
    results_by_id = {
        row.doc_id: row for row in personal_data(spark, small_dir).collect()
    }
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        base_spans, row = find_reference_spans(text), results_by_id[doc_id]
        formatted_spans = [
            f"{PII_KINDS[span.kind]}:{span.start}:{span.end}" for span in base_spans
        ]
        assert [row[f"n_{name}"] for name in PII_KINDS] == [
            sum(span.kind == kind for span in base_spans) for kind in range(4)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and (
            re.search("[0-9@]", text) or not row.spans
        )
    assert any("card" in row.spans and not row.n_card for row in results_by_id.values())
