"""Test the MinHash similarity join against a brute-force comparison of all pairs."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelatlas.llm.collisions import (
    SIGNATURE_LENGTH,
    SimilarityConfig,
    merge_posting_lists,
    sketch,
)
from reelatlas.llm.minhash import TaskLimits, drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    fold_case,
    sort_rows,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_duplicates(rows, width):
    shingle_sets = []
    for _, text in rows:
        words = split_words(fold_case(text))
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    valid_docs = [
        (doc_id, shingles)
        for (doc_id, _), shingles in zip(rows, shingle_sets)
        if shingles and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(valid_docs, 2)
        if 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    ]
    component_ids = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return sort_rows(
        (doc_id, len(s), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for (doc_id, _), s in zip(rows, shingle_sets)
    )


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text("base", 120)
    edit_chain = [generate_text("chain", 150)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    distant_variant = apply_random_edits(base_text, "outpost", 9)
    texts = [
        *(apply_random_edits(base_text, seed, seed % 9) for seed in range(150)),
        *(apply_random_edits(distant_variant, seed, seed % 3) for seed in range(30)),
        *edit_chain,
        *(generate_text(seed, 5 + seed) for seed in range(60)),
        # With two-word shingles, Jaccard similarity is 8/10 for the first pair (exactly the threshold) and 7/9 for the second.
        "a b c d e f g h i j",
        "a b c d e f g h i k",
        "l m n o p q r s t",
        "l m n o p q r s u",
    ]
    return [
        (37 * n % 1009 - 300, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents(base_text.upper())


@pytest.mark.parametrize(
    ("width", "sizes"),
    [(5, TaskLimits()), (2, TaskLimits(list_length=16, block_weight=10_000))],
)
def test_components_match_brute_force(spark, rows, many_partitions, width, sizes):
    result = find_near_duplicates(
        spark.createDataFrame(rows, DOCS_SCHEMA), SimilarityConfig(width), sizes
    )
    assert collect_sorted_rows(result) == brute_force_duplicates(rows, width)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text, "c"),
        (2, apply_random_edits(text, 1, 1), "b"),
        (2, apply_random_edits(text, 1, 1), "a"),
        (4, None, "d"),
        (5, None, "e"),
    ]
    docs = spark.createDataFrame(
        [*rows, (None, text, "f")], f"{DOCS_SCHEMA}, kept string"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs), "doc_id", "kept") == [
        (2, "a"),
        (4, "d"),
        (5, "e"),
        (None, "f"),
    ]


def test_collisions_follow_binomial_distribution_assumed_by_threshold():
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(start, start + 90))
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = (
        sketch(1, pa.array(texts))
        .field("tokens")
        .flatten()
        .to_numpy()
        .reshape(-1, 2, SIGNATURE_LENGTH)
    )
    collisions = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * SIGNATURE_LENGTH, abs=1)
    assert collisions.std() == pytest.approx(
        (0.8 * 0.2 * SIGNATURE_LENGTH) ** 0.5, rel=0.15
    )
    assert SIGNATURE_LENGTH / 2 < SimilarityConfig().min_collisions() < collisions.min()


def test_comparison_count_is_linear_for_posting_list_of_near_duplicates():
    members = np.arange(5000)
    outlier = 4999
    comparison_counts = []

    def is_similar(left, right):
        comparison_counts.append(len(left))
        return (left != outlier) & (right != outlier)

    roots = merge_posting_lists(np.zeros(5000, np.int64), members, members, is_similar)
    assert roots.tolist() == [0] * 4999 + [outlier]
    assert sum(comparison_counts) < 2 * 5000
