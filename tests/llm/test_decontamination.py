"""Test Wu-Manber search against a brute-force search for every pattern at every word position."""

import random
import re

import numpy as np
import pytest

from reelatlas.llm.decontamination import WuManber, detect_contamination
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    fold_case,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(docs, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold_case(text)))

    patterns = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            patterns.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for length in {len(pattern) for pattern in patterns}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in patterns:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= patterns[words[start : start + length]]
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("shard_bytes", [4 << 20, 700])
def test_hits_match_brute_force(spark, shard_bytes):
    rng = random.Random(0)
    question = generate_text("question", 40)
    items = [
        (length, generate_text(f"item {length}", length))
        for length in (1, 2, 3, 5, 9, 12, 13, 14, 30)
    ]
    items += [(100 + n, " ".join(rng.choices("ab", k=n))) for n in range(7, 20)]
    items += [
        (20, question),
        (1000, question.title()),
        (20, question),
        (21, None),
        (22, "?!"),
        (None, "nameless item"),
    ]
    texts = [
        *(
            f"{generate_text(n, 7 * n)}, {text or ''}. {generate_text(-n, 5)}"
            for n, (_, text) in enumerate(items)
        ),
        *(" ".join(rng.choices("ab", k=300)) for _ in range(10)),
        *(
            apply_random_edits(question, seed, 2).replace(" ", "_-\n")
            for seed in range(10)
        ),
        # A pattern must not match across document boundaries.
        " ".join(question.split()[:7]),
        " ".join(question.split()[7:14]),
        "nameless item" + " pad" * 38,
        "nameless item" + " pad" * 39,
    ]
    docs = list(enumerate(texts)) + make_edge_case_documents(question)
    input_dfs = spark.createDataFrame(docs, DOCS_SCHEMA).coalesce(
        1
    ), spark.createDataFrame(items, ITEMS_SCHEMA)
    result = detect_contamination(*input_dfs, shard_bytes=shard_bytes)
    expected = sort_rows(brute_force_contamination(docs, items))
    assert (
        collect_sorted_rows(
            result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
        )
        == expected
    )


def test_empty_benchmark_produces_no_hits(spark):
    result = detect_contamination(
        spark.createDataFrame([(1, "two words")], DOCS_SCHEMA),
        spark.createDataFrame([], ITEMS_SCHEMA),
    )
    assert collect_sorted_rows(
        result, "n_words", "n_hit", "hits", "item_ids", "contaminated"
    ) == [(2, 0, [], [], False)]


def test_shift_table_skips_most_positions():
    class ReadCountingArray(np.ndarray):
        reads = 0

        def __getitem__(self, indices):
            ReadCountingArray.reads += len(indices)
            return np.asarray(self)[indices]

    symbols = np.random.default_rng(0).integers(2**63, size=100_000, dtype=np.uint64)
    matcher = WuManber(symbols, np.array([500, 70_000]), np.array([13, 13]))
    [(positions, patterns)] = matcher.candidates(symbols.view(ReadCountingArray))
    assert sorted(zip(positions, patterns)) == [(500, 0), (70_000, 1)]
    assert ReadCountingArray.reads < 0.35 * len(symbols)
