"""Test partitioned suffix tree deduplication against a brute-force index of all word windows."""

import random
from collections import Counter

import pytest

from reelatlas.llm.substrings import (
    find_hot_prefixes,
    partition_suffixes,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    DOCS_SCHEMA,
    apply_random_edits,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_substring_dedup(rows, window):
    def sliding_windows(text):
        words = split_words(text)
        return [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]

    first_doc_ids = {}
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        for passage in sliding_windows(text):
            first_doc_ids.setdefault(passage, doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            pos
            for pos, passage in enumerate(sliding_windows(text))
            if doc_id is not None and first_doc_ids[passage] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(window)
        }
        kept_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), " ".join(
            kept_words
        )


@pytest.mark.parametrize(
    ("window", "options"), [(13, {"group_suffixes": 64}), (4, {"waves": 1})]
)
def test_substring_dedup_matches_brute_force(spark, many_partitions, window, options):
    passage = generate_text("passage", 60)
    rng = random.Random(0)
    texts = [
        *(
            f"{generate_text(seed, seed)}\n{passage}\t{generate_text(-seed, 9)}"
            for seed in range(40)
        ),
        *(apply_random_edits(passage, seed, 3) for seed in range(20)),
        *(" ".join(rng.choices("ab", k=80)) for _ in range(30)),
        *(" ".join(passage.split()[5 : 5 + length]) for length in (3, 4, 12, 13, 14)),
        "echo " * 500,
        "echo " * 13,
        f"{generate_text('twice', 30)} {generate_text('twice', 30)}",
        passage.upper(),
        "opening " + generate_text("long", 9000),
    ]
    rows = [
        (31 * n % 211 - 50, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents(passage)
    deduplicated_df = remove_repeated_passages(
        spark.createDataFrame(rows, DOCS_SCHEMA), window, **options
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    ) == sort_rows(brute_force_substring_dedup(rows, window))


def test_repeats_are_maximal_and_matched_against_original_text(spark):
    rows = [(1, "a b c d"), (2, "x a b c d e f y b c d"), (3, "d e f"), (4, "a b")]
    deduplicated_df = remove_repeated_passages(
        spark.createDataFrame(rows, DOCS_SCHEMA), window=3, waves=1
    )
    expected = [
        (1, [], "a b c d"),
        (2, [(1, 5), (8, 11)], "x e f y"),
        (3, [(0, 3)], ""),
        (4, [], "a b"),
    ]
    assert (
        collect_sorted_rows(deduplicated_df, "doc_id", "repeats", "kept_text")
        == expected
    )


def test_suffix_groups_stay_balanced_under_word_and_path_skew(spark):
    texts = ["echo " * 4000, "the " + generate_text(1, 4000).replace(" ", " the ")]
    segments_df = spark.createDataFrame(enumerate(texts), DOCS_SCHEMA).selectExpr(
        "*", "0 AS variant", "0 AS start"
    )
    hot_prefixes = find_hot_prefixes(segments_df, 13, limit=50)
    suffixes = partition_suffixes(segments_df, 13, hot_prefixes, range(30)).collect()
    assert len(suffixes) == 12_000 - 2 * 12
    assert (
        max(Counter(row.group for row in suffixes).values()) < 1.5 * len(suffixes) / 30
    )
    unsplit_assignments = {
        (row.path, row.group) for row in suffixes if not row.scattered
    }
    assert len(unsplit_assignments) == len({path for path, _ in unsplit_assignments})
    assert {row.doc_id for row in suffixes if row.scattered} == {0}
