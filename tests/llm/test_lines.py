"""Test winnowing-based line deduplication against a brute-force index of all line runs."""

import random
from collections import Counter

import pytest

from reelatlas.llm.lines import remove_repeated_lines
from tests.llm.corpora import (
    DOCS_SCHEMA,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_line_dedup(rows, min_run_lines, min_run_words=8, common_docs=20):
    texts = [text for doc_id, text in set(rows) if doc_id is not None and text]
    doc_freq = Counter(
        run
        for text in texts
        for run in {(line.strip(" \t\r\v\f"),) for line in text.split("\n")}
    )

    def iter_runs(text):
        non_blank_lines = [
            (n, line.strip(" \t\r\v\f"))
            for n, line in enumerate((text or "").split("\n"))
            if line.strip()
        ]
        for length in range(1, min_run_lines + 1):
            for start in range(len(non_blank_lines) - length + 1):
                line_numbers, lines = zip(*non_blank_lines[start : start + length])
                if (
                    length == min_run_lines
                    or len(split_words(" ".join(lines))) >= min_run_words
                    or doc_freq[lines] >= common_docs
                ):
                    yield lines, line_numbers[0], line_numbers[-1]

    first_occurrence = {}
    for doc_id, text in sort_rows(row for row in rows if row[0] is not None):
        for lines, first, _ in iter_runs(text):
            first_occurrence.setdefault(lines, (doc_id, first))
    for doc_id, text in rows:
        duplicate_runs = [
            run
            for run in iter_runs(text)
            if doc_id is not None and first_occurrence[run[0]] < (doc_id, run[1])
        ]
        removed = {
            n for _, first, last in duplicate_runs for n in range(first, last + 1)
        }
        lines = [] if text is None else text.split("\n")
        yield doc_id, len(lines), len(removed), text and "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        )


# No line appears in 1,000 documents, so that case tests winnowing alone.
@pytest.mark.parametrize("common_docs", [20, 1000])
@pytest.mark.parametrize(("gram_lines", "window"), [(2, 2), (2, 5), (1, 1)])
def test_removes_all_duplicate_runs_of_guaranteed_length(
    spark, many_partitions, gram_lines, window, common_docs
):
    rng = random.Random(0)
    footer = "\n".join(generate_text(n, 4) for n in range(8))
    texts = [
        *(
            "\n".join(rng.choices(["a", "b", " b\r", "c", ""], k=rng.randrange(30)))
            for _ in range(80)
        ),
        *(f"{generate_text(seed, 9)}\n{footer}" for seed in range(50)),
        "same line\n" * 5000,
    ]
    rows = [
        (17 * n % 257, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents(footer)
    cleaned = remove_repeated_lines(
        spark.createDataFrame(rows, DOCS_SCHEMA),
        gram_lines,
        window,
        common_docs=common_docs,
    )
    expected = sort_rows(
        brute_force_line_dedup(rows, gram_lines + window - 1, common_docs=common_docs)
    )
    assert (
        collect_sorted_rows(
            cleaned, "doc_id", "n_lines", "n_removed_lines", "kept_text"
        )
        == expected
    )


def test_detects_duplicate_run_when_fingerprint_first_occurs_elsewhere(spark):
    rows = [
        (1, "p\na\nb\nq\nb\nc\nr"),
        (2, "a\nb\nc\nd"),
        (3, "x\n\na\n\n b \nc\nd\n\ny"),
        (4, "z\na\nb\nz"),
    ]
    cleaned = remove_repeated_lines(spark.createDataFrame(rows, DOCS_SCHEMA))
    assert collect_sorted_rows(cleaned, "doc_id", "kept_text") == [
        rows[0],
        rows[1],
        (3, "x\n\n\ny"),
        rows[3],
    ]


def get_cleaned_texts(spark, texts):
    cleaned = remove_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    )
    return [text for _, text in collect_sorted_rows(cleaned, "doc_id", "kept_text")]


def test_removes_one_or_two_line_duplicates_meeting_word_threshold(spark):
    passage = generate_text(0, 60)
    line_pair = f"{generate_text(1, 4)}\n\n{generate_text(2, 4)}"
    short_line = generate_text(3, 7)
    originals = [passage, line_pair, short_line]
    texts = [
        *originals,
        passage,
        f"a\n {passage}\r\nb",
        f"c\n{line_pair}\nd",
        f"e\n{short_line}\nf",
    ]
    assert get_cleaned_texts(spark, texts) == [
        *originals,
        "",
        "a\nb",
        "c\nd",
        texts[-1],
    ]


def test_keeps_boilerplate_line_only_in_first_document(spark, many_partitions):
    texts = [
        f"head {n}\n{generate_text('boilerplate', 9)}\ntail {n}" for n in range(2000)
    ]
    assert get_cleaned_texts(spark, texts) == [
        texts[0],
        *(f"head {n}\ntail {n}" for n in range(1, 2000)),
    ]


def test_removes_short_line_meeting_document_frequency_threshold(spark):
    texts = [f"share this\nbody {n}\nthanks\nend {n}\nthanks" for n in range(19)] + [
        "share this"
    ]
    assert get_cleaned_texts(spark, texts) == [
        texts[0],
        *(text.partition("\n")[2] for text in texts[1:]),
    ]


@pytest.mark.parametrize(("gram_lines", "window"), [(2, 2), (2, 5)])
def test_removes_all_duplicate_runs_meeting_word_threshold(
    spark, many_partitions, gram_lines, window
):
    rng = random.Random(1)
    lines = [
        "",
        *(generate_text(n, 1 + n % 10).replace(" ", " \t", 1) for n in range(14)),
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for n in range(200)]
    cleaned = remove_repeated_lines(
        spark.createDataFrame(rows, DOCS_SCHEMA), gram_lines, window, common_docs=1000
    )
    expected = sort_rows(
        brute_force_line_dedup(rows, gram_lines + window - 1, common_docs=1000)
    )
    assert (
        collect_sorted_rows(
            cleaned, "doc_id", "n_lines", "n_removed_lines", "kept_text"
        )
        == expected
    )
