"""Small synthetic corpora and reference implementations shared by the tests."""

import random
import re
import string

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id bigint, text string"
VOCABULARY = [
    f"{onset}{vowel}{coda}"
    for onset in "bdfgklmnprst"
    for vowel in "aeiouéü"
    for coda in "lmnrstx"
]

_FOLD_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold_case(text):
    return (text or "").translate(_FOLD_CASE)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def make_edge_case_documents(shared_text):
    """Return rows with nulls, blanks, very long texts and words, and duplicate rows and ids. Several contain ``shared_text``."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n "),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "x" * 300_000),
        (9007, generate_text("long", 40_000)),
        (9008, "nul\x00byte non\u00a0breaking\u2003space 😀 İ e\u0301"),
        (None, shared_text),
        (None, None),
        (9010, shared_text),
        (9010, shared_text),
        (9011, shared_text),
        (9011, generate_text("another text under one id", 30)),
        (2**62, shared_text),
    ]


def find_connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
