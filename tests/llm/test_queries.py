"""Test behaviour shared by all corpus operators: SQL parity, empty inputs and passthrough columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from reelatlas.llm import queries, queries_sql
from reelatlas.llm.decontamination import detect_contamination
from reelatlas.llm.frames import column, iter_text_slices
from reelatlas.llm.lines import remove_repeated_lines
from reelatlas.llm.pii import find_pii, fit_pii_tagger, label_by_patterns
from reelatlas.llm.quality import fit_quality_model, score_quality
from reelatlas.llm.substrings import remove_repeated_passages
from reelatlas.llm.words import TokenizedTexts
from tests.llm.corpora import DOCS_SCHEMA, make_edge_case_documents, split_words
from tests.support import assert_matches_sql, collect_sorted_rows

QUERIES_WITH_SQL = [
    "minhash_duplicates",
    "embedding_duplicates",
    "repeated_passages",
    "repeated_lines",
    "benchmark_overlap",
]
QUERIES_WITHOUT_SQL = [
    "warc_round_trip",
    "quality_scores",
    "url_verdicts",
    "personal_data",
    "packed_sequences",
]
OPERATORS_BY_ADDED_COLUMN = {
    "n_hit": lambda docs: detect_contamination(
        docs, docs.selectExpr("doc_id AS item_id", "text")
    ),
    "n_lines": remove_repeated_lines,
    "n_removed": lambda docs: remove_repeated_passages(docs, waves=1),
    "spans": lambda docs: find_pii(docs, fit_pii_tagger(label_by_patterns(docs))),
    "score": lambda docs: score_quality(
        docs, fit_quality_model(docs, docs.selectExpr("doc_id", "1 AS label"))
    ),
}


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            directory / f"{name}.parquet",
        )
    return str(directory)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, small_dir),
        small_dir,
        getattr(queries_sql, name.upper()),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_tables_produce_empty_result(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []


@pytest.mark.parametrize("added", OPERATORS_BY_ADDED_COLUMN)
def test_preserves_passthrough_columns_and_replaces_conflicting_column(spark, added):
    passthrough_columns = [
        "row",
        "added",
        "variant",
        "runs",
        "removed",
        "label",
        "salt",
        "odd.`name",
    ]
    docs = spark.createDataFrame([(1, "a b"), (2, None)], DOCS_SCHEMA)
    result = OPERATORS_BY_ADDED_COLUMN[added](
        docs.select(
            "*",
            *(lit("own").alias(name) for name in [*passthrough_columns, added.upper()]),
        )
    )
    assert (
        collect_sorted_rows(result, *map(column, passthrough_columns))
        == [("own",) * len(passthrough_columns)] * 2
    )
    assert (
        added.upper() not in result.columns and dict(result.dtypes)[added] != "string"
    )


def test_tokenization_and_hashing_are_consistent_across_slices():
    texts = [
        text
        for _, text in make_edge_case_documents(
            "a" * 8 + " " + "a" * 9 + " " + "a" * 48 + " " + "a" * 49 + " a\0 a"
        )
    ]
    batch, words, hashes = pa.array(texts), [], []
    for text_slice in iter_text_slices(batch, slice_bytes=100):
        tokenized = TokenizedTexts.of(batch[text_slice])
        words += [
            tokenized.data[start:end].decode()
            for start, end in zip(tokenized.starts, tokenized.ends)
        ]
        hashes += tokenized.hashes().tolist()
    assert words == [word for text in texts for word in split_words(text)]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
