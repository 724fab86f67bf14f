"""Jobs that run each corpus operator on a directory of tables and return row-level results."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from reelatlas.llm.collisions import SimilarityConfig
from reelatlas.llm.decontamination import detect_contamination
from reelatlas.llm.embeddings import find_similar_vectors
from reelatlas.llm.lines import remove_repeated_lines
from reelatlas.llm.minhash import find_near_duplicates
from reelatlas.llm.packing import pack_examples, tokenize_into_chunks
from reelatlas.llm.pii import find_pii, fit_pii_tagger, label_by_patterns
from reelatlas.llm.pii_patterns import PII_KINDS
from reelatlas.llm.quality import fit_quality_model, score_quality
from reelatlas.llm.substrings import remove_repeated_passages
from reelatlas.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_by_rules,
    mine_block_rules,
)
from reelatlas.llm.warc import read_warc, write_warc
from reelatlas.sources.scratch import new_scratch_path
from reelatlas.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Pages have no capture timestamp, so use a fixed one to keep the WARC output reproducible.
CAPTURED_AT = datetime(2025, 12, 31, tzinfo=timezone.utc)
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.8 on two-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster, linking same-label pairs with cosine similarity >= 0.93."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``out_dir`` (default: a new shared scratch path) and read back the record metadata."""
    out_dir = out_dir or new_scratch_path(spark, "archive")
    write_warc(read_table(spark, data_dir, "pages"), out_dir, CAPTURED_AT)
    return read_warc(spark, out_dir, with_payload=False).drop("url", "payload")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out 20% from training for evaluation."""
    scored = train_and_score_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "key_passage"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with ``URL_RULES``. If none match, fall back to rules mined from the pages they block."""
    pages = read_table(spark, data_dir, "pages", "page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, mine_block_rules(label_by_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents and return word counts and a hash of the remaining text."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect emails, IP addresses, card and phone numbers, returning counts, a digest and all spans per document."""
    docs = _read_documents(spark, data_dir)
    annotated = find_pii(docs, fit_pii_tagger(label_by_patterns(docs)))

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return annotated.select(
        "doc_id",
        *map(count_base_spans, PII_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's sequence and offset."""
    return pack_documents(_read_documents(spark, data_dir), tokenizer_dir)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line blocks, shorter blocks of at least eight words, and lines found in 20+ documents."""
    cleaned = remove_repeated_lines(_read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed_lines", col("kept_text").alias("text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, with a count and hash of the matched items."""
    contamination = detect_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_and_score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a model on ``labels.quality``, excluding the holdout set, and score all ``docs``."""
    train_labels = labels.filter(~is_held_out()).select(
        "doc_id", col("quality").alias("label")
    )
    return score_quality(docs, fit_quality_model(docs, train_labels))


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize and pack ``docs``, returning each chunk's placement and a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. ``with_ids`` adds the columns required by
    ``assemble_sequences`` at the cost of shuffling the token ids; it does not affect placement.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_chunks(docs, tokenizer_file, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )
    packed = pack_examples(
        chunks if with_ids else chunks.drop("ids"), ["doc_id", "start", "ids_crc32"]
    )
    token_columns = ["loss_tokens", "ids"] if with_ids else []
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *token_columns,
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")
