"""Test that sequence packing round-trips token ids exactly and respects all limits."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelatlas.errors import ReelAtlasError
from reelatlas.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_by_dot_product,
    pack_examples,
    tokenize_into_chunks,
)
from reelatlas.llm.queries import TOKENIZER_FILE, packed_sequences
from reelatlas.llm.tokens import Encoder
from tests.llm.corpora import (
    DOCS_SCHEMA,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import collect_sorted_rows

EXAMPLES_SCHEMA = "example bigint, length bigint, loss_tokens bigint"


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "slots"),
    [(TOKENIZER_FILE, 9999), (TOKENIZER_FILE, 64), ("byte_bpe_50k.json", 64)],
)
def test_cached_word_encoding_matches_full_text_encoding(name, slots):
    rng = random.Random(0)
    encode = load_reference_encoder(name)
    fragments = [*" \n\t\r\x0b\x1c\x85\u00a0\u2003\u0301\x00"]
    fragments += ["'s", "ΑΣ", "İ", "e", "Word", "42", "?!", "😀", "<|endoftext|>"]
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"), slots)
    for _ in range(60):
        texts = [
            None,
            "",
            *(
                "".join(rng.choices(fragments, k=rng.randrange(30)))
                for _ in range(rng.randrange(8))
            ),
        ]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
        ] == list(map(encode, texts))


def test_sequences_contain_each_token_of_edge_case_documents_once(spark):
    rows = make_edge_case_documents(generate_text(0, 100))
    encode = load_reference_encoder()
    packed = pack_examples(
        tokenize_into_chunks(
            spark.createDataFrame(rows, DOCS_SCHEMA), tokenizer_path(), 1
        ),
        ["doc_id", "start"],
    )
    actual_chunks = []
    for sequence in assemble_sequences(packed, 2048, pad_id=7).collect():
        ids, n_tokens = np.frombuffer(sequence.ids, "<u4").tolist(), sum(
            segment.length for segment in sequence.segments
        )
        assert ids[n_tokens:] == [7] * (2048 - n_tokens)
        actual_chunks += [
            (segment.doc_id, ids[segment.offset : segment.offset + segment.length])
            for segment in sequence.segments
        ]
    encoded_docs = [(doc_id, [*encode(text), 1]) for doc_id, text in rows]
    expected_chunks = [
        (doc_id, ids[start : start + 2048])
        for doc_id, ids in encoded_docs
        for start in range(0, len(ids), 2048)
    ]
    assert sort_rows(actual_chunks) == sort_rows(expected_chunks)


def test_prompts_are_prepended_and_excluded_from_loss(spark):
    # Synthetic chat turns.
    rows = [
        (1, "name a colour please", "red or green or blue"),
        (2, "hello", None),
        (3, None, "yes"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, question string, text string")
    encode = load_reference_encoder()
    chunks = tokenize_into_chunks(
        docs,
        tokenizer_path(),
        1,
        SequenceLimits(tokens=16, loss_tokens=4),
        prompt="question",
    )
    chunk_rows = collect_sorted_rows(
        chunks, "doc_id", "start", "length", "loss_tokens", "ids"
    )
    assert [chunk[:4] for chunk in chunk_rows] == [
        (1, 0, 8, 4),
        (1, 8, 2, 2),
        (2, 0, 2, 1),
        (3, 0, 2, 2),
    ]
    expected = [
        token
        for _, question, answer in rows
        for token in (*encode(question), *encode(answer), 1)
    ]
    assert (
        np.frombuffer(b"".join(chunk[4] for chunk in chunk_rows), "<u4").tolist()
        == expected
    )


def test_packs_efficiently_within_limits_regardless_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=512, segments=5, loss_tokens=256)
    lengths = [rng.randrange(1, 200) for _ in range(3000)]
    rows = [
        (n, length, rng.randrange(length + 1)) for n, length in enumerate(lengths)
    ] + [(None, None, None)]
    examples = spark.createDataFrame(rows, EXAMPLES_SCHEMA).selectExpr(
        "*", "'own' AS pool", "-1 AS offset"
    )
    packed, repacked = (
        pack_examples(examples.repartition(n), ["example"], limits, pool_size=1000)
        for n in (2, 5)
    )
    assert collect_sorted_rows(packed) == collect_sorted_rows(repacked)
    assert collect_sorted_rows(packed, "example", "length", "loss_tokens", "pool") == [
        (*row, "own") for row in rows
    ]

    usage = (
        packed.toPandas()
        .groupby("sequence_id")
        .agg({"length": "sum", "segment": "count", "loss_tokens": "sum"})
    )
    assert usage.index.tolist() == list(range(len(usage)))
    assert (usage.max() <= limits).all() and len(usage) <= 1.15 * (
        usage.sum() / limits
    ).max()


def test_dot_product_packing_pairs_complementary_items():
    demands = np.array([[6, 1], [4, 1], [6, 1], [4, 9], [3, 8]])
    assert pack_by_dot_product(demands, np.array([10, 10])) == [[3, 0], [2, 4], [1]]


def test_rejects_example_exceeding_limit(spark):
    with pytest.raises(ReelAtlasError, match="does not fit"):
        pack_examples(
            spark.createDataFrame([(1, 10, 9)], EXAMPLES_SCHEMA),
            ["example"],
            SequenceLimits(loss_tokens=8),
        )


def test_packs_sample_documents_with_little_padding(spark, small_dir):
    encode = load_reference_encoder()
    encoded_docs = {
        doc_id: [*encode(text), 1]
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    chunks = (
        packed_sequences(spark, small_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    for chunk in chunks.itertuples():
        token_ids = np.array(encoded_docs[chunk.doc_id], "<u4")
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(token_ids[chunk.start :][: chunk.length]),
            len(token_ids),
        )
    assert chunks.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in encoded_docs.items()
    }
    end_offsets = chunks.groupby("sequence_id").length.cumsum()
    assert (
        chunks.offset + chunks.length == end_offsets
    ).all() and end_offsets.max() <= 2048
    assert chunks.length.sum() > 0.99 * 2048 * chunks.sequence_id.nunique()
