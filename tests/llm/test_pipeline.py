"""Test the corpus pipeline on synthetic documents that give each filtering stage something to remove."""

import zlib

import pytest

import corpus_pipeline
from reelatlas.sources.scratch import materialize
from reelatlas.sources.workspace import Workspace
from tests.llm.corpora import apply_random_edits, generate_text
from tests.support import collect_sorted_rows

INPUT_SCHEMA = "doc_id bigint, text string, n_chars bigint, score string, kept string, document string"
FOOTER = "\n".join(generate_text(f"footer {n}", 12) for n in range(4))
QUESTION = generate_text("question", 30)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = {n: generate_text(n, 20 + 3 * n) for n in range(60)} | {
        n: f"WIN!! $$${n} " * 50 for n in range(100, 130)
    }
    texts |= {
        200: f"{generate_text(200, 80)}\n{FOOTER}",
        201: f"{generate_text(201, 80)}\n{FOOTER}",
        202: FOOTER,
        300: generate_text(300, 400),
        301: apply_random_edits(generate_text(300, 400), 0, 2),
        400: f"{generate_text(400, 50)} {QUESTION}",
        401: f"{generate_text(401, 30_000)} {QUESTION}",
        500: None,
        501: "",
        None: generate_text("no id", 50),
    }
    rows = [
        (doc_id, text, text and len(text) or None, "a", None, "c")
        for doc_id, text in texts.items()
    ]
    labels = [
        (n, int(not 100 <= n < 130)) for n in [*range(60), *range(100, 130), 500, 501]
    ]
    directory = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[0]], INPUT_SCHEMA).write.parquet(
        f"{directory}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        f"{directory}/labels.parquet"
    )
    spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def packed(spark, data_dir):
    return corpus_pipeline.run(spark, data_dir)


def test_each_stage_drops_only_expected_documents(spark, data_dir, packed):
    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, data_dir))
        assert filtered_docs.dtypes == docs.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_rows(
                    docs.select("doc_id").exceptAll(filtered_docs.select("doc_id"))
                )
            ]
        )
        docs = filtered_docs
    assert dropped_ids == [list(range(100, 130)), [202], [0, 301], [400]]
    assert collect_sorted_rows(docs.filter("doc_id = 201")) == [
        (201, generate_text(201, 80), len(generate_text(201, 80)), "a", None, "c")
    ]
    assert collect_sorted_rows(
        packed.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_interrupted_run_resumes_and_publishes_token_ids_for_every_chunk(
    spark, data_dir, packed, tmp_path, monkeypatch
):
    started_stages = []
    stage_names = [name for name, _ in corpus_pipeline.STAGES]

    def instrument_stage(name, stage):
        def run(*args):
            started_stages.append(name)
            if len(started_stages) == 3:
                raise InterruptedError
            return stage(*args)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, data_dir, str(tmp_path))
    sequences = dict(
        collect_sorted_rows(
            corpus_pipeline.publish(spark, data_dir, str(tmp_path)),
            "sequence_id",
            "ids",
        )
    )
    assert started_stages == stage_names[:3] + stage_names[2:4]

    chunks = Workspace(spark, str(tmp_path)).read("packed_pieces")
    assert collect_sorted_rows(chunks) == collect_sorted_rows(packed)
    assert {len(ids) for ids in sequences.values()} == {4 * 2048}
    for sequence_id, offset, length, checksum in collect_sorted_rows(
        chunks, "sequence_id", "offset", "length", "ids_crc32"
    ):
        assert (
            zlib.crc32(sequences[sequence_id][4 * offset : 4 * (offset + length)])
            == checksum
        )


def test_each_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, spark.createDataFrame([], INPUT_SCHEMA), data_dir).collect()
            == []
        )
