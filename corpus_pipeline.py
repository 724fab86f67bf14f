"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory. All stages except
the last preserve their input columns, whatever their names. Null text is treated as an empty string, and an empty
input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from reelatlas.llm.decontamination import detect_contamination
from reelatlas.llm.frames import freeing_shuffles, stored_step, wrap_row
from reelatlas.llm.lines import remove_repeated_lines
from reelatlas.llm.minhash import drop_near_duplicates
from reelatlas.llm.packing import SequenceLimits, assemble_sequences
from reelatlas.llm.queries import pack_documents, train_and_score_quality
from reelatlas.session import build_session
from reelatlas.sources.scratch import delete_materialized, scratch_scope
from reelatlas.sources.tables import read_table
from reelatlas.sources.workspace import Workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``. Keep all if there are no labels."""
    scored_df = train_and_score_quality(
        _wrap_documents(docs), read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("predicted") == 1).select("document.*")


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long or frequent runs of lines, and drop documents that become blank as a result."""
    is_edited = col("n_removed_lines") > 0
    document = col("document")
    deduped_df = remove_repeated_lines(_wrap_documents(docs)).filter(
        ~is_edited | col("kept_text").rlike(r"\S")
    )
    edited_doc = document.withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        edited_doc = edited_doc.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(
        inline(array(when(is_edited, edited_doc).otherwise(document)))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` items."""
    flagged_df = detect_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    run_stage = stored_step(lambda df, stage: stage(spark, df, sf_dir))
    for _, stage in STAGES:
        docs, previous_docs = run_stage(docs, stage), docs
        delete_materialized(previous_docs)
    return docs


def publish(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run all stages, write their tables to ``out_dir`` and return ``sequences``, the padded token ids for training.

    Each filtering stage is saved as a table of the same name. A rerun on unchanged inputs resumes after the last
    completed stage, so an application failure only loses the stage in progress. Packing is always recomputed because
    the tokenizer may have changed; ``packed_pieces`` maps each document to its positions in the sequences.
    """
    workspace = Workspace.resumable(
        spark, out_dir, data_dir, ["documents", "labels", "benchmark"], None
    )
    docs = read_table(spark, data_dir, "documents")
    with freeing_shuffles(spark), scratch_scope():
        for name, stage in STAGES[:-1]:
            docs = workspace.stage(name, partial(stage, spark, docs, data_dir))
        packed_df = pack_documents(docs, with_ids=True)
        workspace.publish("packed_pieces", packed_df.drop("loss_tokens", "ids"))
        return workspace.publish(
            "sequences", assemble_sequences(packed_df, SequenceLimits().tokens)
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "out", help="folder for the sequences and all stages; name it again to resume"
    )
    args = parser.parse_args()
    publish(build_session(), args.data, args.out)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the id, the text and the full row as a struct, so added columns cannot overwrite the input columns."""
    return docs.select("doc_id", "text", wrap_row(docs).alias("document"))


if __name__ == "__main__":
    main()
