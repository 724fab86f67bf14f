"""Exact substring deduplication across documents, using a prefix-partitioned word-level suffix tree.

1. Identical paths have identical seeds, so suffixes whose seed occurs in only one document are pruned. The remaining
   suffixes form contiguous segments, which are deduplicated before the tree is built.
2. Hot prefixes are extended one word at a time until each prefix's suffixes fit in a fraction of a group.
3. Prefixes are hash-partitioned into groups, and each group's subtrees are built in memory by a single task.
4. Leaves under internal nodes at full depth are duplicates. Overlapping duplicates are merged into maximal repeats.

Mansour, Allam, Skiadopoulos and Kalnis, "ERA: efficient serial and parallel suffix tree construction for very long
strings", 2011; Tata, Hankins and Patel, "Practical suffix tree construction", 2004.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from reelatlas.kernels.arrays import values
from reelatlas.llm import suffix_tree
from reelatlas.llm.frames import (
    DOC_KEY_COLUMNS,
    compute_num_buckets,
    select_keyed_texts,
    doc_key_expressions,
    prefiltered_left_join,
    map_groups,
    map_text_batches,
    unwrap_row,
    split_by_key_bitmap,
    stored_step,
    make_text_udf,
)
from reelatlas.operators.grouping import find_hot_keys_from_counts, lookup_join
from reelatlas.sources.scratch import delete_materialized, materialize

_LOCATION_SCHEMA = "doc_id bigint, variant int, start int"
_PREFIXES_PER_GROUP = 8
# Approximate number of times a prefix at the size limit appears in the sample used to estimate prefix sizes.
_MIN_PREFIX_SAMPLES = 100


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, group_suffixes: int = 100_000, waves: int = 3
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Adds ``n_words``, ``n_removed``,
    ``repeats`` (maximal removed spans, as word offsets) and ``kept_text`` (the remaining words, joined by spaces).
    Null text has no words. Nothing is removed from rows with a null id, and rows that share an id are not
    deduplicated against each other.

    Groups hold about ``group_suffixes`` suffixes and are built in ``waves`` sequential passes to reduce peak shuffle
    disk usage. Prefix sizes are estimated from a sample. Neither these settings nor the sampling affect the result.
    """
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    docs_with_runs = prefiltered_left_join(
        docs,
        doc_key_expressions(),
        _find_repeated_suffixes(texts, window, group_suffixes, waves),
    )
    schema = "n_words bigint, n_removed bigint, repeats array<struct<start: int, end: int>>, kept_text string"
    remove_repeats_udf = make_text_udf(partial(suffix_tree.cut_out, window), schema)
    return unwrap_row(
        docs_with_runs.withColumn("added", remove_repeats_udf("row.text", "runs"))
    )


@stored_step
def _find_repeated_suffixes(
    texts: DataFrame, window: int, group_suffixes: int, waves: int
) -> DataFrame:
    """Return each document's ``runs`` of suffixes whose path also occurs in an earlier document."""
    segments = _find_shared_segments(texts, window)
    original_segments = segments.filter(col("text").isNotNull())
    n_suffixes = original_segments.agg(F.sum("suffixes")).first()[0] or 0
    n_groups = waves * compute_num_buckets(
        texts.sparkSession, n_suffixes, waves * group_suffixes
    )
    hot_prefixes = find_hot_prefixes(
        original_segments, window, max(1, group_suffixes // _PREFIXES_PER_GROUP)
    )

    def process_wave(wave: int) -> DataFrame:
        suffixes = partition_suffixes(
            original_segments, window, hot_prefixes, range(wave, n_groups, waves)
        )
        find_repeated_leaves = partial(suffix_tree.repeated_leaves, window)
        return materialize(
            map_groups(
                suffixes,
                ["group"],
                find_repeated_leaves,
                f"{_LOCATION_SCHEMA}, path binary",
            )
        )

    leaves = reduce(DataFrame.union, map(process_wave, range(waves)))
    cross_group_leaves = leaves.filter(col("path").isNotNull())
    earliest_docs = cross_group_leaves.groupBy("path").agg(
        F.min("doc_id").alias("earliest")
    )
    cross_group_duplicates = lookup_join(
        cross_group_leaves, earliest_docs, ["path"]
    ).filter(col("doc_id") > col("earliest"))
    duplicate_leaves = leaves.filter(col("path").isNull()).unionByName(
        cross_group_duplicates.drop("earliest")
    )
    duplicate_segments = segments.filter(col("text").isNull()).drop("text")
    return _collect_runs_per_document(
        duplicate_leaves.drop("path")
        .withColumn("suffixes", lit(1))
        .unionByName(duplicate_segments)
    )


@stored_step
def _find_shared_segments(texts: DataFrame, window: int) -> DataFrame:
    """Find segments of suffixes whose seeds occur in multiple documents. Copies in later documents have null ``text``."""
    schema = f"{_LOCATION_SCHEMA}, suffixes int"
    seeds = materialize(
        map_text_batches(
            texts, partial(suffix_tree.seed_runs, window), f"{schema}, seed bigint"
        )
    )
    seed_counts = seeds.groupBy("seed").agg(
        count("*").alias("size"), (F.min("doc_id") < F.max("doc_id")).alias("shared")
    )
    shared_seeds = materialize(seed_counts.filter("shared").select("seed", "size"))
    runs = lookup_join(
        seeds,
        shared_seeds.select("seed"),
        ["seed"],
        hot=find_hot_keys_from_counts(shared_seeds, ["seed"], "size"),
    )
    runs = materialize(_collect_runs_per_document(runs))
    delete_materialized(seeds, shared_seeds)

    candidate_docs = split_by_key_bitmap(texts, DOC_KEY_COLUMNS, runs)[0].join(
        runs.hint("merge"), DOC_KEY_COLUMNS
    )
    segments = map_text_batches(
        candidate_docs, partial(suffix_tree.stretches, window), f"{schema}, text string"
    )
    segments = materialize(segments.withColumn("digest", unhex(sha2("text", 256))))
    earliest_docs = materialize(
        segments.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), lit(True).alias("first")
        )
    )
    # Including doc_id in the join key avoids skew from duplicate segments and lets most of them skip the shuffle.
    flagged_segments = prefiltered_left_join(
        segments, {name: col(name) for name in ("digest", "doc_id")}, earliest_docs
    )
    text = when(col("first"), col("row.text"))
    return flagged_segments.select(
        *(f"row.{name}" for name in (*DOC_KEY_COLUMNS, "start", "suffixes")),
        text.alias("text"),
    )


def find_hot_prefixes(segments: DataFrame, window: int, limit: int) -> np.ndarray:
    """Return a fixed-size bitmap of the prefixes estimated to have more than ``limit`` suffixes."""
    sample_interval = max(1, limit // _MIN_PREFIX_SAMPLES)
    sample = map_text_batches(
        segments,
        partial(suffix_tree.sampled_prefixes, window, sample_interval),
        "prefix bigint",
    )
    bits = (
        sample.groupBy("prefix").count().filter(col("count") * sample_interval > limit)
    )
    bits = bits.select(
        pmod("prefix", lit(suffix_tree.PREFIX_BITS)).cast("int").alias("bit")
    )
    bitmap_words = bits.groupBy(shiftright("bit", 6).alias("word")).agg(
        expr("bit_or(shiftleft(1L, bit % 64)) AS mask")
    )
    mask_table = bitmap_words.toArrow()
    bitmap = np.zeros(suffix_tree.PREFIX_BITS // 64, np.int64)
    bitmap[values(mask_table, "word")] = values(mask_table, "mask")
    return bitmap


def partition_suffixes(
    segments: DataFrame, window: int, hot_prefixes: np.ndarray, groups: range
) -> DataFrame:
    """Return the suffixes assigned to ``groups``, each with its ``group`` and ``path``."""
    schema = f"{_LOCATION_SCHEMA}, group bigint, scattered boolean, path binary"
    return map_text_batches(
        segments, partial(suffix_tree.partition, window, hot_prefixes, groups), schema
    )


def _collect_runs_per_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into an array.

    Repartitions first because a document's runs are spread across all tasks, so map-side aggregation only adds cost.
    """
    repartitioned = runs.select(*DOC_KEY_COLUMNS, "start", "suffixes").repartition(
        *DOC_KEY_COLUMNS
    )
    return repartitioned.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct("start", "suffixes")).alias("runs")
    )
