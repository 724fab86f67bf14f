"""Near-duplicate document detection using an inverted-index join on MinHash signatures.

1. Index each document by the 128 (coordinate, value) tokens of its signature. Identical shingle sets are indexed once.
2. Apply prefix filtering: two documents with T collisions must share one of their 128 - T + 1 rarest tokens.
3. Cluster documents with at least T collisions into candidate groups (``family``) without enumerating their pairs.
4. Shuffle each group's texts into blocks and verify colliding pairs against the full shingle sets.
5. If a group spans several blocks, compare the documents outside its largest component against every block.

Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from reelatlas.llm.collisions import (
    SIGNATURE_LENGTH,
    SimilarityConfig,
    link_block,
    link_postings,
    sketch,
)
from reelatlas.llm.frames import (
    DOC_KEY_COLUMNS,
    compute_num_buckets,
    select_keyed_texts,
    doc_key_expressions,
    map_groups,
    split_by_key_bitmap,
    stored_step,
    make_text_udf,
    wrap_row,
)
from reelatlas.operators.components import label_components
from reelatlas.operators.grouping import (
    find_hot_keys,
    first_per_key,
    find_hot_keys_from_counts,
    lookup_join,
    top_n_per_key,
)
from reelatlas.sources.scratch import delete_materialized, materialize

_EDGE_SCHEMA = "src bigint, dst bigint"
_POSTINGS_PER_TASK = 100_000
# Fixed weight added to each document's shingle count, which bounds the number of documents per block.
_DOCUMENT_WEIGHT = 512


class TaskLimits(NamedTuple):
    """Per-task limits on entries per posting list and shingles per block. These do not affect results."""

    list_length: int = 1024
    block_weight: int = 500_000


@stored_step
def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the connected component. Words are split on ASCII whitespace, with A-Z
    lowercased. Rows with no words or a null id have no edges and are kept. Rows that share an id belong to the same
    component.
    """
    sketch_schema = (
        "n_shingles bigint, digest binary, tokens array<bigint>, marks binary"
    )
    sketch_udf = make_text_udf(partial(sketch, similarity.shingle_words), sketch_schema)
    texts = select_keyed_texts(docs)
    sketches = materialize(
        texts.select(*DOC_KEY_COLUMNS, sketch_udf("text").alias("sketch")).select(
            *DOC_KEY_COLUMNS, "sketch.*"
        )
    )
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    distinct_sketches = materialize(
        first_per_key(valid_sketches, ["digest"], DOC_KEY_COLUMNS)
    )
    representatives = distinct_sketches.select("digest", col("doc_id").alias("dst"))
    exact_match_edges = lookup_join(
        valid_sketches.select("digest", col("doc_id").alias("src")),
        representatives,
        ["digest"],
    )
    exact_match_edges = materialize(
        exact_match_edges.select("src", "dst").filter(col("src") != col("dst"))
    )
    shingle_counts = materialize(sketches.select("doc_id", "n_shingles"))
    delete_materialized(sketches)

    candidates = _select_prefix_tokens(distinct_sketches, similarity.min_collisions())
    delete_materialized(distinct_sketches)
    candidate_groups = label_components(
        _find_collision_edges(
            candidates, similarity.min_collisions(), sizes.list_length
        )
    )
    members = _get_candidate_group_members(candidates, candidate_groups, texts)
    edges = _find_edges_within_blocks(members, similarity, sizes.block_weight)
    oversized_groups = members.filter(col("family_weight") > sizes.block_weight)
    if not oversized_groups.isEmpty():
        labels = label_components(edges)
        edges = labels.toDF("src", "dst").union(
            _find_edges_between_blocks(
                oversized_groups, labels, similarity, sizes.block_weight
            )
        )

    labelled = _with_component_ids(
        shingle_counts, label_components(edges.union(exact_match_edges))
    )
    return labelled.select(
        "doc_id", "n_shingles", "component_id", _is_representative().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, deduplicated by id and text."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(duplicate_ids.filter(~col("kept") | (col("count") > 1)))
    rows = docs.select(wrap_row(docs), doc_key_expressions()["doc_id"].alias("doc_id"))
    possible_duplicates, unique_rows = split_by_key_bitmap(
        rows, ["doc_id"], duplicate_ids
    )
    retained = possible_duplicates.join(
        duplicate_ids.filter(~col("kept")).hint("merge"), "doc_id", "left_anti"
    )
    retained = retained.withColumn("variant", xxhash64("row.text"))
    deduplicated = top_n_per_key(
        retained, DOC_KEY_COLUMNS, [to_json(col("row").dropFields("text"))], 1
    )
    return deduplicated.select("row").union(unique_rows.select("row")).select("row.*")


@stored_step
def _select_prefix_tokens(sketches: DataFrame, needed: int) -> DataFrame:
    """Return the documents that can reach ``needed`` collisions, each with a ``prefix`` of its rarest shared tokens."""
    postings = sketches.select(*DOC_KEY_COLUMNS, explode("tokens").alias("token"))
    token_counts = materialize(
        postings.groupBy("token")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    shared_postings = lookup_join(
        postings,
        token_counts,
        ["token"],
        hot=find_hot_keys_from_counts(token_counts, ["token"], "length"),
    )
    # Encode the posting list length and signature coordinate in one small integer that sorts by length.
    coordinate = pmod("token", lit(SIGNATURE_LENGTH))
    ranks = shared_postings.select(
        *DOC_KEY_COLUMNS, (col("length") * SIGNATURE_LENGTH + coordinate).alias("rank")
    )
    ranks = (
        ranks.repartition(*DOC_KEY_COLUMNS)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )
    ranks = materialize(ranks.filter(size("ranks") >= needed))

    prefix_ranks = F.slice("ranks", 1, size("ranks") - needed + 1)
    prefix = transform(
        prefix_ranks, lambda rank: col("tokens")[(rank % SIGNATURE_LENGTH).cast("int")]
    )
    # A document whose tokens are all frequent is central to its group, so it is the best one to put first in a list.
    centrality = aggregate(
        "ranks", lit(0.0), lambda acc, rank: acc + 1 - SIGNATURE_LENGTH / rank
    )
    ranked_sketches = split_by_key_bitmap(sketches, DOC_KEY_COLUMNS, ranks)[0].join(
        ranks.hint("merge"), DOC_KEY_COLUMNS
    )
    return ranked_sketches.select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        "marks",
        prefix.alias("prefix"),
        centrality.alias("centrality"),
    )


def _find_collision_edges(
    candidates: DataFrame, needed: int, max_list_length: int
) -> DataFrame:
    """Return edges that connect all colliding pairs.

    If a posting list is too long for one task, all of its documents are connected here and verified later in blocks.
    """
    postings = candidates.select("doc_id", "marks", explode("prefix").alias("token"))
    num_buckets = compute_num_buckets(
        candidates.sparkSession,
        _sum_column(candidates, size("prefix")),
        _POSTINGS_PER_TASK,
    )
    postings = find_hot_keys(postings, ["token"], max_list_length).mark(
        postings, ["token"], F.hash("doc_id")
    )

    regular_postings = postings.filter(col("slices") == 1).withColumn(
        "bucket", pmod(xxhash64("token"), lit(num_buckets))
    )
    collision_edges = map_groups(
        regular_postings, ["bucket"], partial(link_postings, needed), _EDGE_SCHEMA
    )
    hot_postings = postings.filter(col("slices") > 1).select(
        "token", col("doc_id").alias("src")
    )
    star_edges = lookup_join(
        hot_postings,
        hot_postings.groupBy("token").agg(F.min("src").alias("dst")),
        ["token"],
    )
    return collision_edges.union(star_edges.select("src", "dst")).distinct()


@stored_step
def _get_candidate_group_members(
    candidates: DataFrame, families: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each candidate group member with its text and its group's total weight and most central document."""
    members = candidates.join(families.toDF("doc_id", "family"), "doc_id")
    members = materialize(
        members.withColumn("weight", col("n_shingles") + _DOCUMENT_WEIGHT)
    )
    group_stats = members.groupBy("family").agg(
        F.sum("weight").alias("family_weight"),
        max_by("doc_id", struct("centrality", "doc_id")).alias("anchor"),
    )
    candidate_texts, _ = split_by_key_bitmap(texts, DOC_KEY_COLUMNS, members)
    return candidate_texts.join(
        lookup_join(members, group_stats, ["family"]).hint("merge"), DOC_KEY_COLUMNS
    ).distinct()


def _find_edges_within_blocks(
    members: DataFrame, similarity: SimilarityConfig, capacity: int
) -> DataFrame:
    """Assign candidate groups to blocks and return the verified edges within each block.

    Small groups share blocks. A large group is hash-partitioned across its own blocks, with its anchor copied to each.
    """
    num_shared_blocks = compute_num_buckets(
        members.sparkSession, _sum_column(members, col("weight")), capacity
    )
    is_small_group = col("family_weight") <= capacity // 8
    num_group_blocks = ceil(col("family_weight") / capacity)
    block_ids = (
        when(is_small_group, array(pmod(xxhash64("family"), lit(num_shared_blocks))))
        .when(col("doc_id") == col("anchor"), sequence(lit(0), num_group_blocks - 1))
        .otherwise(array(pmod(xxhash64(*DOC_KEY_COLUMNS), num_group_blocks)))
    )
    assignments = members.withColumn("block", explode(block_ids)).withColumns(
        {
            "family": when(~is_small_group, col("family")),
            "component_id": col("doc_id"),
            "side": lit(-1),
        }
    )
    return _confirm(assignments, ["family", "block"], similarity)


def _find_edges_between_blocks(
    members: DataFrame, labels: DataFrame, similarity: SimilarityConfig, capacity: int
) -> DataFrame:
    """Compare each block of documents outside a group's largest component against all blocks in that group.

    Blocks of the largest component are never compared with each other.
    """
    members = materialize(_with_component_ids(members, labels))
    components = members.groupBy("family", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = components.groupBy("family").agg(
        max_by("component_id", struct("weight", "component_id")).alias("core"),
        ceil(F.max("weight") / capacity).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / capacity).alias("outer_blocks"),
    )
    joined = lookup_join(
        members, block_counts.filter(col("outer_blocks") > 0), ["family"]
    )

    in_core = col("component_id") == col("core")
    num_outer_blocks = col("outer_blocks")
    doc_hash = xxhash64(*DOC_KEY_COLUMNS)
    block_id = when(
        in_core, num_outer_blocks + pmod(doc_hash, "core_blocks")
    ).otherwise(pmod(doc_hash, num_outer_blocks))
    partner_blocks = sequence(
        lit(0), num_outer_blocks + when(in_core, 0).otherwise(col("core_blocks")) - 1
    )
    tiles = joined.withColumn("partner", explode(partner_blocks)).withColumns(
        {
            "low": least(block_id, "partner"),
            "high": greatest(block_id, "partner"),
            "side": when(block_id == col("partner"), -1).otherwise(block_id),
        }
    )
    return _confirm(tiles, ["family", "low", "high"], similarity)


def _confirm(
    assignments: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    blocks = assignments.select(
        *keys, "doc_id", "component_id", "side", "centrality", "prefix", "marks", "text"
    )
    return map_groups(blocks, keys, partial(link_block, similarity), _EDGE_SCHEMA)


def _with_component_ids(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _is_representative() -> Column:
    return col("doc_id").eqNullSafe(col("component_id"))


def _sum_column(rows: DataFrame, expr: Column) -> int:
    return rows.agg(F.sum(expr)).first()[0] or 0
