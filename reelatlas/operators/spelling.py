"""Fuzzy title matching within an edit distance of two, using blocking to avoid comparing all pairs.

Each title is split into ``NUM_SEGMENTS`` segments. Two edits affect at most two of them, so a close query matches the
rest exactly. Both sides get blocking keys built from those remaining segments and are compared only within a block.
Blocks that still hold many titles and many queries are split recursively on the two segments left out of the key.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    struct,
    substring,
    xxhash64,
)

from reelatlas.functions.expressions import typed_literal
from reelatlas.functions.text import normalize_title
from reelatlas.operators import catalog
from reelatlas.operators.grouping import count_join_keys, first_per_key, skew_join
from reelatlas.session import get_parallelism
from reelatlas.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 6
# A block is split further if both sides exceed this many rows.
MAX_BLOCK_SIZE = 64
# A block that is oversized on only one side is salted into buckets of this many rows.
SLICE_ROWS = 2000


def suggest_titles(
    request_counts: DataFrame,
    catalog_films: DataFrame,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """For each requested title with no exact match, suggest the film with the closest normalized title within two edits.

    ``request_counts`` has ``title`` and ``n_requests``; ``catalog_films`` are categorised. Catalogue order breaks ties.
    """
    unmatched = request_counts.join(
        catalog_films.select("title").distinct(), "title", "left_anti"
    )
    unmatched = materialize(
        _with_normalized_title(unmatched, "typed").withColumnRenamed(
            "title", "query_title"
        )
    )
    films = catalog_films.select(
        "film_id", "title", struct(*catalog.CATALOG_ORDER).alias("order")
    )
    titles = materialize(
        first_per_key(_with_normalized_title(films, "known"), ["known"], ["order"])
    )

    edit_distance = levenshtein("typed", "known", MAX_EDIT_DISTANCE)
    queries = unmatched.select("typed").distinct()
    candidates = titles.select("known", "order")
    is_same_title = col("typed") == col("known")
    pairs = queries.join(candidates, is_same_title).union(
        _generate_candidate_pairs(
            queries.join(candidates, is_same_title, "left_anti"),
            candidates,
            max_block_size,
        )
    )
    matches = pairs.select("typed", "order", edit_distance.alias("edits")).filter(
        col("edits") >= 0
    )
    best_matches = first_per_key(matches, ["typed"], ["edits", "order"]).select(
        "typed", "order.film_id", "edits"
    )
    suggestions = best_matches.join(
        titles.select("film_id", col("title").alias("suggested_title")), "film_id"
    )
    return unmatched.join(suggestions, "typed").select(
        "query_title", "film_id", "suggested_title", "edits", "n_requests"
    )


def _with_normalized_title(rows: DataFrame, output_col: str) -> DataFrame:
    return rows.withColumn(output_col, normalize_title("title")).filter(
        col(output_col) != ""
    )


def _generate_candidate_pairs(
    queries: DataFrame, candidates: DataFrame, max_block_size: int
) -> DataFrame:
    """Generate (``typed``, ``known``) title pairs that are guaranteed to include each query's best match.

    At each iteration, ``key`` is the blocking key and ``open`` is the residual text that may still differ.
    """
    queries = queries.withColumns({"key": lit(0), "open": col("typed")})
    candidates = candidates.withColumns({"key": lit(0), "open": col("known")})
    pairs = []
    while True:
        queries, candidates = _generate_blocking_keys(
            queries, (-1, 0, 1)
        ), _generate_blocking_keys(candidates, (0,))
        large_blocks = materialize(
            count_join_keys(queries, candidates, "key").filter(
                greatest("n_left", "n_right") > max_block_size
            )
        )
        keys_to_split = large_blocks.filter(
            least("n_left", "n_right") > max_block_size
        ).select("key")
        skewed_blocks = large_blocks.filter(
            least("n_left", "n_right") <= max_block_size
        )
        if keys_to_split.isEmpty():
            return reduce(
                DataFrame.union,
                [*pairs, _join_on_blocking_key(queries, candidates, skewed_blocks)],
            )
        pairs.append(
            _join_on_blocking_key(
                queries,
                materialize(candidates.join(keys_to_split, "key", "left_anti")),
                skewed_blocks,
            )
        )

        queries, candidates = (
            materialize(side.join(keys_to_split, "key", "left_semi").distinct())
            for side in (queries, candidates)
        )
        is_short = F.length("open") <= MAX_EDIT_DISTANCE
        pairs.append(
            _pair_by_character_edits(
                queries.filter(F.length("open") <= 2 * MAX_EDIT_DISTANCE),
                candidates.filter(is_short),
            )
        )
        candidates = candidates.filter(~is_short)
        queries = queries.join(candidates.select("key").distinct(), "key", "left_semi")


def _generate_blocking_keys(
    rows: DataFrame, length_deltas: tuple[int, ...]
) -> DataFrame:
    """Emit a row for each choice of two segments to exclude from the key and each pair of ``length_deltas`` for them.

    Segment boundaries are based on the candidate text's length, which is the row's own length minus both deltas.
    """
    variants = [
        {"first": first, "second": second, "early": first_delta, "late": second_delta}
        for (first, second), first_delta, second_delta in product(
            combinations(range(NUM_SEGMENTS), 2), length_deltas, length_deltas
        )
        # Adjacent segments form one substring, so only their combined length change matters.
        if second > first + 1 or first_delta + second_delta != 0 or first_delta == 0
    ]
    repartitioned = rows.repartition(
        get_parallelism(rows.sparkSession), xxhash64("key", "open")
    )
    exploded = repartitioned.select(
        "*",
        inline(
            typed_literal(
                variants, "array<struct<first:int,second:int,early:int,late:int>>"
            )
        ),
    )
    first, second, first_delta, second_delta = map(
        col, ("first", "second", "early", "late")
    )
    length = F.length("open") - first_delta - second_delta

    def get_segment_start(segment: Column) -> Column:
        return floor(segment.cast("bigint") * length / NUM_SEGMENTS).cast("int")

    boundaries = [
        lit(0),
        get_segment_start(first),
        get_segment_start(first + 1) + first_delta,
        get_segment_start(second) + first_delta,
        get_segment_start(second + 1) + first_delta + second_delta,
        F.length("open"),
    ]
    prefix, first_residual, middle, second_residual, suffix = (
        col("open").substr(start + 1, end - start)
        for start, end in pairwise(boundaries)
    )
    blocking_cols = {
        "key": xxhash64("key", length, first, second, prefix, middle, suffix),
        "open": concat(first_residual, second_residual),
    }
    is_valid = (
        (length > 0)
        & (boundaries[1] <= boundaries[2])
        & (boundaries[3] <= boundaries[4])
    )
    return exploded.filter(is_valid).withColumns(blocking_cols).select(rows.columns)


def _pair_by_character_edits(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Generate pairs for candidates whose residual text has at most two characters and cannot be split further.

    Each character is either preserved in the query or edited, and an edited character can match anything. Only the
    first title therefore matters for each combination of preserved characters. An empty string marks an edited one.
    """

    def add_character_keys(
        rows: DataFrame, first_chars: Column, second_chars: Column
    ) -> DataFrame:
        for chars in (first_chars, second_chars):
            rows = rows.withColumn(
                "letter", explode(array_distinct(array_append(chars, "")))
            )
            rows = rows.withColumn("key", xxhash64("key", "letter")).drop("letter")
        return rows

    chars = [substring("open", index + 1, 1) for index in range(2 * MAX_EDIT_DISTANCE)]
    first_candidates = first_per_key(
        add_character_keys(candidates, array(chars[0]), array(chars[1])),
        ["key"],
        ["order"],
    )
    queries = add_character_keys(queries, array(*chars), array(*chars))
    first_candidates = materialize(first_candidates)
    return _join_on_blocking_key(
        queries, first_candidates, count_join_keys(queries, first_candidates, "key")
    )


def _join_on_blocking_key(
    queries: DataFrame, candidates: DataFrame, key_counts: DataFrame
) -> DataFrame:
    join_inputs = queries.select("key", "typed"), candidates.select(
        "key", "known", "order"
    )
    return skew_join(*join_inputs, "key", key_counts, SLICE_ROWS).drop("key")
