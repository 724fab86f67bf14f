"""Exact and approximate k-nearest-neighbour joins between queries and candidates.

Both tables have a unique ``id`` and a ``vector``, either dense, or sparse with norm 1 or 0. They are read more than
once, so they should be materialized or cheap to compute. Three more columns are optional:

* ``group`` (bigint, both sides): candidates in the query's own group are excluded. Defaults to the id.
* ``tie`` (double, candidates): tiebreaker for equidistant candidates. The lower value ranks first, then the lower id.
* ``payload`` (any type, either side): passed through as ``src_payload`` or ``dst_payload``. This avoids a join, which
  would be skewed wherever many queries have the same neighbour.

The result has ``src``, ``dst``, a 1-based ``neighbour_rank``, and the Euclidean ``distance`` rounded to 9 decimals.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    lit,
    percentile,
    posexplode,
    rint,
    row_number,
)
from pyspark.sql.types import StructType

from reelatlas.functions.ordering import deterministic_uniform
from reelatlas.functions.vectors import digest, has_terms
from reelatlas.kernels.distances import (
    ROUNDING_SCALE,
    bound_reach,
    bound_reach_in_cells,
    find_nearest,
    find_nearest_by_terms,
    find_nearest_far_off,
    find_nearest_in_cells,
    locate_nearest,
)
from reelatlas.operators.grouping import (
    count_join_keys,
    drop_unmatched_rows,
    top_n_per_key,
)
from reelatlas.search.cells import MAX_PROBED_LEAVES, CellTree, get_dense_dimension
from reelatlas.search.tiles import (
    Sizes,
    run_in_cells,
    run_in_one_block,
    run_in_one_cell,
    run_on_stored_packs,
    store_packs,
)
from reelatlas.session import run_concurrently
from reelatlas.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_result,
)

Search = Callable[[DataFrame, DataFrame, int], DataFrame]

# Bounding boxes prune poorly in high dimensions, so use larger cells there to reduce query replication.
_DIMENSIONS_PER_CELL_FACTOR = 4
_MIN_PROBED_CELLS = 4
# Cell size for approximate search, as a multiple of the square root of the candidate count.
_CELL_GROWTH_FACTOR = 3
# Beyond this count, cells grow in size rather than number. The headroom allows for variance in pivot sampling.
_MAX_CELLS = MAX_PROBED_LEAVES // 4
_FIRST_BEAM, _BEAM_GROWTH = 32, 4
# Number of cells probed to bound a query's search radius in exact sparse search.
_BOUNDING_BEAM_WIDTH = 4
# Maximum probability that the query sample overestimates recall by more than the allowed error.
_CALIBRATION_RISK = 0.01
_SEARCH_RADIUS_SCHEMA = "id bigint, reach double"


def nearest(
    queries: DataFrame, candidates: DataFrame, k: int, sizes: Sizes = Sizes()
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each query.

    A first pass over nearby cells gives an upper bound on the distance to each query's k-th neighbour. The query is
    then compared only with cells that may contain a candidate within that radius.
    """
    counts = tuple(count_join_keys(queries, candidates).first())
    if _should_brute_force(counts, sizes):
        return _search_brute_force(
            _prepare_queries(queries),
            _prepare_candidates(candidates, k),
            counts,
            k,
            sizes,
        )

    queries = _prepare_queries(queries)
    candidates = _prepare_indexed_candidates(candidates, k)
    if dense_dim := get_dense_dimension(candidates):
        cell_rows = max(
            8 * k, sizes.cell_rows * math.ceil(dense_dim / _DIMENSIONS_PER_CELL_FACTOR)
        )
        return _search_by_bounding_boxes(
            queries, candidates, k, replace(sizes, cell_rows=cell_rows)
        )
    return _search_by_terms(queries, candidates, k, sizes)


def approximate_nearest(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    recall: float = 0.95,
    max_error: float = 0.05,
    sizes: Sizes = Sizes(),
) -> DataFrame:
    """Return full-length neighbour lists with exact distances and a recall of at least ``recall - max_error``.

    Regardless of input size, each query probes only its nearest cells. The number of cells is calibrated on a sample
    of queries against their exact neighbours. Queries with fewer than ``k`` results fall back to exact search.
    """
    queries, candidates = _prepare_queries(queries), _prepare_indexed_candidates(
        candidates, k
    )
    if not (n_candidates := candidates.count()):
        return queries.sparkSession.createDataFrame(
            [], _hit_schema(queries, candidates)
        ).drop("tie")
    tree = _build_probe_tree(candidates, n_candidates, sizes)

    def search() -> DataFrame:
        member_packs = tree.packed_members()
        beam = _calibrate_beam(
            queries, tree, member_packs, n_candidates, k, recall, max_error
        )
        probe_packs = tree.likely_cells(queries, beam)
        schema = _hit_schema(queries, candidates)
        return _merge_top_k(
            run_on_stored_packs(
                probe_packs, member_packs, partial(find_nearest_in_cells, k=k), schema
            ),
            k,
        )

    hits = materialize_result(search)
    complete_ids = hits.filter(col("neighbour_rank") == k).select(
        col("src").alias("id")
    )
    incomplete_ids = materialize(
        queries.select("id").join(complete_ids, "id", "left_anti")
    )
    if incomplete_ids.isEmpty():
        return hits
    complete_hits = hits.join(incomplete_ids.toDF("src"), "src", "left_anti")
    return complete_hits.unionByName(
        nearest(
            materialize(queries.join(incomplete_ids, "id", "left_semi")),
            candidates,
            k,
            sizes,
        )
    )


def _build_probe_tree(
    candidates: DataFrame, n_candidates: int, sizes: Sizes
) -> CellTree:
    cell_rows = max(
        min(sizes.cell_rows, _CELL_GROWTH_FACTOR * math.isqrt(n_candidates)),
        n_candidates // _MAX_CELLS,
    )
    return CellTree.build(candidates, n_candidates, replace(sizes, cell_rows=cell_rows))


def _search_by_bounding_boxes(
    queries: DataFrame, candidates: DataFrame, k: int, sizes: Sizes
) -> DataFrame:
    tree = CellTree.build(candidates, candidates.count(), sizes)
    bounded_queries = _with_search_radius(
        queries, tree.home_cells(queries.drop("payload"), 2 * k), tree.members, k, sizes
    )
    return _search_cells(tree.cells_in_reach(bounded_queries), tree.members, k, sizes)


def _search_by_terms(
    queries: DataFrame, candidates: DataFrame, k: int, sizes: Sizes
) -> DataFrame:
    spark = queries.sparkSession
    tree = _build_probe_tree(candidates, candidates.count(), sizes)
    probe = partial(
        tree.likely_cells,
        queries.filter(has_terms()).drop("payload"),
        _BOUNDING_BEAM_WIDTH,
    )
    member_packs, probe_packs, fallback_packs = run_concurrently(
        spark,
        tree.packed_members,
        probe,
        partial(_get_fallback_candidates, candidates, k, sizes),
    )
    bounds = run_on_stored_packs(
        probe_packs,
        member_packs,
        partial(bound_reach_in_cells, k=k),
        _SEARCH_RADIUS_SCHEMA,
    )
    query_packs = store_packs(_with_min_radius(queries, bounds), sizes)
    delete_materialized(probe_packs)

    schema = _hit_schema(queries, candidates)
    shared_term_hits = run_on_stored_packs(
        query_packs, member_packs, partial(find_nearest_by_terms, k=k), schema
    )
    # Vectors with no shared term are at least 1 apart unless both are zero. A zero query has an unbounded radius.
    fallback_hits = run_on_stored_packs(
        query_packs, fallback_packs, partial(find_nearest_far_off, k=k), schema
    )
    # Deduplicate, because a fallback candidate that shares a term with the query is found twice.
    return _merge_distinct_top_k(shared_term_hits.union(fallback_hits), k)


def _get_fallback_candidates(candidates: DataFrame, k: int, sizes: Sizes) -> DataFrame:
    """Pack the first zero-vector and non-zero candidates in tiebreak order.

    Within each of the two classes, all candidates that share no term with a query are equidistant from it.
    """
    classified = candidates.select("id", "group", "tie", has_terms().alias("kind"))
    fallbacks = candidates.join(
        broadcast(_prune_tied_candidates(classified, col("kind"), k).select("id")),
        "id",
        "left_semi",
    )
    return store_packs(fallbacks.repartition(1), sizes)


def _search_cells(
    routed_queries: DataFrame, members: DataFrame, k: int, sizes: Sizes
) -> DataFrame:
    return _merge_top_k(
        run_in_cells(
            routed_queries,
            members,
            partial(find_nearest, k=k),
            _hit_schema(routed_queries, members),
            sizes,
        ),
        k,
    )


def _should_brute_force(counts: tuple[int, int], sizes: Sizes) -> bool:
    """Return whether a scan is cheaper than indexing: one side fills only a few cells, or the pair count is small."""
    return (
        min(counts) <= _MIN_PROBED_CELLS * sizes.cell_rows
        or math.prod(counts) <= sizes.scan_pairs
    )


def _search_brute_force(
    queries: DataFrame,
    candidates: DataFrame,
    counts: tuple[int, int],
    k: int,
    sizes: Sizes,
) -> DataFrame:
    schema = _hit_schema(queries, candidates)
    hits = run_in_one_cell(
        queries, candidates, counts, partial(find_nearest, k=k), schema, sizes
    )
    _, blocks = sizes.split(*counts)
    return hits.drop("tie") if blocks == 1 else _merge_top_k(hits, k)


def _prepare_queries(rows: DataFrame, *extra_columns: str) -> DataFrame:
    group = col("group" if "group" in rows.columns else "id").alias("group")
    return rows.select(
        "id", "vector", group, *extra_columns, *({"payload"} & set(rows.columns))
    )


def _prepare_candidates(rows: DataFrame, k: int) -> DataFrame:
    """Add the default candidate columns and prune duplicate vectors that cannot appear in any top ``k``."""
    return _prepare_queries(
        _prune_tied_candidates(_with_tiebreaker(rows), digest(), k), "tie"
    )


def _prepare_indexed_candidates(rows: DataFrame, k: int) -> DataFrame:
    """Like ``_prepare_candidates``, but for repeated reads. Duplicates are detected from vector digests alone."""
    rows = _with_tiebreaker(rows)
    digests = rows.withColumn("vector", digest()).drop("payload")
    return _prepare_queries(
        drop_unmatched_rows(
            rows, _prune_tied_candidates(digests, col("vector"), k), "id"
        ),
        "tie",
    )


def _with_tiebreaker(rows: DataFrame) -> DataFrame:
    return rows if "tie" in rows.columns else rows.withColumn("tie", lit(0.0))


def _prune_tied_candidates(candidates: DataFrame, key: Column, k: int) -> DataFrame:
    """Keep enough equidistant candidates per ``key`` to preserve the top ``k`` when any one group is excluded."""
    rows = candidates.withColumn("kind", key)
    order_by = ["tie", "id"]
    max_excluded = 1
    if "group" in candidates.columns:
        rows = top_n_per_key(rows, ["kind", "group"], order_by, k)
        max_excluded = k
    return top_n_per_key(rows, ["kind"], order_by, k + max_excluded).select(
        candidates.columns
    )


def _with_search_radius(
    queries: DataFrame,
    routed_queries: DataFrame,
    members: DataFrame,
    k: int,
    sizes: Sizes,
) -> DataFrame:
    """Add ``reach``: a search radius containing ``k`` candidates, or infinity if the query's assigned cell has fewer."""
    kernel = partial(bound_reach, k=k)
    return _with_min_radius(
        queries,
        run_in_one_block(
            routed_queries,
            members.drop("payload"),
            kernel,
            _SEARCH_RADIUS_SCHEMA,
            sizes,
        ),
    )


def _with_min_radius(queries: DataFrame, bounds: DataFrame) -> DataFrame:
    min_radii = bounds.groupBy("id").agg(F.min("reach").alias("reach"))
    return queries.join(min_radii, "id", "left").withColumn(
        "reach", coalesce("reach", lit(math.inf))
    )


def _hit_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    schema = StructType.fromDDL(
        "src bigint, dst bigint, neighbour_rank int, distance double, tie double"
    )
    for prefix, side in (("src", queries), ("dst", candidates)):
        if "payload" in side.columns:
            schema.add(f"{prefix}_payload", side.schema["payload"].dataType)
    return schema


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge the hits from all tiles, keeping the top ``k`` candidates per query."""
    rank = dense_rank().over(
        Window.partitionBy("src").orderBy("distance", "tie", "dst")
    )
    return (
        hits.withColumn("neighbour_rank", rank)
        .filter(col("neighbour_rank") <= k)
        .drop("tie")
    )


def _merge_distinct_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Like ``_merge_top_k``, but also deduplicate sparse-vector hits, using the same sort that ranks them.

    Distances are shuffled as fixed-point integers, which have half the significant bytes and convert back losslessly.
    Columns that rarely change between rows are placed next to each other to improve compression.
    """
    scaled_distance = (
        rint(col("distance") * ROUNDING_SCALE).cast("bigint").alias("distance")
    )
    scaled_hits = hits.select(
        "src", "tie", scaled_distance, *hits.drop("src", "tie", "distance").columns
    )
    window = Window.partitionBy("src").orderBy("distance", "tie", "dst")
    duplicate_index = row_number().over(window) - F.rank().over(window)
    ranked = scaled_hits.withColumns(
        {"neighbour_rank": dense_rank().over(window), "repeats": duplicate_index}
    )
    top_k = ranked.filter((col("neighbour_rank") <= k) & (col("repeats") == 0)).select(
        hits.drop("tie").columns
    )
    return top_k.withColumn("distance", col("distance") / ROUNDING_SCALE)


def _calibrate_beam(
    queries: DataFrame,
    tree: CellTree,
    member_packs: DataFrame,
    n_candidates: int,
    k: int,
    recall: float,
    max_error: float,
) -> int:
    """Find the smallest beam width (cells per query) that achieves ``recall`` on a sample, with no upper limit."""
    sample_size = math.ceil(math.log(1 / _CALIBRATION_RISK) / (2 * max_error**2))
    sampled_queries = (
        queries.drop("payload")
        .orderBy(deterministic_uniform("calibration", "id"), "id")
        .limit(sample_size)
    )
    sample = materialize(sampled_queries)
    members = tree.members.withColumn("payload", col("cell"))
    trial_beam = _FIRST_BEAM
    if n_candidates <= tree.sizes.tile_rows:
        ground_truth = _search_brute_force(
            sample, members, (sample_size, n_candidates), k, tree.sizes
        )
    else:
        kernel = partial(locate_nearest, k=k)
        schema = _hit_schema(sample, members)
        ground_truth = _merge_top_k(
            run_on_stored_packs(
                store_packs(sample, tree.sizes), member_packs, kernel, schema
            ),
            k,
        )
    neighbour_cells = materialize(
        ground_truth.select("src", col("dst_payload").alias("cell"))
    )
    while True:
        probed_cells = tree.probes(sample, trial_beam).select(
            col("id").alias("src"), posexplode("cells").alias("at", "cell")
        )
        probe_ranks = neighbour_cells.join(
            probed_cells.withColumn("probe", col("at") + 1), ["src", "cell"], "left"
        )
        required_beam = (
            probe_ranks.agg(
                ceil(percentile(coalesce("probe", lit(trial_beam + 1)), recall))
            ).first()[0]
            or 1
        )
        if required_beam <= trial_beam:
            return required_beam
        trial_beam *= _BEAM_GROWTH
