"""Compare nearest neighbour search with brute force, using small sizes to exercise every indexing and splitting path."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from reelatlas.kernels.arrays import from_matrix
from reelatlas.kernels.distances import find_nearest_in_cells
from reelatlas.kernels.routing import to_children_in_reach
from reelatlas.operators.grouping import HotKeys
from reelatlas.search import Sizes, approximate_nearest, nearest
from reelatlas.search.cells import CellTree
from reelatlas.search.tiles import run_in_cells
from reelatlas.sources.scratch import materialize
from tests.support import (
    pairwise_distances,
    assert_same_rows,
    slow_param,
    compute_tfidf_matrix,
)

TINY_SIZES = Sizes(
    tile_rows=60, tile_pairs=2500, cell_rows=8, sample_rows=64, scan_pairs=0
)
BLOCKED_SCAN_SIZES = Sizes(tile_rows=150, tile_pairs=15_000)


def make_edge_case_points(n=900):
    """Generate 2D points with duplicates (a third of the rows), a grid with tied distances, a tight cluster and outliers."""
    rng = np.random.default_rng(3)
    parts = [
        np.full((n // 3, 2), 1.5),
        rng.integers(0, 8, (n // 6, 2)) / 2,
        rng.normal(9, 1e-9, (n // 18, 2)),
        [[3e38, 0], [-1e12, 1e12], [500, 500]],
    ]
    background_points = rng.normal(2, 3, (n - sum(map(len, parts)), 2))
    return rng.permutation(np.vstack([*parts, background_points]))


def make_edge_case_text_vectors(n=600, n_zero=40):
    """Generate normalized vectors with duplicates (a third of the rows), zero vectors and vectors with no shared terms."""
    rng = np.random.default_rng(4)
    matrix = rng.random((n, 60)) * (
        rng.random((n, 60)) < np.r_[0.7, 0.4, np.full(48, 0.06), np.zeros(10)]
    )
    matrix[: n // 3] = matrix[n // 2] + np.eye(60)[3]
    matrix[-10:] = np.eye(60)[-10:]
    matrix[~matrix.any(axis=1), 2] = 1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[n // 3 : n // 3 + n_zero] = 0
    return rng.permutation(matrix)


def matrix_to_dataframe(spark, matrix, sparse=False, **columns):
    table = pa.table(
        {"id": np.arange(len(matrix)), "vector": from_matrix(matrix, sparse), **columns}
    )
    return materialize(spark.createDataFrame(table))


def brute_force_top_k(matrix, k, is_candidate=None, group=None, tie_breaker=None):
    ids = np.arange(len(matrix))
    group = ids if group is None else group
    tie_breaker = 0 * ids if tie_breaker is None else tie_breaker
    candidate_mask = np.ones(len(ids), bool) if is_candidate is None else is_candidate
    rows = []
    for src, distances in enumerate(pairwise_distances(matrix, matrix)):
        order = np.lexsort((ids, tie_breaker, distances))
        order = order[candidate_mask[order] & (group[order] != group[src])][:k]
        rows += [
            (src, int(dst), rank, float(distances[dst]))
            for rank, dst in enumerate(order, 1)
        ]
    return rows


@pytest.mark.parametrize(
    "sizes",
    [Sizes(), BLOCKED_SCAN_SIZES, TINY_SIZES],
    ids=["one block", "several blocks", "indexed"],
)
@pytest.mark.parametrize("sparse", [False, True], ids=["points", "texts"])
def test_knn_self_join_matches_brute_force(spark, sparse, sizes):
    matrix = make_edge_case_text_vectors() if sparse else make_edge_case_points()
    df = matrix_to_dataframe(spark, matrix, sparse)
    assert_same_rows(nearest(df, df, 5, sizes).collect(), brute_force_top_k(matrix, 5))


@pytest.mark.parametrize("n_zero", [0, 2])
@pytest.mark.slow
def test_top_k_is_padded_with_orthogonal_vectors(spark, n_zero):
    matrix = make_edge_case_text_vectors(n_zero=n_zero)
    df = matrix_to_dataframe(spark, matrix, sparse=True)
    neighbours = nearest(df, df, 5, TINY_SIZES).collect()
    assert_same_rows(neighbours, brute_force_top_k(matrix, 5))
    assert max(row.distance for row in neighbours) == round(2**0.5, 9)


@pytest.mark.parametrize("k", [slow_param(1), 4])
@pytest.mark.parametrize("sparse", [False, True], ids=["points", "texts"])
def test_indexed_search_excludes_same_group_breaks_ties_and_preserves_payloads(
    spark, sparse, k
):
    matrix = make_edge_case_text_vectors() if sparse else make_edge_case_points()
    rng = np.random.default_rng(5)
    # One group holds every row on one side of the space, so entire cells have no eligible candidates for its queries.
    group = np.where(
        matrix[:, 0] > np.quantile(matrix[:, 0], 0.7),
        -1,
        rng.integers(0, 3, len(matrix)),
    )
    tie_breaker = rng.integers(0, 4, len(matrix)).astype(float)
    is_candidate = rng.random(len(matrix)) < 0.7
    df = matrix_to_dataframe(
        spark, matrix, sparse, group=group, tie=tie_breaker, is_candidate=is_candidate
    )
    df = df.withColumn("payload", -col("id"))
    expected = [
        (*hit, -hit[0], -hit[1])
        for hit in brute_force_top_k(matrix, k, is_candidate, group, tie_breaker)
    ]
    assert_same_rows(
        nearest(df, df.where("is_candidate"), k, TINY_SIZES).collect(), expected
    )


def test_approximate_search_probes_few_cells_excludes_same_group_and_preserves_payloads(
    spark, small_dir, monkeypatch
):
    matrix = compute_tfidf_matrix(small_dir)[1]
    matrix = matrix[matrix.any(axis=1)]
    group = np.arange(len(matrix)) % 3
    original_likely_cells = CellTree.likely_cells
    probe_ratios = []

    def record_probe_ratio(tree, queries, beam):
        probe_ratios.append(beam / tree.levels[-1].count())
        return original_likely_cells(tree, queries, beam)

    monkeypatch.setattr(CellTree, "likely_cells", record_probe_ratio)
    df = matrix_to_dataframe(spark, matrix, sparse=True, group=group).selectExpr(
        "*", "-id AS payload"
    )
    neighbours = approximate_nearest(df, df, 1).toPandas().sort_values("src")
    assert probe_ratios[-1] <= 0.5 and neighbours.src.tolist() == list(
        range(len(matrix))
    )
    assert (group[neighbours.src] != group[neighbours.dst]).all()
    assert (neighbours.src_payload == -neighbours.src).all() and (
        neighbours.dst_payload == -neighbours.dst
    ).all()
    cosines = np.where(group[:, None] == group, -1, matrix @ matrix.T)
    assert (
        np.isclose(cosines[neighbours.src, neighbours.dst], cosines.max(axis=1)).mean()
        >= 0.9
    )


@pytest.mark.parametrize("sizes", [Sizes(), TINY_SIZES], ids=["one block", "indexed"])
@pytest.mark.slow
def test_dense_vectors_far_from_the_origin(spark, sizes):
    rng = np.random.default_rng(6)
    matrix = (
        1e7
        + rng.normal(0, 10, (6, 12))[rng.integers(0, 6, 400)]
        + rng.normal(0, 1, (400, 12))
    )
    matrix[:100] = matrix[0]
    df = matrix_to_dataframe(spark, matrix)
    assert_same_rows(nearest(df, df, 3, sizes).collect(), brute_force_top_k(matrix, 3))


@pytest.mark.parametrize("search", [nearest, approximate_nearest])
def test_search_handles_empty_inputs_and_k_above_row_count(spark, search):
    df = matrix_to_dataframe(spark, np.array([[0.0, 0], [3, 4]]))
    empty_df = df.where("id < 0")
    assert search(df, empty_df, 3).count() == search(empty_df, df, 3).count() == 0
    assert_same_rows(search(df, df, 14).collect(), [(0, 1, 1, 5.0), (1, 0, 1, 5.0)])


@pytest.mark.parametrize("themed", [True, pytest.param(False, marks=pytest.mark.slow)])
def test_approximate_search_returns_k_neighbours_with_exact_distances_and_high_recall(
    spark, small_dir, themed
):
    matrix = (
        compute_tfidf_matrix(small_dir)[1]
        if themed
        else make_edge_case_text_vectors(1500, 0)
    )
    matrix = matrix[matrix.any(axis=1)]
    df = matrix_to_dataframe(spark, matrix, sparse=True)
    sizes = Sizes(cell_rows=20, sample_rows=200, scan_pairs=0)
    neighbours = (
        approximate_nearest(df, df, 14, sizes=sizes)
        .toPandas()
        .sort_values(["src", "neighbour_rank"])
    )

    distances = np.sqrt(np.maximum(0, 2 - 2 * matrix @ matrix.T))
    assert neighbours.neighbour_rank.tolist() == list(range(1, 15)) * len(matrix)
    assert (
        not neighbours.duplicated(["src", "dst"]).any()
        and (neighbours.src != neighbours.dst).all()
    )
    assert np.allclose(
        neighbours.distance, distances[neighbours.src, neighbours.dst], atol=1e-7
    )
    assert (
        neighbours.distance <= np.sort(distances)[neighbours.src, 14] + 1e-7
    ).mean() >= 0.92

    repartitioned_result = approximate_nearest(
        df.repartition(3), df.repartition(5), 14, sizes=sizes
    ).toPandas()
    assert (
        repartitioned_result.sort_values(["src", "neighbour_rank"]).dst.tolist()
        == neighbours.dst.tolist()
    )


def test_cell_tree_routes_queries_to_few_cells(spark):
    df = matrix_to_dataframe(
        spark, np.random.default_rng(7).normal(0, 1, (4000, 2))
    ).withColumn("group", col("id"))
    tree = CellTree.build(
        df,
        4000,
        replace(
            TINY_SIZES, tile_rows=4000, tile_pairs=10**6, cell_rows=20, sample_rows=200
        ),
    )
    assert (
        len(tree.levels) > 1 and tree.levels[-1].agg(F.max("size")).first()[0] <= 6 * 20
    )
    assert tree.members.count() == tree.levels[-1].agg(F.sum("size")).first()[0] == 4000
    assert tree.cells_in_reach(df.withColumn("reach", lit(0.05))).count() < 3 * 4000


def test_bounding_sphere_prunes_bounding_box_corners_in_high_dimensions():
    cell = {
        "id": [1],
        "vector": [[0.0] * 64],
        "low": [[-1.0] * 64],
        "high": [[1.0] * 64],
        "radius": [1.0],
    }
    queries = pa.table(
        {"cell": [0, 0], "vector": [[0.5] * 64] * 2, "reach": [2.9, 3.0]}
    )
    assert to_children_in_reach(queries, pa.table(cell))["reach"].to_pylist() == [3.0]


def test_hot_cell_is_split_into_bounded_tiles_covering_all_pairs(spark):
    df = spark.range(900).withColumn(
        "cell", when(col("id") < 600, 0).otherwise(col("id") % 30 + 1)
    )

    def count_tile_rows(queries, candidates):
        return pa.table({"queries": [len(queries)], "candidates": [len(candidates)]})

    tiles = run_in_cells(
        df, df, count_tile_rows, "queries bigint, candidates bigint", TINY_SIZES
    ).toPandas()
    assert (tiles.queries * tiles.candidates).sum() == 600**2 + 30 * 10**2
    assert tiles.to_numpy().max() <= 1.5 * TINY_SIZES.tile_rows


def test_all_hot_cells_are_split_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(HotKeys, "of", partial(HotKeys.of, broadcast_keys=10))
    df = spark.range(12_000).withColumn("cell", col("id") % 100)

    def count_tile_rows(queries, candidates):
        return pa.table({"queries": [len(queries)], "candidates": [len(candidates)]})

    tiles = run_in_cells(
        df, df, count_tile_rows, "queries bigint, candidates bigint", TINY_SIZES
    ).toPandas()
    assert (
        tiles.queries * tiles.candidates
    ).sum() == 100 * 120**2 and tiles.to_numpy().max() <= 1.5 * TINY_SIZES.tile_rows


def make_long_text_vectors(n, n_terms=300):
    """Generate unit vectors with many terms each and no close neighbours."""
    rng = np.random.default_rng(8)
    matrix = rng.random((n, n_terms)) ** 3 * (rng.random((n, n_terms)) < 0.1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_exact_search_does_not_shuffle_vectors_once_per_term(spark, rows_sent_to_tiles):
    matrix = make_long_text_vectors(500)
    df = matrix_to_dataframe(spark, matrix, sparse=True)
    assert_same_rows(
        nearest(df, df, 5, Sizes(cell_rows=8, scan_pairs=0)).collect(),
        brute_force_top_k(matrix, 5),
    )
    assert sum(rows_sent_to_tiles) <= 9 * len(matrix)


def test_approximate_search_does_not_shuffle_vectors_once_per_probed_cell(
    spark, rows_sent_to_tiles
):
    matrix = make_long_text_vectors(900)
    df = matrix_to_dataframe(spark, matrix, sparse=True)
    neighbours = approximate_nearest(
        df, df, 5, sizes=Sizes(cell_rows=16, sample_rows=64)
    ).collect()
    hits = {row[:2] for row in neighbours} & {
        row[:2] for row in brute_force_top_k(matrix, 5)
    }
    assert len(neighbours) == 5 * len(matrix) and len(hits) >= 0.9 * len(neighbours)
    assert max(rows_sent_to_tiles) == len(matrix)


@pytest.mark.parametrize("search", [nearest, approximate_nearest])
def test_large_search_does_not_replicate_text_vectors_into_tiles(
    spark, rows_sent_to_tiles, search
):
    matrix = make_long_text_vectors(400)
    df = matrix_to_dataframe(spark, matrix, sparse=True)
    neighbours = search(
        df,
        df,
        3,
        sizes=Sizes(tile_rows=100, cell_rows=16, sample_rows=48, scan_pairs=0),
    ).collect()
    hits = {row[:2] for row in neighbours} & {
        row[:2] for row in brute_force_top_k(matrix, 3)
    }
    assert len(neighbours) == 3 * len(matrix) and len(hits) >= (
        1 if search is nearest else 0.9
    ) * len(neighbours)
    assert not rows_sent_to_tiles


def test_find_nearest_in_cells_merges_top_k_across_probed_cells():
    matrix = make_edge_case_text_vectors()
    ids = np.arange(600)
    table = pa.table(
        {
            "id": ids,
            "vector": from_matrix(matrix, True),
            "group": ids,
            "tie": 0.0 * ids,
            "cell": ids % 9,
        }
    )
    neighbours = find_nearest_in_cells(
        table.append_column("cells", pa.array([[*range(9)]] * 600)), table, 5
    )
    assert_same_rows(
        [tuple(hit.values()) for hit in neighbours.drop_columns("tie").to_pylist()],
        brute_force_top_k(matrix, 5),
    )
