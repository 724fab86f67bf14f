"""Test the cover-tree similarity join against a brute-force comparison of all pairs."""

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from reelatlas.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_similar_node_pairs,
)
from reelatlas.llm.embeddings import (
    build_candidate_cell_pairs,
    find_similar_vectors,
    assign_cells_to_tiles,
)
from tests.llm.corpora import sort_rows, find_connected_components
from tests.support import collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def unit(vectors):
    vectors = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def build_cover_tree(vectors):
    ids = np.arange(len(vectors))
    return CoverTree.build(
        pa.table(
            {
                "unit": list(unit(vectors)),
                "point": ids,
                "vec_id": ids,
                "weight": ids * 0 + 1,
            }
        )
    )


def brute_force_duplicates(rows):
    groups, n_links, edges = {}, [0] * len(rows), []
    for n, (vec_id, vector, label) in enumerate(rows):
        if (
            vector
            and None not in (vec_id, label, *vector)
            and all(map(math.isfinite, vector))
            and any(vector)
        ):
            groups.setdefault((label, len(vector)), []).append(n)
    for members in groups.values():
        vectors = unit(np.array([rows[n][1] for n in members]))
        for a, b in zip(*np.nonzero(vectors @ vectors.T >= 0.93)):
            n_links[members[a]] += int(a != b)
            edges.append((rows[members[a]][0], rows[members[b]][0]))
    component_ids = find_connected_components([row[0] for row in rows], edges)
    return sort_rows(
        (row[0], n, component_ids[row[0]], component_ids[row[0]] == row[0])
        for row, n in zip(rows, n_links)
    )


def test_link_counts_and_components_match_brute_force(spark, many_partitions):
    rng = np.random.default_rng(0)
    hot_vector = rng.normal(size=6)
    vectors = [
        *rng.normal(size=(500, 6)),
        *(hot_vector + 0.1 * rng.normal(size=(300, 6))),
        *[hot_vector] * 200,
        3 * hot_vector,
    ]
    rows = [
        (7 * n % 1009, vector.tolist(), int(n % 5 == 0))
        for n, vector in enumerate(vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [None, *hot_vector[1:].tolist()],
        [math.nan] * 6,
        [math.inf] * 6,
        [1e300, 1e300],
        [1e-300] * 2,
    ]
    rows += [(2000 + n, vector, 0) for n, vector in enumerate(edge_cases)]
    rows += [
        (3000, hot_vector.tolist(), None),
        (3001, hot_vector.tolist(), None),
        (None, hot_vector.tolist(), 0),
    ]
    rows += [rows[1], (7, [1.0, 1.0], 0)]
    result = find_similar_vectors(
        spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS cell"), cell_size=60
    )
    assert result.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert collect_sorted_rows(result) == brute_force_duplicates(rows)


def test_cell_size_is_bounded_and_distant_pairs_are_pruned(spark):
    angles = np.linspace(0, 6, 600)
    rows = [
        (n, [math.cos(angle), math.sin(angle)], 0) for n, angle in enumerate(angles)
    ]
    distinct_vectors = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "vec_id AS point", "1L AS weight"
    )
    points, _, pairs = build_candidate_cell_pairs(distinct_vectors, 0.05, cell_size=100)
    sizes = [size for _, size in collect_sorted_rows(points.groupBy("cell").count())]
    assert sum(sizes) == 600 and max(sizes) <= 100
    assert pairs.count() < len(sizes) ** 2 / 4


def test_tiles_contain_each_pair_once_and_each_cell_once_per_bundle(spark):
    cells = spark.createDataFrame(
        [(n, [n % 3, n]) for n in range(20)], "cell bigint, route array<bigint>"
    )
    pairs = list(combinations_with_replacement(range(20), 2))
    tiles = assign_cells_to_tiles(
        cells, spark.createDataFrame(pairs, "left bigint, right bigint"), bundle_cells=4
    ).collect()
    assert (
        sorted((row.cell, partner) for row in tiles for partner in row.partners)
        == pairs
    )
    assignments = {(row.low, row.high, row.cell) for row in tiles}
    assert all(
        (row.low, row.high, partner) in assignments
        for row in tiles
        for partner in row.partners
    )
    assert max(Counter((row.low, row.high) for row in tiles).values()) == 8
    assert set(Counter(row.cell for row in tiles).values()) == {5}


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_cover_tree(np.random.default_rng(1).normal(size=(400, 3)))
    for node in np.flatnonzero(tree.last - tree.first > 1):
        children = tree.below(node)
        cover_radius = 2.0 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        centres = tree.vectors[tree.first[children]]
        assert (
            tree.first[children[0]] == tree.first[node]
            and tree.last[children[-1]] == tree.last[node]
        )
        assert tree.radius[children].max() <= cover_radius
        assert (
            cosine_to_distance(centres @ centres.T)[
                ~np.eye(len(children), dtype=bool)
            ].min()
            > cover_radius
        )


@pytest.mark.parametrize("min_cosine", [-0.5, 0.93, 0.9999])
def test_node_pairs_cover_each_similar_vector_pair_once(min_cosine):
    left_tree, right_tree = (
        build_cover_tree(np.random.default_rng(seed).normal(size=(300, 3)))
        for seed in (2, 3)
    )
    pair_counts = np.zeros((300, 300), int)
    for left, right in zip(*find_similar_node_pairs(left_tree, right_tree, min_cosine)):
        pair_counts[
            left_tree.first[left] : left_tree.last[left],
            right_tree.first[right] : right_tree.last[right],
        ] += 1
    assert np.array_equal(
        pair_counts, left_tree.vectors @ right_tree.vectors.T >= min_cosine
    )


def test_tight_cluster_yields_single_node_pair():
    tree = build_cover_tree(1 + 0.01 * np.random.default_rng(4).normal(size=(500, 16)))
    assert [nodes.tolist() for nodes in find_similar_node_pairs(tree, tree, 0.93)] == [
        [0],
        [0],
    ]
