"""Tests for fuzzy edge weights, connected components and spectral initialization."""

import math

import numpy as np
import pytest
from reelatlas.operators import graph
from reelatlas.operators.components import connected_components
from reelatlas.search import nearest
from tests.odd_tables import write_tables
from tests.support import collect_matrix, collect_sorted_rows, slow_param


def make_symmetric_graph(spark, edges):
    symmetric_edges = [
        (*pair, weight) for a, b, weight in edges for pair in ((a, b), (b, a))
    ]
    return spark.createDataFrame(
        symmetric_edges, "src bigint, dst bigint, weight double"
    )


def assert_lowest_eigenvectors(initial_layout, edges_df):
    edges = edges_df.toPandas()
    ids = np.unique(edges.src)
    weights = np.zeros((len(ids), len(ids)))
    weights[np.searchsorted(ids, edges.src), np.searchsorted(ids, edges.dst)] = (
        edges.weight
    )
    sqrt_degrees = np.sqrt(weights.sum(axis=1))
    laplacian = np.eye(len(ids)) - weights / np.outer(sqrt_degrees, sqrt_degrees)

    vectors, positions = np.split(
        collect_matrix(initial_layout, "e1", "e2", "x", "y"), 2, axis=1
    )
    basis = np.c_[sqrt_degrees / np.linalg.norm(sqrt_degrees), vectors]
    assert np.allclose(basis.T @ basis, np.eye(3), atol=1e-5)
    assert (
        np.trace(vectors.T @ laplacian @ vectors)
        <= np.linalg.eigvalsh(laplacian)[1:3].sum() + 0.04
    )
    assert np.allclose(
        positions, 10 * (vectors - vectors.min(axis=0)) / np.ptp(vectors, axis=0)
    )


def test_fuzzy_union_matches_worked_example(spark):
    df = spark.createDataFrame(
        [(1, [0.0]), (2, [1.0]), (3, [3.0]), (4, [7.0])],
        "id bigint, vector array<double>",
    )
    edges = graph.fuzzy_union(
        graph.fuzzy_weights(nearest(df, df, 2), n_neighbours=3)
    ).where("src < dst")
    weights = {(row.src, row.dst): row.weight for row in edges.collect()}
    assert weights == pytest.approx(
        {(1, 2): 1, (2, 3): 1, (3, 4): 1, (1, 3): 0.827744, (2, 4): 0.584963}, abs=1e-6
    )


def test_fuzzy_weights_edge_cases(spark):
    distances_by_src = {
        1: [0.0] * 14,
        2: [0.2, 0.9, 1.3],
        3: [0.0, 0.0, 0.5, 0.5, 0.5001] + [1.0] * 9,
        4: [0.5, 0.5, 0.5, 0.500000001] + [1.4] * 10,
        5: [0.001 * 1.7**step for step in range(14)],
    }
    rows = [
        (src, dst, distance)
        for src, distances in distances_by_src.items()
        for dst, distance in enumerate(distances)
    ]
    result = graph.fuzzy_weights(
        spark.createDataFrame(rows, "src int, dst int, distance double"), 15
    ).toPandas()
    weights = result.sort_values("dst").groupby("src").weight.apply(list)

    assert weights[1] == [1.0] * 14 and weights[2] == [1.0] * 3
    assert weights[3] == pytest.approx(
        [1.0] * 4
        + [math.exp(-0.0001 / (0.001 * sum(distances_by_src[3]) / 15))]
        + [0.0] * 9
    )
    assert weights[4] == pytest.approx(
        [1.0] * 3
        + [math.exp(-1e-9 / (0.001 * sum(distances_by_src[4]) / 15))]
        + [0.0] * 10
    )
    assert sum(weights[5]) == pytest.approx(math.log2(15), abs=1e-5)


def test_finds_chain_and_star_components_with_few_edges_per_step(
    spark, many_partitions
):
    chain_ids = np.random.default_rng(0).permutation(np.arange(1, 401)).tolist()
    pairs = (
        list(zip(chain_ids, chain_ids[1:]))
        + [(900, leaf) for leaf in range(500, 700)]
        + [(950, 951)]
    )
    edges = spark.createDataFrame(pairs, "src bigint, dst bigint").repartition(8)
    components = connected_components(
        spark.range(1000).toDF("film_id"), edges, edges_per_step=30
    )

    component_counts = components.groupBy("component_id", "component_size").count()
    assert collect_sorted_rows(component_counts.where("count > 1")) == [
        (1, 400, 400),
        (500, 201, 201),
        (950, 2, 2),
    ]
    assert (
        components.where("component_size = 1 AND component_id = film_id").count()
        == 1000 - 603
    )
