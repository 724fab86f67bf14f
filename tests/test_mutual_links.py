"""Tests for finding mutual edges without shuffling one row per pair or retaining intermediate search tables."""

import pytest

from reelatlas.operators.graph import find_mutual_edges
from reelatlas.sources.scratch import materialize
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("group_edges", [5, 1000])
def test_mutual_edges_are_independent_of_group_size(spark, group_edges):
    ids = [-(2**63), -1, *range(12), 2**63 - 1]
    pairs = {
        (src, dst)
        for src in ids
        for dst in ids
        if src != dst and (src + 2 * dst) % 5 < 3
    }
    edges = find_mutual_edges(
        spark.createDataFrame(sorted(pairs), "src bigint, dst bigint"),
        group_edges=group_edges,
    )
    assert collect_sorted_rows(edges) == sorted(
        (src, dst) for src, dst in pairs if src < dst and (dst, src) in pairs
    )


def test_mutual_edges_shuffle_under_five_bytes_per_pair(spark, shuffled_bytes):
    pairs = materialize(
        spark.range(140_000).selectExpr(
            "id div 14 AS src", "pmod(hash(id), 10000L) AS dst"
        )
    )
    assert shuffled_bytes(lambda: find_mutual_edges(pairs).collect()) < 5 * 140_000
