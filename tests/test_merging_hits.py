"""Tests for merging exact text search hits with low disk usage."""

from reelatlas.search.nearest import _merge_top_k, _merge_distinct_top_k
from reelatlas.sources.scratch import materialize
from tests.support import collect_sorted_rows


def make_duplicate_hits(spark, n):
    distance_expr = "pmod(xxhash64(id div 2), 2000000001L) / 1e9 AS distance"
    hits = spark.range(n).selectExpr(
        "id div 20 AS src",
        "id AS dst",
        "1 AS neighbour_rank",
        distance_expr,
        "0d AS tie",
    )
    return materialize(hits.union(hits.filter("dst % 7 = 0")))


def test_top_k_merge_deduplicates_hits_without_aggregation(spark):
    hits = make_duplicate_hits(spark, 4000)
    merged = _merge_distinct_top_k(hits, 14)
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        _merge_top_k(hits.distinct(), 14)
    )
    assert "Aggregate" not in merged._jdf.queryExecution().optimizedPlan().toString()
