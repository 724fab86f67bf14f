"""Tests for counting hubs without joining every neighbour pair to the zero vectors."""

import pytest

from reelatlas.operators.graph import neighbour_hubs
from reelatlas.operators.grouping import semi_join
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("broadcast_ids", [0, 2])
def test_semi_join_returns_same_rows_with_and_without_broadcast(
    spark, no_broadcasts, broadcast_ids
):
    edges = spark.createDataFrame(
        [(1, 0), (1, 0), (2, 1), (3, 2), (4, None)], "src bigint, dst bigint"
    )
    assert collect_sorted_rows(
        semi_join(edges, spark.range(2).toDF("dst"), broadcast_ids)
    ) == [(1, 0), (1, 0), (2, 1)]
