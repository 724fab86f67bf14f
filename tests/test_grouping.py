"""Tests for per-key row selection, joins and row numbering on skewed data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from reelatlas.operators.grouping import (
    HotKeys,
    count_join_keys,
    find_hot_keys,
    first_per_key,
    last_per_key,
    lookup_join,
    skew_join,
    top_n_per_key,
    top_n_rows,
)
from reelatlas.operators.numbering import (
    add_row_number,
    add_row_number_by_key,
    add_running_total,
    add_sorted_chunks,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def skewed(spark, many_partitions):
    return spark.range(6000, numPartitions=5).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 50) AS key"
    )


def test_first_and_last_per_key_return_whole_rows_including_nulls(spark):
    rows = [(1, 2, "b"), (1, 1, None), (1, None, "a"), (None, 5, "c")]
    df = spark.createDataFrame(rows, "key int, at int, text string")
    assert collect_sorted_rows(
        first_per_key(df.dropna(subset="at"), ["key"], ["at"])
    ) == [(1, 1, None), (None, 5, "c")]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["at"])) == [
        (1, 2, "b"),
        (None, 5, "c"),
    ]


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_key(skewed, limit):
    top = top_n_per_key(skewed, ["key"], [desc("id")], limit)
    assert collect_sorted_rows(top.where("key = 0"), "rank", "id") == [
        (rank, 6000 - 2 * rank) for rank in range(1, limit + 1)
    ]
    assert top.where("key = 1").count() == min(limit, 120)


def test_top_n_rows(skewed):
    assert collect_sorted_rows(
        top_n_rows(skewed, [-col("key"), "id"], 2), "rank", "id"
    ) == [(1, 49), (2, 99)]
    assert top_n_rows(skewed.where("id < 0"), ["id"], 2).count() == 0


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = (
        spark.range(0, 30).selectExpr("id AS key", "id * 10 AS value").hint("merge")
    )
    hot_keys = find_hot_keys(skewed, ["key"], hot_rows=150)
    assert collect_sorted_rows(hot_keys.splits, "slices") == [(20,)]

    joined = lookup_join(skewed, lookup_df, ["key"], how, hot_keys)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    key_partitions = joined.select("key", spark_partition_id().alias("task")).toPandas()
    assert key_partitions[key_partitions.key == 0].task.nunique() > 4


@pytest.mark.parametrize("broadcast_keys", [10, 100_000])
def test_salts_all_hot_keys_above_and_below_broadcast_threshold(spark, broadcast_keys):
    df = spark.range(15_000).selectExpr("id", "if(id < 6000, -1, id % 3000) AS key")
    hot_keys = HotKeys.of(find_hot_keys(df, ["key"], hot_rows=2).splits, broadcast_keys)
    assert (hot_keys.count, hot_keys.is_small) == (3001, broadcast_keys > 3001)
    slice_counts = hot_keys.mark(df, ["key"], F.hash("id")).groupBy("slices").count()
    assert collect_sorted_rows(slice_counts) == [(2, 9000), (3000, 6000)]

    lookup_df = spark.range(-1, 2000).selectExpr("id AS key", "id * 10 AS value")
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["key"], "left", hot_keys)
    ) == collect_sorted_rows(df.join(lookup_df, "key", "left"))


def test_skew_join_distributes_hot_keys_from_either_side(spark, many_partitions):
    requests = spark.range(3003).selectExpr(
        "id AS request", "if(id < 3, 'many titles', 'many requests') AS key"
    )
    titles = spark.range(3002).selectExpr(
        "id AS title", "if(id < 2, 'many requests', 'many titles') AS key"
    )
    joined = skew_join(
        requests, titles, "key", count_join_keys(requests, titles, "key"), hot_rows=100
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        requests.join(titles, "key")
    )
    key_partitions = joined.select("key", spark_partition_id().alias("task")).toPandas()
    assert key_partitions.groupby("key").task.value_counts(normalize=True).max() < 0.3


def test_running_total_accumulates_across_chunks(skewed):
    totals = (
        add_running_total(skewed, ["id"], "key", "before").toPandas().sort_values("id")
    )
    assert totals.before.tolist() == (totals.key.cumsum() - totals.key).tolist()
    assert (
        add_running_total(skewed.where("id < 0"), ["id"], "key", "before").count() == 0
    )


def test_rows_are_numbered_across_chunks(skewed):
    expected = [
        (row_idx, *row)
        for row_idx, row in enumerate(collect_sorted_rows(skewed, "key", "id"))
    ]
    assert (
        collect_sorted_rows(
            add_row_number(skewed, ["key", "id"]), "row_idx", "key", "id"
        )
        == expected
    )
    assert add_row_number(skewed.where("id < 0"), ["id"]).count() == 0


def test_hot_key_rows_are_numbered_across_chunks(skewed):
    assert (
        add_sorted_chunks(skewed, ["key", "id"])
        .where("key = 0")
        .select("chunk")
        .distinct()
        .count()
        > 2
    )
    numbered = (
        add_row_number_by_key(skewed, ["key"], ["id"], "place")
        .toPandas()
        .sort_values("id")
    )
    assert numbered.place.tolist() == numbered.groupby("key").cumcount().tolist()
