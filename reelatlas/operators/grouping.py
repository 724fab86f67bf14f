"""Per-key row selection and joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from reelatlas.kernels.parcels import Columns, to_parcels
from reelatlas.session import get_parallelism
from reelatlas.sources.scratch import materialize

HOT_KEY_ROWS = 100_000
# Hot-key tables up to this size are broadcast. Larger ones use a shuffle join, with the same result.
MAX_BROADCAST_KEYS = 100_000
_MAX_BROADCAST_IDS = 5 * MAX_BROADCAST_KEYS
_TOP_N_SALT_BUCKETS = 256

SortOrder = Sequence[Column | str]


def first_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key in ascending ``order``. Each task shuffles at most one row per key."""
    return _select_row_per_key(rows, keys, order, min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row per key in ascending ``order``, with nulls sorted first."""
    return _select_row_per_key(rows, keys, order, max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(values, struct(*order)).alias("picked"))
        .select(*keys, "picked.*")
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based rank in ``rank_col``.

    Spark pushes small limits below the shuffle. Larger limits are first applied per salt bucket to avoid skew.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows, *keys, pmod(xxhash64(*rows.columns), lit(_TOP_N_SALT_BUCKETS))
        )
    return rank_and_limit(rows, *keys)


def top_n_rows(
    rows: DataFrame, order: SortOrder, limit: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order``, with a 1-based rank in ``rank_col``."""
    entry = struct(struct(*order).alias("order"), struct(*rows.columns).alias("row"))
    top = (
        rows.orderBy(*order)
        .limit(limit)
        .agg(sort_array(collect_list(entry)).alias("top"))
    )
    return top.select(posexplode("top.row")).select(
        "col.*", (col("pos") + 1).alias(rank_col)
    )


def drop_unmatched_rows(
    rows: DataFrame,
    reference: DataFrame,
    key: str,
    max_broadcast_ids: int = _MAX_BROADCAST_IDS,
) -> DataFrame:
    """Filter materialized ``rows`` to those whose unique ``key`` is in ``reference``. The result is cheap to re-read.

    Unmatched rows are found by joining only the keys. If there are few, they are filtered on read with a broadcast
    anti join, so no rows are copied.
    """
    unmatched_keys = materialize(
        rows.select(key).join(reference.select(key), key, "left_anti")
    )
    if unmatched_keys.count() > max_broadcast_ids:
        return materialize(rows.join(unmatched_keys, key, "left_anti"))
    return rows.join(broadcast(unmatched_keys), key, "left_anti")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialized ``ids`` unless they exceed the broadcast limit."""
    return ids if ids.count() > _MAX_BROADCAST_IDS else broadcast(ids)


def batch_rows_by_key(rows: DataFrame, key: str, columns: Columns) -> DataFrame:
    """Pack the ``columns`` of narrow rows into binary batches per task and ``key``, to be read by ``from_parcels``."""
    projected = rows.select(col(key).cast("int"), *(name for name, _ in columns))
    return projected.mapInArrow(
        partial(to_parcels, key=key, columns=columns), f"{key} int, parcel binary"
    )


def count_join_keys(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Count both tables' rows per join key in a single job, as ``n_left`` and ``n_right``."""
    tagged = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    is_left = col("is_left")
    return tagged.groupBy(*keys).agg(
        count_if(is_left).alias("n_left"), count_if(~is_left).alias("n_right")
    )


class HotKeys(NamedTuple):
    """Keys with too many rows for one task. ``splits`` holds each ``key_hash`` and its salt bucket counts."""

    splits: DataFrame
    count: int
    is_small: bool

    @classmethod
    def of(cls, splits: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS) -> HotKeys:
        """Evaluate ``splits`` (``key_hash`` plus bucket counts) and check whether it is small enough to broadcast."""
        collected = splits.limit(broadcast_keys + 1).toArrow()
        if len(collected) <= broadcast_keys:
            return cls(
                splits.sparkSession.createDataFrame(collected, splits.schema),
                len(collected),
                True,
            )
        materialized = materialize(splits)
        return cls(materialized, materialized.count(), False)

    def mark(self, rows: DataFrame, keys: Sequence[str], row_hash: Column) -> DataFrame:
        """Add the salt bucket counts for each row's key, or 1 if it is not hot. ``row_hash`` salts the shuffle join."""
        bucket_count_cols = [name for name in self.splits.columns if name != "key_hash"]
        if not self.count:
            return rows.withColumns(dict.fromkeys(bucket_count_cols, lit(1)))
        hashed = rows.withColumn("key_hash", xxhash64(*keys))
        if self.is_small:
            joined = hashed.join(broadcast(self.splits), "key_hash", "left")
        else:
            n_salts = get_parallelism(rows.sparkSession)
            replicated = self.splits.withColumn(
                "lane", explode(sequence(lit(0), lit(n_salts - 1)))
            )
            joined = hashed.withColumn("lane", pmod(row_hash, lit(n_salts))).join(
                replicated, ["key_hash", "lane"], "left"
            )
        return joined.select(
            *rows.columns,
            *(
                coalesce(name, lit(1)).cast("int").alias(name)
                for name in bucket_count_cols
            ),
        )


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
    n_rows: int | None = None,
) -> HotKeys:
    """Find keys with more than ``hot_rows`` rows, and the salt bucket count (``slices``) that splits each to that size.

    The scan is skipped if the known row count ``n_rows`` is at most ``hot_rows``.
    """
    rows = rows.limit(0) if n_rows is not None and n_rows <= hot_rows else rows
    key_counts = rows.groupBy(xxhash64(*keys).alias("key_hash")).agg(
        F.count("*").alias("size")
    )
    return _select_hot_keys(key_counts, hot_rows)


def find_hot_keys_from_counts(
    key_counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> HotKeys:
    """Find hot keys like ``find_hot_keys``, using the precomputed row counts in ``count_col``."""
    return _select_hot_keys(
        key_counts.select(
            xxhash64(*keys).alias("key_hash"), col(count_col).alias("size")
        ),
        hot_rows,
    )


def _select_hot_keys(key_counts: DataFrame, hot_rows: int) -> HotKeys:
    n_buckets = ceil(col("size") / hot_rows).alias("slices")
    return HotKeys.of(
        key_counts.filter(col("size") > hot_rows).select("key_hash", n_buckets)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` table with few rows per key, salting the hot keys of ``rows``.

    Detecting hot keys costs an extra scan of ``rows``; pass ``hot`` if they are already known.
    """
    hot = hot or find_hot_keys(rows, keys)
    if not hot.count:
        return rows.join(lookup, list(keys), how)
    row_hash = F.hash(*rows.columns)
    salted = (
        hot.mark(rows, keys, row_hash)
        .withColumn("salt", pmod(row_hash, "slices"))
        .drop("slices")
    )
    replicated = hot.mark(lookup, keys, F.hash(*keys))
    replicated = replicated.withColumn(
        "salt", explode(sequence(lit(0), col("slices") - 1))
    ).drop("slices")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def semi_join(
    rows: DataFrame, keys: DataFrame, max_broadcast_ids: int = _MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the ``rows`` matching the materialized, distinct ``keys``. Small key sets are broadcast to avoid a shuffle."""
    if keys.count() > max_broadcast_ids:
        return lookup_join(rows, keys, keys.columns).select(rows.columns)
    return rows.join(broadcast(keys), keys.columns, "left_semi").select(rows.columns)


def skew_join(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame, hot_rows: int
) -> DataFrame:
    """Inner join two tables, salting keys that are hot on either side. ``key_counts`` comes from ``count_join_keys``."""
    bucket_counts = (
        ceil(col(f"n_{side}") / hot_rows).alias(f"{side}_parts")
        for side in ("left", "right")
    )
    splits = key_counts.filter(least("n_left", "n_right") > 0).select(
        xxhash64(key).alias("key_hash"), *bucket_counts
    )
    hot = HotKeys.of(splits.filter(greatest("left_parts", "right_parts") > 1))

    def add_salts(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        row_hash = F.hash(*rows.columns)
        other_salts = explode(sequence(lit(0), col(f"{other_side}_parts") - 1)).alias(
            f"{other_side}_salt"
        )
        salt = pmod(row_hash, f"{this_side}_parts").alias(f"{this_side}_salt")
        return hot.mark(rows, [key], row_hash).select(*rows.columns, salt, other_salts)

    # Force a sort-merge join: Spark's size estimates ignore the replication, so it could broadcast a large side.
    salt_cols = ["left_salt", "right_salt"]
    return (
        add_salts(left, "left", "right")
        .join(add_salts(right, "right", "left").hint("merge"), [key, *salt_cols])
        .drop(*salt_cols)
    )
