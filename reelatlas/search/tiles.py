"""Cogroup the queries and candidates of each cell into tiles of bounded size.

A large cell's candidates are split into blocks and its queries into shards. Each (shard, block) pair forms one tile, so
a skewed cell is distributed across the cluster without dropping any rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from reelatlas.kernels.packs import on_pack_pairs, pack_batches
from reelatlas.operators.grouping import HotKeys, count_join_keys
from reelatlas.session import run_concurrently, get_parallelism
from reelatlas.sources.scratch import materialize

Kernel = Callable[[pa.Table, pa.Table], pa.Table]

_MIN_TILE_PAIRS = 1 << 21
# Cells vary in cost, so run several tasks per slot to let the scheduler balance the load.
_WAVES_OF_CELLS = 2
_TILES_PER_PACK = 2


@dataclass(frozen=True)
class Sizes:
    """Size limits for splitting a search into tasks. They do not affect exact search results.

    Attributes:
        tile_rows: Maximum rows on each side of a tile. A pack (a serialized batch of rows) holds twice as many.
        tile_pairs: Maximum distance computations per tile.
        cell_rows: Target number of candidates per index cell.
        sample_rows: Sample size for fitting a cell's pivots.
        scan_pairs: Maximum pair count for which a brute-force scan is cheaper than building an index.
    """

    tile_rows: int = 1 << 15
    tile_pairs: int = 1 << 27
    cell_rows: int = 1024
    sample_rows: int = 4096
    scan_pairs: int = 1 << 30

    @property
    def pack_rows(self) -> int:
        return _TILES_PER_PACK * self.tile_rows

    def split(self, n_queries: int, n_candidates: int) -> tuple[int, int]:
        """Return the number of query shards and candidate blocks for a cell."""
        blocks = max(1, math.ceil(n_candidates / self.tile_rows))
        shards = max(
            n_queries / self.tile_rows,
            n_queries * n_candidates / blocks / self.tile_pairs,
        )
        return math.ceil(shards), blocks


def run_in_cells(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    sizes: Sizes,
) -> DataFrame:
    """Apply ``kernel``, pairing each query with every candidate in its ``cell`` exactly once."""
    n_queries = col("n_left")
    n_candidates = col("n_right")
    blocks = greatest(ceil(n_candidates / sizes.tile_rows), lit(1))
    shards = ceil(
        greatest(
            n_queries / sizes.tile_rows,
            n_queries / blocks * n_candidates / sizes.tile_pairs,
        )
    )
    return _run(
        *_with_tile_counts(queries, candidates, shards, blocks),
        kernel,
        schema,
        _WAVES_OF_CELLS,
    )


def run_in_one_block(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    sizes: Sizes,
) -> DataFrame:
    """Apply ``kernel``, pairing each query with one block of its ``cell``, which is enough to bound its search radius."""
    blocks = greatest(ceil(col("n_right") / sizes.tile_rows), lit(1))
    sides = _with_tile_counts(
        queries, candidates, ceil(col("n_left") / blocks / sizes.tile_rows), blocks
    )
    salted_columns = {
        "cell": struct("cell", pmod(xxhash64("id"), "blocks").alias("part")),
        "blocks": lit(1),
    }
    return _run(
        *(side.withColumns(salted_columns) for side in sides),
        kernel,
        schema,
        _WAVES_OF_CELLS,
    )


def run_in_one_cell(
    queries: DataFrame,
    candidates: DataFrame,
    counts: tuple[int, int],
    kernel: Kernel,
    schema: StructType | str,
    sizes: Sizes,
) -> DataFrame:
    """Apply ``kernel`` without an index. ``counts`` holds the row counts of both sides, one of which must be bounded."""
    shards, blocks = sizes.split(*counts)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    shards = max(1, shards, min(cores, math.prod(counts) // _MIN_TILE_PAIRS) // blocks)
    tile_columns = {"cell": lit(0), "shards": lit(shards), "blocks": lit(blocks)}
    return _run(
        queries.withColumns(tile_columns),
        candidates.withColumns(tile_columns),
        kernel,
        schema,
        waves=1,
    )


def run_in_packs(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    sizes: Sizes,
) -> DataFrame:
    """Batch consecutive rows into packs and apply ``kernel`` to every (query pack, candidate pack) pair.

    Use this for rows that would otherwise be replicated to many cells. Each row is written once and tasks read the
    packs from storage, so disk usage does not depend on the number of comparisons per row.
    """
    packs = run_concurrently(
        queries.sparkSession,
        *(partial(store_packs, rows, sizes) for rows in (queries, candidates)),
    )
    return run_on_stored_packs(*packs, kernel, schema)


def store_packs(
    rows: DataFrame, sizes: Sizes, prepare: Callable[[pa.Table], pa.Table] | None = None
) -> DataFrame:
    """Materialize consecutive ``rows`` as packs, applying ``prepare`` to each pack first."""
    # Coalesce first, because every task emits one partially filled pack.
    return store_packs_by_partition(
        rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism), sizes, prepare
    )


def store_packs_by_partition(
    rows: DataFrame, sizes: Sizes, prepare: Callable[[pa.Table], pa.Table] | None = None
) -> DataFrame:
    """Like ``store_packs``, but preserve partition boundaries."""
    packs = rows.mapInArrow(
        partial(pack_batches, rows=sizes.pack_rows, prepare=prepare), "pack binary"
    )
    return materialize(packs, rows_per_file=1)


def run_on_stored_packs(
    queries: DataFrame, candidates: DataFrame, kernel: Kernel, schema: StructType | str
) -> DataFrame:
    """Like ``run_in_packs``, but for inputs already materialized by ``store_packs``."""
    pairs = queries.toDF("queries").crossJoin(
        candidates.toDF("candidates").hint("shuffle_replicate_nl")
    )
    return pairs.mapInArrow(partial(on_pack_pairs, kernel=kernel), schema)


def _with_tile_counts(
    queries: DataFrame, candidates: DataFrame, shards: Column, blocks: Column
) -> list[DataFrame]:
    """Add each cell's ``shards`` and ``blocks`` counts to both sides, derived from ``count_join_keys``."""
    tile_counts = count_join_keys(queries, candidates, "cell").select(
        xxhash64("cell").alias("key_hash"),
        shards.alias("shards"),
        blocks.alias("blocks"),
    )
    hot_keys = HotKeys.of(tile_counts.filter(greatest("shards", "blocks") > 1))
    return [
        hot_keys.mark(side, ["cell"], F.hash("id")) for side in (queries, candidates)
    ]


def _run(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    schema: StructType | str,
    waves: int,
) -> DataFrame:
    n_partitions = waves * get_parallelism(queries.sparkSession)
    helper_columns = ["slot", "shard", "block"]

    def group_by_tile(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        replica_ids = F.slice(
            sequence(lit(0), f"{replica_col}s"), 1, col(f"{replica_col}s")
        )
        rows = rows.withColumn(salt_col, pmod(F.hash("id"), f"{salt_col}s")).withColumn(
            replica_col, explode(replica_ids)
        )
        # Assign a cell's tiles to consecutive partitions; hash partitioning would cause skew and leave cores idle.
        tile_id = (
            F.hash("cell").cast("bigint")
            + col("shard").cast("bigint") * col("blocks")
            + col("block")
        )
        rows = rows.withColumn(
            "slot", pmod(tile_id, lit(n_partitions)).cast("int")
        ).drop("shards", "blocks")
        return (
            rows.toDF(*rows.columns)
            .repartitionById(n_partitions, "slot")
            .groupBy("slot", "cell", "shard", "block")
        )

    def apply_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        return kernel(
            left.drop_columns(helper_columns).combine_chunks(),
            right.drop_columns(helper_columns).combine_chunks(),
        )

    return (
        group_by_tile(queries, "shard", "block")
        .cogroup(group_by_tile(candidates, "block", "shard"))
        .applyInArrow(apply_kernel, schema)
    )
