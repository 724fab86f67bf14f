"""A tree index that partitions vectors into cells by proximity.

Oversized cells are split level by level around pivots fitted on a sample. Each level is a table and each step is a
Spark job, so the tree can have any number of cells. Four levels hold about 10^12 rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from reelatlas.errors import ReelAtlasError
from reelatlas.functions.ordering import deterministic_uniform
from reelatlas.kernels.arrays import values
from reelatlas.kernels.routing import (
    MAX_CHILDREN,
    fit_pivots,
    route_batches,
    route_through_levels,
    order_cells_by_similarity,
    to_children_in_reach,
    to_nearest_children,
    with_nearest_leaves,
)
from reelatlas.search.tiles import (
    Kernel,
    Sizes,
    run_in_cells,
    store_packs,
    store_packs_by_partition,
)
from reelatlas.sources.scratch import delete_materialized, materialize

MAX_PROBED_LEAVES = 1 << 15

# A cell is split again if it exceeds the target row count by this factor.
_OVERSIZE_FACTOR = 6
_MIN_ROWS_PER_PIVOT = 16
# Leave headroom so that slightly uneven partitions still fit in one pack each.
_PACK_FILL_RATIO = 0.98
# Cell IDs fit in 64 bits up to this depth.
_MAX_LEVELS = 7
# Columns added by routing: the squared distance to the cell, and that cell's rank among those the row was routed to.
_ROUTING_COLUMNS = ("gap", "rank")


def get_dense_dimension(rows: DataFrame) -> int | None:
    """Return the dimension of dense vectors, or ``None`` for sparse vectors."""
    if not isinstance(rows.schema["vector"].dataType, ArrayType):
        return None
    return rows.select(size("vector")).first()[0]


@dataclass(frozen=True)
class CellTree:
    """A hierarchical vector index. ``members`` holds the indexed rows with their leaf ``cell``.

    Sparse rows are large, so while the pivots fit in task memory they are routed on read, not materialized per level.

    Each table in ``levels`` has one row per cell: its ``id``, parent ``cell``, pivot ``vector`` and ``size``, the
    ``sole_group`` if all members share one, and for dense vectors the ``radius`` around the pivot and the bounding box
    corners ``low`` and ``high``. ``top`` is an in-memory copy of the first level, with at most ``MAX_CHILDREN`` rows.
    """

    members: DataFrame
    levels: list[DataFrame]
    top: pa.Table
    sizes: Sizes

    @classmethod
    def build(cls, rows: DataFrame, n_rows: int, sizes: Sizes) -> CellTree:
        """Index ``n_rows`` materialized rows with ``id``, ``vector`` and ``group`` columns.

        Vectors that the pivots cannot separate stay in one large leaf, which is split into tiles at search time.
        """
        fan_out = max(2, sizes.sample_rows // _MIN_ROWS_PER_PIVOT)
        max_depth = min(
            _MAX_LEVELS,
            1 + math.ceil(math.log(max(2, n_rows / sizes.cell_rows), fan_out)),
        )
        members = _assign_root_cell(rows)
        levels = []
        max_cell_size = n_rows
        dense_dim = get_dense_dimension(rows)
        checkpoint, pivot_tables = members, []
        while not levels or (
            max_cell_size > _OVERSIZE_FACTOR * sizes.cell_rows
            and len(levels) < max_depth
        ):
            pivots = materialize(
                _sample_pivots(
                    checkpoint, pivot_tables, max_cell_size, len(levels), sizes
                )
            )
            if not dense_dim and (not levels or pivots.count() <= MAX_PROBED_LEAVES):
                pivot_tables = [*pivot_tables, pivots.toArrow().combine_chunks()]
                members = _route_through_levels(checkpoint, pivot_tables, sizes)
            else:
                route = partial(to_nearest_children, beam=1)
                routed = _route_one_level(
                    members.drop(*_ROUTING_COLUMNS),
                    pivots if levels else pivots.toArrow(),
                    route,
                    sizes,
                )
                members = materialize(routed)
                delete_materialized(checkpoint)
                checkpoint, pivot_tables = members, []
            levels.append(materialize(_summarize_cells(members, pivots, dense_dim)))
            delete_materialized(pivots)
            if len(levels) == 1:
                top = levels[0].toArrow()
                max_cell_size = max(top["size"].to_pylist(), default=0)
            else:
                max_cell_size = levels[-1].agg(F.max("size")).first()[0]
        return cls(members.drop(*_ROUTING_COLUMNS), levels, top, sizes)

    def home_cells(self, queries: DataFrame, min_size: int) -> DataFrame:
        """Route each query to one nearby leaf with at least ``min_size`` members."""
        rows = _assign_root_cell(queries)
        filtered_levels = (
            level.filter(col("size") >= min_size) for level in self.levels[1:]
        )
        for level in (
            self.top.filter(values(self.top, "size") >= min_size),
            *filtered_levels,
        ):
            rows = materialize(
                _route_one_level(
                    rows, level, partial(to_nearest_children, beam=1), self.sizes
                ).drop(*_ROUTING_COLUMNS)
            )
        return rows

    def cells_in_reach(self, queries: DataFrame) -> DataFrame:
        """Route each dense query to every leaf that may contain a member within its search radius (``reach``)."""
        rows = _assign_root_cell(queries)
        for level in (self.top, *self.levels[1:]):
            rows = materialize(
                _route_one_level(rows, level, to_children_in_reach, self.sizes).drop(
                    *_ROUTING_COLUMNS
                )
            )
        return rows

    def likely_cells(self, queries: DataFrame, beam: int) -> DataFrame:
        """Return the same rows as ``probes``, materialized as packs."""
        return store_packs(
            queries,
            self.sizes,
            partial(with_nearest_leaves, leaves=self._leaves, beam=beam),
        )

    def probes(self, queries: DataFrame, beam: int) -> DataFrame:
        """Add a ``cells`` column listing each query's ``beam`` nearest leaves by pivot distance, nearest first.

        Every task holds all leaf pivots in memory, so the tree may have at most ``MAX_PROBED_LEAVES`` leaves.
        """
        kernel = partial(with_nearest_leaves, beam=beam)
        route = partial(
            route_batches,
            kernel=kernel,
            children=self._leaves,
            rows=self.sizes.tile_rows,
        )
        return queries.mapInArrow(
            route, queries.schema.toNullable().add("cells", ArrayType(LongType()))
        )

    def packed_members(self) -> DataFrame:
        """Materialize the members as packs, co-locating similar leaves so that each query probes few packs."""
        leaf_ids, leaf_sizes = (values(self._leaves, name) for name in ("id", "size"))
        top_ranks = np.zeros(MAX_CHILDREN, int)
        top_ranks[order_cells_by_similarity(self.top)] = np.arange(len(self.top))
        order = np.lexsort(
            (leaf_ids, top_ranks[leaf_ids // MAX_CHILDREN ** (len(self.levels) - 1)])
        )
        leaf_offsets = pa.table(
            {
                "cell": leaf_ids[order],
                "size": leaf_sizes[order],
                "end": leaf_sizes[order].cumsum(),
            }
        )
        with_offsets = self.members.join(
            broadcast(self.members.sparkSession.createDataFrame(leaf_offsets)),
            "cell",
            "left",
        )

        # Spread an oversized leaf across as many partitions as its row count requires.
        row_offset = coalesce(col("end") - 1 - pmod(xxhash64("id"), "size"), lit(0))
        n_partitions = math.ceil(
            leaf_sizes.sum() / (_PACK_FILL_RATIO * self.sizes.pack_rows)
        )
        partitioned = with_offsets.repartitionById(
            n_partitions,
            (row_offset * n_partitions / int(leaf_sizes.sum())).cast("int"),
        )
        return store_packs_by_partition(
            partitioned.select(self.members.columns), self.sizes
        )

    @cached_property
    def _leaves(self) -> pa.Table:
        leaves = (
            self.top
            if len(self.levels) == 1
            else self.levels[-1].limit(MAX_PROBED_LEAVES + 1).toArrow()
        )
        if len(leaves) > MAX_PROBED_LEAVES:
            raise ReelAtlasError(f"at most {MAX_PROBED_LEAVES} leaves can be probed")
        return leaves.select(["id", "vector", "size", "sole_group"]).combine_chunks()


def _assign_root_cell(rows: DataFrame) -> DataFrame:
    return rows.withColumn("cell", lit(0).cast("bigint"))


def _route_one_level(
    rows: DataFrame, children: DataFrame | pa.Table, kernel: Kernel, sizes: Sizes
) -> DataFrame:
    """Route rows down one level. The root's children are in memory, so that level needs no shuffle."""
    schema = rows.withColumns({"gap": lit(0.0), "rank": lit(0)}).schema
    if isinstance(children, DataFrame):
        return run_in_cells(rows, children, kernel, schema, sizes)
    route = partial(
        route_batches,
        kernel=kernel,
        children=children.combine_chunks(),
        rows=sizes.tile_rows,
    )
    return rows.mapInArrow(route, schema)


def _route_through_levels(
    rows: DataFrame, levels: list[pa.Table], sizes: Sizes
) -> DataFrame:
    """Route rows through the in-memory pivot tables in ``levels``."""
    rows = rows.drop(*_ROUTING_COLUMNS)
    schema = rows.withColumns({"gap": lit(0.0), "rank": lit(0)}).schema
    route = partial(route_through_levels, levels=levels, rows=sizes.tile_rows)
    return rows.mapInArrow(route, schema) if levels else rows


def _sample_pivots(
    rows: DataFrame,
    pivot_tables: list[pa.Table],
    max_cell_size: int,
    level: int,
    sizes: Sizes,
) -> DataFrame:
    """Route a sample of ``rows`` through ``pivot_tables`` and fit pivots for each resulting cell.

    All cells are sampled at the same rate, so their children are roughly equal in size.
    """
    sample_rate = min(1.0, sizes.sample_rows / max(1, max_cell_size))
    rows_per_pivot = max(_MIN_ROWS_PER_PIVOT, sizes.cell_rows * sample_rate)
    with_random = rows.select(
        "cell",
        "id",
        "vector",
        deterministic_uniform(f"level {level}", "id").alias("draw"),
    )
    schema = with_random.drop("draw").schema.toNullable()
    sample_by_cell = _route_through_levels(
        with_random.filter(col("draw") < sample_rate), pivot_tables, sizes
    ).groupBy("cell")
    return sample_by_cell.applyInArrow(
        lambda cell_sample: fit_pivots(cell_sample, rows_per_pivot), schema
    )


def _summarize_cells(
    members: DataFrame, pivots: DataFrame, dense_dim: int | None
) -> DataFrame:
    agg_exprs = [
        count("*").alias("size"),
        when(F.min("group") == F.max("group"), F.min("group")).alias("sole_group"),
    ]
    if dense_dim:
        coordinates = [col("vector")[axis] for axis in range(dense_dim)]
        agg_exprs += [
            array(*map(F.min, coordinates)).alias("low"),
            array(*map(F.max, coordinates)).alias("high"),
        ]
    agg_exprs.append(sqrt(F.max("gap")).alias("radius"))
    cells = (
        members.groupBy(col("cell").alias("id"))
        .agg(*agg_exprs)
        .join(pivots.drop("cell"), "id", "left")
    )
    # A cell too small to be sampled has one child and no pivot. With a single child, any placeholder vector works.
    placeholder = (
        col("low")
        if dense_dim
        else struct(array().alias("indices"), array().alias("weights"))
    )
    radius = when(col("vector").isNull(), math.inf).otherwise(col("radius"))
    parent_id = expr(f"id div {MAX_CHILDREN}")
    return cells.withColumns(
        {"cell": parent_id, "vector": coalesce("vector", placeholder), "radius": radius}
    )
