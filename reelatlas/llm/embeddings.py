"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

The upper tree levels are DataFrames: an oversized cell is split around centroids sampled from its vectors, and
candidate cell pairs are expanded to child pairs with joins and pruned by covering radius. Each leaf cell holds a cover
tree whose radius halves at each level. Neighbouring cells are shuffled together in bundles, and each task continues
the traversal for the remaining candidate pairs between two bundles.

Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor", 2006; Curtin et al., "Tree-independent dual-tree
algorithms", 2013.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    floor,
    forall,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    sqrt,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelatlas.functions.expressions import with_pushdown_barrier, bind_once
from reelatlas.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    cosine_to_distance,
    plant,
    traverse,
)
from reelatlas.llm.frames import map_groups, stored_step
from reelatlas.operators.components import label_components
from reelatlas.operators.grouping import (
    find_hot_keys_from_counts,
    lookup_join,
    top_n_per_key,
)
from reelatlas.operators.numbering import add_row_number
from reelatlas.sources.scratch import delete_materialized, materialize
from reelatlas.sources.tables import require_columns

_MAX_CHILDREN = 16
_UNIT_SPHERE_DIAMETER = 2.0


@stored_step
def find_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    cell_size: int = 2048,
    bundle_cells: int = 8,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and cosine similarity >= ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id``
    (minimum id in the connected component) and ``kept``. A row has no links if its id or label is null, or its vector
    is null, zero or has a null or non-finite element. Vectors of different dimensions are not compared. Duplicate rows
    link to each other, and rows that share an id belong to the same component. Each task holds two bundles of
    ``bundle_cells`` cells, with at most ``cell_size`` distinct vectors per cell; neither setting affects the result.
    """
    require_columns(embeddings, ["vec_id", "embedding", "label"], "embeddings")
    rows = embeddings.select(col("vec_id").cast("bigint"), "label", "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    is_valid = coalesce(is_valid & exists("embedding", lambda x: x != 0), lit(False))

    distinct_vectors = rows.filter(is_valid).groupBy("label", "embedding")
    distinct_vectors = distinct_vectors.agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("weight")
    )
    distinct_vectors = materialize(
        distinct_vectors.withColumn("point", monotonically_increasing_id())
    )
    points, cells, pairs = build_candidate_cell_pairs(
        distinct_vectors, float(cosine_to_distance(min_cosine)), cell_size
    )

    trees = materialize(map_groups(points, ["cell"], plant, "cell bigint, tree binary"))
    tiles = assign_cells_to_tiles(cells, pairs, bundle_cells).join(
        trees.hint("merge"), "cell"
    )
    schema = "point bigint, reached bigint, src bigint, dst bigint"
    matches = materialize(
        map_groups(tiles, ["low", "high"], partial(traverse, min_cosine), schema)
    )

    link_counts = matches.groupBy("point").agg((F.sum("reached") - 1).alias("n_links"))
    vector_stats = distinct_vectors.join(link_counts, "point").select(
        "label", "embedding", "n_links", col("vec_id").alias("dst")
    )
    hot_keys = find_hot_keys_from_counts(
        distinct_vectors, ["label", "embedding"], "weight"
    )
    linked = lookup_join(
        rows.filter(is_valid), vector_stats, ["label", "embedding"], hot=hot_keys
    )
    linked = materialize(linked.select("vec_id", "n_links", "dst"))

    edges = (
        matches.select("src", "dst")
        .union(linked.select("vec_id", "dst"))
        .filter(col("src") != col("dst"))
    )
    row_link_counts = linked.drop("dst").union(
        rows.filter(~is_valid).select("vec_id", lit(0))
    )
    labelled = row_link_counts.join(
        label_components(edges).withColumnRenamed("id", "vec_id"), "vec_id", "left"
    )
    component_id = coalesce("component_id", "vec_id")
    return labelled.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(col("vec_id"))}
    )


def build_candidate_cell_pairs(
    distinct_vectors: DataFrame, max_distance: float, cell_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the vectors with their leaf ``cell``, the leaf cells, and the cell pairs that may contain a match.

    Each cell's ``route`` is its path from the root. Pairs are ordered so that ``left`` <= ``right``.
    """
    points = distinct_vectors.select(
        "point",
        "vec_id",
        "weight",
        with_pushdown_barrier(
            _l2_normalize(col("embedding").cast("array<double>"))
        ).alias("unit"),
        xxhash64("label", size("embedding")).alias("cell"),
        lit(_UNIT_SPHERE_DIAMETER).alias("gap"),
    )
    cells = materialize(
        points.groupBy("cell").agg(
            F.count("*").alias("size"), array("cell").alias("route")
        )
    )
    pairs = cells.select(col("cell").alias("left"), col("cell").alias("right"))
    for level in count():
        if cells.filter(col("size") > cell_size).isEmpty():
            return points, cells, pairs
        previous_tables = (points, cells, pairs)
        parent_paths = cells.select(col("cell").alias("parent"), "route")
        points = materialize(_split_oversized_cells(points, cells, level, cell_size))
        cells = points.groupBy("parent", "cell").agg(
            min_by("unit", "gap").alias("centre"),
            greatest(F.max("gap"), lit(0.0)).alias("radius"),
            F.count("*").alias("size"),
        )
        cells = materialize(
            cells.join(parent_paths, "parent").withColumn(
                "route", array_append("route", col("cell"))
            )
        )
        pairs = materialize(_expand_to_child_pairs(pairs, cells, max_distance))
        delete_materialized(*previous_tables)


def assign_cells_to_tiles(
    cells: DataFrame, pairs: DataFrame, bundle_cells: int
) -> DataFrame:
    """Return one row per ``cell`` needed by each tile (bundle pair ``low``, ``high``), with its ``partners`` there.

    This shuffles each tree once per partner bundle rather than once per partner cell. Each pair is listed under its
    left cell.
    """
    numbered = add_row_number(cells.select("route", "cell"), ["route"], "place")
    bundles = materialize(
        numbered.select("cell", floor(col("place") / bundle_cells).alias("bundle"))
    )
    for side in ("left", "right"):
        pairs = pairs.join(bundles.toDF(side, f"{side}_bundle"), side)
    endpoints = pairs.select(
        least("left_bundle", "right_bundle").alias("low"),
        greatest("left_bundle", "right_bundle").alias("high"),
        stack(lit(2), "left", "right", "right").alias("cell", "partner"),
    )
    return endpoints.groupBy("low", "high", "cell").agg(
        collect_list("partner").alias("partners")
    )


def _split_oversized_cells(
    points: DataFrame, cells: DataFrame, level: int, cell_size: int
) -> DataFrame:
    """Assign each vector in an oversized cell to the nearest centre sampled from it. A centre's own ``gap`` is -1."""
    sampled = top_n_per_key(
        points, ["cell"], [xxhash64("unit", lit(level)), "point"], _MAX_CHILDREN
    )
    sampled = sampled.join(
        cells.filter(col("size") > cell_size).select("cell", "size"), "cell"
    )
    centres = sampled.filter(col("rank") <= ceil(2 * col("size") / cell_size)).groupBy(
        "cell"
    )
    centres = centres.agg(collect_list(struct("point", "unit")).alias("centres"))
    joined = lookup_join(
        points,
        centres,
        ["cell"],
        "left",
        find_hot_keys_from_counts(cells, ["cell"], "size"),
    )

    def build_assignment(centre: Column) -> Column:
        distance = when(centre.point == col("point"), -1.0).otherwise(
            _distance(centre.unit, col("unit"))
        )
        return struct(
            distance.alias("gap"),
            xxhash64(centre.point, lit(level), "cell").alias("cell"),
        )

    assignment = coalesce(
        array_min(transform("centres", build_assignment)), struct("gap", "cell")
    )
    return joined.select(
        "point",
        "vec_id",
        "weight",
        "unit",
        col("cell").alias("parent"),
        inline(array(assignment)),
    )


def _expand_to_child_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Expand ``pairs`` to the child cell pairs whose bounding balls are within ``max_distance`` of each other."""
    for side in ("left", "right"):
        child = struct("cell", "centre", "radius").alias(f"{side}_child")
        pairs = pairs.join(cells.select(col("parent").alias(side), child), side)
    left = col("left_child")
    right = col("right_child")
    is_canonical_pair = (col("left") != col("right")) | (left.cell <= right.cell)
    is_in_range = (
        _distance(left.centre, right.centre) - left.radius - right.radius
        <= max_distance + DISTANCE_TOLERANCE
    )
    return pairs.filter(is_canonical_pair & is_in_range).select(
        least(left.cell, right.cell).alias("left"),
        greatest(left.cell, right.cell).alias("right"),
    )


def _l2_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x, sqrt)


def _distance(left: Column, right: Column) -> Column:
    return _l2_norm(zip_with(left, right, lambda a, b: a - b))


def _l2_normalize(vector: Column) -> Column:
    """Scale to unit length, dividing by the largest absolute element first to avoid overflow and underflow."""

    def divide_by_scalar(elements: Column, divisor: Column) -> Column:
        return bind_once(
            divisor, lambda scalar: transform(elements, lambda x: x / scalar)
        )

    scaled = divide_by_scalar(vector, array_max(transform(vector, lambda x: F.abs(x))))
    return bind_once(
        scaled, lambda elements: divide_by_scalar(elements, _l2_norm(elements))
    )
