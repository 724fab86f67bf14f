"""Operations on map positions: validation, neighbour search, placing new films and aligning two maps."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    covar_pop,
    get,
    hypot,
    size,
    sort_array,
    struct,
    when,
)

from reelatlas.functions.cleaning import is_finite
from reelatlas.functions.vectors import array_sum
from reelatlas.operators.graph import to_search_schema
from reelatlas.search import Search, nearest


def get_valid_points(embeddings: DataFrame) -> DataFrame:
    """Return ``film_id``, ``x`` and ``y`` for rows whose ``embedding`` starts with two finite numbers."""
    return (
        _with_coordinates(embeddings)
        .filter(_has_finite_coordinates())
        .select("film_id", "x", "y")
    )


def get_invalid_points(embeddings: DataFrame) -> DataFrame:
    """Return the rows that ``get_valid_points`` rejects, with the rejection ``reason``."""
    reason = (
        when(col("embedding").isNull(), "no_embedding")
        .when(size("embedding") < 2, "too_short")
        .when(col("x").isNull() | col("y").isNull(), "null_coordinate")
        .otherwise("not_finite")
    )
    return (
        _with_coordinates(embeddings)
        .filter(~_has_finite_coordinates())
        .select("film_id", "embedding", reason.alias("reason"))
    )


def to_search_rows(points: DataFrame, *extra_cols: Column) -> DataFrame:
    """Convert points to the input schema of the neighbour search."""
    return points.select(
        col("film_id").alias("id"), array("x", "y").alias("vector"), *extra_cols
    )


def place_by_text_neighbours(
    unmapped: DataFrame, mapped: DataFrame, k: int, search: Search = nearest
) -> DataFrame:
    """Place each unmapped film at the mean position of the ``k`` mapped films with the nearest vectors."""
    position = struct("x", "y").alias("payload")
    matches = search(to_search_schema(unmapped), to_search_schema(mapped, position), k)
    sorted_neighbours = sort_array(
        collect_list(struct("neighbour_rank", "dst", "distance", "dst_payload.*"))
    )
    neighbours = col("near")
    return (
        matches.groupBy(col("src").alias("film_id"))
        .agg(sorted_neighbours.alias("near"))
        .select(
            "film_id",
            *(
                (array_sum(neighbours[axis]) / size(neighbours)).alias(axis)
                for axis in "xy"
            ),
            neighbours[0]["dst"].alias("nearest_id"),
            neighbours[0]["distance"].alias("nearest_distance"),
        )
    )


def align_map(new_map: DataFrame, old_map: DataFrame) -> DataFrame:
    """Rotate or reflect, then translate, the materialized ``new_map`` to best match the positions in ``old_map``.

    This is the orthogonal Procrustes problem; its solution needs only the two means and a 2 x 2 covariance matrix.
    """
    raw_axes = ["raw_x", "raw_y"]
    old_axes = ["old_x", "old_y"]
    joined = new_map.toDF("film_id", *raw_axes).join(
        old_map.toDF("film_id", *old_axes), "film_id", "left"
    )
    covariances = [
        covar_pop(raw_axis, old_axis) for raw_axis in raw_axes for old_axis in old_axes
    ]
    moments = (
        joined.dropna(subset=old_axes)
        .agg(*map(avg, raw_axes + old_axes), *covariances)
        .first()
    )

    rotation, translation = np.eye(2), np.zeros(2)
    if moments[0] is not None:
        u, _, vt = np.linalg.svd(np.reshape(moments[4:], (2, 2)))
        rotation = u @ vt
        translation = moments[2:4] - moments[:2] @ rotation
    x, y = (
        col("raw_x") * x_coef + col("raw_y") * y_coef + offset
        for (x_coef, y_coef), offset in zip(rotation.T.tolist(), translation.tolist())
    )
    aligned = joined.select("film_id", *old_axes, *raw_axes, x.alias("x"), y.alias("y"))
    return aligned.withColumn(
        "moved", hypot(col("x") - col("old_x"), col("y") - col("old_y"))
    )


def _with_coordinates(embeddings: DataFrame) -> DataFrame:
    return embeddings.withColumns(
        {
            axis: get("embedding", index).cast("double")
            for index, axis in enumerate("xy")
        }
    )


def _has_finite_coordinates() -> Column:
    return is_finite(col("x")) & is_finite(col("y"))
