"""Distance expressions for 2D map coordinates."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Distances and weights are compared at this precision so that floating-point noise cannot affect tie-breaking.
DECIMALS = 9


class Centroid(NamedTuple):
    """A cluster centroid in 2D map coordinates."""

    cluster: int
    x: float
    y: float


def round_for_comparison(value: Column | str) -> Column:
    """Round a value to the precision used for comparisons."""
    return F.round(value, DECIMALS)


def squared_distance_to(x: Column | float, y: Column | float) -> Column:
    """Return the squared Euclidean distance from the row's ``x`` and ``y`` to the given point."""
    dx, dy = col("x") - x, col("y") - y
    return dx * dx + dy * dy


def distances_to_centroids(centres: Sequence[Centroid]) -> Column:
    """Return an array of rounded distances from the row's ``x`` and ``y`` to each centroid.

    Builds one expression per centroid because higher-order functions do not support codegen. Uses ``rint`` to stay in
    floating point, as ``round`` would convert to BigDecimal.
    """
    distance_exprs = (
        f"rint(sqrt(pow(x - {centroid.x!r}D, 2) + pow(y - {centroid.y!r}D, 2)) * 1e{DECIMALS}) / 1e{DECIMALS}"
        for centroid in centres
    )
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")
