"""Tests for map layout quality, reproducibility and metrics."""

from dataclasses import replace

import numpy as np
import pytest

from reelatlas.operators import points
from reelatlas.plans.charts import load_map_points
from reelatlas.sources.tables import read_table
from tests.odd_tables import write_tables
from tests.support import collect_matrix, collect_sorted_rows, slow_param


def test_alignment_reverses_reflection_and_translation(spark):
    schema = "film_id bigint, x double, y double"
    old_points = [(1, 0.0, 0.0), (2, 4.0, 1.0), (3, -1.0, 3.0)]
    new_map = spark.createDataFrame(
        [(film_id, y + 7, x - 2) for film_id, x, y in [*old_points, (4, 5.0, 6.0)]],
        schema,
    )
    aligned = collect_matrix(
        points.align_map(new_map, spark.createDataFrame(old_points, schema)),
        "x",
        "y",
        "moved",
    )
    assert np.allclose(
        aligned, [[0, 0, 0], [4, 1, 0], [-1, 3, 0], [5, 6, np.nan]], equal_nan=True
    )
    assert collect_sorted_rows(
        points.align_map(new_map, new_map.limit(0)), "film_id", "x", "y"
    ) == collect_sorted_rows(new_map)
