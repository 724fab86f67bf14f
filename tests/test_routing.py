"""Tests for peak memory usage when routing a tile of rows to child cells."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from reelatlas.kernels.arrays import from_matrix
from reelatlas.kernels.routing import to_children_in_reach, to_nearest_children


@pytest.mark.parametrize(
    "route",
    [partial(to_nearest_children, beam=1), to_children_in_reach],
    ids=["near", "reach"],
)
def test_routing_full_tile_stays_within_memory_limit(route):
    cell_ids = np.arange(1 << 15) % 256
    vectors = from_matrix(np.c_[cell_ids, cell_ids].astype(float))
    rows = pa.table(
        {"cell": 0 * cell_ids, "vector": vectors, "reach": np.full(len(cell_ids), 0.1)}
    )
    geometry_columns = dict.fromkeys(["vector", "low", "high"], vectors[:256])
    children = pa.table(
        {"id": cell_ids[:256], "radius": np.zeros(256), **geometry_columns}
    )
    tracemalloc.start()
    try:
        routed = route(rows, children)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert routed["cell"].to_pylist() == cell_ids.tolist()
    assert peak_bytes < 20e6
