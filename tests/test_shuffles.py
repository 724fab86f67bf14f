"""Check that iterative jobs shuffle wide or large datasets once, and only small ones afterwards."""

import numpy as np
import pyarrow as pa
import pytest

from reelatlas.kernels.arrays import from_matrix
from reelatlas.sources.scratch import materialize
from reelatlas.sources.workspace import Workspace


def make_complete_graph(spark, n):
    edges_df = (
        spark.range(n * n)
        .selectExpr(f"id div {n} AS src", f"id % {n} AS dst")
        .filter("src != dst")
    )
    return materialize(edges_df.selectExpr("*", "abs(sin(src * dst + 1)) AS weight"))


def make_long_vectors(spark, n):
    matrix = np.random.default_rng(0).random((n, 200))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return materialize(
        spark.createDataFrame(
            pa.table({"film_id": np.arange(n), "vector": from_matrix(matrix, True)})
        )
    )


def test_stored_ids_compress_to_under_four_bytes_each(spark):
    ids_df = spark.range(0, 100_000, 1, 1).selectExpr(
        "pmod(xxhash64(id), 1000000) AS dst"
    )
    for stored_df in (materialize(ids_df), Workspace(spark).publish("ids", ids_df)):
        assert stored_df.selectExpr("max(_metadata.file_size)").first()[0] < 4 * 100_000
