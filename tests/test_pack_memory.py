"""Tests for a task's peak memory usage when searching a full pack."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelatlas.kernels.distances import locate_nearest
from reelatlas.kernels.packs import on_pack_pairs, pack_batches
from reelatlas.search import Sizes


def make_full_pack():
    ids = np.arange(Sizes().pack_rows)
    rng = np.random.default_rng(0)
    terms, weights = 20 * np.arange(25) + rng.integers(
        20, size=(len(ids), 25)
    ), rng.random((len(ids), 25))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    offsets = pa.array(25 * np.arange(len(ids) + 1), pa.int32())
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values.ravel())
        for values in (terms.astype(np.int32), weights)
    ]
    vectors = pa.StructArray.from_arrays(list_arrays, ["indices", "weights"])
    return pa.table(
        {"id": ids, "vector": vectors, "group": ids, "tie": 0.0 * ids, "cell": ids % 64}
    )


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_calibration_does_not_densify_entire_pack():
    pack = make_full_pack()
    queries = (
        pack.take([5, 60_000])
        .drop_columns("group")
        .append_column("group", pa.array([-1, -1]))
    )
    hits, peak_bytes = measure_peak_memory(lambda: locate_nearest(queries, pack, 1))
    assert hits.sort_by("distance")["dst_payload"][:2].to_pylist() == [5, 60_000 % 64]
    assert peak_bytes < 40e6


def test_pack_pair_deserialization_is_zero_copy():
    table = make_full_pack()
    (packed,) = pack_batches(table.to_batches(), len(table))
    pair = pa.record_batch({"queries": packed["pack"], "candidates": packed["pack"]})
    unpacked, peak_bytes = measure_peak_memory(
        lambda: list(on_pack_pairs([pair], lambda _, candidates: candidates))
    )
    assert pa.Table.from_batches(unpacked) == table and peak_bytes < 1e6
