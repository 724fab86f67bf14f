"""Connected components of the edges within one partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reelatlas.kernels.arrays import rebatch, values


def local_roots(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    """For each batch of about ``max_edges`` edges, map every node to the lowest-priority node in its component."""
    for edges in rebatch(batches, max_edges):
        endpoints = np.r_[values(edges, "src"), values(edges, "dst")]
        priorities = np.r_[values(edges, "src_priority"), values(edges, "dst_priority")]
        ids, first_idx, node_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        order = np.argsort(priorities[first_idx], kind="stable")
        ids = ids[order]
        priorities = priorities[first_idx][order]
        src, dst = np.split(np.argsort(order)[node_idx], 2)
        root = merge_components(np.arange(len(ids)), src, dst)
        yield pa.record_batch(
            {"id": ids, "root": ids[root], "priority": priorities[root]}
        )


def merge_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union the components in ``root`` along the given edges and return each node's smallest connected node index."""
    root = root.copy()
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
