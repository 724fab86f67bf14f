"""Per-cell cover trees over unit vectors, and dual-tree traversal for finding similar pairs."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelatlas.kernels.arrays import to_matrix, values, infer_dimension
from reelatlas.kernels.islands import merge_components
from reelatlas.llm.words import span_coverage_mask

# Distances come from dot products and are imprecise near zero. Bounds allow for this; borderline pairs use the cosine.
DISTANCE_TOLERANCE = 1e-6


class CoverTree(NamedTuple):
    """An array-backed cover tree.

    Node ``i`` covers ``vectors[first[i]:last[i]]``, all within ``radius[i]`` of the first vector, which is its centre.
    Its children are nodes ``children[i]`` up to ``children[i + 1]``, and the first child has the same centre. Each vector
    represents a group of identical rows: ``weights`` holds the row count and ``vec_ids`` the minimum id.
    """

    vectors: np.ndarray
    points: np.ndarray
    vec_ids: np.ndarray
    weights: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, cell: pa.Table) -> CoverTree:
        """Build the tree for one cell.

        A node's children cover it with a radius of the next lower power of two, and their centres are separated by
        more than that radius.
        """
        vectors = to_matrix(cell["unit"], infer_dimension(cell["unit"]))
        distances = cosine_to_distance(vectors @ vectors.T)
        order = np.arange(len(cell))
        spans = [(0, len(cell))]
        radii = []
        child_offsets = []
        for start, end in spans:
            child_offsets.append(len(spans))
            remaining = order[start:end].copy()
            radii.append(
                distances[remaining[0], remaining].max() if len(remaining) > 1 else 0.0
            )
            if len(remaining) == 1:
                continue
            cover_radius = (
                2.0 ** (math.ceil(math.log2(radii[-1])) - 1)
                if radii[-1] > DISTANCE_TOLERANCE
                else -1.0
            )
            while len(remaining):
                covered = distances[remaining[0], remaining] <= cover_radius
                covered[0] = True
                members = remaining[covered]
                remaining = remaining[~covered]
                order[start : start + len(members)] = members
                spans.append((start, start + len(members)))
                start += len(members)
        metadata = (values(cell, name)[order] for name in ("point", "vec_id", "weight"))
        return cls(
            vectors[order],
            *metadata,
            *np.array(spans).T,
            np.array(radii),
            np.array([*child_offsets, len(spans)]),
        )

    @classmethod
    def load(cls, data: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(data)))

    def save(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    def below(self, node: int) -> np.ndarray:
        return np.arange(self.children[node], self.children[node + 1])

    def extent(self, nodes: np.ndarray) -> np.ndarray:
        """Return the radius of each node, or -1 for a leaf, which cannot be expanded."""
        return np.where(
            self.last[nodes] - self.first[nodes] > 1, self.radius[nodes], -1
        )

    def weight(self, nodes: np.ndarray) -> np.ndarray:
        prefix_sums = np.r_[0, np.cumsum(self.weights)]
        return prefix_sums[self.last[nodes]] - prefix_sums[self.first[nodes]]

    def spread(self, nodes: np.ndarray, amounts: np.ndarray) -> np.ndarray:
        """Return, for each vector, the sum of ``amounts`` over the ``nodes`` that cover it."""
        deltas = np.zeros(len(self.vectors) + 1, np.int64)
        np.add.at(deltas, self.first[nodes], amounts)
        np.add.at(deltas, self.last[nodes], -amounts)
        return np.cumsum(deltas[:-1])

    def chained(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices ``i`` for which one of ``nodes`` covers both vector ``i`` and vector ``i + 1``."""
        return np.flatnonzero(
            span_coverage_mask(
                len(self.vectors), self.first[nodes], self.last[nodes] - 1
            )
        )


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def find_similar_node_pairs(
    left_tree: CoverTree, right_tree: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return node pairs that together cover each vector pair with similarity of at least ``min_cosine`` exactly once.

    A node pair is pruned if the covering radii show that none of its vector pairs can match, and accepted if they show
    that all of them do. Otherwise the node with the larger radius is expanded.
    """
    max_distance = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    stack, matches = [(root, root)], []
    while stack:
        left_nodes, right_nodes = stack.pop()
        cosines = (
            left_tree.vectors[left_tree.first[left_nodes]]
            @ right_tree.vectors[right_tree.first[right_nodes]].T
        )
        prune_bounds = (
            left_tree.radius[left_nodes] + (max_distance + DISTANCE_TOLERANCE)
        )[:, None] + right_tree.radius[right_nodes]
        row, column = np.nonzero(
            np.square(prune_bounds, out=prune_bounds) >= 2 - 2 * cosines
        )
        left_nodes, right_nodes, cosines = (
            left_nodes[row],
            right_nodes[column],
            cosines[row, column],
        )

        left_extent = left_tree.extent(left_nodes)
        right_extent = right_tree.extent(right_nodes)
        both_leaves = np.maximum(left_extent, right_extent) < 0
        all_in_range = (
            cosine_to_distance(cosines)
            + left_tree.radius[left_nodes]
            + right_tree.radius[right_nodes]
            <= max_distance - DISTANCE_TOLERANCE
        )
        is_match = np.where(
            both_leaves,
            (cosines >= min_cosine)
            | ((left_tree is right_tree) & (left_nodes == right_nodes)),
            all_in_range,
        )
        matches.append(np.stack([left_nodes[is_match], right_nodes[is_match]]))

        undecided = ~is_match & ~both_leaves
        expand_left, expand_right = undecided & (
            left_extent >= right_extent
        ), undecided & (left_extent < right_extent)
        stack += [
            (left_tree.below(node), partners)
            for node, partners in _group_by_node(
                left_nodes[expand_left], right_nodes[expand_left]
            )
        ]
        stack += [
            (partners, right_tree.below(node))
            for node, partners in _group_by_node(
                right_nodes[expand_right], left_nodes[expand_right]
            )
        ]
    return tuple(np.concatenate(matches, axis=1))


def plant(cell: pa.Table) -> pa.Table:
    """Build a cell's cover tree and return it serialized in a single-row table."""
    return pa.table(
        {
            "cell": cell["cell"][:1],
            "tree": pa.array([CoverTree.build(cell).save()], pa.binary()),
        }
    )


def traverse(min_cosine: float, tile: pa.Table) -> pa.Table:
    """Compare the ``tree`` of each ``cell`` in a tile with the trees of its ``partners`` in that tile.

    Return one row per vector with matches: the number of matching rows (``reached``) and an edge to its component root.
    """
    trees = {
        cell: CoverTree.load(serialized.as_py())
        for cell, serialized in zip(tile["cell"].to_pylist(), tile["tree"])
    }
    offsets = dict(
        zip(trees, np.cumsum([0, *(len(tree.vectors) for tree in trees.values())]))
    )
    points, ids = np.concatenate(
        [(tree.points, tree.vec_ids) for tree in trees.values()], axis=1
    )
    roots = np.arange(len(ids))
    match_counts = np.zeros(len(ids), np.int64)

    for left, partners in zip(trees, tile["partners"].to_pylist()):
        for right in partners:
            left_tree = trees[left]
            right_tree = trees[right]
            left_offset = offsets[left]
            right_offset = offsets[right]
            left_nodes, right_nodes = find_similar_node_pairs(
                left_tree, right_tree, min_cosine
            )
            intra_node_src = np.r_[
                left_offset + left_tree.chained(left_nodes),
                right_offset + right_tree.chained(right_nodes),
            ]
            src = np.r_[left_offset + left_tree.first[left_nodes], intra_node_src]
            dst = np.r_[
                right_offset + right_tree.first[right_nodes], intra_node_src + 1
            ]
            roots = merge_components(roots, src, dst)
            match_counts[
                left_offset : left_offset + len(left_tree.vectors)
            ] += left_tree.spread(left_nodes, right_tree.weight(right_nodes))
            if left != right:
                match_counts[
                    right_offset : right_offset + len(right_tree.vectors)
                ] += right_tree.spread(right_nodes, left_tree.weight(left_nodes))
    return pa.table(
        {"point": points, "reached": match_counts, "src": ids, "dst": ids[roots]}
    ).filter(match_counts > 0)


def _group_by_node(
    nodes: np.ndarray, partners: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(nodes, kind="stable")
    unique_nodes, group_starts = np.unique(nodes[order], return_index=True)
    return zip(unique_nodes, np.split(partners[order], group_starts[1:]))
