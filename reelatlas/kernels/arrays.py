"""Conversions between Arrow columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Vectors = pa.Array | pa.ChunkedArray
Rows = TypeVar("Rows", pa.Table, np.ndarray)

# Maximum number of entries in a task's temporary matrix.
MAX_MATRIX_ENTRIES = 1 << 22


def values(rows: pa.Table | pa.RecordBatch, col_name: str) -> np.ndarray:
    return rows[col_name].to_numpy(zero_copy_only=False)


def is_sparse(vectors: Vectors) -> bool:
    return pa.types.is_struct(vectors.type)


def infer_dimension(*columns: Vectors) -> int:
    """Return the smallest dimension that fits every vector in the given columns."""
    dim = 1
    for column in map(_combine_chunks, columns):
        if is_sparse(column):
            dim = max(
                dim, column.field("indices").flatten().to_numpy().max(initial=0) + 1
            )
        elif len(column):
            dim = max(dim, len(column[0]))
    return int(dim)


def to_matrix(vectors: Vectors, dim: int, dtype: type = np.float64) -> np.ndarray:
    """Convert sparse or dense vectors to a dense matrix with one row per vector."""
    vectors = _combine_chunks(vectors)
    if not is_sparse(vectors):
        return (
            vectors.flatten()
            .to_numpy()
            .reshape(len(vectors), dim)
            .astype(dtype, copy=False)
        )
    rows, indices, weights = sparse_entries(vectors)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[rows, indices] = weights
    return matrix


def sparse_entries(vectors: Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse vectors in COO format as (rows, indices, weights), in row-major order."""
    indices, weights = _combine_chunks(vectors).flatten()
    rows = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    return rows, indices.flatten().to_numpy(), weights.flatten().to_numpy()


def from_matrix(matrix: np.ndarray, sparse: bool = False) -> pa.Array:
    """Convert the rows of a matrix to sparse or dense vectors."""
    mask = matrix != 0 if sparse else np.ones(matrix.shape, bool)
    offsets = pa.array(np.r_[0, mask.sum(axis=1).cumsum()], pa.int32())
    weights = pa.ListArray.from_arrays(offsets, matrix[mask].astype(np.float64))
    if not sparse:
        return weights
    indices = pa.ListArray.from_arrays(offsets, mask.nonzero()[1].astype(np.int32))
    return pa.StructArray.from_arrays([indices, weights], ["indices", "weights"])


def iter_row_slices(rows: Rows, entries_per_row: int) -> Iterator[Rows]:
    """Slice ``rows`` so that each slice's matrix of ``entries_per_row`` columns fits in ``MAX_MATRIX_ENTRIES``."""
    slice_size = max(1, MAX_MATRIX_ENTRIES // max(1, entries_per_row))
    return (
        rows[start : start + slice_size] for start in range(0, len(rows), slice_size)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Combine a task's record batches into tables of about ``rows`` rows."""
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += len(batch)
        if num_buffered >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield pa.Table.from_batches(buffer)


def _combine_chunks(column: Vectors) -> pa.Array:
    if isinstance(column, pa.ChunkedArray):
        return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    return column
