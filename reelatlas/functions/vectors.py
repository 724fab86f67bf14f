"""Expressions on the ``vector`` column.

A sparse vector is ``struct<indices: array<int>, weights: array<double>>`` with ascending indices, and the
zero vector has two empty arrays. A dense vector is ``array<double>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelatlas.functions.expressions import bind_once


def array_sum(values: Column) -> Column:
    """Sum an array from left to right, so the floating-point result is deterministic."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_value_counts(values: Column) -> Column:
    """Return a (value, count) struct for each distinct value in an array, sorted by value."""

    def run_length_encode(sorted_values: Column) -> Column:
        def mark_run_end(value: Column, index: Column) -> Column:
            return when(~value.eqNullSafe(get(sorted_values, index + 1)), index)

        def encode_runs(ends: Column) -> Column:
            def encode_run(end: Column, i: Column) -> Column:
                return struct(
                    sorted_values[end],
                    (end - coalesce(get(ends, i - 1), lit(-1))).cast("bigint"),
                )

            return transform(ends, encode_run)

        return bind_once(
            array_compact(transform(sorted_values, mark_run_end)), encode_runs
        )

    return bind_once(sort_array(values), run_length_encode)


def has_terms() -> Column:
    """Return whether the sparse vector is non-zero."""
    return F.size("vector.indices") > 0


def sparse_vector_entries() -> Column:
    """Return the sparse vector as ``array<struct<term_idx, weight>>``."""
    return arrays_zip("vector.indices", "vector.weights").cast(
        "array<struct<term_idx:int,weight:double>>"
    )


def sparse_dense_dot(dense: Column) -> Column:
    """Return the dot product of the sparse vector and a dense vector."""
    return array_sum(
        zip_with(
            "vector.indices",
            "vector.weights",
            lambda index, weight: weight * dense[index],
        )
    )


def densify(size: int) -> Column:
    """Convert the sparse vector to a dense array of length ``size`` by filling the gaps between indices with zeros."""
    indices = col("vector.indices")
    zero = lit(0.0)
    gaps = zip_with(
        array_append(indices, size),
        array_prepend(indices, -1),
        lambda end, start: end - start - 1,
    )
    segments = zip_with(
        gaps,
        "vector.weights",
        lambda gap, weight: concat(array_repeat(zero, gap), array(weight)),
    )
    return F.slice(flatten(segments), 1, size)


def digest() -> Column:
    """Return a 128-bit hash of the vector, which is a much cheaper grouping or join key than the vector itself."""
    return struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )
