"""Distributed row numbering that avoids moving a whole table, or a whole key, into a single partition.

Rows are range-partitioned into sorted chunks. A row's number is its position within its chunk plus the row count of
all preceding chunks. The sort order must have no ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelatlas.functions.expressions import typed_literal
from reelatlas.operators.grouping import SortOrder
from reelatlas.sources.scratch import materialize

# The lower 33 bits of monotonically_increasing_id hold the row's offset within its partition.
_ROW_OFFSET_MASK = (1 << 33) - 1


def add_sorted_chunks(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``chunk`` and ``chunk_pos``, which together reproduce ``order``. Chunks are roughly equal in size."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return materialize(
        ordered.withColumns({"chunk": spark_partition_id(), "chunk_pos": row_offset})
    )


def add_row_number(
    rows: DataFrame, order: SortOrder, output_col: str = "row_idx"
) -> DataFrame:
    """Prepend a column of consecutive, 0-based row numbers."""
    chunks = add_sorted_chunks(rows, order)
    return chunks.select(
        (_chunk_offset(chunks, count("*")) + col("chunk_pos")).alias(output_col),
        *rows.columns,
    )


def add_running_total(
    rows: DataFrame, order: SortOrder, weight_col: str, output_col: str
) -> DataFrame:
    """Add a running total of the integer column ``weight_col``, excluding the current row."""
    chunks = add_sorted_chunks(rows, order)
    chunk_running_total = F.sum(weight_col).over(
        Window.partitionBy("chunk").orderBy("chunk_pos")
    ) - col(weight_col)
    return chunks.select(
        *rows.columns,
        (_chunk_offset(chunks, F.sum(weight_col)) + chunk_running_total).alias(
            output_col
        ),
    )


def _chunk_offset(chunks: DataFrame, agg_expr: Column) -> Column:
    chunk_totals = dict(chunks.groupBy("chunk").agg(agg_expr).collect())
    offsets = accumulate(
        (chunk_totals.get(chunk, 0) for chunk in range(max(chunk_totals, default=0))),
        initial=0,
    )
    return typed_literal(list(offsets), "array<bigint>")[col("chunk")]


def add_row_number_by_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add consecutive, 0-based row numbers within each non-null key."""
    chunks = add_sorted_chunks(rows, [*keys, *order])
    key_ranges = chunks.groupBy(*keys, "chunk").agg(
        count("*").alias("size"), F.min("chunk_pos").alias("first")
    )
    n_preceding = F.sum("size").over(Window.partitionBy(*keys).orderBy("chunk")) - col(
        "size"
    )
    offsets = key_ranges.select(
        *keys, "chunk", (n_preceding - col("first")).alias("shift")
    )
    row_number = col("chunk_pos") + col("shift")
    return chunks.join(offsets, [*keys, "chunk"]).select(
        *rows.columns, row_number.alias(output_col)
    )
