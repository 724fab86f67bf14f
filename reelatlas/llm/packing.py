"""Pack examples into training sequences under multiple constraints using vector bin packing.

Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelatlas.errors import ReelAtlasError
from reelatlas.kernels.arrays import concat_ranges, values
from reelatlas.llm.frames import (
    column,
    map_groups,
    unwrap_row,
    broadcast_lazy,
    stored_step,
    make_text_udf,
    wrap_row,
)
from reelatlas.llm.tokens import Encoder
from reelatlas.llm.words import to_list_array, to_struct_array
from reelatlas.operators.numbering import add_row_number, add_running_total
from reelatlas.sources.scratch import materialize
from reelatlas.sources.tables import require_columns

_TOLERATED_WASTE, _SCARCITY_POWER = 0.01, 8
_CHUNKS_SCHEMA = "array<struct<start: bigint, length: bigint, loss_tokens: bigint, doc_tokens: bigint, ids: binary>>"


class SequenceLimits(NamedTuple):
    """Per-sequence limits on tokens, examples, and tokens that contribute to the loss."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into the fewest chunks that each fit ``limits``.

    For instruction data, ``prompt`` names a column whose tokens are prepended and masked from the loss. Each chunk has
    ``doc_id``, ``start``, ``length``, ``loss_tokens``, ``doc_tokens`` and ``ids`` (little-endian uint32). Every row
    produces chunks, even if its id is null or duplicated; null or empty text encodes to just ``end_id``.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    encoder = broadcast_lazy(
        docs.sparkSession,
        partial(Encoder, Path(tokenizer_file).read_text(encoding="utf-8")),
    )
    chunk_udf = make_text_udf(
        partial(_encode_chunks, encoder, end_id, limits), _CHUNKS_SCHEMA
    )
    return docs.select(
        "doc_id", inline(chunk_udf("text", *([column(prompt)] if prompt else [])))
    )


@stored_step
def pack_examples(
    examples: DataFrame,
    keys: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 4096,
) -> DataFrame:
    """Assign each example (``length``, ``loss_tokens``) a ``sequence_id``, and a ``segment`` and ``offset`` within it.

    Examples are ordered by a hash of ``keys`` and split into fixed-size pools of ``pool_size``, which are packed
    independently, so the result does not depend on partitioning. Sequence ids start at 0 and offsets are contiguous.
    Duplicate rows are each packed. Null sizes count as 0; an example whose size is negative or exceeds a limit on its
    own raises an error.
    """
    require_columns(examples, [*keys, "length", "loss_tokens"], "examples")
    size_columns = [
        coalesce(name, lit(0)).cast("bigint").alias(name)
        for name in ("length", "loss_tokens")
    ]
    key_hash = xxhash64(*map(column, keys)).alias("draw")
    item_id = monotonically_increasing_id().alias("item")
    items = materialize(
        examples.select(wrap_row(examples), key_hash, *size_columns, item_id)
    )
    within_limits = col("length").between(0, limits.tokens) & col(
        "loss_tokens"
    ).between(0, limits.loss_tokens)
    if min(limits) < 1 or not items.filter(~within_limits).isEmpty():
        raise ReelAtlasError(f"an example does not fit {limits}")

    numbered = add_row_number(
        items.drop("row"), ["draw", "length", "loss_tokens", "item"], "rank"
    )
    pools = numbered.withColumn("pool", floor(col("rank") / pool_size))
    schema = "item bigint, pool bigint, sequence bigint, segment bigint, offset bigint"
    packed = materialize(
        map_groups(pools, ["pool"], partial(_pack_pool, limits), schema)
    )

    sequence_counts = materialize(
        packed.groupBy("pool").agg((F.max("sequence") + 1).alias("sequences"))
    )
    sequence_id = (col("before") + col("sequence")).alias("sequence_id")
    assignments = packed.join(
        add_running_total(sequence_counts, ["pool"], "sequences", "before"), "pool"
    )
    assignments = assignments.select(
        "item", struct(sequence_id, "segment", "offset").alias("added")
    )
    return unwrap_row(items.join(assignments, "item"))


def assemble_sequences(packed: DataFrame, length: int, pad_id: int = 0) -> DataFrame:
    """Concatenate packed chunks into one row per sequence with ``ids`` padded to ``length`` and ordered ``segments``."""
    segment = struct("offset", "length", "loss_tokens", "doc_id", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(segment)).alias("parts")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        rpad(token_ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        transform("parts", lambda segment: segment.dropFields("ids")).alias("segments"),
    )


def pack_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack items with the dot-product heuristic and return each bin as a list of row indices into ``demands``.

    Bins are filled one at a time. Of the items that still fit, each step picks the one whose demand has the largest
    dot product with the remaining capacity. Both are normalized by the bin capacity, and the dimension with the most
    outstanding demand gets the highest weight. This favours large items, which works best when a single constraint is
    binding. If it wastes too much capacity, packing is retried with demands scaled to unit length, which balances
    multiple binding constraints, and the result with fewer bins is returned.
    """
    relative_demands = demands / capacity
    bins = _fill_bins(demands, capacity, relative_demands)
    if len(bins) <= np.ceil(
        (1 + _TOLERATED_WASTE) * relative_demands.sum(axis=0).max()
    ):
        return bins
    return min(
        bins,
        _fill_bins(
            demands,
            capacity,
            relative_demands / np.linalg.norm(relative_demands, axis=1, keepdims=True),
        ),
        key=len,
    )


def _fill_bins(
    demands: np.ndarray, capacity: np.ndarray, scoring_vectors: np.ndarray
) -> list[list[int]]:
    demands_by_dim = [np.ascontiguousarray(dimension) for dimension in demands.T]
    is_pending = np.ones(len(demands), bool)
    remaining_demand = demands.sum(axis=0)
    bins = []
    while is_pending.any():
        remaining_capacity = capacity.copy()
        candidates = np.flatnonzero(is_pending)
        weights = (remaining_demand / capacity) ** _SCARCITY_POWER / capacity
        bins.append([])
        while len(candidates):
            best_item = candidates[
                np.argmax(
                    scoring_vectors.take(candidates, axis=0)
                    @ (weights * remaining_capacity)
                )
            ]
            bins[-1].append(best_item)
            is_pending[best_item] = False
            remaining_capacity -= demands[best_item]
            candidates = candidates[candidates != best_item]
            for dim_demands, dim_capacity in zip(demands_by_dim, remaining_capacity):
                candidates = candidates[dim_demands[candidates] <= dim_capacity]
        remaining_demand -= capacity - remaining_capacity
    return bins


def _pack_pool(limits: SequenceLimits, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by("rank")
    lengths = values(pool, "length")
    demands = np.column_stack(
        [lengths, np.ones_like(lengths), values(pool, "loss_tokens")]
    )
    bins = pack_by_dot_product(demands, np.array(limits))

    order = np.concatenate(bins)
    bin_sizes = np.array([len(members) for members in bins])
    pool_offsets = np.cumsum(lengths[order]) - lengths[order]
    return pa.table(
        {
            "item": pool["item"].take(order),
            "pool": pool["pool"],
            "sequence": np.repeat(np.arange(len(bins)), bin_sizes),
            "segment": concat_ranges(np.zeros_like(bin_sizes), bin_sizes),
            "offset": pool_offsets
            - np.repeat(pool_offsets[np.cumsum(bin_sizes) - bin_sizes], bin_sizes),
        }
    )


def _encode_chunks(
    encoder: Callable[[], Encoder],
    end_id: int,
    limits: SequenceLimits,
    texts: pa.Array,
    prompts: pa.Array | None = None,
) -> pa.Array:
    text_ids, text_lengths = encoder().encode(texts)
    prompt_ids, prompt_lengths = (
        (text_ids[:0], np.zeros_like(text_lengths))
        if prompts is None
        else encoder().encode(prompts)
    )
    doc_lengths = prompt_lengths + text_lengths + 1
    doc_offsets = np.cumsum(doc_lengths) - doc_lengths
    token_ids = np.full(doc_lengths.sum(), end_id, "<u4")
    (
        token_ids[concat_ranges(doc_offsets, prompt_lengths)],
        token_ids[concat_ranges(doc_offsets + prompt_lengths, text_lengths)],
    ) = (prompt_ids, text_ids)

    chunks = []
    for doc_index, (doc_length, prompt_length) in enumerate(
        zip(doc_lengths.tolist(), prompt_lengths.tolist())
    ):
        start = 0
        while start < doc_length:
            end = min(
                doc_length,
                start + limits.tokens,
                max(start, prompt_length) + limits.loss_tokens,
            )
            chunks.append(
                (doc_index, start, end - start, max(0, end - max(start, prompt_length)))
            )
            start = end
    doc_indices, starts, lengths, loss_tokens = np.array(chunks, np.int64).T.copy()

    byte_offsets = np.r_[0, np.cumsum(4 * lengths)].astype(np.int32)
    chunk_bytes = pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    chunk_structs = to_struct_array(
        start=starts,
        length=lengths,
        loss_tokens=loss_tokens,
        doc_tokens=doc_lengths[doc_indices],
        ids=chunk_bytes,
    )
    return to_list_array(chunk_structs, np.bincount(doc_indices))
