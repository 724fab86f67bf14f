"""Shared Spark helpers for corpus operators: document keys, batched text UDFs and materialized steps."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from reelatlas.kernels.arrays import find_run_starts
from reelatlas.session import get_parallelism
from reelatlas.sources.scratch import materialize_result
from reelatlas.sources.tables import require_columns

Value = TypeVar("Value")

# The document key is the id plus a checksum of the text, which distinguishes rows that share an id.
DOC_KEY_COLUMNS = ["doc_id", "variant"]

# Process text in slices of about this size so that the working arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 20
_SIEVE_BITS_PER_KEY = 32
_MAX_SIEVE_WORDS = 1 << 21
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_key_expressions() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("bigint"), "variant": F.hash("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text`` for every row."""
    require_columns(docs, ["doc_id", "text"], "documents")
    return docs.select(
        *(expr.alias(name) for name, expr in doc_key_expressions().items()), "text"
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def wrap_row(rows: DataFrame) -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct(*map(column, rows.columns)).alias("row")


def unwrap_row(wrapped: DataFrame) -> DataFrame:
    """Flatten the ``row`` and ``added`` structs, in that order. On a name collision, ``added`` takes precedence."""
    added_fields = wrapped.schema["added"].dataType.names
    retained_fields = [
        name
        for name in wrapped.schema["row"].dataType.names
        if name.lower() not in added_fields
    ]
    return wrapped.select(
        *(col("row")[name].alias(name) for name in retained_fields), "added.*"
    )


def with_struct_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    return unwrap_row(rows.select(wrap_row(rows), fields.alias("added")))


def prefiltered_left_join(
    rows: DataFrame, keys: dict[str, Column], lookup: DataFrame
) -> DataFrame:
    """Left join ``rows``, nested in a ``row`` struct, to the materialized ``lookup`` table.

    Most documents have no match, and a bitmap prefilter lets them skip the shuffle.
    """
    keyed = rows.select(
        wrap_row(rows), *(expr.alias(name) for name, expr in keys.items())
    )
    candidates, unmatched = split_by_key_bitmap(keyed, list(keys), lookup)
    return candidates.join(lookup.hint("merge"), list(keys), "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def split_by_key_bitmap(
    rows: DataFrame, keys: list[str], lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches of ``lookup``.

    ``lookup`` must be materialized. Its keys are hashed into a Bloom-style bitmap of bounded size, so a larger table
    only raises the false positive rate.
    """
    num_words = min(_MAX_SIEVE_WORDS, 1 + lookup.count() * _SIEVE_BITS_PER_KEY // 64)
    word_index = pmod(xxhash64(*keys), lit(num_words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(*keys), lit(64))
    )
    bitmap = lookup.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("mask")
    )
    joined = rows.withColumn("word", word_index).join(
        F.broadcast(bitmap), "word", "left"
    )
    might_match = col(keys[0]).isNotNull() & (
        coalesce("mask", lit(0)).bitwiseAND(bit_mask) != 0
    )
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at row boundaries so that no slice exceeds ``slice_bytes`` by more than its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    boundaries = [
        *find_run_starts((np.cumsum(sizes) - sizes) // slice_bytes).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = _SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to bounded slices of its inputs, sized by the first (text) column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(values[row_slice] for values in columns)) for row_slice in slices]
        )

    _limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so that the optimiser does not re-evaluate the UDF for every filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to bounded Arrow batch slices of a DataFrame with a ``text`` column."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_text_slices(batch["text"])
        )

    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(apply_in_slices, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since several copies of each batch are held off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 * _SLICE_BYTES))


def map_groups(
    rows: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each group, repartitioning to use all cores. Groups must be of bounded size."""
    repartitioned = rows.repartition(get_parallelism(rows.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def compute_num_buckets(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return the number of hash buckets needed for about ``bucket_size`` per bucket, and enough to use all cores."""
    return max(get_parallelism(spark), math.ceil(total_size / bucket_size))


def broadcast_lazy(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast ``factory``, which must be of bounded size. Each Python worker calls it once and caches the result."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["recipe"])()
        return cache["value"]

    return get_value


def stored_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``step`` to materialize its result to shared storage and clean up intermediate tables and shuffle files.

    Downstream steps read the materialized table, so losing an executor affects only the current step.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with freeing_shuffles(rows.sparkSession):
            return materialize_result(lambda: step(rows, *args, **kwargs))

    return wrapper


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each query's shuffle files as soon as the query completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
