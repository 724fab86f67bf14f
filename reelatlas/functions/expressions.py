"""Helpers for large literals and shared subexpressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    crc32,
    explode,
    from_json,
    get,
    lit,
    transform,
)


def typed_literal(value: list, data_type: str) -> Column:
    """Build a single typed literal from a list of numbers, strings or dicts.

    ``lit`` builds one expression per element, whereas the optimiser constant-folds this into a single value.
    """
    return from_json(lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def make_index_lookup(words: Sequence[str]) -> Callable[[Column], Column]:
    """Return a function that maps a string column to its index in ``words``, or null if it is absent.

    Spark scans arrays and maps linearly, so the words are hashed by CRC32 into buckets of about one word each.
    """
    buckets = [{} for _ in range(len(words) + 1)]
    for index, word in enumerate(words):
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = index
    bucket_words = typed_literal(
        [list(bucket) for bucket in buckets], "array<array<string>>"
    )
    bucket_indices = typed_literal(
        [list(bucket.values()) for bucket in buckets], "array<array<int>>"
    )

    def lookup_index(text: Column) -> Column:
        bucket_id = (crc32(text.cast("binary")) % len(buckets)).cast("int")
        return get(
            bucket_indices[bucket_id],
            array_position(bucket_words[bucket_id], text).cast("int") - 1,
        )

    return lookup_index


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive column in a generator so that predicate pushdown cannot inline it into every filter."""
    return explode(array(value))
