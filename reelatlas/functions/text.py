"""Overview tokenization and title normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# Two or more Unicode letters, numbers or underscores. Java's \w only matches ASCII.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(col_name: str) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(col_name, lit(""))), lit(TOKEN_PATTERN), 0)


def remove_stop_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))


def normalize_title(col_name: str) -> Column:
    """Lowercase a title, collapse repeated spaces and trim it."""
    return trim(regexp_replace(lower(col_name), " {2,}", " "))
