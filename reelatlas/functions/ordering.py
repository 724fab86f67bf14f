"""Sort keys and deterministic pseudo-random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, unix_date, xxhash64

_UNIFORM_RESOLUTION = 1 << 52


def desc_number_key(col_name: str) -> Column:
    """Return an ascending sort key that orders numbers from largest to smallest, with null and NaN tied last."""
    return coalesce(0.0 - col(col_name), lit(float("nan")))


def desc_date_key(col_name: str) -> Column:
    """Return an ascending sort key that orders dates from latest to earliest, with nulls last."""
    return coalesce(0.0 - unix_date(col_name), lit(float("nan")))


def deterministic_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform pseudo-random value in the open interval (0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return (
        pmod(xxhash64(lit(str(seed)), *keys), lit(_UNIFORM_RESOLUTION)) + 0.5
    ) / _UNIFORM_RESOLUTION
