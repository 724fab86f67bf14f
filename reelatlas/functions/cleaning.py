"""Column expressions for cleaning the raw fields of a film record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

# Full-string match: a four-digit year followed by a one- or two-digit month and day.
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(col_name: str) -> Column:
    """Parse a string column as a date, or null if invalid. A plain cast would also accept ``2014`` or a timestamp."""
    date_str = col(col_name)
    return when(date_str.rlike(DATE_PATTERN), date_str.try_cast("date"))


def fill_null_text(col_name: str) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(col_name, lit(""))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))
