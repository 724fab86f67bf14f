"""Response messages for title lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, format_string, lit, when

# French message templates and the placeholder for null titles.
FOUND_MESSAGE = (
    "Le film le plus proche de '%s' est '%s' dans le cluster %d à une distance de %.3f"
)
NOT_FOUND_MESSAGE = "Le film '%s' n'a pas été trouvé dans le dataset."
NULL_TITLE_PLACEHOLDER = "None"


def format_recommendation_message() -> Column:
    """Format the message from a row's ``status``, ``title``, ``match_title``, ``cluster`` and ``distance``.

    The result is null for a known title that has no candidate.
    """
    title, match_title = (
        coalesce(name, lit(NULL_TITLE_PLACEHOLDER)) for name in ("title", "match_title")
    )
    found_msg = format_string(
        FOUND_MESSAGE, title, match_title, "cluster", bround("distance", 3)
    )
    status = col("status")
    return when(status == "found", found_msg).when(
        status == "not_found", format_string(NOT_FOUND_MESSAGE, title)
    )
