"""Structured Streaming jobs that incrementally update tables as input files arrive.

When restarted with the same ``out_dir``, a job resumes from its checkpoint without losing or duplicating rows.
"""

from reelatlas.streaming.lookups import stream_answer_lookups, stream_daily_lookups
from reelatlas.streaming.pages import stream_catalog_from_pages
from reelatlas.streaming.records import (
    stream_film_vectors,
    stream_popular_feed,
    stream_vocabulary,
)
from reelatlas.streaming.runner import Pace

__all__ = [
    "Pace",
    "stream_answer_lookups",
    "stream_catalog_from_pages",
    "stream_daily_lookups",
    "stream_film_vectors",
    "stream_popular_feed",
    "stream_vocabulary",
]
