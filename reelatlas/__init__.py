"""Reel Atlas: Spark jobs for film catalogues, 2D text embeddings and recommendations."""

from reelatlas.errors import (
    BadResponseError,
    EmptyVocabularyError,
    MissingColumnsError,
    NotConvergedError,
    ReelAtlasError,
    TooFewFilmsError,
)
from reelatlas.settings import Settings

__all__ = [
    "BadResponseError",
    "EmptyVocabularyError",
    "MissingColumnsError",
    "NotConvergedError",
    "ReelAtlasError",
    "Settings",
    "TooFewFilmsError",
]
