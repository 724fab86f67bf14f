"""Exceptions raised when a job cannot produce a result because of its input or environment."""


class ReelAtlasError(ValueError):
    """Base class for all Reel Atlas errors."""


class MissingColumnsError(ReelAtlasError):
    """Raised when a table is missing a required column."""


class BadResponseError(ReelAtlasError):
    """Raised in strict mode when a saved response is invalid."""


class EmptyVocabularyError(ReelAtlasError):
    """Raised when the overviews contain no terms to fit a text model on."""


class TooFewFilmsError(ReelAtlasError):
    """Raised when there are too few films, or too few distinct films, to fit the model."""


class NotConvergedError(ReelAtlasError):
    """Raised when an iterative method does not converge to its tolerance within the iteration limit."""
