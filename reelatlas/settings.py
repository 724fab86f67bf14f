"""Configuration shared across jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

POPULAR = "popular"
RECENT = "recent"
# Listed in catalogue order, which must match alphabetical order because jobs sort by feed name.
FEEDS = (POPULAR, RECENT)

RECENT_ORDERS = ("release_date", "popularity")
LAYOUT_INIT_METHODS = ("pca", "spectral")
# Capped because the vocabulary is broadcast and tasks hold square matrices of its size.
MAX_VOCABULARY_SIZE = 4096


@dataclass(frozen=True)
class Settings:
    """Feed, text model, layout and clustering parameters.

    Attributes:
        run_date: A film is recent if it was released in this date's year.
        pages: Pages per feed.
        page_size: Films per page.
        min_votes: Minimum vote count for the popular feed.
        recent_order: Sort key of the recent feed, ``release_date`` or ``popularity``.
        recent_any_year: Whether the recent feed includes films from any year and films without a release date.
        strict: Whether an invalid response fails the run instead of being quarantined.
        max_terms: Maximum vocabulary size.
        stop_languages: Languages whose stop words are removed.
        neighbours: Size of a film's neighbourhood, including the film itself.
        min_dist: How closely the layout may pack neighbours.
        epochs: Number of layout epochs; derived from the number of films by default.
        layout_start: Layout initialization method, ``pca`` or ``spectral``.
        clusters: Number of k-means clusters.
        max_iterations: Maximum number of k-means iterations.
        seed: Seed for all random operations.
    """

    run_date: date = field(default_factory=date.today)
    pages: int = 5
    page_size: int = 20
    min_votes: int = 1000
    recent_order: str = "release_date"
    recent_any_year: bool = False
    strict: bool = False
    max_terms: int = 500
    stop_languages: tuple[str, ...] = ("en",)
    neighbours: int = 15
    min_dist: float = 0.1
    epochs: int | None = None
    layout_start: str = "pca"
    clusters: int = 10
    max_iterations: int = 300
    seed: int = 42

    def __post_init__(self) -> None:
        for name in ("pages", "page_size", "clusters", "max_iterations"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if not 1 <= self.max_terms <= MAX_VOCABULARY_SIZE:
            raise ValueError(f"max_terms must lie between 1 and {MAX_VOCABULARY_SIZE}")
        if self.neighbours < 2:
            raise ValueError("neighbours counts the film itself and must be at least 2")
        if not 0 <= self.min_dist <= 1:
            raise ValueError("min_dist must lie between 0 and 1")
        if self.epochs is not None and self.epochs < 1:
            raise ValueError("epochs must be at least 1")
        if self.recent_order not in RECENT_ORDERS:
            raise ValueError(f"recent_order must be one of {RECENT_ORDERS}")
        if self.layout_start not in LAYOUT_INIT_METHODS:
            raise ValueError(f"layout_start must be one of {LAYOUT_INIT_METHODS}")
        if self.seed < 0:
            raise ValueError("seed must not be negative")

    @property
    def feed_length(self) -> int:
        """Number of films in a feed read up to its page limit."""
        return self.pages * self.page_size

    @property
    def other_neighbours(self) -> int:
        """Number of neighbours per film, excluding the film itself."""
        return self.neighbours - 1


# Default job settings. The run date is fixed so that reruns are reproducible.
YEAR_END_SETTINGS = Settings(run_date=date(2025, 12, 31))
