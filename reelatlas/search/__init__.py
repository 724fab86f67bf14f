"""Nearest-neighbour joins between a table of queries and a table of candidates."""

from reelatlas.search.nearest import Search, approximate_nearest, nearest
from reelatlas.search.tiles import Sizes

__all__ = ["Search", "Sizes", "approximate_nearest", "nearest"]
