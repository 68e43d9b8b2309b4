"""Transforms, neighbour search and factorizations for rows of ``id`` and ``vector`` (doubles)."""
