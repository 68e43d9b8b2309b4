"""Text processing: word counts, term weighting, classification and similarity.

Unless noted otherwise, functions expect one row per text, with ``id`` and ``text`` columns.
"""
