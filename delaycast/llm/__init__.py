"""Web text preprocessing for LLM training: filtering, deduplication, sharding and packing.

Operators read only the specified columns. Reports return one row per input row, and filters
return the retained rows unchanged, including any additional columns.
"""
