"""Text tokenization and n-gram expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    transform,
)

from delaycast.functions.columns import ColumnOrName


def split_on_spaces(text: ColumnOrName) -> Column:
    """Split the text on single spaces, preserving case and empty tokens."""
    return split(text, " ")


def terms(text: ColumnOrName) -> Column:
    """Lowercase the text and split it on ASCII whitespace, dropping empty tokens."""
    return regexp_extract_all(lower(text), lit(r"\S+"), 0)


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase the text and extract tokens made of Unicode letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def ngrams(tokens_col: str, n: int = 2) -> Column:
    """Return the n-grams of a token array column as space-separated strings."""
    start_tokens = F.slice(tokens_col, 1, greatest(size(tokens_col) - (n - 1), lit(0)))
    return transform(
        start_tokens, lambda _, i: array_join(F.slice(tokens_col, i + 1, n), " ")
    )
