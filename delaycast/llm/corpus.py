"""Column conventions and materialization helpers shared by the corpus operators."""

import string
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, translate

from delaycast.functions.columns import ColumnOrName, as_column
from delaycast.plans.execution import session_settings
from delaycast.plans.lineage import write_scratch_table
from delaycast.plans.memory import release_memory

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitize_text(text: ColumnOrName) -> Column:
    """Convert text to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes a write's shuffle files on completion."""
    return session_settings(spark, _SHUFFLE_CLEANUP_CONF)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize the rows to shared storage, releasing upstream shuffle files and memory."""
    with shuffle_cleanup_enabled(rows.sparkSession):
        materialized = write_scratch_table(rows)
    release_memory(rows.sparkSession)
    return materialized


def filter_preserving_columns(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Filter documents with ``filter_func``, preserving their original columns.

    ``filter_func`` receives a DataFrame of ``doc_id``, ``text`` and the original ``row`` as a
    struct, which prevents name collisions between input and intermediate columns.
    """
    rows = docs.select(
        docs[id_col].alias("doc_id"),
        sanitize_text(docs[text_col]).alias("text"),
        struct("*").alias("row"),
    )
    return filter_func(rows).select("row.*")


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text`` column."""
    return docs.select(
        docs[id_col].alias("doc_id"), sanitize_text(docs[text_col]).alias("text")
    )
