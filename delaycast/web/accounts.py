"""Account name normalization for record matching."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    left,
    levenshtein,
    lit,
    regexp_substr,
    sha2,
    size,
    substr,
    transform,
    udf,
    upper,
    when,
)

from delaycast.functions.columns import evaluate_once
from delaycast.functions.text import terms


def clean_names(
    travelers: DataFrame, rule: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Return each account's normalized name, initials, name hash and edit distance to its handle.

    ``rule`` is an optional custom cleaning function applied before normalization.
    """
    name = rule(col("full_name")) if rule else col("full_name")
    words = when(size("words") > 0, col("words"))

    def get_initial(word: Column) -> Column:
        return upper(left(word, lit(1)))

    capitalized = transform(
        words, lambda word: concat(get_initial(word), substr(word, lit(2)))
    )
    return (
        travelers.withColumn("words", evaluate_once(terms(coalesce(name, lit("")))))
        .withColumn("clean_name", array_join(capitalized, " "))
        .select(
            "user_id",
            size("words").alias("word_count"),
            "clean_name",
            array_join(transform(words, get_initial), "").alias("initials"),
            sha2("clean_name", 256).alias("name_digest"),
            levenshtein("handle", array_join(words, "_")).alias("handle_edits"),
            regexp_substr("handle", lit(r"(?<![0-9])[0-9]++\z")).alias("handle_digits"),
        )
    )


def register_cleaning_rule(
    spark: SparkSession, name: str, rule: Callable[[str], str | None]
) -> Callable[[Column], Column]:
    """Register a string function as a UDF for SQL and DataFrame use. Null inputs return null."""
    null_safe_udf = udf(
        lambda text: None if text is None else rule(text), "string", useArrow=True
    )
    return spark.udf.register(name, null_safe_udf)
