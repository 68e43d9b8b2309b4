"""Word counts, n-gram counts and feature hashing."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from delaycast.functions.columns import evaluate_once, alias_columns
from delaycast.functions.text import ngrams, terms, tokenize

# English words that are too common to be informative.
STOP_WORDS = (
    "a",
    "and",
    "at",
    "for",
    "in",
    "is",
    "it",
    "of",
    "the",
    "to",
    "was",
    "with",
)


def count_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Count ``occurrences`` per ``word``, splitting on spaces and newlines. Empty tokens count."""
    words = texts.select(explode(split(column, "[ \n]")).alias("word"))
    return words.groupBy("word").agg(count("*").alias("occurrences"))


def extract_content_words(
    texts: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return each text's ``id`` and lowercase ``words``, without punctuation or stop words."""
    content_words = F.filter(tokenize("text"), lambda token: ~token.isin(*stop_words))
    return texts.select("id", evaluate_once(content_words).alias("words"))


def count_phrases(
    texts: DataFrame, n: int = 2, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Count ``occurrences`` and document frequency (``texts``) for each n-gram of content words.

    Each text's distinct n-grams are prepended to its full n-gram list, so both counts are simple
    sums that are pre-aggregated before the only shuffle.
    """
    exploded = (
        extract_content_words(texts, stop_words)
        .withColumn("every", evaluate_once(ngrams("words", n)))
        .withColumn("once", evaluate_once(array_distinct("every")))
        .withColumn("distinct_phrases", F.size("once"))
        .selectExpr(
            "distinct_phrases", "posexplode(concat(once, every)) AS (position, phrase)"
        )
    )
    in_full_list = col("position") >= col("distinct_phrases")
    return exploded.groupBy("phrase").agg(
        count_if(in_full_list).alias("occurrences"),
        count_if(~in_full_list).alias("texts"),
    )


def count_terms(texts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``term`` per text, keeping all columns except ``text``."""
    group_cols = texts.drop("text").columns
    exploded = texts.select(*group_cols, explode(terms("text")).alias("term"))
    return exploded.groupBy(*group_cols, "term").agg(count("*").alias("occurrences"))


def hash_features(
    texts: DataFrame, category_cols: Sequence[str] = (), slots: int = 2**18
) -> DataFrame:
    """Map each text's terms and categorical values to a hash bucket (``slot``).

    No vocabulary is needed: the bucket depends only on the kind and feature. ``slot_total`` sums
    the counts of colliding features within a text. Counts are computed within each row, so a task
    holds the features of only one text at a time.
    """

    def to_entries(kind: str, features: Column) -> Column:
        def to_entry(feature: Column) -> Column:
            slot = pmod(xxhash64(lit(kind), feature), lit(slots)).cast("int")
            return struct(
                *alias_columns({"slot": slot, "kind": lit(kind), "feature": feature})
            )

        return transform(coalesce(features, array()), to_entry)

    features_by_kind = {
        "term": terms("text"),
        **{c: array_compact(array(c)) for c in category_cols},
    }
    sorted_entries = sort_array(
        concat(*(to_entries(*item) for item in features_by_kind.items()))
    )
    return (
        texts.select("id", evaluate_once(sorted_entries).alias("cells"))
        .filter(F.size("cells") > 0)
        .select(
            "id",
            explode(_split_into_runs("cells", lambda entry: entry.slot)).alias(
                "colliding"
            ),
        )
        .withColumn("slot_total", F.size("colliding").cast("bigint"))
        .withColumn(
            "equal", explode(_split_into_runs("colliding", lambda entry: entry))
        )
        .selectExpr(
            "id",
            "equal[0].kind AS kind",
            "equal[0].feature AS feature",
            "bigint(size(equal)) AS occurrences",
            "equal[0].slot AS slot",
            "slot_total",
        )
    )


def _split_into_runs(column: str, key: Callable[[Column], Column]) -> Column:
    """Split a sorted, non-empty array column into runs of elements with equal keys."""
    items, size = col(column), F.size(column)
    boundaries = F.filter(
        sequence(lit(1), size - 1), lambda i: key(items[i]) != key(items[i - 1])
    )

    def split_at(offsets: Column) -> Column:
        starts = concat(lit([0]), offsets)
        ends = concat(offsets, array(size))
        return zip_with(
            starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
        )

    is_single_run = key(items[0]) == key(items[size - 1])
    return when(is_single_run, array(items)).otherwise(
        transform(array(boundaries), split_at)[0]
    )
