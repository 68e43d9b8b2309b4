"""Licence detection by the Dice coefficient over word bigrams, using only built-in Spark functions.

A licence may be a whole file, a comment block, a line or one sentence of a footer, so a text is
compared at each of these levels. Normalisation keeps only lower-cased letters and digits, which
removes comment markers, line wrapping and punctuation. Sets of very different sizes cannot reach
the threshold, so a passage is scored only against templates within the size bounds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode_outer,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from delaycast.functions.columns import evaluate_once
from delaycast.llm.corpus import select_id_and_text, sanitize_text
from delaycast.llm.license_templates import standard_templates
from delaycast.operators.joins import LookupTable

DICE_THRESHOLD = 0.8

# Separator regex for each passage level.
_PASSAGE_SEPARATORS = {
    "paragraph": r"\n[ \t\r]*\n",
    "line": "\n",
    "sentence": r"[.!?] ",
}
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_ROUNDING_TOLERANCE = 1e-9


def create_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame of ``license`` and ``text`` from (licence, template text) pairs."""
    single_row = spark.range(0, 1, 1, 1)
    names, texts = (lit([pair[i] for pair in templates]) for i in (0, 1))
    pairs = arrays_zip(names.cast("array<string>"), texts.cast("array<string>"))
    return single_row.select(inline(pairs)).toDF("license", "text")


def find_license_matches(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = DICE_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return every passage that meets the Dice threshold, with its best-matching template.

    The columns are ``doc_id``, ``text_hash``, ``paragraph``, ``line``, ``sentence``, ``license``,
    ``dice`` and ``shared``, the number of bigrams in common. Positions are 1-based within the
    parent level, and 0 means the entire parent. Ties go to the licence name that sorts last.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    if templates is None:
        templates = create_template_df(docs.sparkSession, standard_templates())
    index = LookupTable(_template_bigrams(templates, threshold), "bigram")
    passages = _explode_bigrams(
        _split_passages(select_id_and_text(docs, id_col, text_col))
    )
    passage_keys = ["serial", "doc_id", "text_hash", *_PASSAGE_SEPARATORS]
    candidates = index.attach(passages, "inner").filter(
        "size BETWEEN smallest AND largest"
    )
    overlaps = candidates.groupBy(
        *passage_keys, "size", "license", "wording", "template_size"
    ).agg(count("*").alias("shared"))
    scored = overlaps.withColumn("dice", expr("2 * shared / (size + template_size)"))
    return (
        scored.filter(col("dice") >= threshold - _ROUNDING_TOLERANCE)
        .groupBy(*passage_keys)
        .agg(F.max(struct("dice", "shared", "license")).alias("best"))
        .select(*passage_keys[1:], "best.license", "best.dice", "best.shared")
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = DICE_THRESHOLD,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, primary ``license`` with its ``dice``, and sorted ``licenses``.

    ``templates`` has ``license`` and ``text`` columns and defaults to the standard templates; those
    with a null or fewer than two words are ignored. The primary licence is the one that matches the
    most bigrams. Texts are scanned in full. If nothing matches, as with a null or empty text, the
    licence is null and the list is empty. Rows with null or duplicate ids are each matched on their
    own text.
    """
    matches = (
        find_license_matches(docs, templates, threshold, id_col, text_col)
        .groupBy(struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.max(struct("shared", "dice", "license")).alias("main"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )
    join_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    joined = (
        select_id_and_text(docs, id_col, text_col)
        .select(join_key)
        .join(matches, "key", "left")
    )
    licenses = coalesce("licenses", array()).alias("licenses")
    return joined.select("key.doc_id", "main.license", "main.dice", licenses)


def _normalise_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _hash_words(text: Column, separators: Sequence[str] = ()) -> Column:
    """Hash the words of a text, adding one level of array nesting per separator."""
    if separators:
        parts = split(text, separators[0])
        return transform(parts, lambda part: _hash_words(part, separators[1:]))
    return transform(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), lambda word: xxhash64(word)
    )


def _split_passages(docs: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of each text and each passage that is not its entire parent."""
    passages = docs.select(
        # A unique row id prevents the bigrams of duplicate rows from being aggregated together.
        monotonically_increasing_id().alias("serial"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        _hash_words(
            _normalise_text(col("text")), list(_PASSAGE_SEPARATORS.values())
        ).alias("words"),
    )
    for depth, level in zip(
        range(len(_PASSAGE_SEPARATORS), 0, -1), _PASSAGE_SEPARATORS
    ):
        parent_words = col("words")
        for array_fn in [flatten] * depth + [array] * depth:
            parent_words = array_fn(parent_words)
        parts = when(size("words") > 1, concat(parent_words, "words")).otherwise(
            col("words")
        )
        passthrough_cols = passages.drop("words").columns
        passages = passages.select(
            *passthrough_cols, posexplode_outer(parts).alias(level, "words")
        )
    return passages


def _explode_bigrams(passages: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per distinct ``bigram``, with the distinct count as ``size``."""
    num_bigrams = greatest(size("words") - 1, lit(0))
    bigrams = zip_with(
        F.slice("words", 1, num_bigrams),
        F.slice("words", 2, num_bigrams),
        lambda a, b: xxhash64(a, b),
    )
    passthrough_cols = passages.drop("words").columns
    bigram_sets = passages.select(
        *passthrough_cols, evaluate_once(array_distinct(bigrams)).alias("bigrams")
    )
    return bigram_sets.select(
        *passthrough_cols,
        size("bigrams").alias("size"),
        explode_outer("bigrams").alias("bigram")
    )


def _template_bigrams(templates: DataFrame, threshold: float) -> DataFrame:
    words = _hash_words(_normalise_text(sanitize_text("text"))).alias("words")
    distinct_templates = (
        templates.filter("license IS NOT NULL").select("license", words).distinct()
    )
    bigrams = _explode_bigrams(
        distinct_templates.withColumn("wording", xxhash64("words"))
    )
    min_size_ratio = threshold / (2 - threshold)
    return bigrams.filter("bigram IS NOT NULL").select(
        "bigram",
        "license",
        "wording",
        col("size").alias("template_size"),
        ceil(col("size") * min_size_ratio - _ROUNDING_TOLERANCE).alias("smallest"),
        floor(col("size") / min_size_ratio + _ROUNDING_TOLERANCE).alias("largest"),
    )
