"""Positional inverted index for phrase search, using only built-in Spark functions.

Documents are hash-partitioned into segments, and each segment's postings are sorted by term.
Building the index never shuffles postings, and frequent words do not cause skew. A search reads
the posting lists of each phrase's rarest terms, aligns them by term offset and intersects them.
The few remaining candidate positions are verified against the document text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from delaycast.functions.columns import ColumnOrName, evaluate_once
from delaycast.llm.corpus import (
    select_id_and_text,
    lower_ascii,
    shuffle_cleanup_enabled,
    settle,
)
from delaycast.operators.joins import LookupTable, lookup_join
from delaycast.plans.lineage import materialize
from delaycast.plans.sizing import get_shuffle_partitions
from delaycast.plans.storage import create_scratch_folder

# Matches runs of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"

_POSTINGS_SCHEMA = "term bigint, doc bigint, position int"
# Sorting postings takes about ten times as much memory as their source text.
_SEGMENTS_PER_TASK = 3


def extract_raw_words(text: ColumnOrName) -> Column:
    """Split text into words, preserving case."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def words(text: ColumnOrName) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    return transform(extract_raw_words(text), lambda word: _fold_case(word))


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted postings, each with a ``term`` hash, a ``doc`` hash and a word ``position``.

    Word or document hash collisions only add false positives, which final verification rejects.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "PhraseIndex":
        """Index all documents, writing to a new ``path`` or a session-scoped scratch folder."""
        path = path or f"{create_scratch_folder(docs.sparkSession)}/postings"
        num_segments = _SEGMENTS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
        partitioned_df = select_id_and_text(docs, id_col, text_col).repartition(
            num_segments, _doc_hash()
        )
        words_df = partitioned_df.select(
            _doc_hash().alias("doc"), extract_raw_words("text").alias("words")
        )
        # Use posexplode_outer so the optimizer does not infer a filter that re-tokenizes each text.
        tokens_df = words_df.select(
            "doc", posexplode_outer("words").alias("position", "word")
        )
        term = xxhash64(_fold_case(col("word"))).alias("term")
        postings_df = tokens_df.filter("word IS NOT NULL").select(
            term, "doc", "position"
        )
        with shuffle_cleanup_enabled(docs.sparkSession):
            postings_df.sortWithinPartitions("term").write.parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def search(
        self,
        docs: DataFrame,
        phrases: DataFrame,
        slop: int = 0,
        num_probe_terms: int = 2,
    ) -> DataFrame:
        """Add a ``matches`` column to indexed documents with ``doc_id`` and ``text`` columns.

        ``phrases`` has a ``phrase`` column of distinct, non-empty word arrays and a ``tag`` of any
        type. A phrase matches when its words occur in order with at most ``slop`` intervening
        words in total. Each matching phrase yields one entry with its ``tag`` and its ``spans`` of
        word positions, from ``start`` to ``end`` (exclusive). The posting lists of the
        ``num_probe_terms`` rarest terms are intersected; this setting only affects performance.
        """
        if slop < 0 or num_probe_terms < 1:
            raise ValueError(
                "slop cannot be negative, and one list at least must be read"
            )
        plans_df = materialize(self._plans(phrases, num_probe_terms))
        anchors_df = self._intersect(
            plans_df.select("probe", "terms").distinct(), slop, num_probe_terms
        )
        positions_df = anchors_df.groupBy("doc", "probe").agg(
            collect_set("position").alias("anchors")
        )
        candidates_df = lookup_join(
            positions_df, plans_df.drop("terms"), "probe", how="inner"
        )
        candidate = struct("phrase", "tag", "anchor_offset", "anchors")
        doc_candidates_df = settle(
            candidates_df.groupBy("doc").agg(collect_list(candidate).alias("proposals"))
        )

        joined_df = docs.withColumn("doc", _doc_hash()).join(
            doc_candidates_df, "doc", "left"
        )
        doc_words = when(isnotnull("proposals"), words("text"))
        tagged_spans = transform(
            coalesce("proposals", array()),
            lambda x: struct(
                x["tag"].alias("tag"), _find_phrase_spans(x, slop).alias("spans")
            ),
        )
        matches = F.filter(tagged_spans, lambda x: size(x["spans"]) > 0)
        tokenized_df = joined_df.withColumn("words", evaluate_once(doc_words))
        return tokenized_df.select(
            *docs.columns, evaluate_once(matches).alias("matches")
        )

    def _plans(self, phrases: DataFrame, num_probe_terms: int) -> DataFrame:
        """Return each phrase with its rarest ``terms`` and their offsets from the anchor term.

        The anchor is the rarest term. Overlapping phrases often have the same rarest terms, in
        which case they share a ``probe`` key.
        """
        phrases = materialize(
            phrases.withColumn("number", monotonically_increasing_id())
        )
        tokens_df = phrases.select(
            "number", posexplode("phrase").alias("offset", "word")
        )
        terms_df = tokens_df.select("number", "offset", xxhash64("word").alias("term"))
        term_counts_df = self._lists(terms_df).groupBy("term").count()
        terms_with_counts_df = lookup_join(terms_df, term_counts_df, "term").fillna(
            {"count": 0}
        )
        terms_by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
        rarest_df = terms_with_counts_df.groupBy("number").agg(
            F.slice(terms_by_frequency, 1, num_probe_terms).alias("rare")
        )
        anchor_offset = col("rare")[0]["offset"]
        probe_terms = transform(
            "rare",
            lambda x: struct(
                x["term"].alias("term"), (x["offset"] - anchor_offset).alias("distance")
            ),
        )
        plans_df = rarest_df.filter("rare[0].count > 0").select(
            "number", anchor_offset.alias("anchor_offset"), probe_terms.alias("terms")
        )
        plans_df = plans_df.withColumn("probe", xxhash64("terms"))
        return phrases.join(plans_df, "number").drop("number")

    def _intersect(
        self, probes_df: DataFrame, slop: int, num_probe_terms: int
    ) -> DataFrame:
        """Find each anchor ``doc`` and ``position`` whose other probe terms match within ``slop``."""
        anchor_terms_df = probes_df.withColumn("term", col("terms")[0]["term"])
        hits_df = lookup_join(self.postings, anchor_terms_df, "term", how="inner").drop(
            "term"
        )
        for rank in range(2, num_probe_terms + 1):
            entry = element_at("terms", least(lit(rank), size("terms")))
            postings_df = self._lists(probes_df.select(entry["term"].alias("term")))
            distance_with_slop = entry["distance"] + signum(entry["distance"]).cast(
                "int"
            ) * col("extra")
            expected_df = hits_df.withColumn(
                "extra", explode(lit(list(range(slop + 1))))
            ).withColumns(
                {
                    "term": entry["term"],
                    "expected": col("position") + distance_with_slop,
                }
            )
            actual_df = postings_df.withColumnRenamed("position", "expected")
            hits_df = expected_df.join(
                actual_df, ["doc", "term", "expected"], "left_semi"
            ).select(hits_df.columns)
        return hits_df

    def _lists(self, terms_df: DataFrame) -> DataFrame:
        """Return the terms' postings, or all postings if there are too many terms to broadcast."""
        term_lookup = LookupTable(terms_df.select("term").distinct(), "term")
        return (
            term_lookup.attach(self.postings, "left_semi")
            if term_lookup.is_small
            else self.postings
        )


def _fold_case(word: Column) -> Column:
    return when(word.rlike("[A-Z]"), lower_ascii(word)).otherwise(word)


def _doc_hash() -> Column:
    return xxhash64("doc_id", "text")


def _find_phrase_spans(candidate: Column, slop: int) -> Column:
    """Return the spans of the ``words`` column that match a candidate phrase near its anchors."""
    phrase = candidate["phrase"]
    phrase_length = size(candidate["phrase"])

    def get_start_positions(anchor: Column) -> Column:
        max_start = anchor - candidate["anchor_offset"]
        return sequence(max_start - slop, max_start)

    def advance_match(state: Column, word: Column) -> Column:
        num_matched = state["found"] + (word == get(phrase, state["found"])).cast("int")
        next_state = struct(num_matched.alias("found"), (state["end"] + 1).alias("end"))
        return when(state["found"] < phrase_length, next_state).otherwise(state)

    def match_span(start: Column) -> Column:
        return aggregate(
            F.slice("words", start + 1, phrase_length + slop),
            struct(lit(0).alias("found"), start.alias("end")),
            advance_match,
            lambda state: when(
                state["found"] == phrase_length,
                struct(start.alias("start"), state["end"].alias("end")),
            ),
        )

    starts = array_distinct(
        flatten(transform(candidate["anchors"], get_start_positions))
    )
    valid_starts = F.filter(starts, lambda start: get("words", start) == phrase[0])
    return array_compact(transform(sort_array(valid_starts), match_span))
