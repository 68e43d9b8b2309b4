"""Benchmark decontamination: detect and remove documents that overlap with benchmark items."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from delaycast.functions.columns import evaluate_once
from delaycast.llm.corpus import (
    select_id_and_text,
    sanitize_text,
    filter_preserving_columns,
)
from delaycast.llm.phrase_index import PhraseIndex, extract_raw_words, words


@dataclass(frozen=True)
class Decontaminator:
    """Searches full documents for n-grams from a ``benchmark`` of ``item_id`` and ``text``.

    An n-gram is ``window`` consecutive words of an item, or the whole item if it is shorter. A
    match may include up to ``slop`` intervening words. Null texts have no words. Items sharing an
    id count as one item; an item with a null id still matches but is omitted from ``item_ids``.
    Each row is evaluated on its own text, even if ids are null or duplicated.

    Pass a prebuilt ``index`` of the documents to check several benchmarks without reindexing.
    """

    benchmark: DataFrame
    window: int = 10
    slop: int = 0
    index: PhraseIndex | None = None
    id_col: str = "doc_id"
    text_col: str = "text"

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_hit`` and sorted ``item_ids``.

        ``n_hit`` is the number of words covered by matches.
        """
        spans = array_distinct(flatten("matches.spans"))
        positions = flatten(
            transform(spans, lambda s: sequence(s["start"], s["end"] - 1))
        )
        return self._matched(
            select_id_and_text(docs, self.id_col, self.text_col)
        ).select(
            "doc_id",
            size(extract_raw_words("text")).cast("bigint").alias("n_words"),
            size(array_distinct(positions)).cast("bigint").alias("n_hit"),
            sort_array(array_distinct(flatten("matches.tag"))).alias("item_ids"),
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``item_ids`` and the ``start`` and ``end`` word offsets per match."""
        matched = self._matched(select_id_and_text(docs, self.id_col, self.text_col))
        ngram_matches = matched.select("doc_id", inline("matches"))
        return ngram_matches.select(
            "doc_id", col("tag").alias("item_ids"), inline("spans")
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Drop rows that contain a benchmark n-gram and return the rest unchanged."""
        return filter_preserving_columns(
            docs,
            self.id_col,
            self.text_col,
            lambda df: self._matched(df).filter(size("matches") == 0),
        )

    def _matched(self, df: DataFrame) -> DataFrame:
        return (self.index or PhraseIndex.build(df)).search(
            df, self._windows(), self.slop
        )

    def _windows(self) -> DataFrame:
        if self.window < 1:
            raise ValueError("a window needs a word")
        tokens = evaluate_once(words(sanitize_text("text"))).alias("words")
        items = self.benchmark.select("item_id", tokens).filter(size("words") > 0)
        return (
            items.select(
                "item_id", explode(self._phrases(col("words"))).alias("phrase")
            )
            .groupBy("phrase")
            .agg(sort_array(collect_set("item_id")).alias("tag"))
        )

    def _phrases(self, tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens) - self.window + 1, lit(1)))
        return transform(starts, lambda start: F.slice(tokens, start, self.window))
