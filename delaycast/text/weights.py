"""Count-based term weighting: TF-IDF and naive Bayes.

Vocabularies are kept as DataFrames, so they scale with the corpus.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    log,
    posexplode_outer,
)

from delaycast.functions.numbers import snap_to_zero
from delaycast.functions.text import terms
from delaycast.operators.joins import lookup_join
from delaycast.plans.lineage import materialize_with_metrics
from delaycast.sources.published import publish_table, read_published
from delaycast.text.counts import count_terms


@dataclass(frozen=True)
class TfIdf:
    """A TF-IDF model with the document frequency (``texts``) and ``idf`` of each ``term``."""

    vocabulary: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame, min_doc_freq: int = 2) -> "TfIdf":
        """Compute the IDF of terms that appear in at least ``min_doc_freq`` texts.

        The IDF is ``ln((num_texts + 1) / (doc_freq + 1))``.
        """
        doc_terms = texts.select(explode(array_distinct(terms("text"))).alias("term"))
        doc_freqs = doc_terms.groupBy("term").agg(count("*").alias("texts"))
        idf = log((texts.count() + 1) / (col("texts") + 1))
        return cls(
            doc_freqs.filter(col("texts") >= min_doc_freq).withColumn("idf", idf)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TfIdf":
        """Load a saved vocabulary."""
        return cls(read_published(spark, folder))

    def save(self, folder: str) -> "TfIdf":
        """Publish the vocabulary and return a model backed by the published table."""
        return TfIdf(publish_table(self.vocabulary, folder))

    def weigh(self, texts: DataFrame) -> DataFrame:
        """Return one row per text and in-vocabulary term it contains, with its ``tf_idf``."""
        known_terms = lookup_join(
            count_terms(texts), self.vocabulary, "term", how="inner"
        )
        return known_terms.withColumn("tf_idf", expr("occurrences * idf")).drop("idf")


@dataclass(frozen=True)
class NaiveBayes:
    """A binary multinomial naive Bayes classifier.

    ``prior`` is the prior log odds and ``evidence`` holds the log-likelihood ratio per ``term``.
    """

    prior: float
    evidence: DataFrame

    @classmethod
    def fit(
        cls, texts: DataFrame, label_col: str, smoothing: float = 1.0
    ) -> "NaiveBayes":
        """Fit the model on texts with a non-null boolean label."""
        labelled = texts.filter(isnotnull(label_col))
        count_exprs = [
            count_if(col(label_col)).alias("pro"),
            count_if(~col(label_col)).alias("con"),
        ]
        term_counts, totals = materialize_with_metrics(
            labelled.select(label_col, explode(terms("text")).alias("term"))
            .groupBy("term")
            .agg(*count_exprs),
            **{name: F.sum(col(name) + smoothing) for name in ("pro", "con")},
        )
        pos_log_prob, neg_log_prob = (
            log((col(name) + smoothing) / totals[name]) for name in ("pro", "con")
        )
        class_counts = labelled.agg(*count_exprs).first()
        prior = math.log(
            (class_counts["pro"] + smoothing) / (class_counts["con"] + smoothing)
        )
        return cls(
            prior,
            term_counts.select("term", (pos_log_prob - neg_log_prob).alias("evidence")),
        )

    def score(self, texts: DataFrame) -> DataFrame:
        """Return each text's positive-class ``log_odds``, ignoring out-of-vocabulary terms."""
        occurrences = texts.select(
            "id", posexplode_outer(terms("text")).alias("position", "term")
        )
        log_odds = self.prior + coalesce(F.sum("evidence"), lit(0.0))
        weighted_terms = lookup_join(occurrences, self.evidence, "term")
        return weighted_terms.groupBy("id").agg(
            snap_to_zero(log_odds).alias("log_odds")
        )
