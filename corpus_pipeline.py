"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. The first four
filter documents without modifying them; the last returns one row per packed chunk. The classifiers
are trained on the labelled documents in the data directory, so a document's score does not depend
on upstream filtering.

All stages treat null text as empty and never truncate text, and other columns pass through
unchanged. Duplicate rows are deduplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from delaycast.llm.corpus import settle
from delaycast.llm.decontamination import Decontaminator
from delaycast.llm.folder import (
    train_quality_model,
    read_corpus_table,
    train_toxicity_model,
)
from delaycast.llm.jaccard_join import JaccardJoin
from delaycast.llm.packing import build_packing_manifest
from delaycast.plans.sizing import spread


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier."""
    return train_quality_model(spark, sf_dir).keep_good(spread(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose restored text is classified as toxic."""
    return train_toxicity_model(spark, sf_dir).keep_clean(spread(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return JaccardJoin(docs).keep_first()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item."""
    return Decontaminator(read_corpus_table(spark, sf_dir, "benchmark")).keep_clean(
        docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return build_packing_manifest(spread(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
