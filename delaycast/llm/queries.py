"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from delaycast.llm import quality, toxicity
from delaycast.llm.corpus import sanitize_text
from delaycast.llm.decontamination import Decontaminator
from delaycast.llm.folder import (
    train_quality_model,
    read_corpus_table,
    train_toxicity_model,
)
from delaycast.llm.jaccard_join import JaccardJoin
from delaycast.llm.language import LanguageModel, identify_languages
from delaycast.llm.licenses import scan_licenses
from delaycast.llm.packing import build_packing_manifest
from delaycast.llm.sharding import assign_shards, shard_for_key
from delaycast.llm.training import is_held_out
from delaycast.llm.url_filter import Rule, apply_url_rules
from delaycast.plans.sizing import spread

NUM_SHARDS = 16
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its host and path."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages_df, [Rule.parse(line) for line in URL_RULES])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    decontaminator = Decontaminator(read_corpus_table(spark, data_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontaminator.report(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, and report its shard if a 17th were added."""
    text_bytes = sanitize_text("text").cast("binary")
    manifest_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(manifest_df, "doc_id", NUM_SHARDS)
    return sharded_df.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).groups()


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses whose notice or text appears in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the labelled documents."""
    model = LanguageModel.fit(_read_documents(spark, data_dir))
    return identify_languages(
        spread(read_corpus_table(spark, data_dir, "pages")), model
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's restored text for toxicity, holding out 20% of the labels."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return _predict_with_threshold(
        _read_documents(spark, data_dir), score, toxicity.TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels."""
    score = train_quality_model(spark, data_dir).score("text")
    return _predict_with_threshold(
        _read_documents(spark, data_dir), score, quality.QUALITY_THRESHOLD
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2,048 tokens."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"))


def _predict_with_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
