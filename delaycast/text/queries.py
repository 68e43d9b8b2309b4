"""Text queries that run against a data directory. Duplicate reviews are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from delaycast.operators.reshaping import union_all
from delaycast.plans.sizing import spread
from delaycast.plans.storage import new_folder
from delaycast.reviews import is_liked, get_review_texts
from delaycast.sources.tables import read_table
from delaycast.text import counts, meaning
from delaycast.text.classifier import tune_classifier
from delaycast.text.similarity import TextCollection, similar_texts
from delaycast.text.weights import NaiveBayes, TfIdf

_REVIEW_COLUMN_RENAMES = {"id": "review_id", "texts": "review_count"}
# Reviews received at or after this timestamp are treated as new.
CUTOFF = "2024-03-01 00:00:00"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents table."""
    return counts.count_words(
        spread(read_table(spark, data_dir, "documents").select("text"))
    )


def review_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams in the reviews after removing stop words."""
    bigrams = counts.count_phrases(
        get_review_texts(_read_reviews_with_body(spark, data_dir))
    )
    return bigrams.toDF("bigram", "occurrences", "review_count")


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary, then use it to compute TF-IDF weights for each review's terms."""
    texts = get_review_texts(_read_reviews_with_body(spark, data_dir))
    vocabulary = TfIdf.fit(texts).save(new_folder(spark, "review_vocabulary"))
    return vocabulary.weigh(texts).withColumnsRenamed(_REVIEW_COLUMN_RENAMES)


def review_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feature hashing to each review's terms and airport."""
    texts = get_review_texts(read_table(spark, data_dir, "reviews"), "airport")
    return counts.hash_features(texts, ["airport"]).withColumnsRenamed(
        _REVIEW_COLUMN_RENAMES
    )


def review_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each review is positive, using naive Bayes trained on the rated reviews."""
    texts = get_review_texts(
        _read_reviews_with_body(spark, data_dir), is_liked().alias("liked")
    )
    scores = NaiveBayes.fit(texts, "liked").score(texts)
    return scores.withColumn("liked", col("log_odds") > 0).withColumnsRenamed(
        _REVIEW_COLUMN_RENAMES
    )


def review_classifier_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC of six review classifiers and save the best one."""
    texts = get_review_texts(
        _read_reviews_with_body(spark, data_dir), is_liked().alias("liked")
    )
    scores = tune_classifier(texts, "liked", new_folder(spark, "review_classifier"))
    return scores.withColumnsRenamed(_REVIEW_COLUMN_RENAMES)


def similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of reviews that share more than 40% of their bigrams."""
    pairs = similar_texts(get_review_texts(_read_reviews_with_body(spark, data_dir)))
    return pairs.toDF("review_a", "review_b", "distance")


def review_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word vectors with nearest words (kind 'word') and review vectors (kind 'review')."""
    words, reviews = meaning.fit_word_vectors(
        get_review_texts(_read_reviews_with_body(spark, data_dir))
    )
    return _union_by_kind(word=words, review=reviews).select(
        "kind", "word", "review_id", "vector", "nearest_words"
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten topics with weighted terms (kind 'topic') and each review's topic weights."""
    topics, reviews = meaning.fit_topics(
        get_review_texts(_read_reviews_with_body(spark, data_dir))
    )
    return _union_by_kind(topic=topics, review=reviews).select(
        "kind", "review_id", "topic", "terms", "weights"
    )


def new_review_matches(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Find the two earlier reviews with the most similar text for each new review."""
    earlier, new = _split_reviews_at_cutoff(spark, data_dir, cutoff)
    collection = TextCollection.build(earlier, new_folder(spark, "review_collection"))
    return collection.nearest(new).withColumnsRenamed(_REVIEW_COLUMN_RENAMES)


def new_review_topics(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Fit and save a topic model on earlier reviews; return its terms and new reviews' mixtures."""
    earlier, new = _split_reviews_at_cutoff(spark, data_dir, cutoff)
    folder = new_folder(spark, "review_topics")
    terms = (
        meaning.TopicModel.fit(earlier)
        .save(f"{folder}/model")
        .table.toDF("term", "weights")
    )
    mixtures = meaning.assign_topics(new, f"{folder}/model", f"{folder}/mixtures")
    return _union_by_kind(term=terms, review=mixtures).select(
        "kind",
        "term",
        "review_id",
        "weights",
        "known_terms",
        "unknown_terms",
        "log_perplexity",
    )


def _split_reviews_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: str
) -> list[DataFrame]:
    is_new = col("received_at") >= lit(cutoff).cast("timestamp_ntz")
    reviews = _read_reviews_with_body(spark, data_dir)
    return [
        get_review_texts(reviews.filter(condition)) for condition in (~is_new, is_new)
    ]


def _read_reviews_with_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews").filter("body IS NOT NULL")


def _union_by_kind(**dfs: DataFrame) -> DataFrame:
    combined = union_all(df.withColumn("kind", lit(kind)) for kind, df in dfs.items())
    return combined.withColumnsRenamed(_REVIEW_COLUMN_RENAMES)
