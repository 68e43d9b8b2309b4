"""Unsupervised text models: word embeddings and topic modelling.

Both train on the full corpus and store their per-word parameters in a DataFrame, so there is no
limit on vocabulary size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
)

from delaycast.functions.learning import array_argmax
from delaycast.functions.numbers import DEFAULT_SEED, uniform_hash
from delaycast.operators.arrays import to_matrix, to_list_array, sum_arrays_by_id
from delaycast.operators.joins import LookupTable
from delaycast.operators.matrices import summarize_tall_matrix
from delaycast.operators.ordering import top_k_per_group
from delaycast.plans.lineage import (
    cached,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from delaycast.reporting import report
from delaycast.sources.published import publish_table, read_published
from delaycast.text.blocks import Block, WordBlocks
from delaycast.text.counts import extract_content_words
from delaycast.vectors.neighbours import nearest_neighbours
from delaycast.vectors.transforms import l2_normalize

# Dirichlet priors (pseudocounts) for the document-topic and topic-word distributions.
_TOPIC_PRIOR = 0.1
_WORD_PRIOR = 0.05
_MIXTURE_STEPS = 25
# Sized so that a chunk's word probabilities stay in the CPU cache across all iterations.
_CHUNK_WORDS = 8_192


def fit_word_vectors(
    texts: DataFrame,
    width: int = 32,
    min_count: int = 5,
    window: int = 5,
    num_neighbours: int = 5,
    passes: int = 3,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Fit word embeddings from the positive PMI matrix of words co-occurring within ``window``.

    Skip-gram training factorizes this matrix implicitly (Levy and Goldberg, 2014). Here its rows
    are projected onto its leading subspace, found with a few ``passes`` of power iteration.

    Returns two DataFrames: each ``word`` with at least ``min_count`` occurrences, with its
    ``vector`` and ``nearest_words`` by cosine similarity; and each text's ``id`` with the mean
    ``vector`` of its in-vocabulary words.
    """
    blocks = WordBlocks(extract_content_words(texts))
    totals = blocks.vocabulary.groupBy("word").agg(F.sum("occurrences").alias("total"))
    frequent = totals.filter(col("total") >= min_count)
    vocabulary = materialize(
        frequent.select("word", monotonically_increasing_id().alias("id"))
    )
    ppmi, num_pairs = materialize_with_count(
        _compute_ppmi(blocks, vocabulary, window)
        .repartitionByRange("id", "partner")
        .sortWithinPartitions("id")
    )
    dims = sequence(lit(1), lit(width))
    initial_vector = transform(dims, lambda dim: uniform_hash(seed, dim, "word") - 0.5)
    vectors = LookupTable(
        vocabulary.select("id", initial_vector.alias("vector")).filter(
            lit(num_pairs > 0)
        ),
        "id",
    )
    for _ in range(passes if num_pairs else 0):
        eigvals, eigvecs = np.linalg.eigh(
            summarize_tall_matrix(vectors.table, "vector", width).gram
        )
        basis = eigvecs / np.sqrt(
            np.where(eigvals > 1e-12 * eigvals.max(), eigvals, np.inf)
        )
        vectors = LookupTable(_project_vectors(ppmi, vectors, basis), "id")

    vector = coalesce("vector", array_repeat(lit(0.0), width)).alias("vector")
    words = materialize(vectors.attach(vocabulary).select("word", vector))
    normalized = words.select(
        col("word").alias("id"), l2_normalize("vector").alias("vector")
    )
    ranked = sort_array(collect_list(struct("place", "neighbour")))
    neighbours = nearest_neighbours(normalized, width, num_neighbours).groupBy(
        col("id").alias("word")
    )
    neighbours = neighbours.agg(ranked.neighbour.alias("nearest_words"))

    def average_vectors(block: Block) -> dict:
        num_texts = len(block.ids)
        columns = block.matrix("vector", width).T.copy()
        sums = [
            np.bincount(block.texts, column[block.words], num_texts)
            for column in columns
        ]
        counts = np.bincount(block.texts, minlength=num_texts).clip(1)
        return {
            "id": block.ids,
            "vector": to_list_array(np.column_stack(sums) / counts[:, None]),
        }

    text_vectors = blocks.map(
        words, average_vectors, f"id {blocks.id_type}, vector array<double>"
    )
    return words.join(neighbours, "word", "left"), text_vectors


@dataclass(frozen=True)
class TopicModel:
    """Latent Dirichlet allocation, stored as per-topic probabilities (``chances``) by ``word``."""

    table: DataFrame

    @classmethod
    def fit(
        cls, texts: DataFrame, k: int = 10, passes: int = 12, seed: int = DEFAULT_SEED
    ) -> "TopicModel":
        """Fit the model by expectation-maximization. Each pass scans the full corpus."""
        blocks = WordBlocks(extract_content_words(texts))
        initial_counts = array(
            *(uniform_hash(seed, lit(topic), "word") for topic in range(k))
        )
        words = blocks.vocabulary.select("word").distinct()
        model = cls._from_counts(words.withColumn("counts", initial_counts), k)
        sums = array(*(F.sum(col("counts")[topic]) for topic in range(k))).alias(
            "counts"
        )
        schema = "word string, counts array<double>"
        with cached(blocks.rows):
            for _ in range(passes):
                partial_counts = blocks.map(model.table, _expected_topic_counts, schema)
                model = cls._from_counts(partial_counts.groupBy("word").agg(sums), k)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TopicModel":
        """Load a saved model from ``folder``."""
        return cls(read_published(spark, folder))

    def save(self, folder: str) -> "TopicModel":
        """Publish the table and return a model backed by the saved copy."""
        return TopicModel(publish_table(self.table, folder))

    def top_terms(self, num_terms: int = 10) -> DataFrame:
        """Return the most probable ``terms`` and their ``weights`` for each ``topic``."""
        word_probs = self.table.select(
            "word", posexplode("chances").alias("topic", "chance")
        )
        top = top_k_per_group(
            word_probs, ["topic"], [desc("chance"), "word"], num_terms
        )
        ranked = sort_array(collect_list(struct("place", "word", "chance")))
        return top.groupBy("topic").agg(
            ranked.word.alias("terms"), ranked.chance.alias("weights")
        )

    def mixtures(self, texts: DataFrame) -> DataFrame:
        """Infer each text's topic distribution (``weights``) and ``log_perplexity``.

        ``known_terms`` and ``unknown_terms`` count its in- and out-of-vocabulary terms. The weights
        and perplexity are null for a text with no in-vocabulary terms.
        """
        blocks = WordBlocks(extract_content_words(texts))
        schema = f"""
            id {blocks.id_type}, length int, known bigint, weights array<double>, surprise double"""
        return blocks.map(self.table, _infer_block_topics, schema).selectExpr(
            "id",
            "if(known > 0, weights, NULL) AS weights",
            "known AS known_terms",
            "length - known AS unknown_terms",
            "try_divide(surprise, known) AS log_perplexity",
        )

    @classmethod
    def _from_counts(cls, counts: DataFrame, k: int) -> "TopicModel":
        smoothed = [col("counts")[topic] + _WORD_PRIOR for topic in range(k)]
        counts, totals = materialize_with_metrics(
            counts,
            **{f"topic{topic}": F.sum(count) for topic, count in enumerate(smoothed)},
        )
        word_probs = (
            count / (total or 1) for count, total in zip(smoothed, totals.values())
        )
        return cls(counts.select("word", array(*word_probs).alias("chances")))


def fit_topics(
    texts: DataFrame, k: int = 10, num_terms: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Fit LDA and return the top terms per topic, and each text's ``weights`` and main ``topic``.

    Texts with no words get uniform weights.
    """
    model = TopicModel.fit(texts, k)
    weights = coalesce("weights", array_repeat(lit(1 / k), k)).alias("weights")
    mixtures = model.mixtures(texts).select("id", weights)
    return model.top_terms(num_terms), mixtures.withColumn(
        "topic", array_argmax("weights")
    )


def assign_topics(texts: DataFrame, model_folder: str, output_dir: str) -> DataFrame:
    """Infer topic mixtures with a saved model, publish them and report overall log perplexity."""
    model = TopicModel.load(texts.sparkSession, model_folder)
    mixtures = publish_table(model.mixtures(texts), output_dir)
    overall = mixtures.selectExpr(
        "try_divide(sum(log_perplexity * known_terms), sum(known_terms))"
    )
    report("assign_topics", log_perplexity=overall.first()[0])
    return mixtures


def _compute_ppmi(blocks: WordBlocks, vocabulary: DataFrame, window: int) -> DataFrame:
    """Compute positive pointwise mutual information (``weight``) per (``id``, ``partner``) pair.

    Co-occurrences are pre-aggregated per block, as unordered pairs, before the shuffle.
    """

    def count_cooccurrences(block: Block) -> dict:
        ids = block.known["id"].to_numpy()
        pair_keys = [np.empty(0, np.int64)]
        for offset in range(1, window + 1):
            in_window = block.texts[offset:] == block.texts[:-offset]
            in_window &= block.places[offset:] - block.places[:-offset] <= window
            first = block.words[:-offset][in_window]
            second = block.words[offset:][in_window]
            pair_keys.append(
                np.minimum(first, second) * len(ids) + np.maximum(first, second)
            )
        pairs, counts = np.unique(np.concatenate(pair_keys), return_counts=True)
        pair_ids = ids[np.stack(np.divmod(pairs, len(ids)))]
        return {
            "low": pair_ids.min(axis=0),
            "high": pair_ids.max(axis=0),
            "count": counts,
        }

    pair_counts = blocks.map(
        vocabulary, count_cooccurrences, "low bigint, high bigint, count bigint"
    )
    pair_counts = pair_counts.groupBy("low", "high").agg(F.sum("count").alias("count"))
    symmetric = pair_counts.selectExpr(
        "*", "explode(array_distinct(array(low, high))) AS id"
    ).selectExpr(
        "id",
        "if(id = low, high, low) AS partner",
        "if(low = high, 2, 1) * count AS count",
    )
    pairs, metrics = materialize_with_metrics(symmetric, all=F.sum("count"))
    marginals = LookupTable(
        pairs.groupBy("id").agg(F.sum("count").cast("double").alias("own")), "id"
    )
    pairs = marginals.attach(marginals.attach(pairs), id="partner", own="other")
    pmi = log(col("count") / (col("own") * col("other")) * (metrics["all"] or 1))
    return pairs.select("id", "partner", pmi.alias("weight")).filter("weight > 0")


def _project_vectors(
    ppmi: DataFrame, vectors: LookupTable, basis: np.ndarray
) -> DataFrame:
    """Compute the weighted sum of context vectors per ``id`` and project it onto ``basis``."""

    def scale_vectors(batch: pa.RecordBatch) -> np.ndarray:
        return batch["weight"].to_numpy()[:, None] * to_matrix(batch["vector"])

    joined = vectors.attach(ppmi, "inner", id="partner").drop("partner")
    # A broadcast join preserves the sort order of the PPMI rows.
    return sum_arrays_by_id(
        joined, scale_vectors, lambda sums: sums @ basis, is_sorted=vectors.is_small
    )


def _expected_topic_counts(block: Block) -> dict:
    """Compute the expected count per topic for each word in the block (the E-step)."""
    if not len(block.known):
        return {"word": [], "counts": []}
    word_probs = to_matrix(block.known["chances"])
    text_indices, word_indices, counts = bags = block.bags()
    mixtures, likelihoods = _infer_topic_proportions(
        word_probs, *bags, len(block.ids), _MIXTURE_STEPS - 1
    )
    weights = counts / likelihoods
    sums = [
        np.bincount(word_indices, weights * column[text_indices])
        for column in mixtures.T
    ]
    return {
        "word": block.known["word"],
        "counts": to_list_array(word_probs * np.column_stack(sums)),
    }


def _infer_block_topics(block: Block) -> dict:
    """Compute each text's topic mixture, in-vocabulary word count and negative log-likelihood."""
    word_probs = (
        to_matrix(block.known["chances"]) if len(block.known) else np.empty((0, 1))
    )
    text_indices, _, counts = bags = block.bags()
    mixtures, likelihoods = _infer_topic_proportions(
        word_probs, *bags, len(block.ids), _MIXTURE_STEPS
    )
    return {
        "id": block.ids,
        "length": block.lengths,
        "known": np.bincount(block.texts, minlength=len(block.ids)),
        "weights": to_list_array(mixtures),
        "surprise": -np.bincount(
            text_indices, counts * np.log(likelihoods), len(block.ids)
        ),
    }


def _infer_topic_proportions(
    word_probs: np.ndarray,
    text_indices: np.ndarray,
    word_indices: np.ndarray,
    counts: np.ndarray,
    num_texts: int,
    num_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Infer each text's topic mixture and the likelihood of each of its words under that mixture.

    Texts with the same number of distinct words are batched, so each iteration is two matrix
    multiplications.
    """
    lengths = np.bincount(text_indices, minlength=num_texts)
    starts = np.cumsum(lengths) - lengths
    mixtures = np.zeros((num_texts, word_probs.shape[1]))
    likelihoods = np.empty(len(word_indices))
    for length in np.unique(lengths[lengths > 0]):
        bucket = np.flatnonzero(lengths == length)
        chunk_size = max(_CHUNK_WORDS // length, 1)
        for chunk in np.split(bucket, range(chunk_size, len(bucket), chunk_size)):
            entries = starts[chunk, None] + np.arange(length)
            probs = word_probs[word_indices[entries]]
            weights = counts[entries].astype(float)[:, :, None]
            mixture = np.ones((len(chunk), word_probs.shape[1], 1))
            total = (
                weights.sum(axis=1, keepdims=True) + _TOPIC_PRIOR * word_probs.shape[1]
            )
            for _ in range(num_iterations):
                mixture *= probs.mT @ (weights / (probs @ mixture))
                mixture += _TOPIC_PRIOR
                mixture /= total
            mixtures[chunk], likelihoods[entries] = (
                mixture[:, :, 0],
                (probs @ mixture)[:, :, 0],
            )
    return mixtures, likelihoods
