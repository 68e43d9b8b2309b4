"""Toxicity scoring for deobfuscated text.

Toxicity is usually concentrated in a few words among many neutral ones. Each deobfuscated word and
each of its prefixes is weighted by a lower confidence bound on the toxic rate of the labelled texts
that contain it. A text's features are its maximum word weight, its maximum sliding-window weights
and its total weight per 100 words. A logistic regression maps these features to a score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.functions.columns import ColumnOrName
from delaycast.llm.blocks import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    TextBlock,
    count_slots,
    distinct_slots,
    read_uint64_le,
    map_texts,
    mix64,
    hash_spans,
    iter_table_slices,
)
from delaycast.llm.corpus import settle
from delaycast.llm.deobfuscation import Restorer
from delaycast.llm.shingles import shingle_sets
from delaycast.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_ROWS,
    fit_logistic,
    sample_features,
    sigmoid,
)
from delaycast.operators.arrays import to_list_array

TOXICITY_THRESHOLD = 0.5

_SLOT_BITS = 22
_STEM_BYTES = range(4, 9)
_PASSAGE_WORDS = (1, 64, 512)
_NUM_SIGNALS = len(_PASSAGE_WORDS) + 1
_WILSON_Z_SCORE = 1.5
_MAX_QUANTIZED_WEIGHT = 255
# Pseudo-count of neutral words, so one borderline word cannot flag a very short text as toxic.
_PADDING_WORDS = 20
_L2_PENALTY = 0.03


@dataclass(frozen=True)
class Words:
    """A batch of deobfuscated words: each word's text index and its word and prefix hash slots."""

    texts: int
    owners: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, restorer: Restorer) -> "Words":
        """Deobfuscate and tokenize the texts, then hash each word and its prefixes."""
        block = TextBlock.of(restorer.restore(texts, letters_only=True))
        starts, ends = block.words()
        word_hashes = mix64(hash_spans(block.data, starts, ends))
        prefix_bytes = read_uint64_le(block.data, starts)
        prefix_hashes = (
            np.where(
                ends - starts >= size,
                mix64((prefix_bytes & BYTE_MASKS[size]) + GOLDEN_RATIO_64),
                word_hashes,
            )
            for size in _STEM_BYTES
        )
        slots = np.array([word_hashes, *prefix_hashes]) >> 64 - _SLOT_BITS
        return cls(len(block), block.owners(starts), slots.view(np.int64))

    def signals(self, slot_weights: np.ndarray) -> np.ndarray:
        """Return the square roots of each text's max window weights and weight per 100 words."""
        cumulative_weights = np.append(
            0, np.cumsum(slot_weights.max(axis=0), dtype=np.int64)
        )
        offsets = np.searchsorted(self.owners, np.arange(self.texts + 1))
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        text_ends = offsets[self.owners + 1]
        features = np.zeros((self.texts, _NUM_SIGNALS))
        for column, window_size in enumerate(_PASSAGE_WORDS):
            window_ends = np.minimum(
                np.arange(len(self.owners)) + window_size, text_ends
            )
            window_sums = cumulative_weights[window_ends] - cumulative_weights[:-1]
            features[nonempty_rows, column] = np.maximum.reduceat(
                window_sums, offsets[nonempty_rows]
            )
        features[:, -1] = (
            100
            * np.diff(cumulative_weights[offsets])
            / (np.diff(offsets) + _PADDING_WORDS)
        )
        return np.sqrt(features / _MAX_QUANTIZED_WEIGHT)


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator, hashed word and prefix weights, and regression coefficients (9 MB total)."""

    restorer: Restorer
    weights: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        restorer: Restorer,
        examples: DataFrame,
        max_rows: int = MAX_SAMPLE_ROWS,
        max_bytes: int = MAX_SAMPLE_BYTES,
    ) -> "ToxicityModel":
        """Fit the model on ``text`` and ``label`` columns, where label 1 means toxic.

        Word weights are computed over all rows, counting each group of near-duplicates once so
        that it cannot inflate the weights of its neutral words. The regression is fitted on
        leave-one-out features from a sample of at most ``max_rows`` texts and ``max_bytes`` of
        text. If a class is missing, every text gets the same score, which is below 0.5 if there
        were no toxic examples.
        """
        minhash = map_texts("text", _min_shingle_hashes, "bigint").alias("family")
        deduplicated_df = examples.groupBy("label", minhash).agg(
            F.min("text").alias("text")
        )
        examples = settle(deduplicated_df.select("text", "label"))

        def get_labelled_slots(batch: pa.RecordBatch) -> np.ndarray:
            words = Words.of(batch["text"], restorer)
            text_indices, slots = distinct_slots(words.owners, words.slots, _SLOT_BITS)
            return batch["label"].to_numpy()[text_indices] << _SLOT_BITS | slots

        counts = count_slots(examples, get_labelled_slots, 2 << _SLOT_BITS)
        clean_counts, toxic_counts = counts.reshape(2, -1)
        base_rate = float((toxic_counts.sum() + 1) / (counts.sum() + 2))
        # Capturing the counts in a closure would copy them in memory; a broadcast streams them.
        broadcast_counts = examples.sparkSession.sparkContext.broadcast(
            (clean_counts, toxic_counts)
        )

        def compute_leave_one_out_features(batch: pa.RecordBatch) -> pa.Array:
            words = Words.of(batch["text"], restorer)
            word_labels = batch["label"].to_numpy()[words.owners]
            clean_doc_freq, toxic_doc_freq = (
                table[words.slots] for table in broadcast_counts.value
            )
            leave_one_out_counts = (
                clean_doc_freq - (1 - word_labels),
                toxic_doc_freq - word_labels,
            )
            return to_list_array(
                words.signals(word_weights(*leave_one_out_counts, base_rate))
            )

        features, labels, sample_weights = sample_features(
            examples,
            compute_leave_one_out_features,
            "array<double>",
            max_rows,
            max_bytes,
        )
        broadcast_counts.destroy()
        weights = np.zeros(len(toxic_counts), np.uint8)
        for table_slice in iter_table_slices(len(toxic_counts)):
            toxic_slots = table_slice.start + np.flatnonzero(toxic_counts[table_slice])
            weights[toxic_slots] = word_weights(
                clean_counts[toxic_slots], toxic_counts[toxic_slots], base_rate
            )
        return cls(
            restorer,
            weights,
            _fit_nonnegative_logistic(features, labels, sample_weights),
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a text is toxic. Null and wordless texts score lowest."""
        restorer = self.restorer
        weights = self.weights
        coefficients = self.coefficients

        def score_batch(texts: pa.Array) -> pa.Array:
            words = Words.of(texts, restorer)
            terms = words.signals(weights[words.slots]) * coefficients[:-1]
            return pa.array(sigmoid(terms.sum(axis=1) + coefficients[-1]))

        return map_texts(text, score_batch, "double")

    def keep_clean(
        self,
        docs: DataFrame,
        threshold: float = TOXICITY_THRESHOLD,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to rows whose text scores below the threshold, without a shuffle."""
        return docs.filter(self.score(docs[text_col]) < threshold)


def word_weights(
    clean_counts: np.ndarray, toxic_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute word weights from 0 to 255 from clean and toxic document frequencies.

    The weight measures how far the Wilson lower bound of the toxic rate exceeds the base rate.
    Cubing the excess suppresses the many words that only correlate with a language or topic.
    """
    total = clean_counts.astype(np.float64) + toxic_counts
    z_squared = _WILSON_Z_SCORE**2
    margin = np.sqrt(
        z_squared
        * (toxic_counts * (clean_counts / np.maximum(total, 1)) + z_squared / 4)
    )
    lower_bound = (toxic_counts + z_squared / 2 - margin) / (total + z_squared)
    excess = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    return np.round(_MAX_QUANTIZED_WEIGHT * excess * excess * excess).astype(np.uint8)


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        [int(hashes[:1].sum()) >> 1 for hashes in shingle_sets(texts)], pa.int64()
    )


def _fit_nonnegative_logistic(
    features: list[pa.Scalar], labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with non-negative slopes, so toxic words never lower a score."""
    coefficients = np.zeros(_NUM_SIGNALS + 1)
    num_clean, num_toxic = np.bincount(labels, minlength=2)
    coefficients[-1] = np.log((num_toxic + 1) / (num_clean + 2))
    active_features = list(range(_NUM_SIGNALS))
    matrix = np.array([row.as_py() for row in features])
    while num_clean and num_toxic and active_features:
        fitted = fit_logistic(matrix[:, active_features], labels, weights, _L2_PENALTY)
        if fitted[:-1].min() >= 0:
            coefficients[[*active_features, -1]] = fitted
            break
        del active_features[fitted[:-1].argmin()]
    return coefficients
