"""Text quality classifier using a linear SVM with naive Bayes features (NBSVM).

Binary n-gram features are scaled by their log-count ratio between good and bad texts (Wang and
Manning, 2012). The hinge loss is minimized by dual coordinate descent (Hsieh et al., 2008), and
logistic regression calibrates the margin into a probability.

N-grams come from three feature groups: words, word shapes, and flags marking whether a word
repeats the previous one. Each group is normalized separately so that the many word features of a
long text do not dominate its few shape features.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from delaycast.functions.columns import ColumnOrName
from delaycast.llm.blocks import (
    GOLDEN_RATIO_64,
    TextBlock,
    count_slots,
    distinct_slots,
    extend,
    is_first,
    map_texts,
    mix64,
    hash_spans,
    iter_table_slices,
)
from delaycast.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_ROWS,
    fit_logistic,
    sample_features,
    sigmoid,
)

QUALITY_THRESHOLD = 0.3

# Maximum n-gram length for words, word shapes and repeat flags, respectively.
_MAX_NGRAM_LENGTHS = (2, 3, 6)
_VIEW_BITS = 20
_NUM_SLOTS = len(_MAX_NGRAM_LENGTHS) << _VIEW_BITS
_CHARACTER_CLASSES = np.arange(256, dtype=np.uint64)
_CHARACTER_CLASSES[list(b"#$%&*+@^~")] = ord("#")
_CHARACTER_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_CHARACTER_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_CHARACTER_CLASSES[ord("a") : ord("z") + 1] = _CHARACTER_CLASSES[128:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """Linear model for the log-odds that a text is good: hashed n-gram weights (12 MB) and a bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        cost: float = 1.0,
        max_rows: int = MAX_SAMPLE_ROWS,
        max_bytes: int = MAX_SAMPLE_BYTES,
    ) -> "QualityModel":
        """Fit the model on ``text`` and ``label`` columns, where label 1 means good quality.

        Log-count ratios are computed from all rows. The SVM is fitted on a sample of at most
        ``max_rows`` texts and ``max_bytes`` of text; ``cost`` is its inverse regularization
        strength (C). If either class is missing, every text scores the smoothed fraction of
        positive examples, which is 0.5 for an empty training set.
        """

        def extract_labelled_slots(batch: pa.RecordBatch) -> np.ndarray:
            text_indices, slots = ngram_slots(batch["text"])
            return batch["label"].to_numpy()[text_indices] * _NUM_SLOTS + slots

        def extract_slot_lists(batch: pa.RecordBatch) -> pa.Array:
            text_indices, slots = ngram_slots(batch["text"])
            offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
            return pa.ListArray.from_arrays(offsets, slots.astype(np.int32))

        slot_lists, labels, sample_weights = sample_features(
            examples, extract_slot_lists, "array<int>", max_rows, max_bytes
        )
        num_negative, num_positive = np.bincount(labels, minlength=2)
        if not (num_negative and num_positive):
            return cls(
                np.zeros(_NUM_SLOTS, np.float32),
                float(np.log((num_positive + 1) / (num_negative + 1))),
            )
        ratios = log_count_ratios(
            count_slots(examples, extract_labelled_slots, 2 * _NUM_SLOTS).reshape(2, -1)
        )
        slots = [row.values.to_numpy() for row in slot_lists]
        values = [
            ratios[row] * _normalized_indicators(np.zeros_like(row), row)
            for row in slots
        ]
        weights, bias = dual_coordinate_descent(
            slots, values, 2 * labels - 1, _NUM_SLOTS, cost
        )
        margins = np.array(
            [[weights[row] @ value + bias] for row, value in zip(slots, values)]
        )
        slope, intercept = fit_logistic(margins, labels, sample_weights, penalty=1e-3)
        weights *= slope
        return cls(
            np.multiply(weights, ratios, out=ratios), float(slope * bias + intercept)
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is good. Null or blank text uses only the bias."""
        return map_texts(text, self.scores, "double")

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score an Arrow array of texts."""
        text_indices, slots = ngram_slots(texts)
        contributions = self.weights[slots] * _normalized_indicators(
            text_indices, slots
        )
        return pa.array(
            sigmoid(np.bincount(text_indices, contributions, len(texts)) + self.bias)
        )

    def keep_good(
        self,
        docs: DataFrame,
        threshold: float = QUALITY_THRESHOLD,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, without modifying or shuffling them."""
        return docs.filter(self.score(docs[text_col]) >= threshold)


def ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash slot) pairs as two parallel arrays."""
    block = TextBlock.of(texts)
    starts, ends = block.words()
    text_indices = block.owners(starts)
    word_hashes = hash_spans(block.data, starts, ends)
    shapes = np.zeros_like(word_hashes)
    for positions in (starts, np.maximum(ends - 2, starts), ends - 1):
        shapes = shapes << 8 | _CHARACTER_CLASSES[block.data[positions]]
    repeat_flags = (is_first(word_hashes) | is_first(text_indices)).astype(np.uint64)
    pairs = []
    for group, (tokens, max_length) in enumerate(
        zip((word_hashes, shapes, repeat_flags), _MAX_NGRAM_LENGTHS)
    ):
        ngrams = mix64(tokens + GOLDEN_RATIO_64)
        for length in range(1, max_length + 1):
            valid_starts = np.flatnonzero(
                text_indices[: len(ngrams)] == text_indices[length - 1 :]
            )
            slots = (ngrams[valid_starts] >> 64 - _VIEW_BITS).view(
                np.int64
            ) | group << _VIEW_BITS
            pairs.append((text_indices[valid_starts], slots))
            ngrams = extend(ngrams[:-1], tokens[length:])
    return distinct_slots(*map(np.concatenate, zip(*pairs)), _NUM_SLOTS.bit_length())


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each slot's log ratio of relative frequency in good texts to that in bad texts.

    Frequencies are normalized within each feature group. One pseudocount is split in proportion to
    the class totals, so unseen n-grams are neutral regardless of class imbalance.
    """
    ratios = np.empty(counts.shape[1], np.float32).reshape(len(_MAX_NGRAM_LENGTHS), -1)
    for group_counts, group_ratios in zip(
        np.split(counts, len(ratios), axis=1), ratios
    ):
        totals = group_counts.sum(axis=1, keepdims=True) + 1
        for chunk in iter_table_slices(len(group_ratios)):
            log_negative, log_positive = np.log1p(
                group_counts[:, chunk] * (totals.sum() / totals), dtype=np.float32
            )
            group_ratios[chunk] = log_positive - log_negative
    return ratios.ravel()


def dual_coordinate_descent(
    slots: list[np.ndarray],
    values: list[np.ndarray],
    signed_labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.02,
    max_passes: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias that minimize half their squared L2 norm plus ``cost`` times hinge loss.

    Each step solves exactly for one sparse row's dual variable. Rows that stay at a bound are
    dropped from the active set until the rest converge (shrinking). Convergence is only declared
    after a full pass over all rows stays within ``tolerance``.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = np.zeros(len(signed_labels))
    hessian_diagonal = [float(value @ value) + 1 for value in values]
    rng = np.random.default_rng(0)
    active_rows = range(len(signed_labels))
    for _ in range(max_passes):
        updated_rows, max_gradient = [], 0.0
        for row in rng.permutation(active_rows):
            gradient = (
                signed_labels[row] * (weights[slots[row]] @ values[row] + bias) - 1
            )
            new_alpha = min(
                max(alphas[row] - gradient / hessian_diagonal[row], 0.0), cost
            )
            if new_alpha != alphas[row]:
                step, alphas[row] = (new_alpha - alphas[row]) * signed_labels[
                    row
                ], new_alpha
                weights[slots[row]] += step * values[row]
                bias += step
                updated_rows.append(row)
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance and len(active_rows) == len(signed_labels):
            break
        active_rows = (
            updated_rows if max_gradient >= tolerance else range(len(signed_labels))
        )
    return weights, bias


def _normalized_indicators(text_indices: np.ndarray, slots: np.ndarray) -> np.ndarray:
    group_keys = text_indices * len(_MAX_NGRAM_LENGTHS) + (slots >> _VIEW_BITS)
    return 1 / np.sqrt(np.bincount(group_keys), dtype=np.float32)[group_keys]
