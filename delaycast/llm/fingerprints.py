"""Similarity digests built from a text's statistically improbable features (Roussev, 2010).

Each byte window is ranked by how rare its entropy is in the corpus. A window is selected as a
feature if it is the rarest in enough overlapping neighbourhoods. Selection depends only on nearby
bytes, so a passage yields the same features wherever it appears. Features are inserted in order
into a chain of small Bloom filters, and digests are compared by the bit overlap of their filters.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from delaycast.functions.columns import ColumnOrName
from delaycast.llm.blocks import (
    TextBlock,
    count_slots,
    extend,
    is_first,
    map_texts,
    mix64,
    concat_ranges,
    hash_spans,
)
from delaycast.llm.corpus import select_id_and_text, sanitize_text

WINDOW_BYTES = 32
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

_ENTROPY_SCALE = 1000
# Windows below 10% of the maximum entropy, such as padding, are uninformative.
_MIN_ENTROPY_LEVEL = _ENTROPY_SCALE // 10
_MIN_POPULARITY_SCORE = WINDOW_BYTES // 4
_CHANCE_OVERLAP_STDDEVS = 4
_FILTER_PAIRS_PER_BATCH = 1 << 15

# A byte that occurs c times lowers a window's entropy by c log c, computed in fixed point.
_FIXED_POINT_BITS = 12
_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_LOSS = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_ENTROPY_LOSS_DELTAS = np.diff(
    np.round(_ENTROPY_LOSS / _ENTROPY_LOSS[-1] * (_ENTROPY_SCALE << _FIXED_POINT_BITS))
).astype(np.int32)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes similarity digests using a corpus histogram of entropy levels.

    Digests are only comparable if they come from the same fingerprinter.
    """

    level_counts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, text_col: str = "text") -> "Fingerprinter":
        """Build the entropy histogram from every window of every text."""
        texts = docs.select(sanitize_text(docs[text_col]).alias("text"))

        def get_levels(batch: pa.RecordBatch) -> np.ndarray:
            return entropy_levels(TextBlock.of(batch["text"]))

        return cls(count_slots(texts, get_levels, _ENTROPY_SCALE + 1))

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute each full text's digest: 256 bytes per 128 features (about 2.5 KB of prose).

        A text too short or repetitive to yield features is hashed whole as a single feature.
        Nulls are treated as empty.
        """
        return map_texts(text, self.digests, "binary")

    def digests(self, texts: pa.Array) -> pa.Array:
        """Compute the digest of each text in an Arrow array."""
        block = TextBlock.of(texts)
        starts = self.feature_starts(block)
        featureless = np.flatnonzero(
            np.diff(np.searchsorted(starts, block.offsets)) == 0
        )
        insert_idx = np.searchsorted(starts, block.offsets[featureless])
        ends = np.insert(
            starts + WINDOW_BYTES, insert_idx, block.offsets[featureless + 1] - 1
        )
        starts = np.insert(starts, insert_idx, block.offsets[featureless])
        hashes = mix64(hash_spans(block.data, starts, ends))
        text_ids = block.owners(starts)
        unique = np.sort(
            np.unique(extend(hashes, text_ids.view(np.uint64)), return_index=True)[1]
        )
        return _build_bloom_filter_chains(hashes[unique], np.bincount(text_ids[unique]))

    def feature_starts(self, block: TextBlock) -> np.ndarray:
        """Return the offsets of windows that are the leftmost rarest in enough neighbourhoods."""
        invalid_rank = _ENTROPY_SCALE + 1
        ranks = np.argsort(np.argsort(self.level_counts, kind="stable"))
        ranks[:_MIN_ENTROPY_LEVEL] = invalid_rank
        size = len(block.data)
        shift = size.bit_length()
        dtype = np.min_scalar_type((invalid_rank + 1) << shift)
        keys = (ranks << shift).astype(dtype)[entropy_levels(block)] | np.arange(
            size, dtype=dtype
        )
        minima = np.pad(keys, WINDOW_BYTES, constant_values=invalid_rank << shift)
        width = 1
        while width < WINDOW_BYTES:
            minima = np.minimum(minima[:-width], minima[width:])
            width = 2 * width
        # The neighbourhoods in which a window has the minimum rank are contiguous.
        lag = _MIN_POPULARITY_SCORE - 1
        selected = minima[:-lag][
            (minima[:-lag] == minima[lag:]) & is_first(minima[:-lag])
        ]
        return (selected[selected >> shift < invalid_rank] & ((1 << shift) - 1)).astype(
            np.int64
        )


def entropy_levels(block: TextBlock) -> np.ndarray:
    """Return the entropy (0 to 1000) of the window at each byte, or 0 if it overruns its text.

    Sliding the window by one byte changes only two counts, so entropy is a running sum of deltas.
    """
    data = np.pad(block.data, (0, WINDOW_BYTES - 1))
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal
    deltas = _ENTROPY_LOSS_DELTAS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_LOSS_DELTAS.take(equal_after[:-WINDOW_BYTES])
    levels = _ENTROPY_SCALE - (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> _FIXED_POINT_BITS
    )
    tail_lengths = np.minimum(np.diff(block.offsets), WINDOW_BYTES)
    levels[concat_ranges(block.offsets[1:] - tail_lengths, tail_lengths)] = 0
    return levels.astype(np.intp)


def _build_bloom_filter_chains(
    hashes: np.ndarray, features_per_text: np.ndarray
) -> pa.Array:
    bounds = np.append(0, np.cumsum(-(-features_per_text // FEATURES_PER_FILTER)))
    filter_ids = (
        concat_ranges(bounds[:-1] * FEATURES_PER_FILTER, features_per_text)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros(bounds[-1] * FILTER_BITS, bool)
    for _ in range(BITS_PER_FEATURE):
        bits[filter_ids * FILTER_BITS + (hashes & (FILTER_BITS - 1)).view(np.int64)] = (
            True
        )
        hashes = hashes >> (FILTER_BITS - 1).bit_length()
    offsets = (bounds * (FILTER_BITS // 8)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.packbits(bits))]
    return pa.Array.from_buffers(pa.binary(), len(features_per_text), buffers)


def digest_similarity(left: bytes, right: bytes) -> float:
    """Estimate the fraction (0 to 1) of the smaller digest's features contained in the other.

    Each filter is compared with every pair of adjacent filters in the other digest, because shifted
    content spans two filters. Only bit overlap above that expected by chance is counted.
    """
    if left == right:
        return 1.0
    by_size = sorted(
        (left, right), key=lambda digest: (int.from_bytes(digest).bit_count(), digest)
    )
    small, large = (
        np.frombuffer(d, np.uint64).reshape(-1, FILTER_BITS // 64) for d in by_size
    )
    if len(large) > 1:
        large = large[:-1] | large[1:]
    bit_counts = np.bitwise_count(small).sum(axis=1, dtype=np.float64)
    fill_ratio = np.bitwise_count(large).sum(axis=1) / FILTER_BITS
    matched_bits = 0.0
    batch_size = max(1, _FILTER_PAIRS_PER_BATCH // len(large))
    for start in range(0, len(small), batch_size):
        set_bits = bit_counts[start : start + batch_size, None]
        overlap = np.bitwise_count(small[start : start + batch_size, None] & large).sum(
            axis=2
        )
        excess = overlap - set_bits * fill_ratio
        threshold = _CHANCE_OVERLAP_STDDEVS * np.sqrt(
            set_bits * fill_ratio * (1 - fill_ratio)
        )
        is_significant = (overlap >= np.minimum(set_bits, BITS_PER_FEATURE)) & (
            excess > threshold
        )
        matched_bits += (
            np.where(is_significant, excess / (1 - fill_ratio), 0).max(axis=1).sum()
        )
    return min(1.0, float(matched_bits / bit_counts.sum()))


def fingerprint_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Apply :func:`digest_similarity` to two digest columns, returning null if either is null."""

    @arrow_udf("double")
    def compare_digests(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist())
        return pa.array(
            [digest_similarity(*p) if all(p) else None for p in pairs], pa.float64()
        )

    return compare_digests(left, right)


def fingerprint_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fit a fingerprinter on the documents and return each row's ``doc_id`` and ``fingerprint``.

    Identical texts get identical fingerprints, and nulls are treated as empty. No text is shuffled.
    """
    df = select_id_and_text(docs, id_col, text_col)
    return df.select(
        "doc_id", Fingerprinter.fit(df).fingerprint("text").alias("fingerprint")
    )
