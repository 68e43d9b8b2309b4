"""Vectorized text processing within a task, using flat NumPy arrays of bounded size."""

import itertools
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from delaycast.functions.columns import ColumnOrName
from delaycast.llm.corpus import sanitize_text
from delaycast.plans.sizing import get_shuffle_partitions

# Small enough for a block's temporary arrays to fit in the CPU cache.
BLOCK_BYTES = 256 * 1024
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)
_MIN_STRIPE_SIZE = 256


@dataclass(frozen=True)
class TextBlock:
    """A buffer of newline-terminated UTF-8 texts and their byte offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBlock":
        """Build a block from one or more non-null texts."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
        _, offsets, data = terminated.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        return cls(np.frombuffer(data, np.uint8, offsets[-1]), offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must be sorted."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.offsets))
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of tokens delimited by ASCII whitespace."""
        return runs((self.data != 32) & (self.data - np.uint8(9) > 4))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def is_first(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    for shift, multiplier in _SPLITMIX_STEPS:
        values = values ^ (values >> shift)
        values *= multiplier
    values ^= values >> 31
    return values


def read_uint64_le(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[positions]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lengths = ends - starts
    hashes = mix64(read_uint64_le(data, starts) & BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        span_ids = np.repeat(long_spans, counts)
        chunks = read_uint64_le(data, starts[span_ids] + offsets)
        chunks &= BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        chunks += mix64(offsets.view(np.uint64))
        hashes[long_spans] += np.add.reduceat(mix64(chunks), np.cumsum(counts) - counts)
    return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def extend(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one more element."""
    return mix64(hashes * GOLDEN_RATIO_64 + next_values)


def distinct_slots(
    text_ids: np.ndarray, slots: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Sort and deduplicate (text index, slot) pairs. Slots must be below ``2 ** bits``."""
    pairs = np.sort(text_ids << bits | slots, axis=None)
    pairs = pairs[is_first(pairs)]
    return pairs >> bits, pairs & ((1 << bits) - 1)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``block_bytes`` bytes each. Longer texts are never split."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        is_first((np.cumsum(lengths) - lengths) // block_bytes)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(texts)]))


def iter_table_slices(num_slots: int) -> Iterator[slice]:
    """Yield slices of table slots small enough for their temporary arrays to fit in a block."""
    step = BLOCK_BYTES // 8
    return (slice(start, start + step) for start in range(0, num_slots, step))


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` block by block to produce one value per text. Nulls are treated as empty."""

    @arrow_udf(return_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_block_slices(texts)]
        )

    return map_blocks(sanitize_text(text))


def count_slots(
    df: DataFrame, get_slots: Callable[[pa.RecordBatch], np.ndarray], num_slots: int
) -> np.ndarray:
    """Count how often ``get_slots`` emits each slot in ``range(num_slots)`` across all blocks.

    ``df`` must have a ``text`` column. Each task builds one table of partial counts. The tables are
    split into stripes and summed in a shuffle, so the data collected to the driver scales with the
    model rather than the corpus. Counts are exact and use the smallest unsigned dtype that fits.
    Stripes are collected compressed and decompressed one at a time, so only one copy of the table
    is held in memory.
    """
    # An odd stripe count is coprime with powers of two, which avoids skew from bit-packed slots.
    num_stripes = (
        min(get_shuffle_partitions(df.sparkSession), num_slots // _MIN_STRIPE_SIZE) | 1
    )
    schema = "stripe bigint, places array<int>, counts array<bigint>"

    def to_sparse(stripe: int, counts: np.ndarray) -> dict:
        indices = np.flatnonzero(counts != 0)
        return {
            "stripe": stripe,
            "places": indices.astype(np.int32),
            "counts": counts[indices],
        }

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, np.int64)
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                np.add.at(counts, get_slots(batch[block]), 1)
        yield pa.RecordBatch.from_pylist(
            [to_sparse(i, counts[i::num_stripes]) for i in range(num_stripes)]
        )

    def sum_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        stripe = key[0].as_py()
        counts = np.zeros(len(range(stripe, num_slots, num_stripes)), np.int64)
        for batch in batches:
            np.add.at(
                counts,
                *(batch[name].flatten().to_numpy() for name in ("places", "counts"))
            )
        downcast = counts.astype(np.min_scalar_type(counts.max()))
        row = {
            "stripe": stripe,
            "kind": downcast.dtype.str,
            "counts": zlib.compress(downcast, 1),
        }
        yield pa.RecordBatch.from_pylist([row])

    partials = df.mapInArrow(count_partition, schema).groupBy("stripe")
    sums = partials.applyInArrow(
        sum_stripe, "stripe bigint, kind string, counts binary"
    ).toArrow()
    dtypes = sums["kind"].to_pylist()
    totals = np.zeros(num_slots, np.result_type(np.uint8, *set(dtypes)))
    for stripe, dtype, counts in zip(
        sums["stripe"].to_pylist(), dtypes, sums["counts"]
    ):
        totals[stripe::num_stripes] = np.frombuffer(
            zlib.decompress(counts.as_buffer()), dtype
        )
    return totals
