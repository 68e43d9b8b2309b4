"""Order each document's shingles by corpus-wide document frequency.

Documents are hash-partitioned into blocks of a few megabytes. Shingle counts are pre-aggregated
per block, summed per hash bucket and shuffled back to the blocks. Even a shingle that occurs in a
third of all documents therefore costs only one entry of about four bytes per block.

Shingles unique to one document cannot contribute to any overlap, so only their count is kept.
Most documents have too many unique shingles to reach the similarity threshold and are pruned.
"""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from delaycast.llm.blocks import is_first, mix64
from delaycast.llm.corpus import settle
from delaycast.llm.shingles import shingle_sets
from delaycast.operators.arrays import get_column_type
from delaycast.plans.sizing import get_shuffle_partitions

# Global orderings of the shared shingles. Unshared shingles sort first in every ordering.
SHINGLE_ORDERINGS = ("rarest_first", "commonest_first", "scrambled")

_BLOCK_BYTES = 4 * 1024 * 1024
_ROW_BYTES = 64
_BLOCKS_PER_BUCKET = 2
_BLOCKS_PER_TASK = 32
_MESSAGE_KEY_SCHEMA = "block bigint, bucket bigint"
_PROFILE_SCHEMA = pa.schema(
    {"size": pa.int64(), "digest": pa.binary(), "shared_size": pa.int64()}
    | dict.fromkeys(("shared", *SHINGLE_ORDERINGS), pa.list_(pa.int64()))
)


def build_shingle_profiles(df: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Materialize one profile, with a unique ``row`` id, per input row of ``doc_id`` and ``text``.

    Every profile has ``doc_id``, ``text_hash`` and ``size``, the number of distinct shingles.
    Documents that could reach the similarity threshold also get the ``digest`` of their shingle
    set, their ``shared`` shingles, ``shared_size``, and a prefix of the shared shingles for each
    ordering in ``SHINGLE_ORDERINGS``.
    """
    total_bytes = df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_blocks = max(
        math.ceil(total_bytes / _BLOCK_BYTES), _BLOCKS_PER_BUCKET * num_partitions
    )
    docs_by_block = (
        df.withColumn("text_hash", xxhash64("text"))
        .withColumn("block", pmod(xxhash64("doc_id", "text_hash"), lit(num_blocks)))
        .repartition(max(num_partitions, num_blocks // _BLOCKS_PER_TASK), "block")
        .groupBy("block")
    )
    partial_counts_df = docs_by_block.applyInArrow(
        lambda docs: _count_block_shingles(
            docs, width, num_blocks // _BLOCKS_PER_BUCKET
        ),
        f"{_MESSAGE_KEY_SCHEMA}, keys binary, counts binary",
    )
    levels_df = partial_counts_df.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, f"{_MESSAGE_KEY_SCHEMA}, levels binary"
    )
    schema = (
        f"doc_id {get_column_type(df, 'doc_id')}, text_hash bigint, size bigint, "
        "digest binary, shared_size bigint, "
    ) + ", ".join(f"{name} array<bigint>" for name in ("shared", *SHINGLE_ORDERINGS))
    profiles_df = docs_by_block.cogroup(levels_df.groupBy("block")).applyInArrow(
        lambda docs, block_levels: _build_block_profiles(
            docs, block_levels, width, threshold
        ),
        schema,
    )
    return settle(profiles_df.withColumn("row", monotonically_increasing_id()))


def _count_block_shingles(docs: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Return a block's sorted distinct shingles and their counts, with one row per bucket.

    The high 32 bits of a hash select the bucket and the low 32 bits are the key. Shingles that
    collide on both are counted together, which can only overestimate their frequency.
    """
    shingles, counts = _unique_with_counts(
        shingle_sets(docs["text"].combine_chunks(), width)
    )
    bucket_ids = ((shingles >> 32) * num_buckets >> 32).view(np.int64)
    offsets = np.flatnonzero(np.append(is_first(bucket_ids), True))
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, docs["block"][0].as_py()),
            "bucket": bucket_ids[offsets[:-1]],
            "keys": _pack_binary(shingles.astype(np.uint32), offsets),
            "counts": _pack_binary(np.minimum(counts, 255).astype(np.uint8), offsets),
        }
    )


def _compute_frequency_levels(tallies: pa.Table) -> pa.Table:
    """Map each block's keys to log-scaled levels of their total counts, where 0 means unique."""
    key_codes, _ = pd.factorize(_unpack_binary(tallies["keys"], np.uint32))
    totals = np.bincount(key_codes, _unpack_binary(tallies["counts"], np.uint8))
    levels = np.ceil(2 * np.log2(totals)).astype(np.uint8)[key_codes]
    offsets = np.cumsum([0, *map(len, tallies["counts"].to_pylist())])
    return tallies.select(["block", "bucket"]).append_column(
        "levels", _pack_binary(levels, offsets)
    )


def _build_block_profiles(
    docs: pa.Table, block_levels: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Build a shingle profile for each document in a block."""
    doc_shingles = shingle_sets(docs["text"].combine_chunks(), width)
    levels = _unpack_binary(block_levels.sort_by("bucket")["levels"], np.uint8)
    shared_index = pd.Index(_unique_with_counts(doc_shingles)[0][levels > 0])
    levels = np.append(levels[levels > 0], np.uint8(0))[
        shared_index.get_indexer(np.concatenate(doc_shingles))
    ]
    doc_levels = np.split(
        levels, np.cumsum([len(shingles) for shingles in doc_shingles])[:-1]
    )
    records = [
        _build_document_profile(*pair, threshold)
        for pair in zip(doc_shingles, doc_levels)
    ]
    profiles = pa.Table.from_pylist(records, _PROFILE_SCHEMA)
    doc_keys = docs.select(["doc_id", "text_hash"])
    return pa.table(
        doc_keys.columns + profiles.columns,
        doc_keys.column_names + _PROFILE_SCHEMA.names,
    )


def _build_document_profile(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> dict:
    size = len(shingles)
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    prefix_length = np.count_nonzero(levels) - min_overlap + 1
    if not size or prefix_length <= 0:
        return {"size": size}
    shared = shingles[levels > 0]
    rarest_first = shared[np.argsort(levels[levels > 0], kind="stable")]
    orderings = (rarest_first, rarest_first[::-1], shared[np.argsort(mix64(shared))])
    return {
        "size": size,
        "digest": hashlib.blake2b(shingles, digest_size=16).digest(),
        "shared_size": len(shared),
        "shared": shared.view(np.int64),
        **{
            name: ordering[:prefix_length].astype(np.int64)
            for name, ordering in zip(SHINGLE_ORDERINGS, orderings)
        },
    }


def _unique_with_counts(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sorted_values = np.sort(np.concatenate(arrays))
    run_starts = np.flatnonzero(is_first(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_binary(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
