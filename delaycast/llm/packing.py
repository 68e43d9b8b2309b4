"""Bin packing of pieces into fixed-size sequences, with a bound on the optimality gap.

Pieces are hashed into partitions of bounded size, each packed by best-fit decreasing. Dual feasible
functions (Fekete and Schepers, 2001) give a lower bound on a partition's sequence count, and a
partition that meets its bound is final. The others keep their full sequences and reshuffle the
rest, which are repacked wherever that reduces the sequence count.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from delaycast.llm.corpus import settle
from delaycast.llm.tokenization import SEQUENCE_TOKENS, tokenize_into_pieces
from delaycast.operators.reshaping import union_all
from delaycast.plans.lineage import materialize_with_metrics
from delaycast.reporting import report

PIECES_PER_PARTITION = 32_768

_DUAL_FEASIBLE_STEPS = 12
_NUM_THRESHOLDS = 256
_SEQUENCE_BITS = 32
_PLACEMENT_SCHEMA = (
    "serial bigint, rank bigint, length bigint, sequence_id bigint, offset bigint, full boolean, "
    "gap bigint, leads boolean"
)


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and offset, placing the longest first into the fullest bin it fits."""
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    num_bins = 0
    sorted_placements = []
    for length in lengths[order].tolist():
        # Bit r of ``free_space_mask`` is set while some bin has exactly r tokens of free space.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        sorted_placements.append((bin_id, capacity - free_space))
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    placements = np.empty((len(lengths), 2), np.int64)
    placements[order] = np.reshape(sorted_placements, (-1, 2))
    return placements[:, 0], placements[:, 1]


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bins needed for ``counts[n]`` pieces of each length up to capacity.

    A dual feasible function rescales pieces so that any set that fitted into a bin still does, so
    the rescaled total is also a lower bound. Two families are composed here: one drops pieces below
    a threshold and rounds their complements up to a full bin, the other is a step function.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    thresholds = np.linspace(0, capacity // 2, _NUM_THRESHOLDS + 1, dtype=np.int64)[
        :, None
    ]
    rescaled = np.where(
        lengths > capacity - thresholds, capacity, lengths * (lengths >= thresholds)
    )
    bounds = [-(-(rescaled @ counts[lengths]).max() // capacity)]
    for steps in range(1, _DUAL_FEASIBLE_STEPS + 1):
        sizes = np.arange(capacity + 1)
        quotients, remainders = np.divmod(sizes * (steps + 1), capacity)
        rounded = np.where(remainders == 0, sizes * steps, quotients * capacity)
        bounds.append(
            -(-(rounded[rescaled] @ counts[lengths]).max() // (steps * capacity))
        )
    return int(max(bounds))


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PIECES_PER_PARTITION,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Every row is placed exactly once, even with duplicate rows or null ids, and the pieces of a
    sequence are contiguous. Partitioning and tie-breaking use a hash of the three columns, so the
    packing does not depend on the input's order or partitioning. Other columns, such as the token
    ids, are materialized once and joined back at the end; existing ``sequence_id`` and ``offset``
    columns are replaced. A length that is null or outside [1, capacity] raises ``ValueError``. Each
    pass reports its sequence count and remaining optimality gap.
    """
    piece_hash = xxhash64("doc_id", "piece", "length")
    indexed = settle(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("serial"),
            piece_hash.alias("rank"),
            col("length").cast("bigint"),
            struct("*").alias("row"),
        )
    )
    is_valid_length = col("length").between(1, capacity)
    num_pieces, num_valid = indexed.agg(count("*"), count_if(is_valid_length)).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces do not have a length from 1 to {capacity}"
        )

    # Start with each piece in its own sequence.
    pending = indexed.selectExpr(
        "serial", "rank", "length", "serial AS sequence_id", "0L AS offset"
    )
    completed = []
    partition_offset = 0
    num_sequences = num_pieces
    partition_key = col("rank")
    for exchange in range(max_exchanges + 1):
        num_partitions = max(1, math.ceil(num_pieces / partition_pieces))
        partitioned = pending.withColumn(
            "partition", partition_offset + pmod(partition_key, lit(num_partitions))
        )
        packed = partitioned.groupBy("partition").applyInArrow(
            lambda t: _repack(t, capacity), _PLACEMENT_SCHEMA
        )
        needs_repack = expr("gap > 0 AND NOT full")
        is_sequence_start = col("offset") == 0
        packed, metrics = materialize_with_metrics(
            packed,
            sequences=count_if(is_sequence_start),
            gap=expr("coalesce(sum(if(leads, gap, 0)), 0)"),
            uncertified=expr("count_if(leads AND gap > 0)"),
            loose_pieces=count_if(needs_repack),
            loose_sequences=count_if(needs_repack & is_sequence_start),
        )
        sequences_saved = num_sequences - metrics["sequences"]
        report(
            "packing",
            exchange=exchange,
            partitions=num_partitions,
            saved=sequences_saved,
            **metrics,
        )
        completed.append(packed.filter(~needs_repack))
        pending = packed.filter(needs_repack)
        if metrics["uncertified"] < 2 or not sequences_saved:
            break
        num_pieces = metrics["loose_pieces"]
        num_sequences = metrics["loose_sequences"]
        partition_offset = partition_offset + num_partitions
        partition_key = xxhash64("sequence_id")
    placements = union_all([*completed, pending]).select(
        "serial", "sequence_id", "offset"
    )
    return indexed.join(placements, "serial").select("row.*", "sequence_id", "offset")


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the placement of every document piece, with ``ids_crc32`` in place of its token ids."""
    pieces = tokenize_into_pieces(docs, tokenizer_path)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and ordered ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids.alias("ids"), "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, unless that would increase the sequence count."""
    partition = partition.sort_by("rank")
    lengths = partition["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    previous_bins = np.unique(partition["sequence_id"].to_numpy(), return_inverse=True)[
        1
    ]
    if previous_bins.max() < bins.max():
        bins = previous_bins
        offsets = partition["offset"].to_numpy()
    gap = (
        bins.max()
        + 1
        - bin_count_lower_bound(np.bincount(lengths, minlength=capacity + 1))
    )
    return pa.table(
        {
            **{name: partition[name] for name in ("serial", "rank", "length")},
            "sequence_id": (partition["partition"][0].as_py() << _SEQUENCE_BITS) + bins,
            "offset": offsets,
            "full": np.bincount(bins, lengths)[bins] == capacity,
            "gap": np.full(len(bins), gap),
            "leads": np.arange(len(bins)) == 0,
        }
    )
