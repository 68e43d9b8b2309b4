"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard is scored by hashing its id with the record's key, and the lowest score wins. Scores are
independent of the other shards, so adding a shard or raising its weight only moves records into
it, and removing a shard or lowering its weight only moves records out of it.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    expr,
    floor,
    log,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from delaycast.functions.columns import ColumnOrName, as_column
from delaycast.plans.sizing import get_shuffle_partitions

ShardSpec = int | Mapping[int, float]

_CELLS_PER_TASK = 4


def shard_for_key(key: ColumnOrName, shards: ShardSpec) -> Column:
    """Return the shard id for each key.

    ``shards`` is a count of equally weighted shards numbered from 0, or a mapping of id to weight.
    A shard's expected share of keys is proportional to its weight. Keys are cast to string, so the
    column type does not matter. Null is a valid key, and equal keys map to the same shard.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError("shards need finite weights of 0 or more, and one above 0")
    entries = (
        f"struct({int(shard)}, {float(w)!r}D)" for shard, w in weights.items() if w
    )
    key_text = as_column(key).cast("string")

    def score_shard(entry: Column) -> Column:
        """Return (score, shard), where the score is exponential with the shard's weight as rate."""
        shard, weight = entry["col1"], entry["col2"]
        score = -log(_hash_to_uniform(xxhash64(key_text, shard))) / weight
        return struct(score.alias("waited"), shard.alias("shard"))

    return array_min(transform(expr(f"array({', '.join(entries)})"), score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame, key: str, shards: ShardSpec, *id_cols: str
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and ``id_cols``, giving each shard a pseudorandom order
    that is independent of input order and partitioning. If many records share a key, such as a
    source, pass the record id in ``id_cols`` to avoid skew. Rows that are equal in all of these
    columns get adjacent slots. Existing ``shard`` and ``slot`` columns are replaced.

    Each shard is split into hash buckets (``cell``). One pass over the key columns counts the rows
    per bucket, and the full rows are then shuffled once, so no task has to sort an entire shard.
    """
    num_shards = shards if isinstance(shards, int) else len(shards)
    shard = shard_for_key(df[key], shards)
    buckets_per_shard = math.ceil(
        _CELLS_PER_TASK * get_shuffle_partitions(df.sparkSession) / num_shards
    )
    key_cols = [df[name] for name in (key, *id_cols)]
    payload_cols = [df[f"`{name}`"] for name in df.drop("shard", "slot").columns]
    bucketed_df = df.select(
        struct(*payload_cols).alias("row"),
        shard.alias("shard"),
        _hash_to_uniform(xxhash64(*key_cols)).alias("draw"),
        struct(*key_cols).alias("name"),
    ).withColumn("cell", floor(col("draw") * buckets_per_shard))
    cumulative_count = F.sum("count").over(Window.partitionBy("shard").orderBy("cell"))
    bucket_counts_df = bucketed_df.groupBy("shard", "cell").count()
    # Safe to broadcast: one row per bucket, and the bucket count depends on config, not data size.
    offsets_df = broadcast(
        bucket_counts_df.withColumn("first", cumulative_count - col("count"))
    )
    bucket_row_number = row_number().over(
        Window.partitionBy("shard", "cell").orderBy("draw", "name")
    )
    slot = (col("first") + bucket_row_number - 1).alias("slot")
    return bucketed_df.join(offsets_df, ["shard", "cell"]).select(
        "row.*", "shard", slot
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write sharded rows to Parquet, partitioned as ``shard=S/part=P`` and sorted by ``slot``."""
    part = expr(f"slot div {int(rows_per_file)}")
    partitioned_df = sharded_df.withColumn("part", part).repartition("shard", "part")
    sorted_df = partitioned_df.sortWithinPartitions("shard", "part", "slot")
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def count_shard_moves(
    df: DataFrame, key: str, old_shards: ShardSpec, new_shards: ShardSpec
) -> DataFrame:
    """Count the ``records`` that resharding moves, per ``source`` and ``target`` shard."""
    source, target = (
        shard_for_key(df[key], shards) for shards in (old_shards, new_shards)
    )
    moved_df = df.select(source.alias("source"), target.alias("target")).filter(
        "source <> target"
    )
    return moved_df.groupBy("source", "target").agg(count("*").alias("records"))


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52
