"""Tiled self-joins that pair the rows in a bucket without loading it into a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, pmod, xxhash64

from delaycast.operators.joins import lookup_join
from delaycast.plans.lineage import materialize
from delaycast.plans.sizing import get_shuffle_partitions

TILE_COLUMNS = ("bucket", "low_part", "high_part")


def tile_buckets(df: DataFrame, block_size: int = 1024) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a self-join on ``TILE_COLUMNS``, for rows with ``id`` and ``bucket``.

    Each bucket is split into blocks of about ``block_size`` rows, and a tile pairs a block with
    itself or a higher one. Any two rows in a bucket share exactly one tile. Single-row buckets
    are dropped.
    """
    df = materialize(df)
    sizes_df = df.groupBy("bucket").count().filter("count > 1")
    block_counts_df = sizes_df.select(
        "bucket", ceil(col("count") / block_size).alias("parts")
    )
    joined_df = materialize(lookup_join(df, block_counts_df, "bucket", how="inner"))
    block_id = pmod(xxhash64("id"), "parts")
    low_df = joined_df.withColumn("low_part", block_id)
    high_df = joined_df.withColumn("high_part", block_id)
    sides = (
        low_df.withColumn("high_part", expr("explode(sequence(low_part, parts - 1))")),
        high_df.withColumn("low_part", expr("explode(sequence(0L, high_part))")),
    )
    # Use a fixed partition count: a tile costs far more to compute than its byte size suggests.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return tuple(
        side.drop("parts").repartition(num_partitions, *TILE_COLUMNS) for side in sides
    )
