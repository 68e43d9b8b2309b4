"""Isotonic regression using the pool adjacent violators algorithm (PAVA) on bounded chunks."""

import itertools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, floor

from delaycast.operators.ordering import last_before, add_row_numbers, scan_in_order
from delaycast.plans.lineage import materialize_with_count


def isotonic_fit(
    df: DataFrame,
    x_col: str,
    total_col: str,
    weight_col: str,
    chunk_size: int = 500_000,
) -> DataFrame:
    """Add ``fitted``, the least-squares fit of total / weight that is non-decreasing in ``x_col``.

    ``df`` must have one row per ``x_col`` value, no nulls and positive weights. Adjacent violators
    can be pooled in any order, so each task pools one chunk. Chunk boundaries shift by half a
    chunk between passes, until neither set of boundaries produces a merge.
    """
    if chunk_size < 2:
        raise ValueError("a chunk needs room for two points")
    df, pool_count = materialize_with_count(df)
    pools_df = df.select(x_col, total_col, weight_col).toDF("start", "total", "weight")
    unchanged_passes = 0
    for offset in itertools.cycle((0, chunk_size // 2)):
        chunk = floor((col("number") + offset) / chunk_size)
        chunks = (
            add_row_numbers(pools_df, ["start"], "number")
            .withColumn("chunk", chunk)
            .groupBy("chunk")
        )
        pools_df, new_pool_count = materialize_with_count(
            chunks.applyInArrow(_pool_adjacent_violators, pools_df.schema)
        )
        unchanged_passes = unchanged_passes + 1 if new_pool_count == pool_count else 0
        if unchanged_passes == 2 or pool_count + offset <= chunk_size:
            break
        pool_count = new_pool_count

    pool_means_df = pools_df.select(
        col("start").alias(x_col), expr("total / weight AS _level")
    )
    filled_df = scan_in_order(
        df.join(pool_means_df, x_col, "left"),
        [],
        [x_col],
        _earlier=last_before("_level"),
    )
    return filled_df.select(*df.columns, coalesce("_level", "_earlier").alias("fitted"))


def _pool_adjacent_violators(chunk: pa.Table) -> pa.Table:
    chunk = chunk.select(["start", "total", "weight"]).sort_by("start")
    pools = []
    for start, total, weight in zip(*chunk.to_pydict().values()):
        while pools and pools[-1][1] * weight >= total * pools[-1][2]:
            start, prev_total, prev_weight = pools.pop()
            total = total + prev_total
            weight = weight + prev_weight
        pools.append((start, total, weight))
    return pa.table(list(map(list, zip(*pools))), schema=chunk.schema)
