"""Materialization of intermediate results that tolerates executor loss."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from delaycast.functions.columns import alias_columns
from delaycast.plans.storage import create_scratch_folder, get_shared_root

_MIN_PARTITION_ROWS = 4_000
_MAX_PARTITION_ROWS = 50_000


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage, truncating its lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and compute numeric aggregates in the same pass."""
    # The metrics are read by name because, in Spark 4.1, a session that has used an
    # ``Observation`` can no longer send newly fitted binary classifiers to its executors.
    observed_df = rows.observe("figures", *alias_columns(metrics))
    checkpointed_df = materialize(observed_df)
    metrics_row = observed_df._jdf.queryExecution().observedMetrics().apply("figures")
    return checkpointed_df, {
        name: metrics_row.get(index) for index, name in enumerate(metrics)
    }


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows in the same pass."""
    rows, metrics = materialize_with_metrics(rows, count=count("*"))
    return rows, metrics["count"]


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to temporary Parquet files in shared storage and read it back.

    The files last for the rest of the session. Unlike a checkpoint, they give the optimizer
    accurate size statistics and support column pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def repartition_deterministically(
    rows: DataFrame, row_count: int, *key: str
) -> DataFrame:
    """Repartition and sort by a unique key, so the layout depends only on it and ``row_count``.

    Seeded estimators generate random numbers by partition and row position. This layout makes
    them produce the same model regardless of input file layout or cluster size. Large inputs get
    a fixed number of rows per partition, so the number of training tasks scales with the data.
    """
    num_partitions = max(
        math.sqrt(row_count / _MIN_PARTITION_ROWS), row_count / _MAX_PARTITION_ROWS
    )
    return rows.repartition(
        max(1, math.ceil(num_partitions)), *key
    ).sortWithinPartitions(*key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
