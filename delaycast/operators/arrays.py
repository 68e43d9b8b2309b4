"""Conversion and aggregation helpers for processing Spark array columns with NumPy in tasks."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KeyedRows = tuple[pa.Array, np.ndarray]


def get_column_type(df: DataFrame, col_name: str) -> str:
    """Return a column's type string, for the output schema of a UDF that passes it through."""
    return df.schema[col_name].dataType.simpleString()


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_arrays(
    df: DataFrame, map_fn: Callable[[pd.DataFrame], Iterable[tuple[int, np.ndarray]]]
) -> dict[int, np.ndarray]:
    """Sum, by key, the flat model-sized arrays that ``map_fn`` computes from each batch.

    Each task keeps one running sum per key. The partial sums are shuffled and added element-wise.
    """

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = defaultdict(float)
        for batch in batches:
            for key, values in map_fn(batch):
                sums[key] = sums[key] + values
        for key, values in sums.items():
            yield pd.DataFrame(
                {"key": key, "slot": np.arange(len(values)), "value": values}
            )

    partial_sums = df.mapInPandas(
        sum_partition, "key bigint, slot bigint, value double"
    )
    totals = (
        partial_sums.groupBy("key", "slot")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .to_pandas()
    )
    return {
        key: group["value"].to_numpy()
        for key, group in totals.sort_values("slot").groupby("key")
    }


def sum_arrays_by_id(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    finish_fn: Callable[[np.ndarray], np.ndarray],
    is_sorted: bool = False,
) -> DataFrame:
    """Sum per-row arrays by ``id`` and compute a ``vector`` from each sum.

    ``map_fn`` takes a batch of rows and ``finish_fn`` a batch of sums. Both return one matrix row
    per input row. Like a built-in sum, this aggregates before and after the shuffle, holding at
    most one batch in memory. Set ``is_sorted`` to skip the first sort if equal ids are already
    contiguous within each partition.
    """
    schema = f"id {get_column_type(df, 'id')}, vector array<double>"

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, sums in _sum_consecutive_ids(
            (batch["id"], map_fn(batch)) for batch in batches
        ):
            yield pa.record_batch({"id": ids, "vector": to_list_array(sums)})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ids, sums in _sum_consecutive_ids(
            (batch["id"], to_matrix(batch["vector"])) for batch in batches
        ):
            yield pa.record_batch({"id": ids, "vector": to_list_array(finish_fn(sums))})

    sorted_df = df if is_sorted else df.sortWithinPartitions("id")
    partial_sums = sorted_df.mapInArrow(compute_partial_sums, schema)
    return (
        partial_sums.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(merge_partial_sums, schema)
    )


def _sum_consecutive_ids(batches: Iterable[KeyedRows]) -> Iterator[KeyedRows]:
    """Sum the matrix rows for each run of equal ids, including runs that span batches."""
    pending_id = pending_sum = None
    for ids, values in batches:
        if pending_id is not None:
            ids = pa.concat_arrays([pending_id, ids])
            values = np.vstack([pending_sum, values])
        runs = pc.run_end_encode(ids)
        sums = np.add.reduceat(values, np.append(0, runs.run_ends.to_numpy()[:-1]))
        pending_id = runs.values[-1:]
        pending_sum = sums[-1:]
        if len(sums) > 1:
            yield runs.values[:-1], sums[:-1]
    if pending_id is not None:
        yield pending_id, pending_sum
