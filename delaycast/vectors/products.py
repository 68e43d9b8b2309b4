"""Top-k dot product search between a set of vectors and a catalogue."""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, lit, pmod, sequence, xxhash64

from delaycast.operators.arrays import to_matrix, get_column_type
from delaycast.operators.ordering import top_k_per_group
from delaycast.plans.lineage import materialize_with_count
from delaycast.sources.tables import create_small_dataframe

_TILE_ROWS = 16_384
_ROWS_PER_PRODUCT = 2_048


def top_k_dot_products(
    vectors: DataFrame, catalogue: DataFrame, k: int, per: str = "id"
) -> DataFrame:
    """Return the ``k`` largest dot products per vector (``per="id"``) or catalogue ``"entry"``.

    The result has ``id``, ``entry``, ``product`` and ``place``. Both sides are split into blocks
    and each task multiplies one pair of blocks, so neither side is collected or broadcast.
    """
    sides = [
        materialize_with_count(side.select("id", "vector"))
        for side in (vectors, catalogue)
    ]
    block_counts = [max(math.ceil(count / _TILE_ROWS), 1) for _, count in sides]
    axis = {"id": 1, "entry": 0}[per]

    def assign_tiles(side: int) -> DataFrame:
        block = pmod(xxhash64("id"), lit(block_counts[side])).cast("int")
        other_blocks = explode(sequence(lit(0), lit(block_counts[1 - side] - 1)))
        df, _ = sides[side]
        return df.select(
            "*", block.alias(f"block{side}"), other_blocks.alias(f"block{1 - side}")
        )

    def multiply_blocks(left: pa.Table, right: pa.Table) -> pa.Table:
        results = [
            pa.table(
                {"id": left["id"][:0], "entry": right["id"][:0], "product": np.empty(0)}
            )
        ]
        batches = (
            filter(len, side.to_batches(_ROWS_PER_PRODUCT)) for side in (left, right)
        )
        for queries, entries in itertools.product(*batches):
            products = to_matrix(queries["vector"]) @ to_matrix(entries["vector"]).T
            rows, columns = _top_k_indices(products, k, axis)
            pairs = {
                "id": queries["id"].take(rows),
                "entry": entries["id"].take(columns),
            }
            results.append(pa.table({**pairs, "product": products[rows, columns]}))
        return pa.concat_tables(results)

    schema = f"id {get_column_type(vectors, 'id')}, entry {get_column_type(catalogue, 'id')}, product double"
    if all(count for _, count in sides):
        left, right = (
            assign_tiles(side).groupBy("block0", "block1") for side in (0, 1)
        )
        candidates = left.cogroup(right).applyInArrow(multiply_blocks, schema)
    else:
        candidates = create_small_dataframe(vectors.sparkSession, [], schema)
    return top_k_per_group(candidates, [per], [desc("product"), "id", "entry"], k)


def _top_k_indices(matrix: np.ndarray, k: int, axis: int) -> list[np.ndarray]:
    """Return the row and column indices of the ``k`` largest values along ``axis``."""
    effective_k = min(k, matrix.shape[axis])
    top_indices = np.argpartition(-matrix, effective_k - 1, axis).take(
        range(effective_k), axis
    )
    index_grids = list(np.indices(top_indices.shape))
    index_grids[axis] = top_indices
    return [grid.ravel() for grid in index_grids]
