"""A persisted vector index for nearest-neighbour and radius search."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from delaycast.functions.numbers import DEFAULT_SEED
from delaycast.operators.arrays import to_matrix, get_column_type
from delaycast.operators.joins import lookup_join
from delaycast.operators.ordering import top_k_per_group
from delaycast.plans.lineage import materialize, materialize_with_count
from delaycast.sources.published import load_parameters, new_version
from delaycast.vectors.neighbours import squared_distances

_CELL_VECTORS = 2048
_HASH_BITS = 40
# A small fallback cell probed by every nearest-neighbour query, so none returns too few results.
_RESERVE_CELL, _RESERVE_VECTORS = -1, 64


class VectorCollection:
    """Vectors hashed into cells by random-hyperplane LSH, using several independent hash tables.

    Each cell is stored as blocks of bounded size, so it can hold any number of duplicate vectors.
    """

    def __init__(self, spark: SparkSession, folder: str):
        """Load the latest version of the collection from ``folder``."""
        self._layout = load_parameters(spark, folder)
        self._blocks = spark.read.parquet(f"{folder}/{self._layout.pop('version')}")

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        width: int,
        folder: str,
        tables: int = 8,
        seed: int = DEFAULT_SEED,
    ) -> "VectorCollection":
        """Index rows of ``id`` and ``vector`` and save them as a new version in ``folder``."""
        vectors, count = materialize_with_count(vectors.select("id", "vector"))
        means = dict(
            vectors.select(posexplode("vector")).groupBy("pos").avg("col").collect()
        )
        lsh_params = {
            "centre": [means.get(dim, 0.0) for dim in range(width)],
            "bits": math.ceil(math.log2(max(count / _CELL_VECTORS, 1))),
            "tables": tables,
            "seed": seed,
        }
        fallback = vectors.orderBy(xxhash64("id")).limit(_RESERVE_VECTORS)
        hashed_vectors = vectors.withColumn("cell", explode(_lsh_cells(**lsh_params)))
        with new_version(vectors.sparkSession, folder, **lsh_params) as path:
            _group_into_blocks(
                hashed_vectors.union(fallback.select("*", lit(_RESERVE_CELL)))
            ).write.parquet(path)
        return cls(vectors.sparkSession, folder)

    def nearest(self, vectors: DataFrame, k: int) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query vector.

        Returns ``id``, ``place``, ``neighbour`` and the exact ``distance``.
        """
        cells = array_append(
            _lsh_cells(**self._layout), lit(_RESERVE_CELL).cast("bigint")
        )
        candidates = self._search(
            vectors.select("id", "vector", explode(cells).alias("cell")), k
        )
        top_matches = top_k_per_group(
            candidates.distinct(), ["id"], ["distance", "neighbour"], k
        )
        return top_matches.select("id", "place", "neighbour", "distance")

    def within(self, vectors: DataFrame, radius: float) -> DataFrame:
        """Return all stored vectors at a ``distance`` of at most ``radius`` per query ``id``.

        Results are exact: each query probes one hash table, covering the cells on both sides of
        every hyperplane within ``radius``.
        """
        cells = _lsh_cells(**self._layout | {"tables": 1}, radius=radius)
        queries = vectors.select("id", "vector", explode(cells).alias("cell"))
        return self._search(queries, radius=radius).filter(col("distance") <= radius)

    def _search(self, queries: DataFrame, k: int = 0, radius: float = 0.0) -> DataFrame:
        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (tile for batch in batches for tile in zip(*batch.columns)):
                (query_ids, query_vectors), (stored_ids, stored_vectors) = (
                    side.values.flatten() for side in tile
                )
                query_vectors = to_matrix(query_vectors)
                stored_vectors = to_matrix(stored_vectors)
                sq_distances = squared_distances(query_vectors, stored_vectors)
                if k:
                    effective_k = min(k, len(stored_vectors))
                    rows = np.repeat(np.arange(len(query_vectors)), effective_k)
                    columns = np.argpartition(sq_distances, effective_k - 1)[
                        :, :effective_k
                    ].ravel()
                else:
                    rows, columns = np.nonzero(
                        sq_distances <= radius**2 + 1e-9 * sq_distances.max()
                    )
                distances = np.linalg.norm(
                    query_vectors[rows] - stored_vectors[columns], axis=1
                )
                pairs = {
                    "id": query_ids.take(rows),
                    "neighbour": stored_ids.take(columns),
                }
                yield pa.record_batch({**pairs, "distance": distances})

        tiles = (
            _group_into_blocks(queries)
            .toDF("cell", "asking")
            .join(self._blocks, "cell")
        )
        stored_id_type = get_column_type(
            self._blocks.selectExpr("members[0].id AS id"), "id"
        )
        schema = f"id {get_column_type(queries, 'id')}, neighbour {stored_id_type}, distance double"
        return tiles.select("asking", "members").mapInArrow(search_tiles, schema)


def _lsh_cells(
    centre: list[float], bits: int, tables: int, seed: int, radius: float | None = None
) -> Column:
    planes = np.random.default_rng(seed).normal(size=(tables, len(centre), bits))
    planes /= np.linalg.norm(planes, axis=1, keepdims=True)

    @arrow_udf("array<bigint>")
    def hash_to_cells(vectors: pa.Array) -> pa.Array:
        projections = (to_matrix(vectors) - centre) @ planes
        hash_codes = ((projections > 0) @ (1 << np.arange(bits))).T + (
            np.arange(tables) << _HASH_BITS
        )
        cells = list(hash_codes)
        if radius is not None:
            for row, bit in np.argwhere(np.abs(projections[0]) <= radius * (1 + 1e-9)):
                cells[row] = np.append(cells[row], cells[row] ^ 1 << bit)
        return pa.array(cells, pa.list_(pa.int64()))

    return hash_to_cells("vector")


def _group_into_blocks(hashed_vectors: DataFrame) -> DataFrame:
    hashed_vectors = materialize(hashed_vectors)
    block_counts = hashed_vectors.groupBy("cell").agg(
        ceil(F.count("*") / _CELL_VECTORS).alias("parts")
    )
    blocks = lookup_join(hashed_vectors, block_counts, "cell").groupBy(
        "cell", pmod(xxhash64("id"), "parts")
    )
    members = collect_list(struct("id", "vector")).alias("members")
    return blocks.agg(members).select("cell", "members")
