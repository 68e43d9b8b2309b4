"""Approximate nearest-neighbour search and exact radius search over vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    xxhash64,
)

from delaycast.functions.numbers import DEFAULT_SEED
from delaycast.operators.arrays import to_matrix, to_list_array, get_column_type
from delaycast.operators.ordering import add_row_numbers, top_k_per_group
from delaycast.operators.tiles import TILE_COLUMNS, tile_buckets
from delaycast.plans.lineage import materialize, materialize_with_count
from delaycast.plans.sizing import get_shuffle_partitions

_HASH_BITS = 62
_GRID_AXES = 8
_CELL_WIDTH_RADII = 4
# Coordinates are clipped to this many radii. Clipping never increases a pairwise distance, and it
# keeps the rounding error of the projections within the safety margin.
_MAX_EXTENT_RADII = 1e9
_RADIUS_SAFETY_FACTOR = 1.001
_PAIRS_PER_STEP = 16_384


def nearest_neighbours(
    vectors: DataFrame,
    width: int,
    k: int,
    num_orders: int = 8,
    run_length: int = 1024,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each vector.

    Returns ``id``, ``place``, ``neighbour`` and the exact ``distance``.

    Vectors are sorted by a random-hyperplane hash, which places similar ones close together
    (Bawa et al., "LSH Forest", 2005). The sorted sequence is split into runs, each searched by
    brute force. Using ``num_orders`` independent sort orders recovers neighbours separated by a
    run boundary. Runs are equally sized regardless of skew or duplicates, so the work is linear
    and balanced.
    """
    vectors, count = materialize_with_count(vectors.select("id", "vector"))
    num_runs = max(count // max(run_length, 2 * (k + 1)), 1)
    id_type = get_column_type(vectors, "id")

    def search_run(run: pa.Table) -> pa.Table:
        points = to_matrix(run["vector"])
        effective_k = min(k, len(run) - 1)
        sq_distances = squared_distances(points, points)
        np.fill_diagonal(sq_distances, np.inf)
        neighbour_indices = np.argpartition(sq_distances, effective_k, axis=1)[
            :, :effective_k
        ].ravel()
        return _compute_pair_distances(
            run, np.repeat(np.arange(len(run)), effective_k), run, neighbour_indices
        )

    run_assignments = _assign_runs(
        vectors, count, width, num_orders if num_runs > 1 else 1, num_runs, seed
    )
    run_neighbours = (
        vectors.join(run_assignments, "id")
        .select("id", "vector", explode("runs").alias("run"))
        .repartition(get_shuffle_partitions(vectors.sparkSession), "run")
        .groupBy("run")
        .applyInArrow(search_run, f"id {id_type}, neighbour {id_type}, distance double")
    )
    candidates = run_neighbours.repartition("id").distinct()
    nearest = top_k_per_group(candidates, ["id"], ["distance", "neighbour"], k)
    return nearest.select("id", "place", "neighbour", "distance")


def pairs_within(
    vectors: DataFrame, width: int, radius: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all pairs ``id < neighbour`` at a Euclidean ``distance`` of at most ``radius``.

    Results are exact. Ids must be unique. Each vector is assigned to a cell of a grid over random
    axes and replicated to the higher cells within the radius, about four on average. A pair is
    emitted only in the cell at the element-wise maximum of its two vectors' cell coordinates.
    A smaller radius means fewer comparisons; one as large as the vectors' spread along an axis
    prunes nothing.
    """
    if radius <= 0:
        raise ValueError("the radius must be positive")
    id_type = get_column_type(vectors, "id")

    def search_tile(low: pa.Table, high: pa.Table) -> pa.Table:
        low, high = low.sort_by("id"), high.sort_by("id")
        rows = columns = np.empty(0, int)
        if len(low) and len(high):
            sq_distances = squared_distances(
                to_matrix(low["vector"]), to_matrix(high["vector"])
            )
            is_close = sq_distances <= radius**2 + 1e-9 * sq_distances.max()
            is_close &= (
                low["steps"].to_numpy()[:, None] & high["steps"].to_numpy()
            ) == 0
            is_diagonal_tile = low["low_part"][0] == low["high_part"][0]
            rows, columns = np.nonzero(
                np.triu(is_close, 1) if is_diagonal_tile else is_close
            )
        return _compute_pair_distances(low, rows, high, columns)

    low, high = tile_buckets(_assign_grid_buckets(vectors, width, radius, seed))
    tiles = low.groupBy(*TILE_COLUMNS).cogroup(high.groupBy(*TILE_COLUMNS))
    candidates = tiles.applyInArrow(
        search_tile, f"id {id_type}, neighbour {id_type}, distance double"
    )
    return candidates.filter(col("distance") <= radius).selectExpr(
        "least(id, neighbour) AS id", "greatest(id, neighbour) AS neighbour", "distance"
    )


def _assign_grid_buckets(
    vectors: DataFrame, width: int, radius: float, seed: int
) -> DataFrame:
    """Assign each vector to the ``bucket`` of its cell and of each higher cell within ``radius``.

    ``steps`` is a bitmask of the cell boundaries crossed.
    """
    vectors = materialize(vectors.select("id", "vector"))
    axes, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(width, min(width, _GRID_AXES)))
    )
    by_dimension = vectors.select(posexplode("vector")).groupBy("pos")
    medians = dict(by_dimension.agg(percentile_approx("col", 0.5, 100)).collect())
    centre = np.array([medians.get(dim, 0.0) for dim in range(width)])
    cell_offsets = (
        np.arange(1 << axes.shape[1])[:, None] >> np.arange(axes.shape[1]) & 1
    )

    def replicate_to_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = (to_matrix(batch["vector"]) - centre) / radius
            # Put the centre in the middle of a cell so that a tight cluster needs no replication.
            positions = (
                scaled.clip(-_MAX_EXTENT_RADII, _MAX_EXTENT_RADII)
                @ axes
                / _CELL_WIDTH_RADII
                + 0.5
            )
            cells = np.floor(positions).astype(np.int64)
            boundary_distances = (cells + 1 - positions) * _CELL_WIDTH_RADII
            rows, step_masks = np.nonzero(
                boundary_distances**2 @ cell_offsets.T <= _RADIUS_SAFETY_FACTOR
            )
            replicas = batch.take(rows).append_column("steps", pa.array(step_masks))
            yield replicas.append_column(
                "cell", to_list_array(cells[rows] + cell_offsets[step_masks])
            )

    schema = f"{vectors.schema.toDDL()}, steps bigint, cell array<bigint>"
    return (
        vectors.mapInArrow(replicate_to_cells, schema)
        .withColumn("bucket", xxhash64("cell"))
        .drop("cell")
    )


def _assign_runs(
    vectors: DataFrame,
    count: int,
    width: int,
    num_orders: int,
    num_runs: int,
    seed: int,
) -> DataFrame:
    """Assign each ``id`` its ``runs``, one per sort order. Only ids and sort keys are sorted."""
    planes = np.random.default_rng(seed).normal(size=(num_orders, width, _HASH_BITS))
    means = dict(
        vectors.select(posexplode("vector")).groupBy("pos").avg("col").collect()
    )
    centre = np.array([means.get(dim, 0.0) for dim in range(width)])

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order, projections in enumerate(
                (to_matrix(batch["vector"]) - centre) @ planes
            ):
                hash_codes = (projections > 0) @ (1 << np.arange(_HASH_BITS))
                keys = [
                    np.full(len(batch), order),
                    hash_codes,
                    projections[:, 0],
                    batch["id"],
                ]
                yield pa.record_batch(keys, names=["order", "code", "height", "id"])

    id_type = get_column_type(vectors, "id")
    sort_keys = vectors.mapInArrow(
        compute_sort_keys, f"order bigint, code bigint, height double, id {id_type}"
    )
    order = col("order")
    relative_rank = (col("number") - order * count) / count
    # Run boundaries are staggered across sort orders; the last run wraps around to the first.
    run_id = order * num_runs + pmod(
        floor(relative_rank * num_runs + order / num_orders), lit(num_runs)
    )
    numbered = add_row_numbers(sort_keys, sort_keys.columns, "number")
    return numbered.groupBy("id").agg(collect_list(run_id).alias("runs"))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    centre = np.median(left, axis=0)
    left, right = left - centre, right - centre
    return (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T


def _compute_pair_distances(
    left: pa.Table, left_indices: np.ndarray, right: pa.Table, right_indices: np.ndarray
) -> pa.Table:
    distances = np.empty(len(left_indices))
    for start in range(0, len(left_indices), _PAIRS_PER_STEP):
        chunk = slice(start, start + _PAIRS_PER_STEP)
        diffs = (
            to_matrix(left["vector"])[left_indices[chunk]]
            - to_matrix(right["vector"])[right_indices[chunk]]
        )
        distances[chunk] = np.linalg.norm(diffs, axis=1)
    return pa.table(
        {
            "id": left["id"].take(left_indices),
            "neighbour": right["id"].take(right_indices),
            "distance": distances,
        }
    )
