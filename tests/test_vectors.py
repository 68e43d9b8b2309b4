"""Compare matrix factorizations and nearest-neighbour search with NumPy reference results."""

import numpy as np
import pytest

from delaycast.sources.published import read_published
from delaycast.sources.tables import create_small_dataframe
from delaycast.vectors import factorizations, queries
from delaycast.vectors.collection import VectorCollection
from delaycast.vectors.cosines import ColumnCosines
from delaycast.vectors.neighbours import nearest_neighbours, pairs_within
from delaycast.vectors.products import top_k_dot_products
from tests.support import (
    column,
    is_finite,
    latest_ratings,
    collect_rows,
    read_table_rows,
    usable_flight_rows,
)


def valid_embeddings(data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    rows = [
        row
        for row in rows
        if len(row["embedding"] or []) == 64 and is_finite(*row["embedding"])
    ]
    return column(rows, "vec_id"), column(rows, "embedding")


def create_vectors_df(spark, matrix):
    return create_small_dataframe(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )


def normalize_signs(vectors):
    return np.array(
        [vector * np.sign(vector[np.abs(vector).argmax()]) for vector in vectors]
    )


def pairwise_distances(matrix):
    distances = np.array([np.linalg.norm(matrix - row, axis=1) for row in matrix])
    return distances + np.diag([np.inf] * len(matrix))


def test_gram_covariance_and_r_factor_match_numpy(spark, data_dir):
    _, matrix = valid_embeddings(data_dir)
    entries = collect_rows(
        queries.embedding_gram_factors(spark, data_dir).orderBy("i", "j")
    )
    gram = matrix.T @ matrix
    expected = {
        "gram": gram,
        "covariance": np.cov(matrix.T),
        "r_factor": np.linalg.cholesky(gram).T,
    }
    assert all(
        np.allclose(column(entries, k), v.ravel(), 1e-9, 2e-9)
        for k, v in expected.items()
    )


def test_q_factor_is_orthonormal_and_requires_full_column_rank(spark, tmp_path):
    matrix = np.random.default_rng(1).normal(size=(30, 3))
    factorizations.gram_factors(create_vectors_df(spark, matrix), 3, f"{tmp_path}/q")
    q = column(collect_rows(read_published(spark, f"{tmp_path}/q")), "vector")
    assert np.allclose(q.T @ q, np.eye(3))
    matrix[:, 2] = matrix[:, 0] - matrix[:, 1]
    for row_count in (30, 1, 0):
        entries = factorizations.gram_factors(
            create_vectors_df(spark, matrix[:row_count]), 3, f"{tmp_path}/none"
        )
        assert {
            (row.r_factor, row.covariance is None) for row in entries.collect()
        } == {(None, row_count < 2)}


def test_singular_vectors(spark, data_dir):
    _, matrix = valid_embeddings(data_dir)
    _, singular_values, vt = np.linalg.svd(matrix)
    rows = collect_rows(
        queries.embedding_svd(spark, data_dir).orderBy("vec_id", "component")
    )
    assert np.allclose(
        column(rows, "singular_value"), np.tile(singular_values[:5], len(matrix)), 1e-10
    )
    assert np.allclose(
        column(rows, "left_value"),
        (matrix @ normalize_signs(vt[:5]).T / singular_values[:5]).ravel(),
        0,
        2e-9,
    )


@pytest.mark.parametrize("rank", [0, 2])
def test_zero_singular_values_are_dropped(spark, tmp_path, rank):
    rng = np.random.default_rng(2)
    vectors_df = create_vectors_df(
        spark, rng.normal(size=(9, rank)) @ rng.normal(size=(rank, 6))
    )
    assert (
        factorizations.leading_singular_vectors(vectors_df, 6, 5, str(tmp_path)).count()
        == 9 * rank
    )


def test_principal_components(spark, data_dir):
    matrix = column(usable_flight_rows(data_dir), "features")
    components = normalize_signs(
        np.linalg.eigh(np.cov(matrix.T)).eigenvectors.T[::-1][:3]
    )
    result = queries.flight_principal_components(spark, data_dir).orderBy("flight_id")
    assert np.allclose(
        result.drop("flight_id").collect(), matrix @ components.T, 1e-9, 1e-8
    )


def assert_approximate_nearest_neighbours(neighbours_df, ids, matrix):
    actual = np.array(sorted(map(tuple, neighbours_df.collect())))
    assert actual[:, :2].tolist() == [
        [vec_id, rank] for vec_id in ids for rank in (1, 2)
    ]
    distances = pairwise_distances(matrix)
    assert np.allclose(
        actual[:, 3], distances[tuple(np.searchsorted(ids, actual[:, [0, 2]].T))]
    )
    assert (actual[::2, 2] != actual[1::2, 2]).all()
    exact_totals = np.sort(distances)[:, :2].sum(axis=0)
    assert (actual[:, 3].reshape(-1, 2).sum(axis=0) <= 1.1 * exact_totals).all()


def test_embedding_neighbours(spark, data_dir):
    assert_approximate_nearest_neighbours(
        queries.embedding_neighbors(spark, data_dir), *valid_embeddings(data_dir)
    )


def test_neighbours_with_small_run_length(spark):
    matrix = np.random.default_rng(3).normal(100, 1, (3000, 16))
    matrix[::3] = matrix[0]
    neighbours_df = nearest_neighbours(
        create_vectors_df(spark, matrix), 16, 2, run_length=50
    )
    assert_approximate_nearest_neighbours(neighbours_df, np.arange(3000), matrix)


@pytest.mark.parametrize("count", [0, 1, 2, 3])
def test_neighbours_with_empty_or_small_input(spark, count):
    neighbours_df = nearest_neighbours(
        create_vectors_df(spark, np.ones((count, 4))), 4, 2
    )
    assert neighbours_df.count() == count * (count - 1)


def test_pairs_within_radius_are_exact(spark):
    matrix = np.random.default_rng(4).integers(0, 6, (300, 5)).astype(float)
    pairs = pairs_within(create_vectors_df(spark, matrix), 5, 2.0).select(
        "id", "neighbour"
    )
    assert (
        sorted(map(list, pairs.collect()))
        == np.argwhere(np.triu(pairwise_distances(matrix) <= 2)).tolist()
    )


@pytest.mark.parametrize("radius", [0.3, 2.5])
def test_pairs_within_radius_have_no_duplicates_across_cells_and_tiles(spark, radius):
    rng = np.random.default_rng(7)
    matrix = (
        rng.normal(size=(750, 12)).repeat(2, axis=0)
        + rng.normal(size=(1500, 12)) * 0.06
    )
    matrix[:40], matrix[-2:] = matrix[0], 1e30
    pairs = pairs_within(create_vectors_df(spark, matrix), 12, radius).select(
        "id", "neighbour"
    )
    expected = np.argwhere(np.triu(pairwise_distances(matrix) <= radius))
    assert sorted(map(list, pairs.collect())) == expected.tolist()


def test_empty_input_returns_no_pairs(spark):
    assert pairs_within(create_vectors_df(spark, np.empty((0, 3))), 3, 1.0).isEmpty()


@pytest.mark.parametrize("per", ["id", "entry"])
def test_top_k_dot_products_over_partitioned_catalogue(
    spark, as_if_large, monkeypatch, per
):
    monkeypatch.setattr("delaycast.vectors.products._TILE_ROWS", 50)
    left, right = np.split(np.random.default_rng(5).normal(size=(280, 6)), [80])
    top_k_df = top_k_dot_products(
        create_vectors_df(spark, left), create_vectors_df(spark, right), 3, per
    ).orderBy(per, "place")
    products = left @ right.T if per == "id" else right @ left.T
    assert np.allclose(
        column(collect_rows(top_k_df), "product"), -np.sort(-products)[:, :3].ravel()
    )


def assert_cosines(pairs, entries):
    rows, cols = (sorted({key[axis] for key in entries}) for axis in (0, 1))
    matrix = np.array([[entries.get((row, col), 0.0) for row in rows] for col in cols])
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    cosines = np.triu(matrix @ matrix.T, 1)
    assert [pair[:2] for pair in pairs] == [
        (cols[a], cols[b]) for a, b in np.argwhere(cosines)
    ]
    assert np.allclose([pair[2] for pair in pairs], cosines[cosines != 0], 1e-10)


def test_airport_cosine_similarity(spark, data_dir):
    pairs = sorted(
        map(tuple, queries.airport_rating_similarity(spark, data_dir).collect())
    )
    assert_cosines(pairs, latest_ratings(data_dir))
    assert (
        np.mean(
            [abs(exact - estimate) for *_, exact, estimate in pairs if exact >= 0.1]
        )
        <= 0.05
    )


@pytest.mark.parametrize("long_rows", [0, 2])
def test_cosine_similarity_across_column_blocks(spark, long_rows):
    entries = {
        (row, col): 1.0 + row for col in range(700) for row in (col % 90, col % 77)
    }
    entries |= {
        (-1 - row, col): 2.0 for row in range(long_rows) for col in range(row, 700, 5)
    }
    entries_df = create_small_dataframe(
        spark,
        [(*key, value) for key, value in entries.items()],
        "row int, column int, value double",
    )
    assert_cosines(
        sorted(map(tuple, ColumnCosines(entries_df).exact().collect())), entries
    )


def test_sampled_cosine_similarity_on_tall_matrix(spark):
    entries_df = spark.range(200_000).selectExpr(
        "id div 8 AS row", "id % 8 AS column", "1D AS value"
    )
    cosines = ColumnCosines(entries_df.sample(0.4, 1))
    exact, estimate = (
        column(collect_rows(df.orderBy("a", "b")), "cosine")
        for df in (cosines.exact(), cosines.sampled())
    )
    assert 0.001 < np.abs(exact - estimate).mean() <= 0.05


def test_saved_collection_supports_approximate_knn_and_exact_radius_search(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("delaycast.vectors.collection._CELL_VECTORS", 60)
    query_vectors, indexed_vectors = np.split(
        np.random.default_rng(6).normal(5, 1, (2100, 8)), [100]
    )
    indexed_vectors[::3] = query_vectors[0]
    VectorCollection.build(create_vectors_df(spark, indexed_vectors), 8, str(tmp_path))
    collection = VectorCollection(spark, str(tmp_path))
    query_df = create_vectors_df(spark, query_vectors)
    distances = np.linalg.norm(query_vectors[:, None] - indexed_vectors, axis=2)
    nearest = np.array(sorted(collection.nearest(query_df, 2).collect()))
    assert np.allclose(
        nearest[:, 3], distances[nearest[:, 0].astype(int), nearest[:, 2].astype(int)]
    )
    assert (
        nearest[:, 3].reshape(100, 2).sum(0) <= 1.1 * np.sort(distances)[:, :2].sum(0)
    ).all()
    radius_pairs = sorted(
        [row.id, row.neighbour] for row in collection.within(query_df, 1.5).collect()
    )
    assert radius_pairs == np.argwhere(distances <= 1.5).tolist()


def test_index_search_returns_two_neighbours_per_query(spark, sample):
    labels = {
        row["vec_id"]: row["label"] for row in read_table_rows(sample, "embeddings")
    }
    rows = queries.embedding_index_search(spark, sample).collect()
    assert len(rows) == 2 * list(labels.values()).count(0)
    assert all(labels[row.vec_id] == 0 != labels[row.neighbor_id] for row in rows)
