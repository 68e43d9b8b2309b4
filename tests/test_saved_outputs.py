"""Test the artifacts that jobs save in addition to their returned DataFrames."""

import numpy as np

from delaycast.models.factorization import FactorizationConfig, Factors
from delaycast.models.mixture import fit_delay_mixture
from delaycast.models.recommendations import recommend_airports
from delaycast.sources.published import load_parameters, read_published
from delaycast.sources.tables import create_small_dataframe
from delaycast.vectors.factorizations import (
    leading_singular_vectors,
    principal_components,
)
from tests.support import column, create_df, collect_rows


def test_mixture_memberships_separate_routine_and_disrupted_flights(spark, tmp_path):
    rng = np.random.default_rng(0)
    delays = np.vstack([rng.normal(0, 3, (80, 2)), rng.normal(200, 20, (20, 2))])
    rows = [
        {"flight_id": n, "dep_delay": dep, "arr_delay": arr}
        for n, (dep, arr) in enumerate(delays)
    ]
    fit_delay_mixture(create_df(spark, "flights", rows), str(tmp_path))
    memberships = collect_rows(
        read_published(spark, str(tmp_path)).orderBy("flight_id")
    )
    assert np.allclose(column(memberships, "p1"), np.arange(100) >= 80, atol=1e-3)
    assert np.allclose(column(memberships, "p0") + column(memberships, "p1"), 1)


def test_top_ten_users_per_airport_match_saved_factors(spark, tmp_path):
    rating_matrix = np.random.default_rng(1).uniform(1, 5, (30, 3))
    rows = [
        (user, "ABC"[airport], float(rating))
        for (user, airport), rating in np.ndenumerate(rating_matrix)
    ]
    ratings_df = create_small_dataframe(
        spark, rows, "user_id bigint, airport string, rating double"
    )
    recommend_airports(
        ratings_df, str(tmp_path), method=FactorizationConfig(rank=2, iterations=1)
    )
    factors = Factors.load(spark, f"{tmp_path}/factors")
    user_factors, airport_factors = (
        column(collect_rows(side.table.orderBy("id")), "vector")
        for side in (factors.users, factors.items)
    )
    top_users = collect_rows(
        read_published(spark, f"{tmp_path}/best_users").orderBy("airport", "place")
    )
    expected = np.argsort(-airport_factors @ user_factors.T)[:, :10]
    assert column(top_users, "user_id").tolist() == expected.ravel().tolist()


def test_saved_singular_vectors_reconstruct_matrix(spark, tmp_path):
    matrix = np.random.default_rng(2).normal(size=(20, 3))
    vectors_df = create_small_dataframe(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )
    rows = collect_rows(
        leading_singular_vectors(vectors_df, 3, 3, str(tmp_path)).sort(
            "id", "component"
        )
    )
    params = load_parameters(spark, str(tmp_path))
    scaled_left_vectors = (
        column(rows, "left_value").reshape(20, 3) * params["singular_values"]
    )
    assert np.allclose(scaled_left_vectors @ params["right_vectors"], matrix)


def test_saved_principal_component_matches_direction_of_collinear_points(
    spark, tmp_path
):
    points_df = create_small_dataframe(
        spark, [(3.0 * n, 4.0 * n + 1) for n in range(5)], "x double, y double"
    )
    principal_components(points_df, ["x", "y"], 1, str(tmp_path))
    params = load_parameters(spark, str(tmp_path))
    assert params["fields"] == ["x", "y"] and np.allclose(
        params["components"], [[0.6, 0.8]]
    )
