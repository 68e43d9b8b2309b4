"""Validate fitted models against reference solutions and holdout data."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression

from delaycast.flights import get_usable_flights
from delaycast.models import linear, queries, risk
from delaycast.models.factorization import FactorizationConfig
from delaycast.models.isotonic import isotonic_fit
from delaycast.service.queries import delay_model_holdout
from delaycast.sources.published import load_model
from delaycast.sources.tables import read_table, create_small_dataframe
from tests.support import (
    delay_bucket,
    column,
    append_table_file,
    read_deduplicated_rows,
    create_df,
    group_rows,
    is_finite,
    latest_ratings,
    collect_rows,
    read_table_rows,
    usable_flight_rows,
)

TERMS = [
    "intercept",
    "dep_delay",
    "distance",
    "day_of_month",
    "day_of_week",
    "day_of_year",
]


def collect_sorted_by_flight(df):
    return collect_rows(df.orderBy("flight_id"))


def design_matrix(flights):
    return np.column_stack([np.ones(len(flights)), column(flights, "features")])


def finite_points(data_dir, *fields):
    flights = sorted(
        read_deduplicated_rows(data_dir, "flights"), key=lambda row: row["flight_id"]
    )
    points = ([row[name] for name in fields] for row in flights)
    return np.array([point for point in points if is_finite(*point)])


def newton_logistic(x, y, penalties):
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        probabilities = 0.5 + 0.5 * np.tanh(x @ weights / 2)
        hessian = (x.T * probabilities * (1 - probabilities)) @ x + np.diag(penalties)
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - y) + penalties * weights
        )
    return weights, probabilities, hessian


def test_logistic_probabilities_match_newton_solution(spark, data_dir):
    flights = usable_flight_rows(data_dir)
    x = design_matrix(flights)
    is_late = column(flights, "arr_delay") >= 0
    _, probabilities, _ = newton_logistic(
        x, is_late, 0.01 * len(x) * x.var(axis=0, ddof=1)
    )
    result = collect_sorted_by_flight(queries.late_flight_logistic(spark, data_dir))
    assert (column(result, "late") == is_late).all()
    assert np.allclose(column(result, "probability"), probabilities, rtol=1e-4)


def create_synthetic_flights(spark, arrival, distance=lambda n: float(n * n % 17)):
    codes = {"carrier": "C", "origin": "A", "dest": "B"}
    rows = [
        {
            "flight_id": n,
            "flight_date": date(2024, 1, 1) + timedelta(n * 37 % 101),
            "dep_delay": n - 20.5,
            "arr_delay": arrival(n),
            "distance": distance(n),
            **codes,
        }
        for n in range(40)
    ]
    return create_df(spark, "flights", rows)


@pytest.mark.parametrize(("minutes", "probability"), [(5.0, 1.0), (-5.0, 0.0)])
def test_logistic_handles_single_class(spark, tmp_path, minutes, probability):
    result_df = linear.late_probabilities(
        create_synthetic_flights(spark, lambda n: minutes), str(tmp_path)
    )
    assert {row.probability for row in result_df.collect()} == {probability}


def test_coefficients_and_standard_errors(spark, data_dir, reported):
    flights = usable_flight_rows(data_dir)
    x = design_matrix(flights)
    y = column(flights, "arr_delay")
    estimates, (rss,), *_ = np.linalg.lstsq(x, y)
    weights, _, hessian = newton_logistic(x, y >= 0, np.zeros(6))
    solutions = {
        "gaussian": (estimates, np.linalg.inv(x.T @ x) * rss / (len(x) - 6)),
        "binomial": (weights, np.linalg.inv(hessian)),
    }
    assert {
        row[:2]: row[2:]
        for row in queries.delay_linear_summary(spark, data_dir).collect()
    } == {
        (family, term): pytest.approx((estimate, math.sqrt(variance)), rel=1e-7)
        for family, (coefficients, covariance) in solutions.items()
        for term, estimate, variance in zip(TERMS, coefficients, np.diag(covariance))
    }
    deviances = {
        metrics["family"]: metrics["deviance"]
        for metrics in reported("coefficient_table")
    }
    assert deviances["gaussian"] == pytest.approx(rss)


@pytest.mark.parametrize(
    ("recipe", "solved"),
    [
        ({"arrival": lambda n: (n - 20.5) ** 3}, {"gaussian"}),
        ({"arrival": lambda n: 5.0}, {"gaussian"}),
        ({"arrival": lambda n: n % 3 - 1.0, "distance": lambda n: 7.0}, set()),
    ],
    ids=["separated", "one label", "collinear"],
)
def test_unsolvable_glm_families_have_null_estimates(spark, recipe, solved):
    rows = linear.coefficient_table(create_synthetic_flights(spark, **recipe)).collect()
    assert len(rows) == 12
    assert {row.family for row in rows if row.estimate is not None} == solved


def test_tuned_regression_rmse_is_close_to_least_squares(spark, data_dir):
    flights = usable_flight_rows(data_dir)
    _, (rss,), *_ = np.linalg.lstsq(
        design_matrix(flights), column(flights, "arr_delay")
    )
    candidates = collect_rows(queries.delay_regression_tuning(spark, data_dir))
    (best_candidate,) = (row for row in candidates if row["chosen"])
    assert len(group_rows(candidates, "penalty", "with_intercept", "lasso_share")) == 12
    assert best_candidate["flights"] == len(flights)
    assert best_candidate["rmse"] == min(column(candidates, "rmse"))
    assert best_candidate["rmse"] == pytest.approx(
        math.sqrt(rss / len(flights)), rel=0.2
    )


def test_tuned_regression_matches_direct_fit(spark, odd_dir, tmp_path):
    flights_df = read_table(spark, odd_dir, "flights")
    linear.tune_regression(
        flights_df, str(tmp_path), penalties=[0.1], lasso_shares=[0.5]
    )
    assembler, saved_model = load_model(spark, PipelineModel, str(tmp_path)).stages
    features_df = assembler.transform(get_usable_flights(flights_df))
    assert saved_model.transform(features_df).corr("prediction", "arr_delay") > 0.9
    reference = LinearRegression(
        labelCol="arr_delay", regParam=0.1, elasticNetParam=0.5
    )
    reference = reference.setFitIntercept(saved_model.getFitIntercept()).fit(
        features_df
    )
    assert np.allclose(
        saved_model.coefficients.toArray(), reference.coefficients.toArray(), atol=1e-6
    )


def held_out_rows(result_df, data_dir):
    rows = [
        a | b
        for a, b in zip(
            usable_flight_rows(data_dir),
            collect_sorted_by_flight(result_df),
            strict=True,
        )
    ]
    assert abs(column(rows, "held_out").mean() - 0.3) < 4 * math.sqrt(0.21 / len(rows))
    return [row for row in rows if row["held_out"]]


def test_classifiers_beat_majority_class_baseline(spark, data_dir):
    rows = held_out_rows(queries.delay_classifier_comparison(spark, data_dir), data_dir)
    departure_buckets = np.array([delay_bucket(row["dep_delay"]) for row in rows])
    tasks = [
        (
            "bucket",
            departure_buckets,
            ["decision_tree", "multinomial", "one_vs_rest", "perceptron"],
        ),
        (
            "late",
            departure_buckets >= 2,
            ["boosted_trees", "linear_svm", "factorization"],
        ),
    ]
    for target, heuristic, models in tasks:
        labels = column(rows, target)
        majority_accuracy = max(Counter(labels).values()) / len(rows)
        for model in models:
            assert (
                np.mean(column(rows, model) == labels)
                >= (majority_accuracy + np.mean(heuristic == labels)) / 2
            )


def test_regressors_explain_most_delay_variance(spark, data_dir):
    rows = held_out_rows(queries.delay_regressor_comparison(spark, data_dir), data_dir)
    labels = column(rows, "arr_delay")
    for model in ("decision_tree", "random_forest", "boosted_trees", "factorization"):
        assert np.mean((column(rows, model) - labels) ** 2) < 0.3 * labels.var()


def test_calibration_matches_isotonic_regression(spark, data_dir):
    dep_delays, arr_delays = finite_points(data_dir, "dep_delay", "arr_delay").T
    delays, index, counts = np.unique(
        dep_delays, return_inverse=True, return_counts=True
    )
    cum_late, cum_total = (
        np.cumsum([0, *bin_counts])
        for bin_counts in (np.bincount(index, arr_delays >= 30), counts)
    )
    fitted = [
        max(
            (
                (cum_late[i + 1 :] - cum_late[j]) / (cum_total[i + 1 :] - cum_total[j])
            ).min()
            for j in range(i + 1)
        )
        for i in range(len(delays))
    ]
    curve = (
        queries.late_risk_calibration(spark, data_dir).orderBy("dep_delay").collect()
    )
    assert np.allclose(
        curve,
        np.column_stack([delays, counts, np.diff(cum_late) / counts, fitted]),
        1e-10,
        1e-12,
    )


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([1, 2, 3, 6, 4, 7, 8, 9], [1, 2, 3, 5, 5, 7, 8, 9]),
        ([0, 3, 4, 5, 6, 7, 8, 9, -26, 11], [0, *[2] * 8, 11]),
        ([], []),
    ],
)
def test_isotonic_fit_pools_violators_across_chunks(spark, totals, expected):
    rows = [(x, total, 1) for x, total in enumerate(totals)]
    points_df = create_small_dataframe(
        spark, rows, "x int, total bigint, weight bigint"
    )
    curve_df = isotonic_fit(points_df, "x", "total", "weight", chunk_size=4).orderBy(
        "x"
    )
    assert [row.fitted for row in curve_df.collect()] == expected


def weibull_quantiles(x, times, observed, probabilities):
    """Fit a Weibull model with Newton's method and return its quantiles.

    Uses a parameterization in which the log-likelihood is concave.
    """
    terms = np.column_stack([np.log(times), np.ones(len(x)), (x - x.mean()) / x.std()])
    params = np.array([1.0, -math.log(times.sum() / observed.sum()), 0.0])
    for _ in range(200):
        hazard = np.exp(terms @ params)
        gradient = terms.T @ (observed - hazard) + [observed.sum() / params[0], 0, 0]
        params += 0.5 * np.linalg.solve(
            (terms.T * hazard) @ terms
            + np.diag([observed.sum() / params[0] ** 2, 0, 0]),
            gradient,
        )
    return [
        np.exp((math.log(-math.log(1 - p)) - terms[:, 1:] @ params[1:]) / params[0])
        for p in probabilities
    ]


def test_survival_quantiles_match_maximum_likelihood_fit(spark, data_dir):
    legs = [
        row
        for row in read_deduplicated_rows(data_dir, "flights")
        if row["tail_num"]
        and row["sched_dep"]
        and is_finite(row["arr_delay"], row["distance"])
    ]
    legs.sort(key=lambda row: (row["tail_num"], row["sched_dep"], row["flight_id"]))
    aircraft = []
    for rows in group_rows(legs, "tail_num").values():
        is_severe = column(rows, "arr_delay") >= 180
        time = is_severe.argmax() + 1 if is_severe.any() else len(rows)
        aircraft.append([is_severe.any(), time, column(rows, "distance").mean()])
    observed, times, x = np.transpose(aircraft)
    expected = np.column_stack(
        [aircraft, *weibull_quantiles(x, times, observed, [0.3, 0.6])]
    )
    result_df = queries.aircraft_disruption_survival(spark, data_dir).orderBy(
        "tail_num"
    )
    assert np.allclose(result_df.drop("tail_num").collect(), expected, rtol=1e-4)


@pytest.mark.parametrize(
    ("subjects", "has_fit"),
    [
        ([(1, 5, False), (2, 6, False)], False),
        ([(1, 5, True), (1, 6, True), (1, 9, False)], False),
        ([(1, 5, True), (1, 6, True), (2, 9, False)], False),
        ([(1, 5, True), (3, 7, True), (2, 2, False)], False),
        ([(2, 5, True), (1, 2, False), (3, 2, False)], False),
        ([(2, 5, True), (1, 9, False), (3, 8, False)], True),
        ([(1, 5, True), (3, 7, True), (2, 9, False)], True),
    ],
)
def test_survival_quantiles_are_null_without_finite_fit(spark, subjects, has_fit):
    df = create_small_dataframe(
        spark, subjects, "x double, time bigint, observed boolean"
    )
    assert (
        risk.add_survival_quantiles(df, "time", "observed", "x").first().q30 is not None
    ) == has_fit


def test_within_cluster_variance_is_low(spark, data_dir, reported):
    points = finite_points(data_dir, "dep_delay", "arr_delay", "distance")
    points = (points - points.mean(axis=0)) / points.std(axis=0, ddof=1)
    result = collect_sorted_by_flight(queries.flight_clusters(spark, data_dir))
    for method in ("split_cluster", "flat_cluster"):
        labels = column(result, method)
        assert set(labels) == {0, 1, 2, 3}
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        )
        >= 0.97
    )
    assert [metrics["silhouette"] > 0.3 for metrics in reported("cluster_flights")] == [
        True,
        True,
    ]


def test_mixture_has_converged(spark, data_dir):
    assert_mixture_has_converged(spark, data_dir)


def write_data_with_outlier(data_dir, output_dir, outlier_value):
    outlier = dict.fromkeys(["dep_delay", "arr_delay", "distance"], outlier_value) | {
        "flight_id": -7
    }
    append_table_file(
        output_dir, "flights", [*read_table_rows(data_dir, "flights"), outlier]
    )
    return str(output_dir)


def test_mixture_converges_with_outlier(spark, sample, tmp_path):
    assert_mixture_has_converged(
        spark, write_data_with_outlier(sample, tmp_path, 9_999_999)
    )


def test_clustering_finds_four_clusters_with_outlier(spark, odd_dir, tmp_path):
    rows = collect_rows(
        queries.flight_clusters(
            spark, write_data_with_outlier(odd_dir, tmp_path, 2**31 - 1)
        )
    )
    assert (
        set(column(rows, "flat_cluster"))
        == set(column(rows, "split_cluster"))
        == {0, 1, 2, 3}
    )


def assert_mixture_has_converged(spark, data_dir):
    points = finite_points(data_dir, "dep_delay", "arr_delay")

    def weighted_log_density(weight, mean, covariance):
        mahalanobis_sq = (
            ((points - mean) @ np.linalg.inv(covariance)) * (points - mean)
        ).sum(axis=1)
        return (
            math.log(weight / math.tau / math.sqrt(np.linalg.det(covariance)))
            - mahalanobis_sq / 2
        )

    def refit_log_density(responsibilities):
        return weighted_log_density(
            responsibilities.mean(),
            np.average(points, 0, responsibilities),
            np.cov(points.T, aweights=responsibilities, bias=True),
        )

    first, second = components = sorted(
        queries.flight_delay_mixture(spark, data_dir).collect()
    )
    assert first.flights == len(points) and first.mean_arr < second.mean_arr
    assert first.weight + second.weight == pytest.approx(1)
    log_densities = [
        weighted_log_density(
            c.weight,
            [c.mean_dep, c.mean_arr],
            [[c.var_dep, c.covariance], [c.covariance, c.var_arr]],
        )
        for c in components
    ]
    log_likelihood = np.logaddexp(*log_densities)
    assert log_likelihood.mean() >= refit_log_density(np.ones(len(points))).mean() + 0.1
    next_log_likelihood = np.logaddexp(
        *(refit_log_density(np.exp(log_p - log_likelihood)) for log_p in log_densities)
    )
    assert next_log_likelihood.mean() < log_likelihood.mean() + 0.01


def test_recommendations(spark, data_dir, reported):
    ratings = latest_ratings(data_dir)
    rows = collect_rows(queries.airport_recommendations(spark, data_dir))
    rated_rows = [row for row in rows if row["rating"] is not None]
    assert {
        (row["user_id"], row["airport"]): row["rating"] for row in rated_rows
    } == ratings
    errors = column(rated_rows, "score") - column(rated_rows, "rating")
    assert np.sqrt(np.mean(errors**2)) <= 0.7 * column(rated_rows, "rating").std()
    for user_rows in group_rows(rows, "user_id").values():
        user_rows.sort(key=lambda row: (row["place"] or 99, -row["score"]))
        assert [row["place"] for row in user_rows if row["place"]] == list(range(1, 11))
        assert (np.diff(column(user_rows, "score")) <= 0).all()
    assert reported("recommend_airports")[0]["held_out_rmse"] > 0


@pytest.mark.parametrize("confidence", [None, 2.0])
def test_item_factors_solve_weighted_least_squares(spark, confidence):
    matrix = np.random.default_rng(1).integers(0, 4, (20, 6)).astype(float)
    entries = [
        (user, item, matrix[user, item]) for user, item in np.argwhere(matrix).tolist()
    ]
    ratings_df = create_small_dataframe(
        spark, entries, "user int, item int, rating double"
    )
    factors = FactorizationConfig(rank=3, iterations=2, confidence=confidence).fit(
        ratings_df
    )
    user_factors, item_factors = (
        column(collect_rows(side.table.orderBy("id")), "vector")
        for side in (factors.users, factors.items)
    )
    for ratings, vector in zip(matrix.T, item_factors, strict=True):
        weights, targets = (
            (1 + confidence * ratings, ratings > 0)
            if confidence
            else (ratings > 0, ratings)
        )
        ridge = 0.01 * np.count_nonzero(ratings) * np.eye(3)
        assert np.allclose(
            ((user_factors.T * weights) @ user_factors + ridge) @ vector,
            user_factors.T @ (weights * targets),
        )


def test_holdout_flights_do_not_leak_into_training(spark, odd_dir, tmp_path):
    before = collect_sorted_by_flight(
        queries.delay_regressor_comparison(spark, odd_dir).filter("NOT held_out")
    )
    training_ids = set(column(before, "flight_id"))
    flights = usable_flight_rows(odd_dir)
    for row in flights:
        row["dep_delay"] *= 1 if row["flight_id"] in training_ids else 20
    append_table_file(tmp_path, "flights", flights)
    after = collect_sorted_by_flight(
        queries.delay_regressor_comparison(spark, tmp_path).filter("NOT held_out")
    )
    assert np.allclose(
        column(before, "factorization"), column(after, "factorization"), atol=1e-4
    )


def test_results_are_empty_without_usable_flights(spark, tmp_path):
    append_table_file(tmp_path, "flights", [{"flight_id": 1}])
    comparisons = (
        queries.delay_classifier_comparison,
        queries.delay_regressor_comparison,
    )
    for query in (*comparisons, queries.flight_clusters, delay_model_holdout):
        assert query(spark, tmp_path).collect() == []


def served_scores(result_df, kind, item_col):
    """Assert that each user is served their top ten items and return all item scores by user."""
    rows_by_kind = group_rows(collect_rows(result_df), "kind")
    scores = {}
    for user in rows_by_kind["user"]:
        user_scores = dict(
            zip(
                column(rows_by_kind[kind], item_col),
                column(rows_by_kind[kind], "factors") @ user["factors"],
            )
        )
        assert np.allclose(
            user["scores"], sorted(user_scores.values(), reverse=True)[:10]
        )
        assert np.allclose(
            user["scores"], [user_scores[name] for name in user[f"{item_col}s"]]
        )
        scores[user["user_id"]] = user_scores
    return scores


def test_watched_user_recommendations_use_saved_factors(spark, sample):
    scores = served_scores(
        queries.watched_user_recommendations(spark, sample), "airport", "airport"
    )
    ratings = latest_ratings(sample)
    watched_ids = {
        row["user_id"] for row in read_table_rows(sample, "travelers") if row["watched"]
    }
    assert scores.keys() == watched_ids & {user for user, _ in ratings}
    errors = [
        scores[u][airport] - rating
        for (u, airport), rating in ratings.items()
        if u in scores
    ]
    assert np.sqrt(np.mean(np.square(errors))) <= 0.7 * np.std(list(ratings.values()))


def test_page_factors_beat_popularity_baseline(spark, sample):
    scores = served_scores(
        queries.implicit_page_recommendations(spark, sample), "page", "url"
    )
    views = Counter(
        (row["user_id"], row["url"]) for row in read_table_rows(sample, "page_views")
    )
    counts = np.array(
        [
            [views[user, url] for url in user_scores]
            for user, user_scores in scores.items()
        ]
    )
    fitted = np.array([list(user_scores.values()) for user_scores in scores.values()])
    baseline = np.average(counts > 0, axis=0, weights=counts + 1)
    loss, baseline_loss = (
        ((counts + 1) * ((counts > 0) - predicted) ** 2).sum()
        for predicted in (fitted, baseline)
    )
    assert loss <= 0.7 * baseline_loss
