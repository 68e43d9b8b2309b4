"""A two-component Gaussian mixture model of delays for routine and disrupted flights."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from delaycast.flights import get_flights_with_finite_delays
from delaycast.plans.lineage import materialize_with_metrics
from delaycast.sources.published import publish_table
from delaycast.sources.tables import create_small_dataframe

_TOLERANCE = 1e-3
# Regularization added to each variance so that no component collapses onto a single point: a fixed
# floor in squared minutes, plus a term relative to the component's scale to absorb rounding error.
_VARIANCE_FLOOR = 1e-6
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class GaussianComponent:
    """A weighted Gaussian over (departure delay, arrival delay)."""

    weight: float
    mean: np.ndarray
    covariance: np.ndarray

    def log_density(self) -> Column:
        """Return the log of the weighted density at each row's delays."""
        (a, b), (_, c) = np.linalg.inv(self.covariance).tolist()
        dep = col("dep_delay") - self.mean[0]
        arr = col("arr_delay") - self.mean[1]
        peak_density = self.weight / (
            2 * math.pi * math.sqrt(np.linalg.det(self.covariance))
        )
        return (
            math.log(peak_density)
            - (a * dep * dep + 2 * b * dep * arr + c * arr * arr) / 2
        )


def fit_delay_mixture(flights: DataFrame, memberships_dir: str) -> DataFrame:
    """Fit the mixture and return its two components in ascending order of mean arrival delay.

    Each flight's membership probabilities are written to ``memberships_dir``.
    Expectation-maximization is initialized with a soft split at the mean delay, so it needs no
    seed. Each iteration is one aggregation over the distinct delay pairs.
    """
    delays = get_flights_with_finite_delays(flights)
    total_delay = col("dep_delay") + col("arr_delay")
    delay_counts, metrics = materialize_with_metrics(
        delays.groupBy("dep_delay", "arr_delay").count(),
        flights=F.sum("count"),
        minutes=F.sum(col("count") * total_delay),
    )
    if not metrics["flights"]:
        raise ValueError("there is no flight with both delays")
    flight_count = metrics["flights"]
    initial_p1 = when(total_delay > metrics["minutes"] / flight_count, 0.99).otherwise(
        1e-4
    )
    initial_df = delay_counts.withColumns({"p1": initial_p1, "fit": lit(0.0)})
    components, _ = _maximization_step(initial_df, flight_count, [np.zeros(2)] * 2)
    log_likelihood, improvement = -math.inf, math.inf
    while improvement > _TOLERANCE:
        means = [component.mean for component in components]
        components, new_log_likelihood = _maximization_step(
            _expectation_step(delay_counts, components), flight_count, means
        )
        log_likelihood, improvement = (
            new_log_likelihood,
            new_log_likelihood - log_likelihood,
        )

    components.sort(key=lambda component: component.mean[1])
    memberships = _expectation_step(delays, components).selectExpr(
        "flight_id", "1 - p1 AS p0", "p1"
    )
    publish_table(memberships, memberships_dir)
    return create_small_dataframe(
        flights.sparkSession,
        [
            (
                index,
                flight_count,
                c.weight,
                *c.mean,
                *np.diag(c.covariance),
                c.covariance[0, 1],
            )
            for index, c in enumerate(components)
        ],
        """component int, flights bigint, weight double, mean_dep double, mean_arr double,
        var_dep double, var_arr double, covariance double""",
    )


def _expectation_step(df: DataFrame, components: list[GaussianComponent]) -> DataFrame:
    """Add each row's second-component probability ``p1`` and log-likelihood ``fit``."""
    log_densities = df.withColumns(
        {f"log{n}": c.log_density() for n, c in enumerate(components)}
    )
    return log_densities.selectExpr(
        "*",
        "1 / (1 + exp(log0 - log1)) AS p1",
        "greatest(log0, log1) + log1p(exp(-abs(log0 - log1))) AS fit",
    )


def _maximization_step(
    df: DataFrame, flight_count: int, prev_means: list[np.ndarray]
) -> tuple[list[GaussianComponent], float]:
    """Return the components re-estimated from the memberships, and the mean log-likelihood.

    Moments are computed around each component's previous mean for numerical stability.
    """
    moment_aggs = []
    for membership, (dep, arr) in zip((1 - col("p1"), col("p1")), prev_means):
        terms = (lit(1.0), col("dep_delay") - dep, col("arr_delay") - arr)
        moment_aggs += [
            F.sum(col("count") * membership * a * b) for a in terms for b in terms
        ]
    log_likelihood, *moment_sums = df.agg(
        expr("sum(count * fit)"), *moment_aggs
    ).first()

    def build_component(moment: np.ndarray, prev_mean: np.ndarray) -> GaussianComponent:
        weight = moment[0, 0]
        shift = moment[0, 1:] / moment[0, 0]
        covariance = moment[1:, 1:] / weight - np.outer(shift, shift)
        floor = (
            _VARIANCE_FLOOR + _ROUNDING_TOLERANCE * np.trace(moment[1:, 1:]) / weight
        )
        return GaussianComponent(
            weight, prev_mean + shift, covariance + floor * np.eye(2)
        )

    moments = np.reshape(moment_sums, (2, 3, 3)) / flight_count
    return (
        list(map(build_component, moments, prev_means)),
        log_likelihood / flight_count,
    )
