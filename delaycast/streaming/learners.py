"""Online k-means and online gradient descent, as learners for monthly training."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from delaycast.functions.learning import array_argmax
from delaycast.operators.arrays import sum_arrays
from delaycast.streaming.monthly import State

_MONTHS_PER_SOLVE = 12
_PATH_TOLERANCE = 1e-12


@dataclass(frozen=True)
class OnlineKMeans:
    """Centres of (departure delay, arrival delay) that move to the weighted mean of their points.

    ``decay`` scales a cluster's earlier weight at each update: 1 remembers everything, 0 nothing.
    """

    centres: Sequence[tuple[float, float]] = ((0.0, 0.0), (60.0, 60.0))
    decay: float = 1.0

    inputs = ("dep_delay", "arr_delay")
    columns = "cluster_id int, centre_dep double, centre_arr double, weight double"

    def initial_state(self) -> State:
        """The given centres, each with weight 1."""
        return {
            "centres": np.array(self.centres, float).tolist(),
            "weights": [1.0] * len(self.centres),
        }

    def learn(
        self, state: State, points: DataFrame, months: Sequence[int]
    ) -> Iterator[State]:
        """One aggregation per month. A point between two centres goes to the first."""
        centres = np.array(state["centres"])
        weights = np.array(state["weights"])
        dep = col("dep_delay")
        arr = col("arr_delay")
        flights = col("flights")
        sums = [F.sum(flights), F.sum(flights * dep), F.sum(flights * arr)]
        for month in months:
            closeness = (
                -((dep - x) ** 2 + (arr - y) ** 2) for x, y in centres.tolist()
            )
            nearest = array_argmax(array(*closeness))
            assigned = points.where(col("month") == month).groupBy(nearest).agg(*sums)
            weights *= self.decay
            for cluster, size, *total in assigned.collect():
                mass = weights[cluster] * centres[cluster] + total
                weights[cluster] += size
                centres[cluster] = mass / weights[cluster]
            yield {"centres": centres.tolist(), "weights": weights.tolist()}

    def describe(self, state: State) -> list[tuple]:
        """One row per cluster."""
        clusters = enumerate(zip(state["centres"], state["weights"]))
        return [(cluster, *centre, weight) for cluster, (centre, weight) in clusters]


@dataclass(frozen=True)
class OnlineRegression:
    """A linear model of the arrival delay in hours, and a logistic one of not arriving early.

    Both take (1, departure delay in hours, distance in thousands of miles). An update makes
    ``steps`` full-batch gradient steps; step t has the size ``step_size / sqrt(t)``.

    Scanning the month once per step would take hundreds of jobs. Instead one scan measures
    gradient and curvature at every point of a guessed path, and the steps are replayed on those
    local approximations to give a better path. This is Newton's method on the whole sequence
    (Lim et al., "Parallelizing non-linear sequential models over the sequence length", 2024).
    It usually settles in a few scans, and the path that it settles on is the step-by-step one.
    """

    steps: int = 50
    step_size: float = 0.1

    inputs = ("dep_delay", "arr_delay", "distance")
    columns = (
        "model string, flights bigint, w_one double, w_dep double, w_distance double"
    )

    def initial_state(self) -> State:
        """All weights zero."""
        return {"flights": 0, "linear": [0.0] * 3, "logistic": [0.0] * 3}

    def learn(
        self, state: State, points: DataFrame, months: Sequence[int]
    ) -> Iterator[State]:
        """Solve up to a year of updates at a time."""
        for period in itertools.batched(months, _MONTHS_PER_SOLVE):
            examples = points.where(
                col("month").between(period[0], period[-1])
            ).selectExpr(
                "month",
                "flights",
                "1D AS x0",
                "dep_delay / 60 AS x1",
                "distance / 1000 AS x2",
                "arr_delay / 60 AS x3",
            )
            moments = _compute_second_moments(examples)
            logistic = self._logistic_weights(
                examples, list(moments), np.array(state["logistic"])
            )
            linear = np.array(state["linear"])
            for (flights, products), weights in zip(moments.values(), logistic):
                for rate in self._rates():
                    linear = linear - rate * (products[:, :3] @ linear - products[:, 3])
                state = {
                    "flights": flights,
                    "linear": linear.tolist(),
                    "logistic": weights.tolist(),
                }
                yield state

    def describe(self, state: State) -> list[tuple]:
        """One row per model."""
        return [
            (model, state["flights"], *state[model]) for model in ("linear", "logistic")
        ]

    def _rates(self) -> np.ndarray:
        return self.step_size / np.sqrt(np.arange(1, self.steps + 1))

    def _logistic_weights(
        self, examples: DataFrame, months: list[int], start: np.ndarray
    ) -> np.ndarray:
        rates = np.tile(self._rates(), len(months))
        path = np.tile(start, (len(rates) + 1, 1))
        settled = 0
        while settled < len(rates):
            guess = path.copy()
            slopes = _logistic_derivatives(
                examples, dict(zip(months, np.split(guess[:-1], len(months))))
            )
            for step in range(settled, len(rates)):
                gradient = slopes[step, 0]
                curvature = rates[step] * slopes[step, 1:]
                # An outlier's curvature holds only very near the guess and must not be overshot.
                correction = (
                    curvature @ (path[step] - guess[step]) / max(np.trace(curvature), 1)
                )
                path[step + 1] = path[step] - rates[step] * gradient - correction
            # A step is exact once its starting point was guessed right, so every scan settles some.
            right = np.isclose(
                path, guess, _PATH_TOLERANCE, _PATH_TOLERANCE, equal_nan=True
            )
            settled = len(list(itertools.takewhile(all, right)))
        return path[self.steps :: self.steps]


def _compute_second_moments(examples: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Per month in order, its flights and the mean products of inputs with inputs and target."""
    means = (
        f"sum(flights * x{i} * x{j}) / sum(flights)" for i in range(3) for j in range(4)
    )
    rows = examples.groupBy("month").agg(F.sum("flights"), *map(expr, means)).collect()
    return {
        month: (size, np.reshape(values, (3, 4)))
        for month, size, *values in sorted(rows)
    }


def _logistic_derivatives(
    examples: DataFrame, paths: dict[int, np.ndarray]
) -> np.ndarray:
    """At each point of each month's path, the mean loss's gradient stacked on its Hessian."""

    def measure(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        for month, rows in batch.groupby("month"):
            x = rows[["x0", "x1", "x2"]].to_numpy()
            flights = rows["flights"].to_numpy()
            chance = 0.5 + 0.5 * np.tanh(paths[month] @ x.T / 2)
            gradient = ((chance - (rows["x3"].to_numpy() >= 0)) * flights) @ x
            products = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            hessian = (chance * (1 - chance) * flights) @ products
            yield month, np.append(np.hstack([gradient, hessian]), flights.sum())

    sums = sum_arrays(examples, measure)
    return np.concatenate(
        [sums[month][:-1] / sums[month][-1] for month in paths]
    ).reshape(-1, 4, 3)
