"""Factorization machines (Rendle, 2010) on a few dense features.

The margin is a weighted sum of a bias term, the features and their pairwise interactions. The
gradient therefore needs only one mean per term, which Spark aggregates in generated code. For
squared error, those means are derived from the terms' Gram matrix, so all iterations share a single
pass over the data. Initialization, updates and results match Spark's built-in estimators.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import FMRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from delaycast.functions.columns import evaluate_once
from delaycast.functions.learning import feature_vector
from delaycast.operators.matrices import summarize_tall_matrix
from delaycast.plans.lineage import cached

# Adam decay rates for the first and second moments, and an epsilon to avoid division by zero.
_ADAM_BETAS = np.array([[0.9], [0.999]])
_ADAM_EPSILON = 1e-8


@dataclass(frozen=True)
class Machine:
    """A fitted factorization machine over ``width`` features, with one weight per term."""

    width: int
    weights: np.ndarray
    classifies: bool

    @classmethod
    def fit(cls, estimator: FMClassifier | FMRegressor, df: DataFrame) -> "Machine":
        """Fit with full-batch Adam, using the estimator's parameters and no regularization."""
        width = df.schema["features"].metadata["ml_attr"]["num_attrs"]
        feature_names = [f"x{i}" for i in range(width)]
        label = col(estimator.getLabelCol()).cast("double")
        train_df = df.select(label, *_feature_columns(width)).toDF(
            "label", *feature_names
        )
        terms = _build_terms([col(name) for name in feature_names])
        initial_factors = _initial_factors(estimator, df, width)
        if isinstance(estimator, FMRegressor):
            summary = summarize_tall_matrix(
                train_df, array(*terms, "label"), len(terms) + 1
            )
            moments = 2 * summary.gram[:-1] / summary.rows
            return cls(
                width,
                _run_gradient_descent(
                    estimator, initial_factors, lambda w: moments @ np.append(w, -1)
                ),
                False,
            )

        margin = _margin(terms, [col("weights")[i] for i in range(len(terms))])
        error = 1 / (1 + exp(-margin)) - col("label")
        gradient_aggs = [F.sum(col("error") * term) for term in terms]

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            # Pass the weights as a column to keep them out of the generated code and compile once.
            weights_df = train_df.withColumn("weights", evaluate_once(lit(weights)))
            count, *totals = (
                weights_df.withColumn("error", error)
                .agg(F.count("*"), *gradient_aggs)
                .first()
            )
            return np.array(totals) / count

        with cached(train_df):
            return cls(
                width,
                _run_gradient_descent(estimator, initial_factors, compute_gradient),
                True,
            )

    def prediction(self) -> Column:
        """Return the predicted value, or class (0 or 1), for each row's ``features``."""
        margin = _margin(
            _build_terms(_feature_columns(self.width)), self.weights.tolist()
        )
        return (margin > 0).cast("double") if self.classifies else margin


def _feature_columns(width: int) -> list[Column]:
    values = vector_to_array(col("features"))
    return [values[i] for i in range(width)]


def _build_terms(features: list[Column]) -> list[Column]:
    return [
        lit(1.0),
        *features,
        *(a * b for a, b in itertools.combinations(features, 2)),
    ]


def _margin(terms: list[Column], weights: list[Column] | list[float]) -> Column:
    return sum(term * weight for term, weight in zip(terms, weights, strict=True))


def _initial_factors(
    estimator: FMClassifier | FMRegressor, df: DataFrame, width: int
) -> np.ndarray:
    """Return the estimator's seeded initial factors by fitting with zero iterations."""
    dummy_df = df.sparkSession.range(1, numPartitions=1).select(
        feature_vector([lit(0)] * width), lit(1.0).alias(estimator.getLabelCol())
    )
    return estimator.fit(dummy_df, {estimator.maxIter: 0}).factors.toArray()


def _run_gradient_descent(
    estimator: FMClassifier | FMRegressor,
    initial_factors: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run Adam and return the final term weights.

    ``gradient_fn`` computes the loss gradient with respect to those weights.
    """
    width = len(initial_factors)
    pair_indices = np.triu_indices(width, 1)
    params = np.append(np.zeros(1 + width), initial_factors)
    linear = params[: 1 + width]
    factors = params[1 + width :].reshape(initial_factors.shape)
    moments = np.zeros((2, len(params)))

    def compute_weights() -> np.ndarray:
        return np.append(linear, (factors @ factors.T)[pair_indices])

    for step in range(1, estimator.getMaxIter() + 1):
        pair_grad = np.zeros((width, width))
        linear_grad, pair_grad[pair_indices] = np.split(
            gradient_fn(compute_weights()), [1 + width]
        )
        gradient = np.append(linear_grad, (pair_grad + pair_grad.T) @ factors)
        moments = _ADAM_BETAS * moments + (1 - _ADAM_BETAS) * [gradient, gradient**2]
        first_moment, second_moment = moments / (1 - _ADAM_BETAS**step)
        update = (
            estimator.getStepSize()
            * first_moment
            / (np.sqrt(second_moment) + _ADAM_EPSILON)
        )
        params -= update
        if step > 1 and np.linalg.norm(update) < estimator.getTol() * max(
            np.linalg.norm(params), 1
        ):
            break
    return compute_weights()
