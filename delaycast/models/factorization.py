"""Alternating least squares with weighted regularization (Zhou et al., 2008).

Spark's built-in ALS processes all ratings of an item in one task, and here the ratings are
concentrated on a few hundred airports. This implementation expresses each side's normal equations
as sums that are partially aggregated before the shuffle, so it tolerates any user or airport skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from delaycast.functions.numbers import DEFAULT_SEED, uniform_hash
from delaycast.operators.arrays import to_matrix, sum_arrays_by_id
from delaycast.operators.joins import LookupTable
from delaycast.operators.matrices import summarize_tall_matrix
from delaycast.plans.lineage import materialize
from delaycast.sources.published import get_current_version_path, new_version
from delaycast.vectors.transforms import dot

_SIDES = ("users", "items")


@dataclass(frozen=True)
class Factors:
    """User and item latent factors, with one ``vector`` per ``id``."""

    users: LookupTable
    items: LookupTable

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Factors":
        """Load the most recently saved factors from ``path``."""
        version_path = get_current_version_path(spark, path)
        return cls(
            *(
                LookupTable(spark.read.parquet(f"{version_path}/{side}"), "id")
                for side in _SIDES
            )
        )

    def save(self, path: str) -> None:
        """Atomically replace the user and item factors stored at ``path``."""
        with new_version(self.users.table.sparkSession, path) as version_path:
            for side in _SIDES:
                getattr(self, side).table.write.parquet(f"{version_path}/{side}")

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a predicted ``score`` to each ``user`` and ``item`` pair, dropping unknown ids."""
        joined_df = self.users.attach(pairs, "inner", id="user", vector="taste")
        joined_df = self.items.attach(joined_df, "inner", id="item", vector="character")
        return joined_df.select(
            *pairs.columns, dot("taste", "character").alias("score")
        )


@dataclass(frozen=True)
class FactorizationConfig:
    """ALS hyperparameters.

    If ``confidence`` is set, ratings are implicit feedback (Hu et al., 2008): every missing pair
    counts as 0, and a positive rating as 1 with the additional weight ``confidence * rating``.
    """

    rank: int = 10
    penalty: float = 0.01
    iterations: int = 5
    confidence: float | None = None
    seed: int = DEFAULT_SEED

    def fit(self, ratings: DataFrame) -> Factors:
        """Fit the latent factors. Expects one finite ``rating`` per ``user`` and ``item``."""
        if self.penalty <= 0 or self.iterations < 1:
            raise ValueError(
                "the penalty and the number of iterations must be positive"
            )
        initial_vector = array(
            *(uniform_hash(self.seed, lit(dim), "id") for dim in range(self.rank))
        )
        item_factors = LookupTable(
            ratings.selectExpr("item AS id")
            .distinct()
            .withColumn("vector", initial_vector),
            "id",
        )
        by_user_df = _range_partition_ratings(ratings, "user", "item")
        by_item_df = _range_partition_ratings(ratings, "item", "user")
        for _ in range(self.iterations):
            user_factors = self._solve(by_user_df, "user", "item", item_factors)
            item_factors = self._solve(by_item_df, "item", "user", user_factors)
        return Factors(user_factors, item_factors)

    def _solve(
        self,
        ratings: DataFrame,
        id_col: str,
        fixed_id_col: str,
        fixed_factors: LookupTable,
    ) -> LookupTable:
        """Solve one ridge regression per id, holding the other side's factors fixed."""
        rank = self.rank
        penalty = self.penalty
        confidence = self.confidence
        i, j = np.triu_indices(rank)
        implicit_gram = (
            0
            if confidence is None
            else summarize_tall_matrix(fixed_factors.table, "vector", rank).gram
        )

        def compute_equation_terms(batch: pa.RecordBatch) -> np.ndarray:
            vectors = to_matrix(batch["vector"])
            rating = batch["rating"].to_numpy()[:, None]
            weight = 1 if confidence is None else confidence * np.abs(rating)
            target = rating if confidence is None else (rating > 0) * (1 + weight)
            products = weight * vectors[:, i] * vectors[:, j]
            return np.hstack([np.ones_like(rating), target * vectors, products])

        def solve_normal_equations(sums: np.ndarray) -> np.ndarray:
            counts, rhs, upper_triangle = np.split(sums, [1, 1 + rank], axis=1)
            lhs = np.empty((len(sums), rank, rank))
            lhs[:, i, j] = lhs[:, j, i] = upper_triangle
            lhs += implicit_gram + penalty * counts[:, :, None] * np.eye(rank)
            return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]

        joined_df = fixed_factors.attach(ratings, "inner", id=fixed_id_col)
        joined_df = joined_df.select(col(id_col).alias("id"), "rating", "vector")
        # A broadcast join preserves the sort order of the ratings.
        factors_df = sum_arrays_by_id(
            joined_df,
            compute_equation_terms,
            solve_normal_equations,
            is_sorted=fixed_factors.is_small,
        )
        return LookupTable(factors_df, "id", versions=self.iterations)


def _range_partition_ratings(ratings: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort ratings so most ids yield one partial sum and hot keys are split."""
    partitioned_df = ratings.select(*sort_cols, "rating").repartitionByRange(*sort_cols)
    return materialize(partitioned_df.sortWithinPartitions(*sort_cols))
