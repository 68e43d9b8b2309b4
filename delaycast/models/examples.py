"""Flight training data, materialized once for reuse across estimators."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, stddev, when

from delaycast.functions.numbers import stable_mean
from delaycast.plans.lineage import (
    materialize_with_metrics,
    repartition_deterministically,
)


@dataclass(frozen=True)
class Examples:
    """Materialized rows with the mean and standard deviation of each feature."""

    rows: DataFrame
    count: int
    means: dict[str, float]
    spreads: dict[str, float]

    @classmethod
    def of(
        cls,
        flights: DataFrame,
        feature_names: Sequence[str],
        held_out: Column | None = None,
    ) -> "Examples":
        """Materialize the flights and compute feature statistics.

        Expects deduplicated flights with finite features. ``held_out`` rows are excluded from the
        means and standard deviations.
        """
        train_cols = {
            name: col(name) if held_out is None else when(~held_out, col(name))
            for name in feature_names
        }
        df, metrics = materialize_with_metrics(
            flights,
            count=F.count("*"),
            **{f"mean_{name}": stable_mean(train_cols[name]) for name in feature_names},
            **{f"spread_{name}": stddev(train_cols[name]) for name in feature_names},
        )
        if not metrics["count"]:
            raise ValueError("there is no usable flight to learn from")
        return cls(
            df,
            metrics["count"],
            {name: metrics[f"mean_{name}"] or 0.0 for name in feature_names},
            {name: metrics[f"spread_{name}"] or 1.0 for name in feature_names},
        )

    def in_stable_layout(self) -> DataFrame:
        """Repartition the rows deterministically so that seeded estimators are reproducible."""
        return repartition_deterministically(self.rows, self.count, "flight_id")

    def standardized(self, name: str) -> Column:
        """Scale a feature to mean 0 and sample standard deviation 1, or to 0 if it is constant."""
        return (col(name) - self.means[name]) / self.spreads[name]
