"""Imputation, scaling and binning for numeric columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from delaycast.functions.columns import alias_columns
from delaycast.functions.numbers import finite_or_null
from delaycast.sources.published import load_parameters, save_parameters
from delaycast.stats.summaries import profile_columns

SummaryStats = dict[str, float | None]


@dataclass(frozen=True)
class ColumnStatistics:
    """Exact per-column summary statistics, fitted once and reusable on new data."""

    fields: dict[str, SummaryStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "ColumnStatistics":
        """Compute summary statistics over the finite values in each column."""
        profiles = (row.asDict() for row in profile_columns(df, columns).collect())
        return cls({stats.pop("field"): stats for stats in profiles})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ColumnStatistics":
        """Load the most recently saved statistics from ``path``."""
        return cls(load_parameters(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the statistics to ``path``, replacing any previous version."""
        save_parameters(spark, path, self.fields)

    def impute(self, df: DataFrame, key: str) -> DataFrame:
        """Impute null or non-finite values by mean, median and mode, one row per key and column."""

        def impute_column(value: Column, stats: SummaryStats) -> dict[str, Column]:
            methods = {"by_mean": "mean", "by_median": "q2", "by_mode": "mode"}
            return {
                name: coalesce(value, lit(stats[stat]))
                for name, stat in methods.items()
            }

        return self._per_field(df, key, impute_column)

    def scale(self, df: DataFrame, key: str) -> DataFrame:
        """Apply standard, min-max, max-abs and robust scaling, one row per key and column.

        Null and non-finite values are dropped. Only min-max scaling (``by_range``) shifts values.
        """

        def scale_column(value: Column, stats: SummaryStats) -> dict[str, Column]:
            low, high, q1, q3 = (
                stats[name] or 0.0 for name in ("minimum", "maximum", "q1", "q3")
            )
            return {
                "by_std": _safe_divide(value, stats["std_dev"]),
                "by_range": _safe_divide(value - low, high - low, otherwise=0.5),
                "by_max_abs": _safe_divide(value, max(-low, high)),
                "by_quartiles": _safe_divide(value, q3 - q1),
            }

        return (
            self._per_field(df, key, scale_column)
            .filter("NOT was_missing")
            .drop("was_missing")
        )

    def _per_field(
        self,
        df: DataFrame,
        key: str,
        derive: Callable[[Column, SummaryStats], dict[str, Column]],
    ) -> DataFrame:
        structs = (
            struct(
                lit(column).alias("field"),
                finite_or_null(column).isNull().alias("was_missing"),
                *alias_columns(derive(finite_or_null(column), stats)),
            )
            for column, stats in self.fields.items()
        )
        return df.select(key, inline(array(*structs)))


def add_quantile_bins(
    df: DataFrame, input_col: str, bins: int, output_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Add a 0-based quantile bin for a finite column, and the cut points as ``cut1``, ``cut2``, ...

    Quantiles are approximate. The bin index is the number of distinct cut points at or below the
    value, so equal values fall in the same bin.
    """
    cuts = df.approxQuantile(
        input_col, [i / bins for i in range(1, bins)], rank_error / 4
    )
    bin_index = sum(((col(input_col) >= cut).cast("int") for cut in set(cuts)), lit(0))
    cut_cols = {
        f"cut{n}": lit(cut).cast("double")
        for n, cut in enumerate(cuts or [None] * (bins - 1), 1)
    }
    return df.withColumns({**cut_cols, output_col: bin_index})


def _safe_divide(
    value: Column, divisor: float | None, otherwise: float = 0.0
) -> Column:
    return value / divisor if divisor else lit(otherwise)
