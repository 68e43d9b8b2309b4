"""Correlation matrices."""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from delaycast.operators.joins import LookupTable
from delaycast.operators.matrices import summarize_tall_matrix
from delaycast.operators.quantiles import value_distribution, mean_rank
from delaycast.operators.reshaping import zero_rounding_errors
from delaycast.plans.lineage import write_scratch_table
from delaycast.sources.tables import create_small_dataframe


def correlation_matrices(
    df: DataFrame, id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson and Spearman correlations for every ordered pair of finite-valued columns.

    Both are null if either column is constant. Only distinct values are ranked, and ties get
    their average rank. ``id_col`` uniquely identifies each row.
    """
    df = write_scratch_table(
        df.select(id_col, *(col(column).cast("double") for column in columns))
    )
    distribution = value_distribution(
        df.unpivot([], list(columns), "field", "value"), ["field"], "value"
    )
    ranks = LookupTable(
        distribution.select("field", "value", mean_rank().alias("rank")),
        "field",
        "value",
    )
    for column in columns:
        df = ranks.attach(
            df.withColumn("field", lit(column)), value=column, rank=f"{column}_rank"
        )

    num_cols = len(columns)
    summary = summarize_tall_matrix(
        df, array(*columns, *(f"{c}_rank" for c in columns)), 2 * num_cols
    )
    covariance = summary.covariance()
    stddev = np.sqrt(np.diag(covariance))

    def compute_correlation(i: int, j: int) -> float | None:
        if not stddev[i] or not stddev[j]:
            return None
        return (
            1.0
            if i == j
            else float(np.clip(covariance[i, j] / (stddev[i] * stddev[j]), -1, 1))
        )

    correlations = [
        (
            columns[i],
            columns[j],
            compute_correlation(i, j),
            compute_correlation(num_cols + i, num_cols + j),
        )
        for i, j in itertools.product(range(num_cols), repeat=2)
    ]
    schema = "field_a string, field_b string, pearson double, spearman double"
    return zero_rounding_errors(
        create_small_dataframe(df.sparkSession, correlations, schema)
    )
