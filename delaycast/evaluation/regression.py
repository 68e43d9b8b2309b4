"""Regression metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop

from delaycast.functions.numbers import stable_variance
from delaycast.operators.reshaping import zero_rounding_errors


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute MSE, RMSE, MAE, R-squared and explained variance in a single aggregation."""
    error = col(prediction) - col(label)
    mse = avg(error * error)
    metrics = df.groupBy(*by).agg(
        count("*").alias("n"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        (1 - try_divide(mse, stable_variance(label))).alias("r2"),
        (var_pop(prediction) + avg(error) ** 2).alias("explained_variance"),
    )
    return zero_rounding_errors(metrics)
