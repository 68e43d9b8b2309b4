"""Tests that model comparison on large inputs caches data for one estimator at a time."""

from pyspark.ml.regression import DecisionTreeRegressor

from delaycast.functions.learning import feature_vector
from delaycast.models import comparison


def test_fits_estimators_sequentially_on_large_input(spark, monkeypatch):
    df = spark.range(100, numPartitions=2).selectExpr(
        "id AS label", "id % 3 = 0 AS held_out"
    )
    df = df.select("*", feature_vector(["label"]))
    estimators = {
        f"depth{depth}": DecisionTreeRegressor(maxDepth=depth) for depth in (1, 2)
    }
    concurrent_df = comparison._predict_all(
        df, comparison._fit_all(df, 100, estimators)
    )
    monkeypatch.delattr(comparison, "map_concurrently")
    sequential_df = comparison._predict_all(
        df, comparison._fit_all(df, 10**10, estimators)
    )
    assert sequential_df.collect() == concurrent_df.collect()
