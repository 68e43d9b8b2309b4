"""Compare factorization machines with the Spark ML implementations."""

import numpy as np
import pytest
from pyspark.ml.classification import FMClassifier
from pyspark.ml.regression import FMRegressor
from pyspark.sql.functions import udf

from delaycast.functions.learning import class_label, feature_vector
from delaycast.functions.numbers import uniform_hash
from delaycast.models.machines import Machine


@pytest.fixture
def examples(spark):
    a, b, c = (4 * uniform_hash(seed, "id") - 2 for seed in range(3))
    label = a * b - c + uniform_hash(9, "id")
    return spark.range(500, numPartitions=2).select(
        feature_vector([a, b, c]),
        label.alias("label"),
        class_label(label > 0, 2, "late"),
    )


def assert_same_predictions(model, spark_model, df):
    factors = spark_model.factors.toArray()
    weights = [
        spark_model.intercept,
        *spark_model.linear,
        *(factors @ factors.T)[np.triu_indices(3, 1)],
    ]
    assert model.weights == pytest.approx(weights, rel=1e-8)
    predictions = (
        spark_model.transform(df).select("prediction", model.prediction()).collect()
    )
    assert [row[1] for row in predictions] == pytest.approx(
        [row[0] for row in predictions], rel=1e-7
    )


def test_classifier_matches_spark_ml(examples):
    estimator = FMClassifier(
        labelCol="late", factorSize=4, stepSize=0.1, maxIter=12, seed=7
    )
    assert_same_predictions(
        Machine.fit(estimator, examples), estimator.fit(examples), examples
    )


def test_regressor_matches_spark_ml_in_single_pass(spark, examples):
    estimator = FMRegressor(factorSize=4, stepSize=0.1, maxIter=40, seed=7)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = examples.filter(
        udf(lambda _: rows_read.add(1) or True, "boolean")("label")
    )
    assert_same_predictions(
        Machine.fit(estimator, instrumented_df), estimator.fit(examples), examples
    )
    assert rows_read.value == 500
