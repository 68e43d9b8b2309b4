"""Tests that OutlierClipper fits on training data only and persists in a Spark ML pipeline."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer

from delaycast.features.clipping import OutlierClipper
from delaycast.sources.published import load_model, save_model
from delaycast.sources.tables import create_small_dataframe

SCHEMA = "delay double, unknown double"


def test_saved_pipeline_clips_new_rows_to_fitted_bounds(spark, tmp_path):
    # The finite delays have Q1 = 1 and Q3 = 3.
    train_df = create_small_dataframe(
        spark, [(x, None) for x in (1, 2, 3, 900, None, math.nan, math.inf)], SCHEMA
    )
    clipper = OutlierClipper(
        inputCols=["delay", "unknown"], outputCols=["clipped", "unbounded"]
    )
    projection = SQLTransformer(statement="SELECT clipped, unbounded FROM __THIS__")
    model = Pipeline(stages=[clipper, projection]).fit(train_df, {clipper.reach: 1.0})
    save_model(spark, model, str(tmp_path))

    cases = [
        (-math.inf, -1),
        (-1, -1),
        (4.5, 4.5),
        (6, 5),
        (None, None),
        (math.nan, None),
    ]
    test_df = create_small_dataframe(
        spark, [(delay, 1e9) for delay, _ in cases], SCHEMA
    )
    clipped_df = load_model(spark, PipelineModel, str(tmp_path)).transform(test_df)
    assert list(map(tuple, clipped_df.collect())) == [
        (expected, 1e9) for _, expected in cases
    ]


def test_empty_training_set_disables_clipping_and_negative_reach_raises(spark):
    empty_df = create_small_dataframe(spark, [], SCHEMA)
    clipper = OutlierClipper(inputCols=["delay"], outputCols=["delay"])
    assert (
        clipper.fit(empty_df)
        .transform(create_small_dataframe(spark, [(7, 0)], SCHEMA))
        .first()
        .delay
        == 7
    )
    with pytest.raises(ValueError, match="reach"):
        clipper.fit(empty_df, {clipper.reach: -1.0})
