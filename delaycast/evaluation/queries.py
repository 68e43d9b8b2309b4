"""Queries that evaluate the baselines a model must outperform."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from delaycast.evaluation.classification import class_metrics, score_curves
from delaycast.evaluation.ranking import popularity_metrics
from delaycast.evaluation.regression import regression_metrics
from delaycast.flights import (
    DELAY_CLASSES,
    DELAY_EDGES,
    delay_class,
    get_flights_with_finite_delays,
)
from delaycast.reviews import is_liked
from delaycast.sources.tables import read_table


def baseline_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the departure delay class as a baseline prediction of the arrival delay class."""
    flights = get_flights_with_finite_delays(read_table(spark, data_dir, "flights"))
    predictions = flights.withColumns(
        {"bucket": delay_class(), "guess": delay_class("dep_delay")}
    )
    return class_metrics(predictions, "bucket", "guess", range(DELAY_CLASSES))


def late_score_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall curves for very late arrivals, scored by departure delay."""
    flights = get_flights_with_finite_delays(read_table(spark, data_dir, "flights"))
    return score_curves(flights, "dep_delay", col("arr_delay") >= DELAY_EDGES[-1])


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate departure delay as a baseline prediction of arrival delay for each carrier."""
    flights = get_flights_with_finite_delays(
        read_table(spark, data_dir, "flights"), "carrier"
    )
    return regression_metrics(flights, "arr_delay", "dep_delay", ["carrier"])


def popular_airport_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a popularity baseline that recommends the 1, 3 or 5 most liked airports."""
    likes = read_table(spark, data_dir, "reviews").filter(is_liked())
    return popularity_metrics(likes, "user_id", "airport", [1, 3, 5])
