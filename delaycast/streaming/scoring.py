"""Point-in-time flight scoring with online models trained on earlier months only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, when

from delaycast.flights import MEASURE_COLUMNS
from delaycast.functions.learning import array_argmax
from delaycast.functions.numbers import is_finite
from delaycast.operators.joins import lookup_join
from delaycast.operators.reshaping import zero_rounding_errors
from delaycast.plans.execution import map_concurrently
from delaycast.sources.tables import create_small_dataframe
from delaycast.streaming.job import StreamJob
from delaycast.streaming.learners import OnlineKMeans, OnlineRegression
from delaycast.streaming.monthly import MonthlyModel, select_with_month_index
from delaycast.streaming.sinks import AppendTable, LatestBatchTable
from delaycast.vectors.transforms import dot

SCORE_SCHEMA = (
    "flight_id bigint, predicted_delay double, late_probability double, cluster_id int"
)
_MODELS_SCHEMA = "month int, linear array<double>, logistic array<double>, centres array<array<double>>"


def build_online_scoring_job(flights: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts one row of scores per flight into ``<folder>/scores``.

    Only flights with a date and a finite departure delay and distance are scored. Each batch
    updates the models, then scores its own flights and rescores stored flights from later months,
    whose models have changed. The result is independent of arrival order.
    """
    spark = flights.sparkSession
    stream = select_with_month_index(
        flights.filter(is_finite("dep_delay")), *MEASURE_COLUMNS
    )
    landing_table = AppendTable(spark, f"{folder}/landed", stream.schema)
    scores_table = LatestBatchTable(
        spark, f"{folder}/scores", SCORE_SCHEMA, ["flight_id"]
    )
    regression = MonthlyModel(spark, OnlineRegression(), f"{folder}/regression")
    kmeans = MonthlyModel(spark, OnlineKMeans(), f"{folder}/clusters")

    def train_and_score(batch: DataFrame, batch_id: int) -> None:
        landing_table.append(batch, batch_id)
        new_flights = landing_table.read_batch(batch_id)
        stored_flights = landing_table.read()

        def update_model(model: MonthlyModel) -> None:
            model.announce(new_flights, batch_id)
            model.catch_up(stored_flights)

        map_concurrently(spark, update_model, [regression, kmeans])
        (earliest_month,) = (
            new_flights.filter(is_finite("arr_delay")).agg(F.min("month")).first()
        )
        flights_to_score = new_flights.union(
            stored_flights.filter(col("month") > earliest_month)
        ).filter(is_finite("distance"))
        months = [
            month for (month,) in flights_to_score.select("month").distinct().collect()
        ]
        states = zip(
            months, regression.states_before(months), kmeans.states_before(months)
        )
        model_rows = [
            (month, weights["linear"], weights["logistic"], clusters["centres"])
            for month, weights, clusters in states
        ]
        flights_with_models = lookup_join(
            flights_to_score.distinct(),
            create_small_dataframe(spark, model_rows, _MODELS_SCHEMA),
            "month",
        )
        scores_table.revise(_score(flights_with_models), batch_id)

    return StreamJob(stream, train_and_score, f"{folder}/checkpoint", scores_table.read)


def _score(flights: DataFrame) -> DataFrame:
    features = expr("array(1D, dep_delay / 60, distance / 1000)")
    negative_squared_distances = (
        "transform(centres, c -> -pow(dep_delay - c[0], 2) - pow(arr_delay - c[1], 2))"
    )
    scored = flights.select(
        "flight_id",
        (60 * dot("linear", features)).alias("predicted_delay"),
        (1 / (1 + exp(-dot("logistic", features)))).alias("late_probability"),
        when(
            is_finite("arr_delay"), array_argmax(expr(negative_squared_distances))
        ).alias("cluster_id"),
    )
    return zero_rounding_errors(scored)
