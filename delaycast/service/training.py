"""Batch jobs for the delay model: training, evaluation and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from delaycast.flights import (
    CODE_COLUMNS,
    DELAY_CLASSES,
    deduplicate_flights,
    is_usable,
    get_usable_flights,
)
from delaycast.functions.numbers import DEFAULT_SEED
from delaycast.operators.sampling import is_sampled
from delaycast.plans.lineage import cached, materialize
from delaycast.reporting import report
from delaycast.service.model import DelayModel
from delaycast.sources.published import publish_table
from delaycast.sources.tables import create_small_dataframe


def train_model(flights: DataFrame, model_dir: str, seed: int = DEFAULT_SEED) -> None:
    """Train on all usable flights and replace the saved model."""
    DelayModel.fit(flights, seed).save(flights.sparkSession, model_dir)


def evaluate_holdout(
    flights: DataFrame, holdout_fraction: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train without the ``held_out`` rows, score all usable flights and report holdout metrics."""
    if flights.filter(is_usable()).isEmpty():
        schema = "flight_id bigint, bucket int, held_out boolean, prediction int"
        return create_small_dataframe(flights.sparkSession, [], schema)
    is_holdout = is_sampled(holdout_fraction, seed, "flight_id")
    model = DelayModel.fit(flights.filter(~is_holdout), seed)
    scored = model.score(get_usable_flights(flights, *CODE_COLUMNS))
    predictions = materialize(
        scored.select("flight_id", "bucket", is_holdout.alias("held_out"), "prediction")
    )

    scored_holdout = predictions.filter("held_out AND prediction IS NOT NULL")
    confusion_matrix = [[0] * DELAY_CLASSES for _ in range(DELAY_CLASSES)]
    for bucket, prediction, count in (
        scored_holdout.groupBy("bucket", "prediction").count().collect()
    ):
        confusion_matrix[bucket][prediction] = count
    total = sum(map(sum, confusion_matrix))
    correct = sum(confusion_matrix[bucket][bucket] for bucket in range(DELAY_CLASSES))
    report(
        "evaluate_holdout",
        accuracy=correct / total if total else None,
        confusion=confusion_matrix,
        importances=model.feature_importances(),
    )
    return predictions


def score_pending(flights: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Score the flights that are not cancelled and have no arrival delay yet.

    Writes scored rows to ``<output_dir>/scored`` and the rest to ``<output_dir>/quarantine``,
    and returns their union.
    """
    model = DelayModel.load(flights.sparkSession, model_dir)
    pending = flights.filter(
        "(arr_delay IS NULL OR isnan(arr_delay)) AND cancelled IS NOT TRUE"
    )
    deduplicated = deduplicate_flights(
        pending, "flight_date", *CODE_COLUMNS, "dep_delay", "distance"
    )
    is_scored = col("status") == "scored"
    with cached(model.score(deduplicated)) as results:
        scored = publish_table(results.filter(is_scored), f"{output_dir}/scored")
        quarantined = publish_table(
            results.filter(~is_scored), f"{output_dir}/quarantine"
        )
    report("score_pending", scored=scored.count(), quarantined=quarantined.count())
    return scored.unionByName(quarantined)
