"""Streaming predictor: scores requests with the saved model, publishes and stores predictions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when

from delaycast.operators.reshaping import union_all
from delaycast.plans.execution import run_concurrently
from delaycast.plans.lineage import cached
from delaycast.plans.sizing import spread
from delaycast.service.model import DelayModel
from delaycast.service.requests import (
    REQUEST_SCHEMA,
    build_distance_lookup,
    enrich_requests,
    quarantine_table,
)
from delaycast.streaming.job import Sink, StreamJob
from delaycast.streaming.sinks import AppendTable, UpsertTable

PREDICTION_SCHEMA = (
    f"{REQUEST_SCHEMA}, prediction int, p0 double, p1 double, p2 double, p3 double"
)
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class PredictionStore:
    """Prediction history and latest-prediction tables, stored under one directory.

    ``answers`` is an append-only table of all scored messages. ``current`` serves the front end
    and holds the prediction for the most recently received message per request ID.
    """

    def __init__(self, spark: SparkSession, store_dir: str, lane: str = "batch"):
        order_columns = ["received_at", "message_id"]
        self.answers = AppendTable(
            spark, f"{store_dir}/answers", PREDICTION_SCHEMA, lane=lane
        )
        self.current = UpsertTable(
            spark,
            f"{store_dir}/current",
            PREDICTION_SCHEMA,
            ["request_id"],
            order_columns,
            lane=lane,
        )


def encode_responses(predictions: DataFrame) -> DataFrame:
    """Serialize each prediction to a JSON ``value``, with its request ID as ``key``."""
    message = to_json(struct("*"), _JSON_OPTIONS)
    return predictions.select(col("request_id").alias("key"), message.alias("value"))


def build_predictor_job(
    messages: DataFrame,
    distances: DataFrame,
    model_dir: str,
    output_dir: str,
    responses_path: str | None = None,
    store_path: str | None = None,
    response_sinks: Sequence[Sink] = (),
    answer_sinks: Sequence[Sink] = (),
) -> StreamJob:
    """Build a streaming job that scores request messages.

    Each prediction is published once as a JSON line under ``responses_path`` and written to the
    store at ``store_path``; both default to subdirectories of ``output_dir``. The JSON messages
    are also sent to ``response_sinks`` (e.g. a topic), and the typed rows to ``answer_sinks``
    (e.g. a document store). Messages that cannot be scored are written to
    ``<output_dir>/quarantine`` with their status.

    The job's result contains every message with its status and, if scored, its prediction.
    """
    spark = messages.sparkSession
    model, distance_lookup = run_concurrently(
        spark,
        lambda: DelayModel.load(spark, model_dir),
        lambda: build_distance_lookup(distances),
    )
    responses = AppendTable(
        spark, responses_path or f"{output_dir}/responses", "value string", "text"
    )
    store = PredictionStore(spark, store_path or f"{output_dir}/store")
    quarantine = quarantine_table(spark, f"{output_dir}/quarantine")

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        requests = enrich_requests(spread(batch), distance_lookup)
        unscored_payload = when(col("status") != "scored", col("payload"))
        with cached(
            model.score(requests).withColumn("payload", unscored_payload)
        ) as results:
            predictions = results.filter("status = 'scored'").drop("payload", "status")
            writes = [
                (responses.append, encode_responses(predictions).select("value")),
                (store.answers.append, predictions),
                (store.current.upsert, predictions),
                (
                    quarantine.append,
                    results.filter("status != 'scored'").select(*requests.columns),
                ),
                *((sink, encode_responses(predictions)) for sink in response_sinks),
                *((sink, predictions) for sink in answer_sinks),
            ]
            run_concurrently(
                batch.sparkSession,
                *(partial(sink, df, batch_id) for sink, df in writes),
            )

    def read_all_messages() -> DataFrame:
        scored = store.answers.read().withColumn("status", lit("scored"))
        return union_all([scored, quarantine.read().drop("payload")])

    return StreamJob(
        messages, score_batch, f"{output_dir}/checkpoint", read_all_messages
    )
