"""Replay of quarantined requests after the distance table or the model is updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, max_by

from delaycast.plans.storage import CommitLog
from delaycast.reporting import report
from delaycast.service.model import DelayModel
from delaycast.service.predictor import (
    PREDICTION_SCHEMA,
    PredictionStore,
    encode_responses,
)
from delaycast.service.requests import (
    build_distance_lookup,
    enrich_requests,
    quarantine_table,
)
from delaycast.sources.published import read_published
from delaycast.streaming.sinks import AppendTable

_REPLAY_NAMESPACE = "replay"


class Quarantine:
    """The predictor's quarantined messages and the sinks that receive their replayed predictions.

    A replay commits its results first, then writes the predictions to the sinks from that commit.
    If it is interrupted, the next replay completes the delivery, so no prediction is changed,
    duplicated or lost.
    """

    def __init__(
        self, spark: SparkSession, path: str, responses_path: str, store_path: str
    ):
        self._spark = spark
        self._refused = quarantine_table(spark, path)
        schema = f"{PREDICTION_SCHEMA}, status string, replay int"
        self._verdicts = AppendTable(spark, f"{path}/verdicts", schema)
        self._delivered = CommitLog(spark, f"{path}/delivered")
        self._responses = AppendTable(
            spark, responses_path, "value string", "text", lane=_REPLAY_NAMESPACE
        )
        self._store = PredictionStore(spark, store_path, _REPLAY_NAMESPACE)

    def waiting(self) -> DataFrame:
        """Return the messages still unscored, with their raw payload and current ``status``."""
        latest_status = max_by("status", "replay").alias("latest")
        status_updates = self._verdicts.read().groupBy("message_id").agg(latest_status)
        status = coalesce("latest", "status").alias("status")
        messages = self._refused.read().join(status_updates, "message_id", "left")
        current = messages.select("message_id", "received_at", "payload", status)
        return current.filter("status != 'scored'")

    def answered(self) -> DataFrame:
        """Return the predictions produced by replays, with their 1-based ``replay`` number."""
        return self._verdicts.read().filter("status = 'scored'")

    def replay(self, model_dir: str, distances_dir: str) -> None:
        """Reprocess the unscored messages with the current saved model and distance table."""
        batch_id = len(self._delivered.entries())
        if self._verdicts.has_batch(batch_id):
            self._deliver(batch_id)
            batch_id += 1
        distance_lookup = build_distance_lookup(
            read_published(self._spark, distances_dir)
        )
        requests = enrich_requests(
            self.waiting().withColumnRenamed("status", "before"), distance_lookup
        )
        results = DelayModel.load(self._spark, model_dir).score(requests)
        changed = results.filter("status != before").drop("payload", "before")
        self._verdicts.append(changed.withColumn("replay", lit(batch_id + 1)), batch_id)
        self._deliver(batch_id)

    def _deliver(self, batch_id: int) -> None:
        results = self._verdicts.read_batch(batch_id)
        predictions = results.filter("status = 'scored'").drop("status", "replay")
        self._responses.append(encode_responses(predictions).select("value"), batch_id)
        self._store.answers.append(predictions, batch_id)
        self._store.current.upsert(predictions, batch_id)
        metrics = {"answered": predictions.count(), "remaining": self.waiting().count()}
        self._delivered.append(
            report("replay_quarantine", replay=batch_id + 1, **metrics)
        )
