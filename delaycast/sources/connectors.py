"""Kafka and document store connectors. Each needs its Spark connector package on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from delaycast.functions.times import from_instant
from delaycast.streaming.job import Sink

_PARTITION_BITS = 16


def stream_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Read a Kafka topic as a stream with the schema of the ``prediction_requests`` table.

    Offset ranges are split over all cores, so a topic with one partition is still read in parallel.
    """
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return to_messages(
        spark.readStream.format("kafka").options(**(defaults | options)).load()
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to message rows.

    ``message_id`` is unique within the topic and increases monotonically within a partition.
    """
    return records.select(
        shiftleft("offset", _PARTITION_BITS)
        .bitwiseOR(col("partition"))
        .alias("message_id"),
        from_instant("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
    )


def connector_sink(data_source: str, options: Mapping[str, str]) -> Sink:
    """Create a sink that appends each batch to a Spark data source, e.g. ``kafka`` or ``mongodb``.

    Delivery is at-least-once: a batch that was in flight during a crash is written again.
    """

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        batch.write.format(data_source).options(**options).mode("append").save()

    return write_batch


def kafka_sink(bootstrap_servers: str, topic: str) -> Sink:
    """Create a sink that writes ``key`` and ``value`` columns to a Kafka topic."""
    return connector_sink(
        "kafka", {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    )


def mongodb_sink(uri: str, key: str) -> Sink:
    """Create a sink for the MongoDB collection in ``uri``. Replayed rows upsert by ``key``."""
    return connector_sink("mongodb", {"connection.uri": uri, "idFieldList": key})
