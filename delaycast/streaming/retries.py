"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, unhex

from delaycast.streaming.job import StreamJob
from delaycast.streaming.sinks import build_append_job


def drop_nearby_duplicates(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch of a partition, keeping the first row.

    Unlike an aggregation, streaming ``dropDuplicates`` has no map-side step, so every duplicate
    of a hot key would be shuffled to one task. This function adds that step.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "row", pa.array(range(len(batch)))
            )
            yield batch.take(
                indexed_keys.group_by(key_columns)
                .aggregate([("row", "min")])["row_min"]
                .to_numpy()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def first_sightings(messages: DataFrame, folder: str) -> StreamJob:
    """Build a job that deduplicates payloads, appending each in the batch where it first appears.

    Retries can arrive arbitrarily late, so state is never evicted. The state store holds a SHA-256
    digest instead of the full payload.
    """
    deduplicated = (
        drop_nearby_duplicates(messages.filter("payload IS NOT NULL"), ["payload"])
        .withColumn("digest", unhex(sha2("payload", 256)))
        .dropDuplicates(["digest"])
    )
    return build_append_job(
        deduplicated.select("payload", "message_id", "received_at"), folder
    )
