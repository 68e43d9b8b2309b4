"""Table sinks that write each micro-batch exactly once.

A batch is written to a folder named after its id and then marked as committed. Readers see only
committed folders, so partial writes are invisible and replays are idempotent.

Every ``fan_in`` batches are compacted into one folder, and those folders are compacted in turn, so
both read and write amplification grow logarithmically with the number of batches.
Jobs that write to the same table each use their own ``lane``, a namespace for batch ids.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from delaycast.plans.storage import list_folder, exists, write_json
from delaycast.sources.tables import create_small_dataframe
from delaycast.streaming.job import StreamJob

_FOLDER_NAME = re.compile(r"(?:merged-)?([a-z]+)-(\d+)(?:-(\d+))?")


@dataclass(frozen=True)
class _CommittedFolders:
    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: str
    fan_in: int | None
    lane: str

    def name(self, batch_id: int) -> str:
        return f"{self.lane}-{batch_id:010d}"

    def names(self) -> list[str]:
        markers = list_folder(self.spark, f"{self.path}/_committed")
        return [name for name in markers if not name.startswith("_")]

    def is_committed(self, name: str) -> bool:
        return exists(self.spark, self._marker(name))

    def live(self) -> list[str]:
        """Return the committed folders that have not been superseded by compaction."""
        active_folders, last_batch_by_lane = [], {}
        for name in sorted(
            self.names(),
            key=lambda name: (
                _parse_batch_range(name)[:2],
                -_parse_batch_range(name)[2],
            ),
        ):
            lane, first_batch_id, last_batch_id = _parse_batch_range(name)
            if first_batch_id > last_batch_by_lane.get(lane, -1):
                active_folders.append(name)
                last_batch_by_lane[lane] = last_batch_id
        return active_folders

    def add(
        self, df: DataFrame, batch_id: int, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        if not self._commit(self.name(batch_id), df):
            # Consume the replayed batch: a stateful query only updates state as the batch is read.
            df.write.format("noop").mode("append").save()
        batches_to_compact = 1
        while self.fan_in and (batch_id + 1) % (batches_to_compact * self.fan_in) == 0:
            batches_to_compact *= self.fan_in
        if batches_to_compact > 1:
            first_batch_id = batch_id + 1 - batches_to_compact
            lower_bound = (self.lane, first_batch_id)
            upper_bound = (self.lane, batch_id)
            compaction_input = self.read(
                [
                    name
                    for name in self.live()
                    if lower_bound <= _parse_batch_range(name)[:2] <= upper_bound
                ]
            )
            self._commit(
                f"merged-{self.name(first_batch_id)}-{batch_id:010d}",
                merge(compaction_input),
            )

    def read(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_small_dataframe(self.spark, [], self.schema)
        paths = [f"{self.path}/{name}" for name in names]
        return self.spark.read.schema(self.schema).format(self.file_format).load(paths)

    def _commit(self, name: str, df: DataFrame) -> bool:
        if self.is_committed(name):
            return False
        df.write.format(self.file_format).mode("overwrite").save(f"{self.path}/{name}")
        write_json(self.spark, self._marker(name), {})
        return True

    def _marker(self, name: str) -> str:
        return f"{self.path}/_committed/{name}"


def _parse_batch_range(name: str) -> tuple[str, int, int]:
    lane, first_batch_id, last_batch_id = _FOLDER_NAME.fullmatch(name).groups()
    return lane, int(first_batch_id), int(last_batch_id or first_batch_id)


class AppendTable:
    """An append-only table of micro-batches.

    Pass ``fan_in=None`` to disable compaction if batches are only read individually.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
        fan_in: int | None = 16,
        lane: str = "batch",
    ):
        self._folders = _CommittedFolders(
            spark, path, schema, file_format, fan_in, lane
        )

    def append(
        self,
        batch: DataFrame,
        batch_id: int,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append a batch unless already committed. ``condense`` is applied during compaction."""
        self._folders.add(batch, batch_id, condense)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._folders.read(self._folders.live())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return self._folders.is_committed(self._folders.name(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Return one committed batch, or an empty DataFrame if ``batch_id`` is negative."""
        return self._folders.read(
            [self._folders.name(batch_id)] if batch_id >= 0 else []
        )


class UpsertTable:
    """A table that keeps the row with the highest ``version`` per key, regardless of arrival order.

    Uses merge-on-read: an upsert writes only its own rows, and reads select the latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        version: Sequence[str],
        fan_in: int = 16,
        lane: str = "batch",
    ):
        self._folders = _CommittedFolders(spark, path, schema, "parquet", fan_in, lane)
        self._key = key
        self._version = version

    def upsert(
        self, batch: DataFrame, batch_id: int, keys_are_unique: bool = False
    ) -> None:
        """Upsert a batch, replacing existing rows only with newer versions."""
        deduplicated = batch if keys_are_unique else self._winners(batch)
        self._folders.add(deduplicated, batch_id, merge=self._winners)

    def read(self) -> DataFrame:
        """Return the latest row for each key. Filters on the key are pushed down to the scan."""
        active_folders = self._folders.live()
        df = self._folders.read(active_folders)
        return self._winners(df) if len(active_folders) > 1 else df

    def superseded(self) -> list[str]:
        """Return the folders superseded by compaction, which a retention job may delete."""
        return sorted(set(self._folders.names()) - set(self._folders.live()))

    def _winners(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._key]
        latest_values = max_by(struct(*value_columns), struct(*self._version)).alias(
            "_winner"
        )
        latest_rows = (
            df.groupBy(*self._key).agg(latest_values).select(*self._key, "_winner.*")
        )
        return latest_rows.select(*df.columns)


class LatestBatchTable:
    """An upsert table that keeps each key's row from the latest batch containing that key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
    ):
        table_schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else StructType(list(schema))
        )
        self._table = UpsertTable(
            spark, path, table_schema.add("_batch", "long"), key, ["_batch"]
        )

    def revise(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert ``updates``, which must have one row per key."""
        versioned = updates.withColumn("_batch", lit(batch_id).cast("long"))
        self._table.upsert(versioned, batch_id, keys_are_unique=True)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop("_batch")


def build_append_job(stream: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends a stream's rows to ``<folder>/output``."""
    table = AppendTable(stream.sparkSession, f"{folder}/output", stream.schema)
    return StreamJob(stream, table.append, f"{folder}/checkpoint", table.read)


def build_upsert_job(
    aggregates: DataFrame, key: Sequence[str], folder: str
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into ``<folder>/output``.

    Each batch writes only the groups it changed, and open windows are visible immediately.
    """
    table = LatestBatchTable(
        aggregates.sparkSession, f"{folder}/output", aggregates.schema, key
    )
    return StreamJob(
        aggregates,
        table.revise,
        f"{folder}/checkpoint",
        result=table.read,
        output_mode="update",
        # Empty batches update no groups; expired state is evicted by the next non-empty batch.
        settings={"spark.sql.streaming.noDataMicroBatches.enabled": False},
    )
