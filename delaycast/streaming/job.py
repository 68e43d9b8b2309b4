"""A streaming DataFrame and its sink, runnable on an interval or over the available data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from delaycast.plans.execution import session_settings
from delaycast.plans.sizing import SHUFFLE_PARTITIONS_SETTING, get_shuffle_partitions
from delaycast.reporting import report

# Takes a micro-batch and its ID. Must be idempotent, as a batch may be replayed after a restart.
Sink = Callable[[DataFrame, int], None]

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition, returned by every streaming function.

    Call :meth:`start` to keep it running or :meth:`drain` to process the available data. Both
    resume from ``checkpoint``. ``result`` reads the published output at any time.
    """

    rows: DataFrame
    sink: Sink
    checkpoint: str
    result: Callable[[], DataFrame]
    output_mode: str = "append"
    settings: Mapping[str, object] = field(default_factory=dict)
    is_done: Callable[[], bool] = lambda: False

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` if omitted."""
        spark = self.rows.sparkSession
        state_store_settings = {
            SHUFFLE_PARTITIONS_SETTING: get_shuffle_partitions(spark)
        }
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_settings(spark, {**state_store_settings, **self.settings}):
            return (
                self.rows.writeStream.outputMode(self.output_mode)
                .foreachBatch(self.sink)
                .option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def run(self, interval: str | None = None) -> None:
        """Start the query and block until it terminates, fails or ``is_done`` returns true."""
        query = self.start(interval)
        try:
            while not query.awaitTermination(_POLL_SECONDS) and not self.is_done():
                pass
        finally:
            query.stop()
        state_operators = (
            op for progress in query.recentProgress for op in progress.stateOperators
        )
        if num_late_rows := sum(op.numRowsDroppedByWatermark for op in state_operators):
            report(
                "stream",
                checkpoint=self.checkpoint,
                rows_behind_watermark=num_late_rows,
            )

    def drain(self) -> DataFrame:
        """Process all available data and return the output so far."""
        self.run()
        return self.result()

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a copy of this job that applies ``transform`` whenever its output is read."""
        return replace(self, result=lambda: transform(self.result()))
