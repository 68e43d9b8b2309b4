"""Incremental model training on a stream of flights, one calendar month at a time."""

import bisect
from collections.abc import Iterator, Sequence
from datetime import date
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from delaycast.flights import deduplicate_flights
from delaycast.functions.numbers import is_finite
from delaycast.plans.lineage import materialize
from delaycast.plans.storage import CommitLog
from delaycast.sources.tables import create_small_dataframe
from delaycast.streaming.job import StreamJob
from delaycast.streaming.sinks import AppendTable

State = dict[str, Any]


class Learner(Protocol):
    """An online model whose state is a small JSON document. Months are consecutive integers."""

    inputs: Sequence[str]
    columns: str

    def initial_state(self) -> State:
        """Return the model state before any training."""

    def learn(
        self, state: State, points: DataFrame, months: Sequence[int]
    ) -> Iterator[State]:
        """Train on ``months`` in order and yield the state after each one.

        ``points`` has a ``flights`` count for each combination of ``month`` and input values.
        """

    def describe(self, state: State) -> list[tuple]:
        """Convert a state to rows matching the ``columns`` schema."""


class MonthlyModel:
    """Persists a learner's state after each month, equivalent to training in month order."""

    def __init__(self, spark: SparkSession, learner: Learner, folder: str):
        self._learner = learner
        self._journal = CommitLog(spark, f"{folder}/updates")
        self._tallies = AppendTable(
            spark, f"{folder}/tallies", "month int, count bigint"
        )

    def states(self) -> dict[int, State]:
        """Return the state after each trained month, in month order."""
        return {update["month"]: update["state"] for update in self._updates()}

    def states_before(self, months: Sequence[int]) -> list[State]:
        """Return, for each of ``months``, the state trained on earlier months only."""
        states = self.states()
        trained_months = list(states)
        state_history = [self._learner.initial_state(), *states.values()]
        return [
            state_history[bisect.bisect_left(trained_months, month)] for month in months
        ]

    def announce(self, batch: DataFrame, batch_id: int) -> None:
        """Record the number of valid flight reports per month in an ingested batch."""
        self._tallies.append(self._usable(batch).groupBy("month").count(), batch_id)

    def catch_up(
        self, stored_flights: DataFrame, grace_months: int | None = None
    ) -> None:
        """Retrain from the earliest month whose report count changed, using the preceding state.

        If ``grace_months`` is set, a new month is deferred until data has arrived for a month more
        than ``grace_months`` later.
        """
        report_counts = dict(
            self._tallies.read().groupBy("month").sum("count").collect()
        )
        months, updates = sorted(report_counts), self._updates()
        if months and grace_months is not None:
            last_trained_month = updates[-1]["month"] if updates else -1
            cutoff_month = max(months[-1] - grace_months - 1, last_trained_month)
            months = [month for month in months if month <= cutoff_month]
        state = self._learner.initial_state()
        for update in updates:
            if (update["month"], update["reports"]) != (
                months[0],
                report_counts[months[0]],
            ):
                break
            state, months = update["state"], months[1:]
        if not months:
            return
        group_columns = ["month", *self._learner.inputs]
        pending_flights = self._usable(stored_flights).filter(
            col("month").between(months[0], months[-1])
        )
        counts = (
            deduplicate_flights(pending_flights, *group_columns)
            .groupBy(*group_columns)
            .agg(count("*").alias("flights"))
        )
        states = self._learner.learn(state, materialize(counts), months)
        for month, new_state in zip(months, states, strict=True):
            self._journal.append(
                {"month": month, "reports": report_counts[month], "state": new_state}
            )

    def _usable(self, flights: DataFrame) -> DataFrame:
        return flights.filter(is_finite(*self._learner.inputs))

    def _updates(self) -> list[dict]:
        """Return the current commit log entries.

        Each entry supersedes previously logged entries for the same or any later month.
        """
        updates = []
        for entry in self._journal.entries():
            updates = [
                *(update for update in updates if update["month"] < entry["month"]),
                entry,
            ]
        return updates


def select_with_month_index(flights: DataFrame, *columns: str) -> DataFrame:
    """Select ``flight_id``, a consecutive ``month`` index and ``columns``; drop undated flights."""
    month = 12 * F.year("flight_date") + F.month("flight_date") - 1
    return flights.dropna(subset="flight_date").select(
        "flight_id", month.alias("month"), *columns
    )


class MonthlyTraining:
    """Trains a learner in month order on flights that have a date and finite inputs.

    Batches need not align with months. Each batch is stored in ``<folder>/landed``, and a month
    is trained once a flight more than ``grace_months`` later has arrived, or when
    :meth:`finish` marks the input complete. A late flight for an already trained month triggers
    retraining from the state before that month, so late data is never dropped.
    """

    def __init__(
        self, flights: DataFrame, learner: Learner, folder: str, grace_months: int = 1
    ):
        self._spark = flights.sparkSession
        self._learner = learner
        self._grace_months = grace_months
        self._checkpoint = f"{folder}/checkpoint"
        self._stream = select_with_month_index(
            flights.filter(is_finite(*learner.inputs)), *learner.inputs
        )
        self._landed = AppendTable(self._spark, f"{folder}/landed", self._stream.schema)
        self._model = MonthlyModel(self._spark, learner, folder)

    def job(self) -> StreamJob:
        """Build a streaming job that trains on each month once its grace period has passed."""

        def ingest_and_train(batch: DataFrame, batch_id: int) -> None:
            self._land(batch, batch_id)
            self._model.catch_up(self._landed.read(), self._grace_months)

        return StreamJob(self._stream, ingest_and_train, self._checkpoint, self.history)

    def finish(self) -> DataFrame:
        """Ingest available data, train on all months including the last, and return the history."""
        StreamJob(self._stream, self._land, self._checkpoint, self.history).run()
        self._model.catch_up(self._landed.read())
        return self.history()

    def history(self) -> DataFrame:
        """Return the model state after each month trained so far."""
        rows = [
            (_month_start_date(month), *row)
            for month, state in self._model.states().items()
            for row in self._learner.describe(state)
        ]
        return create_small_dataframe(
            self._spark, rows, f"month_start date, {self._learner.columns}"
        )

    def _land(self, batch: DataFrame, batch_id: int) -> None:
        self._landed.append(batch, batch_id)
        self._model.announce(self._landed.read_batch(batch_id), batch_id)


def _month_start_date(month: int) -> date:
    year, month_of_year = divmod(month, 12)
    return date(year, month_of_year + 1, 1)
