"""Sessionization of page view and session event streams."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    session_window,
    when,
)

from delaycast.functions.columns import all_not_null
from delaycast.functions.numbers import integer_divide
from delaycast.functions.times import (
    SECOND,
    from_instant,
    from_micros,
    micros_between,
    to_instant,
    to_micros,
)
from delaycast.plans.execution import run_concurrently
from delaycast.plans.lineage import cached
from delaycast.plans.storage import list_folder
from delaycast.reporting import report
from delaycast.streaming.job import StreamJob
from delaycast.streaming.sinks import AppendTable, build_append_job
from delaycast.streaming.windows import is_timely

NEW_EVENT = "NEW_EVENT"
CLOSE_SESSION = "CLOSE_SESSION"
SESSION_SCHEMA = """
    user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, duration_ms bigint,
    event_count bigint"""

# A fragment is a sequence of one user's events known to belong to the same session. ``closes``
# counts the close events at its last timestamp: the first ends the session, and each additional
# one forms its own session.
_FRAGMENT_SCHEMA = (
    "user_id bigint, first bigint, last bigint, events bigint, closes bigint"
)
_VISIT_SCHEMA = "user_id bigint, first bigint, last bigint, views bigint"


def gap_sessions(
    views: DataFrame, folder: str, gap_seconds: int = 10, lateness: str | None = None
) -> StreamJob:
    """Build a job that sessionizes each user's views with an inactivity gap of ``gap_seconds``.

    By default, late views are always accepted and may merge two existing sessions; each batch
    writes only the sessions it changes. If ``lateness`` sets a watermark delay such as
    ``"1 hour"``, each session is appended once the watermark passes it, and its state is evicted.
    """
    views = views.dropna(subset=["user_id", "viewed_at"])
    if not lateness:
        return _build_session_changelog_job(views, folder, gap_seconds * SECOND)
    watermarked = views.withColumn("time", to_instant("viewed_at")).withWatermark(
        "time", lateness
    )
    sessions = watermarked.groupBy(
        "user_id", session_window("time", f"{gap_seconds} seconds")
    ).count()
    time_columns = _session_time_columns(
        from_instant("session_window.start"), from_instant("session_window.end")
    )
    return replace(
        build_append_job(
            sessions.select("user_id", *time_columns, col("count").alias("views")),
            folder,
        ),
        # Merge within partitions first, so a hot key shuffles sessions instead of individual views.
        settings={
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True
        },
    )


def close_or_gap_sessions(
    events: DataFrame, folder: str, gap_seconds: int = 5, patience_seconds: int = 10
) -> StreamJob:
    """Build a job that appends sessions ended by a close event or ``gap_seconds`` of inactivity.

    Events must be in arrival order. Those that have an unknown type or fail :func:`is_timely` are
    ignored. The latest event time minus ``patience_seconds`` therefore acts as a watermark: no
    valid event can arrive behind it, so earlier events can be sessionized. Each batch carries over
    only the newer events and one fragment per open session, in ``<folder>/pending``.

    State is stored in a table rather than managed by a per-user callback, so a high-volume user
    can still be processed by many tasks.
    """
    spark = events.sparkSession
    gap_micros = gap_seconds * SECOND
    state_table = AppendTable(spark, f"{folder}/pending", _FRAGMENT_SCHEMA, fan_in=None)
    output_table = AppendTable(spark, f"{folder}/output", SESSION_SCHEMA)
    is_valid = (
        isnotnull("user_id")
        & col("event_type").isin(NEW_EVENT, CLOSE_SESSION)
        & is_timely("event_time", patience_seconds)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous_state = state_table.read_batch(batch_id - 1)
        event_times = batch.select(when(is_valid, to_micros("event_time"))).union(
            previous_state.select("last")
        )
        max_event_time, ignored_count = (
            event_times.toDF("at").agg(F.max("at"), count_if(isnull("at"))).first()
        )
        watermark = (max_event_time or 0) - patience_seconds * SECOND
        fragments = batch.filter(is_valid).select(
            "user_id",
            to_micros("event_time").alias("first"),
            to_micros("event_time").alias("last"),
            (col("event_type") == NEW_EVENT).cast("bigint").alias("events"),
            (col("event_type") == CLOSE_SESSION).cast("bigint").alias("closes"),
        )
        fragments = fragments.unionByName(previous_state)
        is_before_watermark = col("last") < watermark
        has_ended = _session_end(gap_micros) < watermark
        with cached(
            _merge_fragments(fragments.filter(is_before_watermark), gap_micros)
        ) as merged:
            next_state = merged.filter(~has_ended).unionByName(
                fragments.filter(~is_before_watermark)
            )
            run_concurrently(
                batch.sparkSession,
                lambda: output_table.append(
                    _to_sessions(merged.filter(has_ended), gap_micros), batch_id
                ),
                lambda: state_table.append(next_state, batch_id),
            )
        report("close_or_gap_sessions", batch=batch_id, ignored_events=ignored_count)

    return StreamJob(events, process_batch, f"{folder}/checkpoint", output_table.read)


def errors_before_close(
    views: DataFrame,
    events: DataFrame,
    folder: str,
    within_seconds: int = 10,
    patience_seconds: int = 10,
    salts: int = 4,
) -> StreamJob:
    """Build a job joining failed views to their user's close events in the next ``within_seconds``.

    Both streams must be in arrival order, and rows that fail :func:`is_timely` are ignored. An
    unmatched view is appended with nulls and evicted from state once the watermark rules out a
    match. The job's result also includes pending views, read from the join's state store.

    The join key includes a time bucket to spread a high-volume user across state stores. Views
    within a bucket are salted across ``salts`` keys, and close events are replicated to each one.
    ``salts`` must not change when the job resumes from a checkpoint.
    """
    if salts < 1:
        raise ValueError("views need one salt at least")
    spark = views.sparkSession
    watermark_delay = f"{patience_seconds} seconds"

    def time_bucket(time_column: str) -> Column:
        return floor(to_micros(time_column) / (within_seconds * SECOND))

    failed_views = (
        views.filter("user_id IS NOT NULL AND status != 200")
        .filter(is_timely("viewed_at", patience_seconds))
        .select(
            "view_id", "user_id", "viewed_at", time_bucket("viewed_at").alias("slot")
        )
        .withColumn("salt", pmod(F.hash("view_id"), lit(salts)))
        .withColumn("failed", to_instant("viewed_at"))
        .withWatermark("failed", watermark_delay)
    )
    close_events = (
        events.filter(isnotnull("user_id") & (col("event_type") == CLOSE_SESSION))
        .filter(is_timely("event_time", patience_seconds))
        .select(
            "session_event_id",
            col("user_id").alias("closer"),
            to_instant("event_time").alias("closed"),
            explode(
                array(time_bucket("event_time") - 1, time_bucket("event_time"))
            ).alias("view_slot"),
        )
        .withColumn("view_salt", explode(lit(list(range(salts)))))
        .withWatermark("closed", watermark_delay)
    )
    join_condition = expr(
        "user_id = closer AND slot = view_slot AND salt = view_salt AND closed >= failed"
        f" AND closed <= failed + INTERVAL {within_seconds:d} SECONDS"
    )
    closed_at = from_instant("closed").alias("closed_at")
    joined = failed_views.join(close_events, join_condition, "left")
    job = build_append_job(
        joined.select("view_id", "session_event_id", "user_id", "viewed_at", closed_at),
        folder,
    )

    def read_with_pending_views() -> DataFrame:
        emitted = job.result()
        if not list_folder(spark, f"{job.checkpoint}/commits"):
            return emitted
        state = (
            spark.read.format("statestore")
            .option("joinSide", "left")
            .load(job.checkpoint)
        )
        buffered_views = state.select(
            "value.view_id", "value.user_id", "value.viewed_at"
        )
        pending_views = buffered_views.join(emitted, "view_id", "left_anti")
        return emitted.unionByName(pending_views, allowMissingColumns=True)

    return replace(job, result=read_with_pending_views)


def _build_session_changelog_job(
    views: DataFrame, folder: str, gap_micros: int
) -> StreamJob:
    """Build a job that maintains a session changelog in ``<folder>/ledger``.

    A negative ``views`` count retracts an earlier entry. A user's views in one gap-sized time
    bucket always share a session, so they are pre-aggregated before the shuffle. Even a
    high-volume user then has only one row per bucket.
    """
    changelog = AppendTable(views.sparkSession, f"{folder}/ledger", _VISIT_SCHEMA)
    first = col("first")
    last = col("last")
    view_time = to_micros("viewed_at")

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        with cached(
            _aggregate_visits(batch, first - pmod(first, lit(gap_micros)))
        ) as new_visits:
            time_bounds = [
                (F.min(first) - gap_micros).alias("since"),
                (F.max(last) + gap_micros).alias("until"),
            ]
            since, until = new_visits.agg(*time_bounds).first()
            # Literal bounds can be pushed down, so the scan skips files outside the time range.
            stored = changelog.read().filter((last >= since) & (first <= until))
            stored = stored.join(
                new_visits.groupBy("user_id").agg(*time_bounds), "user_id"
            )
            candidate_sessions = _net_changelog_entries(
                stored.filter("last >= since AND first <= until")
            )
            merged = _merge_visits(
                new_visits.unionByName(candidate_sessions), gap_micros
            )
            retractions = candidate_sessions.withColumn("views", -col("views"))
            changelog.append(
                _net_changelog_entries(merged.unionByName(retractions)),
                batch_id,
                condense=_net_changelog_entries,
            )

    def read_sessions() -> DataFrame:
        time_columns = _session_time_columns(
            from_micros(first), from_micros(last + gap_micros)
        )
        return _net_changelog_entries(changelog.read()).select(
            "user_id", *time_columns, "views"
        )

    visits = views.select(
        "user_id",
        view_time.alias("first"),
        view_time.alias("last"),
        lit(1).alias("views"),
    )
    return StreamJob(visits, update_sessions, f"{folder}/checkpoint", read_sessions)


def _aggregate_visits(visits: DataFrame, group_key: Column) -> DataFrame:
    grouped = visits.withColumn("run", group_key).groupBy("user_id", "run")
    time_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    return grouped.agg(*time_bounds, F.sum("views").alias("views")).drop("run")


def _merge_visits(visits: DataFrame, gap_micros: int) -> DataFrame:
    window = Window.partitionBy("user_id").orderBy("first")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_start_flags = visits.withColumn(
        "starts", when(col("first") - previous_end <= gap_micros, 0).otherwise(1)
    )
    return _aggregate_visits(with_start_flags, F.sum("starts").over(window))


def _net_changelog_entries(entries: DataFrame) -> DataFrame:
    net_counts = entries.groupBy("user_id", "first", "last").agg(
        F.sum("views").alias("views")
    )
    return net_counts.filter("views != 0")


def _merge_fragments(fragments: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each user's fragments by timestamp, then within each second, then across seconds.

    Only the first and last fragments of a second are merged across seconds, so that step handles
    at most two rows per user and second, regardless of event volume.
    """
    per_timestamp = _aggregate_fragments(
        fragments.withColumn("run", col("last")), ["user_id", "run"]
    )
    bucketed = per_timestamp.withColumn("second", floor(col("last") / SECOND))
    merged_per_second = _merge_adjacent_fragments(
        bucketed, ["user_id", "second"], gap_micros
    )
    window = Window.partitionBy("user_id", "second").orderBy("last")
    is_interior = all_not_null(lag("last").over(window), lead("last").over(window))
    # Interior fragments are already complete sessions, so keep them out of the user's shared
    # window partition (null ``lane``).
    with_partition_key = merged_per_second.withColumn(
        "lane", when(is_interior, col("second"))
    )
    return _merge_adjacent_fragments(
        with_partition_key, ["user_id", "lane"], gap_micros
    ).drop("lane")


def _merge_adjacent_fragments(
    fragments: DataFrame, partition_columns: Sequence[str], gap_micros: int
) -> DataFrame:
    window = Window.partitionBy(*partition_columns).orderBy("last")
    idle_micros = col("first") - lag("last").over(window)
    is_same_session = (lag("closes").over(window) == 0) & (idle_micros < gap_micros)
    with_start_flags = fragments.withColumn(
        "starts", when(is_same_session, 0).otherwise(1)
    )
    return _aggregate_fragments(
        with_start_flags.withColumn("run", F.sum("starts").over(window)),
        [*partition_columns, "run"],
    )


def _aggregate_fragments(
    fragments: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    aggregated = fragments.groupBy(*group_columns).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
        F.sum("closes").alias("closes"),
    )
    return aggregated.drop("run")


def _session_end(gap_micros: int) -> Column:
    return col("last") + when(col("closes") > 0, 0).otherwise(gap_micros)


def _to_sessions(fragments: DataFrame, gap_micros: int) -> DataFrame:
    exploded = fragments.withColumn(
        "close", expr("explode(sequence(1L, greatest(closes, 1L)))")
    )
    is_extra_close = col("close") > 1
    start = when(is_extra_close, col("last")).otherwise(col("first"))
    event_count = when(is_extra_close, 1).otherwise(expr("events + least(closes, 1L)"))
    time_columns = _session_time_columns(
        from_micros(start), from_micros(_session_end(gap_micros))
    )
    return exploded.select("user_id", *time_columns, event_count.alias("event_count"))


def _session_time_columns(start: Column, end: Column) -> list[Column]:
    duration_ms = integer_divide(micros_between(start, end), lit(1000))
    return [
        start.alias("session_start"),
        end.alias("session_end"),
        duration_ms.alias("duration_ms"),
    ]
