"""Streaming website traffic metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit

from delaycast.functions.numbers import finite_or_null
from delaycast.functions.times import MINUTE, SECOND, floor_time, to_instant
from delaycast.operators.joins import LookupTable
from delaycast.operators.reshaping import union_all
from delaycast.streaming.job import StreamJob
from delaycast.streaming.retries import drop_nearby_duplicates
from delaycast.streaming.sinks import AppendTable, build_append_job, build_upsert_job
from delaycast.streaming.windows import (
    with_arrival_time,
    is_timely,
    time_window,
    window_start,
)


def page_counts(
    views: DataFrame,
    folder: str,
    windows: Sequence[tuple[int, int]] = ((1, 1), (10, 2)),
    horizon: str | None = None,
) -> StreamJob:
    """Build a job that counts views per URL for each (duration, slide) window, given in seconds."""
    timestamped = with_arrival_time(views, horizon)
    windowed = union_all(
        timestamped.select(
            lit(seconds).alias("window_seconds"), time_window(seconds, slide), "url"
        )
        for seconds, slide in windows
    )
    counts = (
        windowed.groupBy("window_seconds", "window", "url")
        .agg(count("*").alias("views"))
        .select("window_seconds", window_start(), "url", "views")
    )
    return build_upsert_job(counts, ["window_seconds", "window_start", "url"], folder)


def error_rates(
    views: DataFrame,
    folder: str,
    by: str = "zip_code",
    threshold: float = 0.05,
    seconds: int = 30,
    slide_seconds: int = 2,
    horizon: str | None = None,
) -> StreamJob:
    """Build a job that tracks the rate of non-200 views and flags rates above ``threshold``."""
    rates = (
        with_arrival_time(views, horizon)
        .groupBy(time_window(seconds, slide_seconds), by)
        .agg(
            count("*").alias("views"),
            count_if(~col("status").eqNullSafe(200)).alias("errors"),
        )
        .select(
            window_start(),
            by,
            "views",
            "errors",
            expr("errors / views").alias("error_rate"),
        )
        .withColumn("flagged", col("error_rate") > threshold)
    )
    return build_upsert_job(rates, ["window_start", by], folder)


def active_users(
    views: DataFrame,
    folder: str,
    seconds: int = 15,
    slide_seconds: int = 2,
    horizon: str | None = None,
) -> StreamJob:
    """Build a job that computes an exact distinct count of signed-in users per sliding window."""
    # Window boundaries never fall inside a pane, so one view per user and pane is sufficient.
    pane_start = floor_time("received_at", math.gcd(seconds, slide_seconds) * SECOND)
    user_panes = views.filter("user_id IS NOT NULL").select(
        "user_id", pane_start.alias("received_at")
    )
    counts = (
        with_arrival_time(
            drop_nearby_duplicates(user_panes, user_panes.columns), horizon
        )
        .select(time_window(seconds, slide_seconds), "user_id")
        .dropDuplicates()
        .groupBy("window")
        .agg(count("*").alias("active_users"))
        .select(window_start(), "active_users")
    )
    return build_upsert_job(counts, ["window_start"], folder)


def build_watch_list_job(
    views: DataFrame, travelers: DataFrame, folder: str
) -> StreamJob:
    """Build a job that appends each view by a watch-listed account, enriched with its handle."""
    watch_list = LookupTable(
        travelers.filter("watched").select("user_id", "handle"), "user_id"
    )

    def join_watch_list(df: DataFrame) -> DataFrame:
        watched_views = watch_list.attach(df, "inner")
        return watched_views.select(
            "view_id", "received_at", "user_id", "handle", "url"
        )

    table = AppendTable(
        views.sparkSession, f"{folder}/output", join_watch_list(views).schema
    )

    # Join per batch so hot keys can be salted when the watch list is too large to broadcast.
    def append_watched_views(batch: DataFrame, batch_id: int) -> None:
        table.append(join_watch_list(batch), batch_id)

    signed_in_views = views.select("view_id", "received_at", "user_id", "url").dropna(
        subset="user_id"
    )
    return StreamJob(
        signed_in_views, append_watched_views, f"{folder}/checkpoint", table.read
    )


def closed_view_windows(
    views: DataFrame, folder: str, seconds: int = 10, patience_seconds: int = 10
) -> StreamJob:
    """Build a job that appends metrics for each ``viewed_at`` window once the watermark passes it.

    Views must be in arrival order. :func:`build_untimely_views_job` captures those excluded here.
    """
    metrics = (
        views.filter(is_timely("viewed_at", patience_seconds))
        .withColumn("time", to_instant("viewed_at"))
        .withWatermark("time", f"{patience_seconds} seconds")
        .groupBy(time_window(seconds))
        .agg(
            count("*").alias("views"),
            avg(finite_or_null("load_ms")).alias("mean_load_ms"),
        )
        .select(window_start(), "views", "mean_load_ms")
    )
    return build_append_job(metrics, folder)


def build_untimely_views_job(
    views: DataFrame, folder: str, patience_seconds: int = 10
) -> StreamJob:
    """Build a job that quarantines views that are late, future-dated or missing a timestamp."""
    return build_append_job(
        views.filter(~is_timely("viewed_at", patience_seconds)), folder
    )


def build_log_search_job(
    logs: Sequence[DataFrame], search_term: str, folder: str
) -> StreamJob:
    """Build a job that counts all lines and those containing ``search_term`` per minute.

    The log streams are unioned. Each batch writes partial counts as CSV, and the job's result
    sums them.
    """
    lines = union_all(log.select("received_at", "line") for log in logs)
    schema = "window_start timestamp_ntz, line_count bigint, match_count bigint"
    table = AppendTable(lines.sparkSession, f"{folder}/output", schema, "csv")

    def append_counts(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(
            floor_time("received_at", MINUTE).alias("window_start")
        ).agg(
            count("*").alias("line_count"),
            count_if(col("line").contains(search_term)).alias("match_count"),
        )
        table.append(counts, batch_id)

    def read_totals() -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("line_count", "match_count"))
        return table.read().groupBy("window_start").agg(*sums)

    return StreamJob(lines, append_counts, f"{folder}/checkpoint", read_totals)
