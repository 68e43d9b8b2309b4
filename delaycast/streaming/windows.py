"""Windowing and late-data helpers shared by the streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, window

from delaycast.functions.times import SECOND, from_instant, micros_between, to_instant


def with_arrival_time(stream: DataFrame, watermark_delay: str | None) -> DataFrame:
    """Add a ``time`` column for windowing by converting ``received_at`` to an instant.

    Without a ``watermark_delay``, every row is processed regardless of order. For streams
    guaranteed to be in arrival order, set a delay such as ``"1 hour"`` to evict old window state.
    """
    timestamped = stream.withColumn("time", to_instant("received_at"))
    return (
        timestamped.withWatermark("time", watermark_delay)
        if watermark_delay
        else timestamped
    )


def time_window(seconds: int, slide_seconds: int | None = None) -> Column:
    """Return epoch-aligned windows over ``time``, tumbling unless ``slide_seconds`` is set."""
    return window("time", f"{seconds} seconds", f"{slide_seconds or seconds} seconds")


def window_start() -> Column:
    """Return the window's start time in UTC."""
    return from_instant("window.start").alias("window_start")


def is_timely(event_time_column: str, max_delay_seconds: int) -> Column:
    """Return whether a row's arrival delay is non-negative and less than ``max_delay_seconds``.

    Unlike a watermark check, this depends only on the row and not on batch boundaries.
    It also prevents future-dated events caused by clock skew from advancing the watermark.
    """
    delay_micros = micros_between(event_time_column, "received_at")
    return coalesce(
        (delay_micros >= 0) & (delay_micros < max_delay_seconds * SECOND), lit(False)
    )
