"""Calendar, time-of-day and cyclical features derived from flight schedules."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    cos,
    hour,
    last_day,
    lit,
    log,
    minute,
    quarter,
    sin,
    timestamp_add,
    to_date,
    weekofyear,
    when,
)

from delaycast.flights import deduplicate_flights
from delaycast.functions.numbers import finite_or_null
from delaycast.functions.times import MINUTE, micros_between
from delaycast.operators.reshaping import zero_rounding_errors

_MAX_PLAUSIBLE_DELAY = 100_000


def time_features(flights: DataFrame, time_zone: str) -> DataFrame:
    """Compute local departure features, block time, actual departure and log distance."""
    schedule = deduplicate_flights(
        flights, "sched_dep", "sched_arr", "dep_delay", "distance"
    )
    local_dep = col("local_dep")
    angle = 2 * math.pi * (60 * hour(local_dep) + minute(local_dep)) / (24 * 60)
    delay = when(
        F.abs("dep_delay") <= _MAX_PLAUSIBLE_DELAY, F.round("dep_delay").cast("int")
    )
    localized = schedule.withColumn(
        "local_dep", convert_timezone(lit("UTC"), lit(time_zone), "sched_dep")
    )
    features = localized.select(
        "flight_id",
        local_dep,
        quarter(local_dep).alias("year_quarter"),
        weekofyear(local_dep).alias("iso_week"),
        (to_date(local_dep) == last_day(local_dep)).alias("month_end"),
        sin(angle).alias("time_sin"),
        cos(angle).alias("time_cos"),
        (micros_between("sched_dep", "sched_arr") / MINUTE).alias("block_minutes"),
        timestamp_add("MINUTE", delay, "sched_dep").alias("actual_dep"),
        log(finite_or_null("distance")).alias("log_distance"),
    )
    return zero_rounding_errors(features)
