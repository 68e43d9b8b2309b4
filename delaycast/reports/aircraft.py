"""Aircraft rotation reports: delay propagation, daily itineraries and aircraft counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_union,
    col,
    collect_list,
    collect_set,
    concat_ws,
    get,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from delaycast.flights import ROUTE_COLUMNS, deduplicate_flights
from delaycast.functions.columns import all_not_null
from delaycast.functions.numbers import finite_or_null, is_finite
from delaycast.functions.times import MINUTE, micros_between, month_start
from delaycast.operators.ordering import first_after, last_before, scan_in_order


def delay_propagation(flights: DataFrame) -> DataFrame:
    """Link each operated leg to the aircraft's previous and next legs and compute added delay."""
    legs_df = deduplicate_flights(
        flights.filter("cancelled IS NOT TRUE").filter(
            all_not_null("tail_num", "sched_dep")
        ),
        "tail_num",
        "sched_dep",
        "sched_arr",
        finite_or_null("dep_delay").alias("dep_delay"),
        finite_or_null("arr_delay").alias("arr_delay"),
    )
    rotations_df = scan_in_order(
        legs_df,
        ["tail_num"],
        ["sched_dep", "flight_id"],
        inbound=last_before(struct("flight_id", "sched_arr", "arr_delay")),
        next_id=first_after("flight_id"),
    )
    added_delay = col("dep_delay") - col("inbound.arr_delay")
    return rotations_df.select(
        "flight_id",
        "tail_num",
        col("inbound.flight_id").alias("previous_id"),
        "next_id",
        col("inbound.arr_delay").alias("inbound_delay"),
        added_delay.alias("added_delay"),
        try_divide(added_delay, "inbound.arr_delay").alias("relative_change"),
        (micros_between("inbound.sched_arr", "sched_dep") / MINUTE).alias(
            "ground_minutes"
        ),
    )


def daily_itineraries(flights: DataFrame) -> DataFrame:
    """Return the ordered routes, continuity break count and most delayed leg per aircraft and day.

    Only the airports and sort key of each leg are collected, as the route list requires them. The
    other metrics are partially aggregated before the shuffle.
    """
    required_cols = ["tail_num", "flight_date", "sched_dep", *ROUTE_COLUMNS]
    operated_df = flights.filter("cancelled IS NOT TRUE").filter(
        all_not_null(*required_cols)
    )
    delay_sort_key = when(
        is_finite("arr_delay"), struct(-col("arr_delay"), "flight_id")
    )
    leg = struct("sched_dep", "flight_id", *ROUTE_COLUMNS)
    daily_df = (
        deduplicate_flights(operated_df, *required_cols, "arr_delay")
        .groupBy("tail_num", "flight_date")
        .agg(
            sort_array(collect_list(leg)).alias("legs"),
            sort_array(array_union(*map(collect_set, ROUTE_COLUMNS))).alias("airports"),
            F.min(leg).origin.alias("first_origin"),
            F.max(leg).dest.alias("last_dest"),
            F.min(delay_sort_key).flight_id.alias("worst_flight_id"),
        )
    )
    legs = col("legs")
    breaks = F.filter(legs, lambda leg, index: leg.origin != get(legs, index - 1).dest)
    return daily_df.select(
        "tail_num",
        "flight_date",
        transform(legs, lambda leg: concat_ws("-", leg.origin, leg.dest)).alias(
            "routes"
        ),
        "airports",
        "first_origin",
        "last_dest",
        size(breaks).alias("breaks"),
        "worst_flight_id",
    )


def estimate_distinct_aircraft(
    flights: DataFrame, relative_error: float = 0.05
) -> DataFrame:
    """Estimate distinct aircraft per origin and month using fixed-size HyperLogLog++ sketches."""
    return (
        flights.filter(all_not_null("origin", "flight_date", "tail_num"))
        .groupBy("origin", month_start())
        .agg(approx_count_distinct("tail_num", relative_error).alias("aircraft"))
    )
