"""Route network reports: coverage, monthly changes and passenger connections."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    when,
)

from delaycast.flights import CODE_COLUMNS, ROUTE_COLUMNS, deduplicate_flights
from delaycast.functions.columns import all_not_null
from delaycast.functions.numbers import finite_or_null
from delaycast.functions.times import MINUTE, from_micros, month_start, to_micros
from delaycast.operators import matrices
from delaycast.operators.joins import LookupTable
from delaycast.operators.reshaping import union_all
from delaycast.operators.temporal import split_skewed_ranges, summarize_ranges
from delaycast.plans.execution import run_concurrently
from delaycast.plans.lineage import materialize


def route_coverage(flights: DataFrame, listed_distances: DataFrame) -> DataFrame:
    """Reconcile flown routes with the distance list, returning one row per route in either."""
    flown_routes = (
        deduplicate_flights(flights.filter(all_not_null(*ROUTE_COLUMNS)), *CODE_COLUMNS)
        .groupBy(*CODE_COLUMNS)
        .count()
        .groupBy(*ROUTE_COLUMNS)
        .agg(F.sum("count").alias("flights"), collect_list("carrier").alias("carriers"))
    )
    listed_routes = (
        listed_distances.filter(all_not_null(*ROUTE_COLUMNS))
        .groupBy(*ROUTE_COLUMNS, finite_or_null("distance").alias("distance"))
        .count()
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.sum("count").alias("listed_rows"),
            collect_list("distance").alias("distances"),
        )
    )
    coverage = (
        when(isnull("flights"), "listed_only")
        .when(isnull("listed_rows"), "flown_only")
        .otherwise("both")
    )
    return flown_routes.join(listed_routes, list(ROUTE_COLUMNS), "full").select(
        *ROUTE_COLUMNS,
        coverage.alias("coverage"),
        *(coalesce(name, lit(0)).alias(name) for name in ("flights", "listed_rows")),
        *(
            sort_array(coalesce(name, array())).alias(name)
            for name in ("carriers", "distances")
        ),
    )


def monthly_route_changes(flights: DataFrame) -> DataFrame:
    """Compare each carrier's routes (as sets) and flights (as multisets) month over month.

    Each route's count is assigned to both its own month and the next, so a single aggregation
    computes the intersection, both differences and the union.
    """
    valid_flights = flights.filter(all_not_null("flight_date", *CODE_COLUMNS))
    counts = (
        deduplicate_flights(valid_flights, month_start(), *CODE_COLUMNS)
        .groupBy("month_start", *CODE_COLUMNS)
        .count()
    )
    lag = col("lag")
    current_count = col("now")
    previous_count = col("before")
    routes = (
        counts.withColumn("lag", explode(lit([0, 1])))
        .groupBy(add_months("month_start", lag).alias("month_start"), *CODE_COLUMNS)
        .agg(
            F.sum((1 - lag) * col("count")).alias("now"),
            F.sum(lag * col("count")).alias("before"),
        )
    )
    common_count = least(current_count, previous_count)
    changes = routes.groupBy("carrier", "month_start").agg(
        count_if(common_count > 0).alias("kept_routes"),
        count_if(previous_count == 0).alias("added_routes"),
        count_if(current_count == 0).alias("dropped_routes"),
        count("*").alias("all_routes"),
        F.sum(common_count).alias("kept_flights"),
        F.sum(current_count - common_count).alias("added_flights"),
        F.sum(previous_count - common_count).alias("dropped_flights"),
    )
    return changes.filter("kept_routes + added_routes > 0")


def count_onward_connections(
    flights: DataFrame, min_layover: int = 45, max_layover: int = 180
) -> DataFrame:
    """Count the other flights leaving each arrival's airport within the layover range, in minutes.

    Departures are counted rather than joined to arrivals, which avoids row explosion at hubs.
    Counts are computed by sorting arrivals and departures together. Skewed ranges that are too
    large for one task are counted once per timestamp and joined back to their arrivals.
    """
    operated_flights = deduplicate_flights(
        flights.filter("cancelled IS NOT TRUE"),
        *CODE_COLUMNS,
        to_micros("sched_dep").alias("leaves"),
        (to_micros("sched_arr") + min_layover * MINUTE).alias("time"),
    )
    operated_flights = materialize(operated_flights)
    range_width = (max_layover - min_layover) * MINUTE
    arrivals = operated_flights.filter(all_not_null("dest", "time"))
    departures = operated_flights.selectExpr(
        "origin AS dest", "carrier", "leaves AS time"
    )
    # A flight that returns to its origin can match its own departure if its schedule is invalid.
    in_own_range = col("leaves").between(col("time"), col("time") + range_width)
    own_departure = when(expr("origin = dest") & in_own_range, col("leaves"))
    range_starts = arrivals.select(
        "flight_id", "dest", "carrier", "time", own_departure.alias("itself")
    )
    flight_count = operated_flights.count()
    non_skewed_starts, skewed_starts, skewed_departures = split_skewed_ranges(
        range_starts, departures, ["dest"], "time", range_width, flight_count
    )
    summarize = partial(
        summarize_ranges, at="time", width=range_width, row_estimate=2 * flight_count
    )

    def build_connection_lookup(
        group_cols: list[str], *metric_exprs: str
    ) -> LookupTable:
        ranges = summarize(skewed_starts, skewed_departures, group_cols).filter(
            "events > 0"
        )
        return LookupTable(
            ranges.selectExpr(*group_cols, "time", *metric_exprs), *group_cols, "time"
        )

    any_carrier_lookup, same_carrier_lookup = run_concurrently(
        flights.sparkSession,
        lambda: build_connection_lookup(["dest"], "events", "first", "second"),
        lambda: build_connection_lookup(["dest", "carrier"], "events AS alike_events"),
    )
    skewed_counts = same_carrier_lookup.attach(any_carrier_lookup.attach(skewed_starts))
    non_skewed_counts = summarize(
        non_skewed_starts,
        departures,
        ["dest"],
        alike=["carrier"],
        keep=["flight_id", "itself"],
    )

    def count_excluding_self(count_col: str) -> Column:
        return coalesce(col(count_col) - isnotnull("itself").cast("int"), lit(0))

    first_departure = when(expr("first = itself"), col("second")).otherwise(
        col("first")
    )
    return non_skewed_counts.unionByName(skewed_counts).select(
        "flight_id",
        count_excluding_self("events").alias("connections"),
        count_excluding_self("alike_events").alias("same_carrier"),
        from_micros(first_departure).alias("first_departure"),
    )


def two_leg_traffic(flights: DataFrame) -> DataFrame:
    """Compute ``A @ A``, ``A + A.T`` and ``A - A.T`` for the flight count adjacency matrix A."""
    routes = (
        deduplicate_flights(
            flights.filter(all_not_null(*ROUTE_COLUMNS)), *ROUTE_COLUMNS
        )
        .groupBy(*ROUTE_COLUMNS)
        .count()
    )
    outbound = materialize(routes.toDF("i", "j", "value"))
    inbound = matrices.transpose(outbound)
    results = {
        "two_leg": matrices.multiply(outbound, outbound),
        "both_ways": matrices.add(outbound, inbound),
        "imbalance": matrices.add(outbound, inbound, factor=-1),
    }
    entries = union_all(
        matrix.toDF(*ROUTE_COLUMNS, name) for name, matrix in results.items()
    )
    return (
        entries.fillna(0)
        .groupBy(*ROUTE_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in results))
    )
