"""Flight delay reports by carrier, airport, route and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    dayofweek,
    desc,
    explode,
    expr,
    first,
    greatest,
    grouping_id,
    isnan,
    last,
    lit,
    stddev,
    try_divide,
    unix_date,
    when,
)

from delaycast.flights import ROUTE_COLUMNS, delay_class, deduplicate_flights
from delaycast.functions.columns import all_not_null
from delaycast.functions.numbers import finite_or_null, is_finite, stable_mean
from delaycast.functions.times import month_start
from delaycast.operators.aggregates import CustomAggregates, add_aggregates
from delaycast.operators.joins import LookupTable, lookup_join
from delaycast.operators.ordering import count_before, scan_in_order, top_k_per_group
from delaycast.operators.quantiles import value_distribution, mean_rank, tile
from delaycast.operators.reshaping import zero_rounding_errors
from delaycast.plans.lineage import materialize, materialize_with_metrics
from delaycast.reporting import report

WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def delay_class_shares(flights: DataFrame, group_col: str = "carrier") -> DataFrame:
    """Return each group's flight count and share per delay class, excluding NaN delays."""
    class_counts, metrics = materialize_with_metrics(
        deduplicate_flights(
            flights,
            group_col,
            delay_class().alias("bucket"),
            isnan("arr_delay").alias("invalid"),
        )
        .groupBy(group_col, "bucket", "invalid")
        .agg(count("*").alias("flights")),
        refused_for_nan=expr("coalesce(sum(if(invalid, flights, 0)), 0)"),
    )
    report("delay_class_shares", **metrics)
    share = col("flights") / F.sum("flights").over(Window.partitionBy(group_col))
    return class_counts.filter("NOT invalid").select(
        group_col, "bucket", "flights", share.alias("share")
    )


def daily_mean_delays(flights: DataFrame, destination: str) -> DataFrame:
    """Return daily row counts and mean delays, overall and for one destination, including duplicates."""

    def build_aggregates(prefix: str, condition: Column) -> list[Column]:
        means = [
            avg(when(condition, finite_or_null(delay_col))).alias(
                f"{prefix}mean_{delay_col}"
            )
            for delay_col in ("dep_delay", "arr_delay")
        ]
        return [count_if(condition).alias(f"{prefix}reports"), *means]

    return flights.groupBy("flight_date").agg(
        *build_aggregates("", lit(True)),
        *build_aggregates("dest_", col("dest") == destination),
    )


def most_delayed_flights(
    flights: DataFrame, group_col: str = "origin", top_k: int = 5
) -> DataFrame:
    """Return each group's most delayed arrivals, breaking ties by ascending flight ID."""
    arrivals = deduplicate_flights(
        flights.filter(all_not_null(group_col) & is_finite("arr_delay")),
        group_col,
        "arr_delay",
    )
    most_delayed = top_k_per_group(
        arrivals, [group_col], [desc("arr_delay"), "flight_id"], top_k
    )
    return most_delayed.select(group_col, "place", "flight_id", "arr_delay")


def delay_subtotals(flights: DataFrame) -> DataFrame:
    """Aggregate flights, aircraft and delays over a cube of carrier, origin and month.

    ``rolled_up`` is the grouping ID, with bit values 4, 2 and 1 for those dimensions. Flights are
    pre-aggregated by the dimensions and aircraft before expansion into the eight grouping sets.
    """
    dimensions = ["carrier", "origin", "month_start"]
    delay = finite_or_null("arr_delay").alias("delay")
    aircraft_stats = (
        deduplicate_flights(
            flights, "carrier", "origin", month_start(), "tail_num", delay
        )
        .groupBy(*dimensions, "tail_num")
        .agg(
            count("*").alias("flights"),
            count("delay").alias("arrivals"),
            F.sum("delay").alias("minutes"),
            F.max("delay").alias("worst"),
        )
    )
    subtotals = aircraft_stats.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("flights").alias("flights"),
        count_distinct("tail_num").alias("aircraft"),
        try_divide(F.sum("minutes"), F.sum("arrivals")).alias("mean_arr_delay"),
        F.max("worst").alias("max_arr_delay"),
    )
    metric_cols = ["flights", "aircraft", "mean_arr_delay", "max_arr_delay"]
    return subtotals.select("rolled_up", *dimensions, *metric_cols)


def weekday_counts(flights: DataFrame, group_col: str = "origin") -> DataFrame:
    """Pivot each group's flight counts by day of the week, excluding null dates."""
    weekday = dayofweek("flight_date").alias("weekday")
    dated_flights = deduplicate_flights(
        flights.filter(all_not_null("flight_date")), group_col, weekday
    )
    return dated_flights.groupBy(group_col).agg(
        *(
            count_if(col("weekday") == day).alias(name)
            for day, name in enumerate(WEEKDAYS, 1)
        )
    )


def daily_trend(
    flights: DataFrame, group_col: str = "origin", rolling_rows: int = 7
) -> DataFrame:
    """Build a gap-filled time series per group, covering every date on which any group has flights.

    Windows run over one row per day, so their size is bounded by the dates, not by flight volume.
    """
    dated_flights = flights.filter(all_not_null(group_col, "flight_date"))
    daily_stats = materialize(
        deduplicate_flights(dated_flights, group_col, "flight_date", "dep_delay")
        .groupBy(group_col, "flight_date")
        .agg(
            count("*").alias("flights"),
            avg(finite_or_null("dep_delay")).alias("mean_delay"),
        )
    )
    all_dates = daily_stats.agg(collect_set("flight_date")).scalar()
    date_spine = (
        daily_stats.select(group_col)
        .distinct()
        .select(group_col, explode(all_dates).alias("flight_date"))
    )
    series = (
        daily_stats.unionByName(
            date_spine.withColumn("flights", lit(0)), allowMissingColumns=True
        )
        .repartition(group_col)
        .groupBy(group_col, "flight_date")
        .agg(F.sum("flights").alias("flights"), F.max("mean_delay").alias("mean_delay"))
    )

    ordered_window = Window.partitionBy(group_col).orderBy("day")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rolling_window = ordered_window.rowsBetween(1 - rolling_rows, Window.currentRow)
    filled_delay = coalesce(
        last("mean_delay", ignorenulls=True).over(cumulative_window),
        first("mean_delay", ignorenulls=True).over(unbounded_window),
    )
    is_window_full = count("filled_delay").over(rolling_window) == rolling_rows
    trend = (
        series.withColumn("day", unix_date("flight_date"))
        .withColumn("filled_delay", filled_delay)
        .withColumns(
            {
                "rolling_mean": when(
                    is_window_full, avg("filled_delay").over(rolling_window)
                ),
                "rolling_max": when(
                    is_window_full, F.max("filled_delay").over(rolling_window)
                ),
                "flights_30d": F.sum("flights").over(
                    ordered_window.rangeBetween(-29, 0)
                ),
                "flights_to_date": F.sum("flights").over(cumulative_window),
            }
        )
    )
    return zero_rounding_errors(trend.drop("day"))


def delay_ranks(flights: DataFrame, group_col: str = "carrier") -> DataFrame:
    """Compute each flight's arrival delay ranks, cumulative share and decile within its group.

    Everything except the decile is derived from counts per distinct delay. Flights are sorted by
    ID only where tied delays span a decile boundary.
    """
    arrivals = flights.filter(all_not_null(group_col) & is_finite("arr_delay"))
    arrivals = materialize(deduplicate_flights(arrivals, group_col, "arr_delay"))
    smaller_count = col("smaller")
    equal_count = col("equal")
    total = col("total")
    distribution = value_distribution(arrivals, [group_col], "arr_delay").drop("mean")
    distribution = distribution.withColumn(
        "straddles",
        tile(smaller_count, total, 10)
        < tile(smaller_count + equal_count - 1, total, 10),
    )
    ranked = LookupTable(distribution, group_col, "arr_delay").attach(arrivals, "inner")
    boundary_ties = scan_in_order(
        ranked.filter("straddles"),
        [group_col, "arr_delay"],
        ["flight_id"],
        tie=count_before(),
    )
    return boundary_ties.unionByName(
        ranked.filter("NOT straddles").withColumn("tie", lit(0))
    ).select(
        "flight_id",
        group_col,
        (smaller_count + 1).alias("min_rank"),
        mean_rank().alias("mean_rank"),
        (col("smaller_values") + 1).alias("distinct_rank"),
        (smaller_count / greatest(total - 1, lit(1))).alias("relative_rank"),
        ((smaller_count + equal_count) / total).alias("cumulative_share"),
        tile(smaller_count + col("tie"), total, 10).alias("decile"),
    )


def route_deviations(
    flights: DataFrame, min_flights: int = 5, per_route: CustomAggregates | None = None
) -> DataFrame:
    """Compare each arrival delay with its route's mean, on routes with at least ``min_flights``.

    ``per_route`` defines custom aggregates that are computed per route and added to every row.
    """
    arrivals = flights.filter(all_not_null(*ROUTE_COLUMNS) & is_finite("arr_delay"))
    arrivals = deduplicate_flights(arrivals, *ROUTE_COLUMNS, "arr_delay")
    route_stats = arrivals.groupBy(*ROUTE_COLUMNS).agg(
        count("*").alias("route_flights"),
        stable_mean("arr_delay").alias("route_mean"),
        when(F.min("arr_delay") < F.max("arr_delay"), stddev("arr_delay")).alias(
            "spread"
        ),
    )
    route_stats = route_stats.filter(col("route_flights") >= min_flights)
    route_stats = add_aggregates(route_stats, arrivals, ROUTE_COLUMNS, per_route)
    deviation = col("arr_delay") - col("route_mean")
    return zero_rounding_errors(
        lookup_join(arrivals, route_stats, *ROUTE_COLUMNS, how="inner").select(
            "flight_id",
            *ROUTE_COLUMNS,
            "route_flights",
            "route_mean",
            deviation.alias("deviation"),
            try_divide(deviation, "spread").alias("z_score"),
            *(per_route or {}),
        )
    )
