"""Statistical queries over the deduplicated flights in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from delaycast.flights import (
    CODE_COLUMNS,
    MEASURE_COLUMNS,
    NUMERIC_FEATURES,
    ROUTE_COLUMNS,
    deduplicate_flights,
    route,
    get_usable_flights,
    get_flights_with_finite_delays,
)
from delaycast.operators.reshaping import zero_rounding_errors
from delaycast.plans.lineage import materialize
from delaycast.sources.tables import read_table
from delaycast.stats import significance, summaries
from delaycast.stats.correlations import correlation_matrices


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both delays and distance: completeness, spread, quartiles, distance-weighted mean."""
    flights = deduplicate_flights(
        read_table(spark, data_dir, "flights"), *MEASURE_COLUMNS
    )
    return zero_rounding_errors(
        summaries.profile_columns(flights, MEASURE_COLUMNS, weight="distance").drop(
            "mode"
        )
    )


def route_delay_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay moments and the correlation with departure delay per route."""
    flights = get_flights_with_finite_delays(
        read_table(spark, data_dir, "flights"), *ROUTE_COLUMNS
    ).dropna(subset=ROUTE_COLUMNS)
    return summaries.distribution_stats_by_group(
        flights, ROUTE_COLUMNS, "arr_delay", "dep_delay"
    )


def delay_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of arrival delay per carrier."""
    flights = deduplicate_flights(
        read_table(spark, data_dir, "flights"), "carrier", "arr_delay"
    )
    return summaries.box_plot_stats(flights, ["carrier"], "arr_delay")


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of both delays and distance with ten equal-width bins."""
    flights = deduplicate_flights(
        read_table(spark, data_dir, "flights"), *MEASURE_COLUMNS
    )
    return summaries.histogram(flights, MEASURE_COLUMNS).withColumnRenamed(
        "count", "flights"
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of arrival delay per origin airport."""
    flights = read_table(spark, data_dir, "flights").filter("origin IS NOT NULL")
    delays = deduplicate_flights(flights, "origin", "arr_delay")
    return summaries.approx_percentiles(delays, ["origin"], "arr_delay", [50, 90, 99])


def frequent_flight_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the carriers, origins, aircraft and routes that each account for over 1% of flights."""
    columns = ["carrier", "origin", "tail_num"]
    flights = deduplicate_flights(
        read_table(spark, data_dir, "flights"), *columns, route().alias("route")
    )
    return summaries.frequent_values(flights, [*columns, "route"]).toDF(
        "field", "item", "flights"
    )


def delay_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of arrival delay per carrier, from -60 to 180 minutes."""
    flights = read_table(spark, data_dir, "flights").filter("carrier IS NOT NULL")
    delays = deduplicate_flights(flights, "carrier", "arr_delay")
    density = summaries.kernel_density(
        delays, ["carrier"], "arr_delay", -60, 180, bandwidth=3.0
    )
    return density.withColumnRenamed("point", "delay_minutes")


def flight_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations among arrival delay and the numeric features."""
    flights = get_usable_flights(read_table(spark, data_dir, "flights"))
    return correlation_matrices(flights, "flight_id", ["arr_delay", *NUMERIC_FEATURES])


def category_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each code column for independence from the delay bucket, and weekdays for uniformity."""
    flights = get_usable_flights(read_table(spark, data_dir, "flights"), *CODE_COLUMNS)
    flights = materialize(flights.select(*CODE_COLUMNS, "bucket", "day_of_week"))
    uniform_weights = dict.fromkeys(range(1, 8), 1.0)
    weekday_test = significance.goodness_of_fit(
        flights, col("day_of_week"), uniform_weights
    )
    return significance.independence_tests(flights, CODE_COLUMNS, "bucket").unionByName(
        weekday_test.withColumn("test_name", lit("weekday"))
    )


def delay_normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether arrival delay minus departure delay is normally distributed per carrier."""
    flights = read_table(spark, data_dir, "flights").filter("carrier IS NOT NULL")
    gains = get_flights_with_finite_delays(flights, "carrier").withColumn(
        "gain", expr("arr_delay - dep_delay")
    )
    return significance.normality_tests(gains, ["carrier"], "gain")
