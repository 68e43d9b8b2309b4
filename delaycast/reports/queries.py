"""Entry points that run the flight reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from delaycast.reports import aircraft, network, punctuality
from delaycast.sources.tables import read_table

FLIGHTS_VIEW = "loaded_flights"


def carrier_delay_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's flights per arrival delay class."""
    return punctuality.delay_class_shares(read_table(spark, data_dir, "flights"))


def daily_delays(
    spark: SparkSession, data_dir: str, destination: str = "QXH"
) -> DataFrame:
    """Register the ``loaded_flights`` view and return daily mean delays, overall and to the hub."""
    read_table(spark, data_dir, "flights").createOrReplaceTempView(FLIGHTS_VIEW)
    return punctuality.daily_mean_delays(spark.table(FLIGHTS_VIEW), destination)


def worst_flights_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most delayed flights from each airport."""
    return punctuality.most_delayed_flights(read_table(spark, data_dir, "flights"))


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights and delays by carrier, origin and month, with all subtotals."""
    return punctuality.delay_subtotals(read_table(spark, data_dir, "flights"))


def origin_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures by airport and day of the week."""
    return punctuality.weekday_counts(read_table(spark, data_dir, "flights"))


def origin_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily departure delay series per airport, with rolling aggregates."""
    return punctuality.daily_trend(read_table(spark, data_dir, "flights"))


def carrier_delay_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each carrier's flights by arrival delay."""
    return punctuality.delay_ranks(read_table(spark, data_dir, "flights"))


def route_delay_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flight's delay with its route's mean, on routes with at least five flights."""
    return punctuality.route_deviations(read_table(spark, data_dir, "flights"))


def route_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the distance list against flown routes for missing, unused and conflicting entries."""
    listed_distances = read_table(spark, data_dir, "route_distances")
    return network.route_coverage(
        read_table(spark, data_dir, "flights"), listed_distances
    )


def route_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes and flights that each carrier kept, added and dropped each month."""
    return network.monthly_route_changes(read_table(spark, data_dir, "flights"))


def flight_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures from the same airport 45 to 180 minutes after each arrival."""
    return network.count_onward_connections(read_table(spark, data_dir, "flights"))


def two_leg_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two-leg combinations, two-way traffic and directional imbalance per airport pair."""
    return network.two_leg_traffic(read_table(spark, data_dir, "flights"))


def aircraft_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delay propagation from each aircraft's previous leg."""
    return aircraft.delay_propagation(read_table(spark, data_dir, "flights"))


def aircraft_day_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's daily itinerary."""
    return aircraft.daily_itineraries(read_table(spark, data_dir, "flights"))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft per airport and month."""
    return aircraft.estimate_distinct_aircraft(read_table(spark, data_dir, "flights"))
