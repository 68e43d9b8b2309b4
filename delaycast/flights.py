"""Shared definitions of flights, routes, delay classes and calendar features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnan, when

from delaycast.functions.columns import ColumnOrName, all_not_null, as_column
from delaycast.functions.numbers import is_finite

# Lower bounds of classes 1, 2 and 3, in minutes of arrival delay.
DELAY_EDGES = (-15.0, 0.0, 30.0)
DELAY_CLASSES = len(DELAY_EDGES) + 1

CODE_COLUMNS = ("carrier", "origin", "dest")
ROUTE_COLUMNS = ("origin", "dest")
MEASURE_COLUMNS = ("dep_delay", "arr_delay", "distance")
CALENDAR_COLUMNS = ("day_of_month", "day_of_week", "day_of_year")
NUMERIC_FEATURES = ("dep_delay", "distance", *CALENDAR_COLUMNS)

# Defined as SQL strings so they can be persisted with a model.
DERIVED_SQL = {
    "route": "concat(origin, '-', dest)",
    "day_of_month": "dayofmonth(flight_date)",
    "day_of_week": "dayofweek(flight_date)",
    "day_of_year": "dayofyear(flight_date)",
}


def delay_class(minutes: ColumnOrName = "arr_delay") -> Column:
    """Bucket a delay into class 0 to 3. Lower bounds are inclusive; null and NaN give null."""
    minutes = as_column(minutes)
    return when(
        ~isnan(minutes), sum((minutes >= edge).cast("int") for edge in DELAY_EDGES)
    )


def route() -> Column:
    """Return ``origin-dest``, or null if either is null."""
    return expr(DERIVED_SQL["route"])


def calendar_fields() -> dict[str, Column]:
    """Return the day of month, day of week (Sunday is 1) and day of year of ``flight_date``."""
    return {name: expr(DERIVED_SQL[name]) for name in CALENDAR_COLUMNS}


def deduplicate_flights(flights: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return one row per ``flight_id``, with the given columns.

    Rows that share an id are exact duplicates. Projecting first keeps the scan and the shuffle
    small, and partial aggregation collapses any number of duplicates before the shuffle.
    """
    return flights.select("flight_id", *columns).distinct()


def has_features() -> Column:
    """Check whether a row has all the input features of the delay model."""
    complete = all_not_null("flight_date", *CODE_COLUMNS) & is_finite(
        "dep_delay", "distance"
    )
    return complete & all_not_null("dep_delay", "distance")


def is_usable() -> Column:
    """Check whether a row has the features and finite arrival delay required for training."""
    return has_features() & is_finite("arr_delay") & all_not_null("arr_delay")


def get_usable_flights(flights: DataFrame, *columns: str) -> DataFrame:
    """Return distinct usable flights with measures, calendar fields, class and ``columns``."""
    deduplicated = deduplicate_flights(
        flights.filter(is_usable()), "flight_date", *MEASURE_COLUMNS, *columns
    )
    return deduplicated.withColumns({**calendar_fields(), "bucket": delay_class()})


def get_flights_with_finite_delays(flights: DataFrame, *columns: str) -> DataFrame:
    """Return distinct flights with finite departure and arrival delays, plus ``columns``."""
    delay_cols = ("dep_delay", "arr_delay")
    return deduplicate_flights(
        flights.filter(is_finite(*delay_cols)), *delay_cols, *columns
    )
