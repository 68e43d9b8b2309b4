"""Arithmetic on TIMESTAMP_NTZ values interpreted as UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from delaycast.functions.columns import ColumnOrName, as_column
from delaycast.functions.numbers import integer_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return integer_divide(
        as_column(end) - as_column(start), expr("INTERVAL 1 MICROSECOND")
    )


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), timestamp)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a TIMESTAMP_NTZ."""
    return timestamp_add("MICROSECOND", micros, expr(_EPOCH))


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to a TIMESTAMP_LTZ, as required for watermarks."""
    return timestamp_micros(to_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC."""
    return from_micros(unix_micros(instant))


def floor_time(timestamp: ColumnOrName, width: int) -> Column:
    """Round a timestamp down to a multiple of ``width`` microseconds."""
    micros = to_micros(timestamp)
    return from_micros(micros - pmod(micros, lit(width)))


def month_start(date: ColumnOrName = "flight_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month").alias("month_start")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
