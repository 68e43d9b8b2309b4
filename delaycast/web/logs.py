"""Traffic aggregations over web server logs in Combined Log Format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    format_string,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    shiftleft,
    shiftright,
    split,
    substring_index,
    try_to_timestamp,
    when,
)

from delaycast.functions.columns import evaluate_once
from delaycast.functions.times import HOUR, floor_time, from_instant

ANONYMOUS = '"-"'

# Matches IP address, identity, user, timestamp, request, status, bytes, referrer and user agent.
_LOG_LINE_PATTERN = (
    r"(?<ip>[0-9.]+) \S+ (?<user>\S+) \[[A-Za-z0-9:/]+ [+-][0-9]{4}\] "
    r'"(?<request>.+?)" [0-9]{3} (?<bytes>[0-9]{1,18}|-) "[^"]+" "[^"]+"'
)
# Matches IPv4 address, identity, user and timestamp; captures only the timestamp with its offset.
_ADDRESS_AND_TIME_PATTERN = (
    r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3} \S+ \S+ "
    r"\[([0-9]{2}/[A-Z][a-z]{2}/(?!0000)[0-9]{4}(?::[0-9]{2}){3} [+-][0-9]{4})\]"
)
_OCTET_SHIFTS = (24, 16, 8, 0)


def request_totals(logs_df: DataFrame, line_col: str = "line") -> DataFrame:
    """Aggregate hits and bytes by IP address, user and request.

    Anonymous and malformed lines are grouped into a single row with a null key.
    """
    # Extract all four fields in one match. Only the request can contain spaces, so it goes last.
    delimited_fields = regexp_replace(
        line_col,
        rf"(?s)\A(?:{_LOG_LINE_PATTERN})?.*",
        "${ip} ${user} ${bytes} ${request}",
    )
    ip, user, size, request = (col("fields")[index] for index in range(4))
    is_identified = (ip != "") & (user != ANONYMOUS)
    bytes_sent = when(size.isin("", "-"), 0).otherwise(size.cast("bigint"))
    group_keys = {"ip": ip, "user_name": user, "request": request}
    return (
        logs_df.select(evaluate_once(split(delimited_fields, " ", 4)).alias("fields"))
        .groupBy(
            *(
                when(is_identified, value).alias(name)
                for name, value in group_keys.items()
            )
        )
        .agg(count("*").alias("hits"), F.sum(bytes_sent).alias("total_bytes"))
    )


def subnet_traffic(
    logs_df: DataFrame, line_col: str = "line", prefix_bits: int = 20
) -> DataFrame:
    """Count hits and distinct addresses per IPv4 subnet and UTC hour, for any server time zone."""
    timestamp_text = regexp_extract(line_col, _ADDRESS_AND_TIME_PATTERN, 1)
    timestamp = try_to_timestamp(
        nullif(timestamp_text, lit("")), lit("dd/MMM/yyyy:HH:mm:ss Z")
    )
    address_text = substring_index(line_col, " ", 1)
    octets = when(isnotnull("time"), split(address_text, r"\.").cast("array<bigint>"))
    address = sum(
        shiftleft(col("octets")[i], shift) for i, shift in enumerate(_OCTET_SHIFTS)
    )
    address_counts = (
        logs_df.select(line_col, evaluate_once(timestamp).alias("time"))
        .select("time", evaluate_once(octets).alias("octets"))
        .filter(array_max("octets") <= 255)
        .groupBy(
            address.alias("address"),
            floor_time(from_instant("time"), HOUR).alias("hour_start"),
        )
        .count()
    )
    network_address = col("address").bitwiseAND(-1 << (32 - prefix_bits)).alias("block")
    subnet_counts = address_counts.groupBy(network_address, "hour_start").agg(
        F.sum("count").alias("hits"), count("*").alias("addresses")
    )
    network_octets = (
        shiftright("block", shift).bitwiseAND(255) for shift in _OCTET_SHIFTS
    )
    subnet = format_string(f"%d.%d.%d.%d/{prefix_bits}", *network_octets)
    return subnet_counts.select(
        subnet.alias("subnet"), "hour_start", "hits", "addresses"
    )
