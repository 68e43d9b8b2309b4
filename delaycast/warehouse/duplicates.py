"""Duplicate detection for flight reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from delaycast.functions.columns import all_not_null
from delaycast.operators.joins import lookup_join

DEDUP_KEY = ("flight_date", "carrier", "flight_num", "origin")


def duplicate_reports(flights: DataFrame) -> DataFrame:
    """Return each report with its copy count and the ID to keep, the highest per ``DEDUP_KEY``.

    Reports with a null key column are never matched to other reports. Only keys with multiple
    IDs are joined back, which keeps the lookup small relative to the table.
    """
    duplicate_keys = (
        flights.filter(all_not_null(*DEDUP_KEY))
        .groupBy(*DEDUP_KEY)
        .agg(F.min("flight_id").alias("first_id"), F.max("flight_id").alias("last_id"))
        .filter("first_id < last_id")
    )
    report_counts = flights.groupBy("flight_id", *DEDUP_KEY).agg(
        count("*").alias("copies")
    )
    return (
        lookup_join(report_counts, duplicate_keys, *DEDUP_KEY)
        .select(
            "flight_id", "copies", coalesce("last_id", "flight_id").alias("kept_id")
        )
        .withColumn("is_duplicate", expr("kept_id != flight_id"))
    )
