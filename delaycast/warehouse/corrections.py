"""Late-arriving flight corrections: latest values, pending changes and latency.

Each field is resolved independently to its latest non-null update, ordered by ``issued_at`` and
then ``update_id``. Null means unchanged; NaN is treated as a value.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from delaycast.flights import deduplicate_flights
from delaycast.operators.joins import LookupTable
from delaycast.plans.lineage import materialize
from delaycast.plans.sizing import get_shuffle_partitions
from delaycast.sources.published import new_version

NUMERIC_FIELDS = ("dep_delay", "arr_delay")
CORRECTABLE_FIELDS = (
    "flight_date",
    "carrier",
    "origin",
    "dest",
    "tail_num",
    *NUMERIC_FIELDS,
)

_CORRECTION_LATENCY_SQL = """
    WITH corrected AS (
        SELECT flight_id, count(*) AS corrections, min(issued_at) AS first_issued
        FROM IDENTIFIER(:updates)
        GROUP BY flight_id
    )
    SELECT carrier,
           count(*) AS corrected_flights,
           sum(corrections) AS corrections,
           avg(((first_issued - sched_arr) DIV INTERVAL 1 MICROSECOND) / 3600e6) AS mean_lag_hours
    FROM IDENTIFIER(:flights) JOIN corrected USING (flight_id)
    GROUP BY carrier
"""


def latest_corrections(updates: DataFrame) -> DataFrame:
    """Return a ``latest`` struct per flight with each field's latest non-null update, if any."""
    latest_by_field = (
        F.max(
            when(
                isnotnull(name),
                struct("issued_at", "update_id", col(name).alias("value")),
            )
        ).alias(name)
        for name in CORRECTABLE_FIELDS
    )
    return updates.groupBy("flight_id").agg(struct(*latest_by_field).alias("latest"))


def prefilter_corrected_flights(
    flights: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Filter to corrected flights before a join if their IDs are small enough to broadcast."""
    corrected_ids = LookupTable(corrections.select("flight_id"), "flight_id")
    return (
        corrected_ids.attach(flights, "left_semi")
        if corrected_ids.is_small
        else flights
    )


def pending_changes(flights: DataFrame, updates: DataFrame) -> DataFrame:
    """Return old and new values for each existing flight and field the corrections would change."""
    changes = []
    for name in CORRECTABLE_FIELDS:
        old = col(name)
        new = col(f"latest.{name}.value")
        nulls = (lit(None), lit(None))
        texts, numbers = (
            (nulls, (old, new)) if name in NUMERIC_FIELDS else ((old, new), nulls)
        )
        change = struct(
            lit(name).alias("field"),
            *(
                v.cast("string").alias(f"{side}_text")
                for side, v in zip(("old", "new"), texts)
            ),
            *(
                v.cast("double").alias(f"{side}_number")
                for side, v in zip(("old", "new"), numbers)
            ),
        )
        changes.append(when(new.isNotNull() & ~new.eqNullSafe(old), change))
    latest_df = materialize(latest_corrections(updates))
    joined_df = deduplicate_flights(
        prefilter_corrected_flights(flights, latest_df), *CORRECTABLE_FIELDS
    ).join(latest_df, "flight_id")
    return joined_df.select("flight_id", inline(array_compact(array(*changes))))


def save_bucketed_by_flight(
    df: DataFrame, table: str, base_dir: str, num_buckets: int | None = None
) -> None:
    """Overwrite a table with the distinct rows of ``df``, bucketed and sorted by ``flight_id``.

    Tables with the same bucket count can be joined and grouped on ``flight_id`` without a shuffle.
    """
    num_buckets = num_buckets or get_shuffle_partitions(df.sparkSession)
    writer = (
        df.distinct()
        .repartition(num_buckets, "flight_id")
        .write.bucketBy(num_buckets, "flight_id")
    )
    with new_version(df.sparkSession, base_dir, buckets=num_buckets) as path:
        writer.sortBy("flight_id").saveAsTable(table, "parquet", "overwrite", path=path)


def correction_latency(
    spark: SparkSession, flights_table: str, updates_table: str
) -> DataFrame:
    """Return per-carrier counts and mean hours from scheduled arrival to the first correction."""
    return spark.sql(
        _CORRECTION_LATENCY_SQL, {"flights": flights_table, "updates": updates_table}
    )
