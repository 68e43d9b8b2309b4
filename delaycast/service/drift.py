"""Detect feature drift and coverage gaps that call for retraining or a distance list update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, to_date

from delaycast.flights import (
    CODE_COLUMNS,
    ROUTE_COLUMNS,
    delay_class,
    is_usable,
    get_usable_flights,
)
from delaycast.functions.times import month_start
from delaycast.operators.joins import lookup_join
from delaycast.operators.reshaping import with_totals, zero_rounding_errors
from delaycast.plans.sizing import spread
from delaycast.service.distances import deduplicate_distances
from delaycast.service.requests import decode_requests


def compute_feature_drift(messages: DataFrame, flights: DataFrame) -> DataFrame:
    """Measure drift between valid requests and training flights, per feature and month received.

    ``shift`` is the total variation distance: the share of requests whose value would have to
    change for the distributions to match. ``unseen_share`` is the portion due to values absent
    from the training data. Departure delays are compared by delay class.

    Both distributions sum to 1, so summing only the positive differences is sufficient.
    """
    feature_cols = [*CODE_COLUMNS, "departure_class"]

    def count_values(df: DataFrame, *group_cols: str) -> DataFrame:
        binned = df.withColumn(
            "departure_class", delay_class("dep_delay").cast("string")
        )
        unpivoted = binned.unpivot(list(group_cols), feature_cols, "field", "value")
        counts = unpivoted.groupBy(*group_cols, "field", "value").count()
        return with_totals(counts, [*group_cols, "field"], total=F.sum("count"))

    requests = _decode_valid_requests(messages).select(
        "*", month_start(to_date("received_at"))
    )
    baseline = count_values(get_usable_flights(flights, *CODE_COLUMNS))
    baseline = baseline.selectExpr("field", "value", "count / total AS usual")
    joined = lookup_join(
        count_values(requests, "month_start"), baseline, "field", "value"
    )
    drift = joined.groupBy("month_start", "field").agg(
        F.sum("count").alias("requests"),
        expr("sum(greatest(count / total - coalesce(usual, 0), 0))").alias("shift"),
        expr("sum(if(usual IS NULL, count, 0)) / sum(count)").alias("unseen_share"),
    )
    return zero_rounding_errors(drift)


def find_coverage_gaps(
    messages: DataFrame, distances: DataFrame, flights: DataFrame
) -> DataFrame:
    """Find carrier-route combinations in valid requests that lack a distance or training history.

    A request's status gives only the first failure reason. This lists all gaps with request counts.
    """
    request_stats = (
        _decode_valid_requests(messages)
        .groupBy(*CODE_COLUMNS)
        .agg(count("*").alias("messages"), F.max("received_at").alias("last_asked"))
    )
    usable_flights = flights.filter(is_usable())
    lookups_by_gap = {
        "lacks_distance": deduplicate_distances(distances).select(*ROUTE_COLUMNS),
        "lacks_carrier_history": usable_flights.select("carrier").distinct(),
        "lacks_route_history": usable_flights.select(*ROUTE_COLUMNS).distinct(),
    }
    for gap_col, known_keys in lookups_by_gap.items():
        request_stats = lookup_join(
            request_stats,
            known_keys.withColumn(gap_col, lit(False)),
            *known_keys.columns
        )
    return request_stats.fillna(True, list(lookups_by_gap)).filter(
        " OR ".join(lookups_by_gap)
    )


def _decode_valid_requests(messages: DataFrame) -> DataFrame:
    return decode_requests(spread(messages)).filter("request_id IS NOT NULL")
