"""Severe delay risk: calibration by departure delay and per-aircraft survival analysis."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    log,
    stddev,
    struct,
    try_divide,
    when,
)

from delaycast.flights import deduplicate_flights, get_flights_with_finite_delays
from delaycast.functions.columns import all_not_null
from delaycast.functions.learning import feature_vector
from delaycast.functions.numbers import EPSILON, is_finite, stable_mean
from delaycast.models.isotonic import isotonic_fit
from delaycast.operators.joins import lookup_join
from delaycast.plans.lineage import materialize_with_metrics


def calibrate_risk(flights: DataFrame, late_minutes: float = 30) -> DataFrame:
    """Return the observed late-arrival rate and its isotonic fit for each departure delay.

    An arrival is late if its delay is at least ``late_minutes``. The fit uses one weighted point
    per distinct departure delay, which gives the same curve as fitting individual flights.
    """
    late_count = count_if(col("arr_delay") >= late_minutes).alias("late")
    counts = (
        get_flights_with_finite_delays(flights)
        .groupBy("dep_delay")
        .agg(count("*").alias("flights"), late_count)
    )
    return isotonic_fit(counts, "dep_delay", "late", "flights").selectExpr(
        "dep_delay",
        "flights",
        "late / flights AS observed_rate",
        "fitted AS fitted_rate",
    )


def count_legs_until_disruption(
    flights: DataFrame, threshold_minutes: float = 180
) -> DataFrame:
    """Count each aircraft's ``legs`` up to and including its first disruption.

    A disruption is an arrival delay of at least ``threshold_minutes``. If none was ``observed``,
    all legs are counted. Comparing each leg with the first disruption avoids a per-aircraft sort.
    """
    is_valid = all_not_null("tail_num", "sched_dep") & is_finite(
        "arr_delay", "distance"
    )
    legs = deduplicate_flights(
        flights.filter(is_valid), "tail_num", "sched_dep", "arr_delay", "distance"
    )
    order_key = struct("sched_dep", "flight_id")
    disruptions = flights.filter(
        is_valid & (col("arr_delay") >= threshold_minutes)
    ).groupBy("tail_num")
    return (
        lookup_join(legs, disruptions.agg(F.min(order_key).alias("first")), "tail_num")
        .groupBy("tail_num", isnotnull("first").alias("observed"))
        .agg(
            count_if(isnull("first") | (order_key <= col("first"))).alias("legs"),
            stable_mean("distance").alias("mean_distance"),
        )
    )


def add_survival_quantiles(
    df: DataFrame,
    time_col: str,
    event_col: str,
    covariate_col: str,
    percentiles: tuple[int, ...] = (30, 60),
) -> DataFrame:
    """Add quantile columns ``q<percentile>`` from a Weibull accelerated failure time model.

    The quantiles are null if the likelihood has no unique finite maximum.
    """
    df, metrics = materialize_with_metrics(
        df, centre=avg(covariate_col), spread=stddev(covariate_col), unit=avg(time_col)
    )
    quantile_names = [f"q{percentile}" for percentile in percentiles]
    if not _has_finite_fit(df, col(covariate_col), log(time_col), col(event_col)):
        return df.withColumns(dict.fromkeys(quantile_names, lit(None).cast("double")))
    train_df = df.select(
        "*",
        feature_vector([(col(covariate_col) - metrics["centre"]) / metrics["spread"]]),
        (col(time_col) / metrics["unit"]).alias("label"),
        col(event_col).cast("double").alias("censor"),
    )
    estimator = AFTSurvivalRegression(
        quantileProbabilities=[percentile / 100 for percentile in percentiles],
        quantilesCol="quantiles",
        tol=1e-10,
    )
    quantiles = vector_to_array(col("quantiles"))
    quantile_cols = [
        (quantiles[i] * metrics["unit"]).alias(name)
        for i, name in enumerate(quantile_names)
    ]
    return (
        estimator.fit(train_df).transform(train_df).select(*df.columns, *quantile_cols)
    )


def _has_finite_fit(df: DataFrame, x: Column, y: Column, is_event: Column) -> bool:
    """Check whether the likelihood has a unique finite maximum for covariate x and log time y.

    The slope diverges if all events share one covariate value, unless censored observations lie on
    both sides of it. The scale tends to zero if a line passes through all events with no censored
    time above it.
    """
    event = when(is_event, struct(x.alias("x"), y.alias("y")))
    left, right, min_x, max_x = df.agg(
        F.min(event), F.max(event), F.min(x), F.max(x)
    ).first()
    if left is None:
        return False
    if left.x < right.x:
        residual = y - left.y - (x - left.x) * (right.y - left.y) / (right.x - left.x)
        return not df.filter(
            when(is_event, F.abs(residual)).otherwise(residual) > EPSILON
        ).isEmpty()
    if not min_x < left.x < max_x:
        return False
    slope = try_divide(y - left.y, x - left.x)
    no_line_fits = (
        F.max(when(x > left.x, slope)) > F.min(when(x < left.x, slope)) + EPSILON
    )
    return df.agg(no_line_fits | bool_or((x == left.x) & (y > left.y))).first()[0]
