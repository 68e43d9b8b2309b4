"""Streaming significance tests for a page layout A/B experiment."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from threading import Event

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from delaycast.functions.columns import alias_columns
from delaycast.functions.distributions import student_p_value
from delaycast.functions.numbers import is_finite, stable_mean, stable_variance
from delaycast.functions.times import MINUTE, from_micros, to_micros
from delaycast.operators.ordering import scan_in_order, sum_before
from delaycast.operators.reshaping import zero_rounding_errors
from delaycast.plans.lineage import materialize_with_metrics
from delaycast.streaming.job import StreamJob
from delaycast.streaming.sinks import LatestBatchTable, build_upsert_job
from delaycast.streaming.windows import with_arrival_time, time_window, window_start

TEST_SCHEMA = """
    minute_start timestamp_ntz, n_new bigint, n_old bigint, mean_new double, mean_old double,
    t_statistic double, freedom double, p_value double, significant boolean"""
_ARMS = {"new": True, "old": False}
_MONITOR_SCHEMA = """
    method string, url string, minute_start timestamp_ntz, n_new bigint, n_old bigint,
    t_statistic double, freedom double, p_value double"""
_NEW, _OLD = (f"try_divide(scatter_{arm}, n_{arm} * (n_{arm} - 1D))" for arm in _ARMS)
# SQL expressions for each method's squared standard error and degrees of freedom.
_METHODS = {
    "welch": (
        f"{_NEW} + {_OLD}",
        f"try_divide(pow({_NEW} + {_OLD}, 2), "
        f"try_divide(pow({_NEW}, 2), n_new - 1) + try_divide(pow({_OLD}, 2), n_old - 1))",
    ),
    "student": (
        "try_divide((scatter_new + scatter_old) * (n_new + n_old), "
        "(n_new + n_old - 2D) * n_new * n_old)",
        "n_new + n_old - 2",
    ),
}


def layout_test(
    views: DataFrame,
    folder: str,
    level: float = 0.05,
    stop_when_significant: bool = False,
    horizon: str | None = None,
) -> StreamJob:
    """Build a job that runs a cumulative Welch's t-test on ``load_ms`` as of each minute's end.

    Results are published after each micro-batch. The streaming state holds only the count, mean
    and variance per minute and arm.
    """
    job = build_upsert_job(
        _minute_moments(views, horizon), ["minute_start", "new_layout"], folder
    )
    results_table = LatestBatchTable(
        views.sparkSession, f"{folder}/tests", TEST_SCHEMA, ["minute_start"]
    )
    stop_event = Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_affected = _store_moments(job, batch_df, batch_id)
        if stop_event.is_set():
            return
        arm_stats = _running_moments(job.result()).filter(is_affected())
        results_table.revise(_welch_test(arm_stats, level), batch_id)
        if (
            stop_when_significant
            and not results_table.read().filter("significant").isEmpty()
        ):
            stop_event.set()

    return replace(
        job, sink=process_batch, result=results_table.read, is_done=stop_event.is_set
    )


def build_layout_monitor_job(
    views: DataFrame,
    folder: str,
    warm_up_until: datetime,
    minutes: int = 10,
    methods: Sequence[str] = ("welch", "student"),
) -> StreamJob:
    """Build a job that runs t-tests on each page's ``load_ms`` over a sliding ``minutes`` window.

    Tests run for each minute with a view. Views received during the warm-up are excluded.
    ``welch`` allows unequal variances and ``student`` uses the pooled variance. Each micro-batch
    publishes the results from its earliest minute onward.
    """
    if not methods or set(methods) - set(_METHODS) or minutes < 1:
        raise ValueError(
            f"choose methods from {list(_METHODS)} and a window of a minute or more"
        )
    eligible_views = views.filter(
        col("received_at") >= _timestamp_literal(warm_up_until)
    ).dropna(subset="url")
    key_cols = ["url", "minute_start"]
    job = build_upsert_job(
        _minute_moments(eligible_views, None, "url"), [*key_cols, "new_layout"], folder
    )
    results_table = LatestBatchTable(
        views.sparkSession, f"{folder}/tests", _MONITOR_SCHEMA, ["method", *key_cols]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_affected = _store_moments(job, batch_df, batch_id)
        recent_moments = job.result().filter(is_affected(minutes))
        arm_stats = _sliding_moments(recent_moments, minutes).filter(is_affected())
        method_structs = (
            f"named_struct('method', '{name}', 'error', {squared_se}, 'freedom', double({dof}))"
            for name, (squared_se, dof) in _METHODS.items()
            if name in methods
        )
        stats_by_method = arm_stats.select(
            "*", expr(f"inline(array({', '.join(method_structs)}))")
        )
        is_testable = expr("n_new > 1 AND n_old > 1 AND error > 0")
        statistic = when(is_testable, expr("(mean_new - mean_old) / sqrt(error)"))
        dof = when(is_testable, col("freedom"))
        result_cols = {"t_statistic": statistic, "freedom": dof}
        result_cols["p_value"] = student_p_value(statistic, dof)
        results = stats_by_method.select(
            "method", *key_cols, "n_new", "n_old", *alias_columns(result_cols)
        )
        results_table.revise(zero_rounding_errors(results), batch_id)

    return replace(job, sink=process_batch, result=results_table.read)


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _minute_moments(
    views: DataFrame, horizon: str | None, *group_cols: str
) -> DataFrame:
    return (
        with_arrival_time(
            views.filter(isnotnull("new_layout") & is_finite("load_ms")), horizon
        )
        .groupBy(time_window(60), "new_layout", *group_cols)
        .agg(
            count("*").alias("n"),
            stable_mean("load_ms").alias("mean"),
            stable_variance("load_ms").alias("variance"),
        )
        .select(
            window_start().alias("minute_start"),
            "new_layout",
            *group_cols,
            "n",
            "mean",
            "variance",
        )
    )


def _store_moments(
    job: StreamJob, batch_df: DataFrame, batch_id: int
) -> Callable[..., Column]:
    """Upsert a micro-batch and return a function that builds a filter for the affected minutes.

    The filter matches rows from ``lookback_minutes`` before the batch's earliest minute onward.
    """
    batch_df, metrics = materialize_with_metrics(
        batch_df, earliest=F.min(to_micros("minute_start"))
    )
    job.sink(batch_df, batch_id)
    earliest = lit(metrics["earliest"]).cast("bigint")
    return lambda lookback_minutes=0: col("minute_start") >= from_micros(
        earliest - lookback_minutes * MINUTE
    )


def _sliding_moments(moments: DataFrame, minutes: int) -> DataFrame:
    """Compute each arm's sliding-window moments per page, for each minute with a view.

    The moments are ``n``, ``mean`` and ``scatter`` (the sum of squared deviations).
    """
    exploded = moments.withColumn("age", explode(lit(list(range(minutes)))))
    window_end = from_micros(
        to_micros("minute_start") + col("age").cast("bigint") * MINUTE
    )
    aggregates = []
    for arm, is_new in _ARMS.items():
        n, mean = (
            when(col("new_layout") == is_new, col(name)) for name in ("n", "mean")
        )
        window_mean = least(
            greatest(F.sum(n * mean) / F.sum(n), F.min(mean)), F.max(mean)
        )
        aggregates += [
            coalesce(F.sum(n), lit(0)).alias(f"n_{arm}"),
            window_mean.alias(f"mean_{arm}"),
            collect_list(when(n > 0, struct("n", "mean", "variance"))).alias(
                f"parts_{arm}"
            ),
        ]
    windows = exploded.groupBy("url", window_end.alias("minute_start")).agg(
        F.min("age").alias("age"), *aggregates
    )
    term_sql = "part.n * (part.variance + pow(part.mean - mean_{0}, 2))"
    sum_squares_sql = (
        "aggregate(parts_{0}, 0D, (total, part) -> total + " + term_sql + ")"
    )
    return windows.filter("age = 0").withColumns(
        {f"scatter_{arm}": expr(sum_squares_sql.format(arm)) for arm in _ARMS}
    )


def _running_moments(moments: DataFrame) -> DataFrame:
    """Compute each arm's cumulative ``n``, ``mean`` and squared standard ``error`` per minute."""

    def mask_by_arm(arm: str, value: Column) -> Column:
        return when(col("new_layout") == _ARMS[arm], value)

    # Centre the sums on each arm's first mean to keep the variances numerically stable.
    first_means = (
        min_by("mean", mask_by_arm(arm, col("minute_start"))).alias(arm)
        for arm in _ARMS
    )
    centres = {
        arm: mean or 0.0
        for arm, mean in moments.agg(*first_means).first().asDict().items()
    }
    sums = {}
    for arm, centre in centres.items():
        n, shift = col("n"), col("mean") - centre
        sums[f"n_{arm}"] = mask_by_arm(arm, n)
        sums[f"shift_{arm}"] = mask_by_arm(arm, n * shift)
        sums[f"square_{arm}"] = mask_by_arm(arm, n * (col("variance") + shift * shift))
    minute_sums = moments.groupBy("minute_start").agg(
        *(coalesce(F.sum(value), lit(0)).alias(name) for name, value in sums.items())
    )
    prefix_sums = {f"earlier_{name}": sum_before(name) for name in sums}
    cumulative = scan_in_order(minute_sums, [], ["minute_start"], **prefix_sums)
    cumulative = cumulative.withColumns(
        {name: expr(f"{name} + earlier_{name}") for name in sums}
    )

    for arm, centre in centres.items():
        n = col(f"n_{arm}")
        shift = col(f"shift_{arm}")
        sum_squares = col(f"square_{arm}") - try_divide(shift * shift, n)
        cumulative = cumulative.withColumn(f"mean_{arm}", centre + try_divide(shift, n))
        cumulative = cumulative.withColumn(
            f"error_{arm}", try_divide(sum_squares, n * (n - 1.0))
        )
    return cumulative


def _welch_test(arm_stats: DataFrame, level: float) -> DataFrame:
    squared_se = expr(
        "CASE WHEN error_new + error_old > 0 THEN error_new + error_old END"
    )
    statistic = expr("mean_new - mean_old") / sqrt(squared_se)
    dof = 1 / sum(
        try_divide((col(f"error_{arm}") / squared_se) ** 2, col(f"n_{arm}") - 1)
        for arm in _ARMS
    )
    results = arm_stats.select(
        "minute_start",
        *(f"{metric}_{arm}" for metric in ("n", "mean") for arm in _ARMS),
        statistic.alias("t_statistic"),
        dof.alias("freedom"),
        student_p_value(statistic, dof).alias("p_value"),
    )
    is_significant = coalesce(col("p_value") < level, lit(False))
    return zero_rounding_errors(results).withColumn("significant", is_significant)
