"""As-of joins and time range aggregations that avoid enumerating row pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from delaycast.functions.columns import all_not_null
from delaycast.functions.numbers import integer_divide
from delaycast.operators.ordering import (
    find_hot_keys,
    first_after,
    in_short_partitions,
    last_before,
    scan_in_order,
)

# Wider time bins replicate fewer events to the previous bin, but produce larger groups.
_RANGES_PER_CELL = 8


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    at: str,
    probe_id: str,
    event_id: str,
    tolerance: float | None = None,
    allow_exact: bool = True,
    ties_by_id: bool = False,
) -> DataFrame:
    """Find each probe's ``previous``, ``next`` and ``nearest`` event with the same ``by`` key.

    ``at`` is a numeric time column in both inputs. The three output columns hold event ids: the
    smallest among simultaneous events, or null if no event is within ``tolerance``. On a distance
    tie, ``nearest`` is the previous event, or the one with the smaller id if ``ties_by_id`` is set.

    Probes and events are unioned into one timeline per key and sorted in a single task. Only hot
    keys incur the extra shuffles of a distributed scan.
    """
    timeline_df = probes.select(
        *by, at, probe_id, lit(True).alias("_is_probe")
    ).unionByName(
        events.filter(all_not_null(*by, at)).select(
            *by, at, col(event_id).alias("_event"), lit(False).alias("_is_probe")
        ),
        allowMissingColumns=True,
    )
    row_count = probes.count() + events.count()
    is_hot, hot_count = find_hot_keys(timeline_df, row_count, *by)
    regular_df = timeline_df.filter(~is_hot)
    hot_df = timeline_df.filter(is_hot)
    matches_df = _match_by_sort(
        regular_df, row_count - hot_count, by, at, probe_id, allow_exact
    )
    matches_df = matches_df.union(
        _match_by_scan(hot_df, hot_count, by, at, probe_id, allow_exact)
    )
    # An exact time match counts as both the previous and the next event.
    next_event = when(col("behind.time") == col(at), col("behind")).otherwise(
        col("ahead")
    )
    matches_df = matches_df.withColumn("ahead", next_event)

    def time_gap(side: str) -> Column:
        return F.abs(col(f"{side}.time") - col(at))

    def match_id(side: str) -> Column:
        is_match = (
            time_gap(side).isNotNull()
            if tolerance is None
            else time_gap(side) <= tolerance
        )
        return when(is_match, col(f"{side}.id"))

    next_is_closer = isnull("behind") | (time_gap("ahead") < time_gap("behind"))
    if ties_by_id:
        next_is_closer |= (time_gap("ahead") == time_gap("behind")) & expr(
            "ahead.id < behind.id"
        )
    return matches_df.select(
        probe_id,
        match_id("behind").alias("previous"),
        match_id("ahead").alias("next"),
        when(next_is_closer, match_id("ahead"))
        .otherwise(match_id("behind"))
        .alias("nearest"),
    )


def summarize_ranges(
    starts: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    at: str,
    width: int,
    *,
    alike: Sequence[str] = (),
    keep: Sequence[str] = (),
    row_estimate: int | None = None,
) -> DataFrame:
    """For each distinct start, aggregate the events in ``[at, at + width]`` with the same ``by``.

    ``at`` is an integer time column in both inputs. The result contains the start's ``by`` and
    ``at``, the number of ``events``, and the ``first`` and ``second`` event times, which are equal
    if several events tie for first. Any ``alike`` columns are also included, along with
    ``alike_events``: the number of events that match the start on those columns, or null if the
    start has a null in any of them.

    If ``keep`` is given, starts are not deduplicated and those columns are passed through, which
    avoids joining the result back. Remove skewed starts first with :func:`split_skewed_ranges`.

    Time is divided into bins several ranges wide. Each bin is sorted together with all events its
    ranges can cover, so a count is the difference of two running sums. The combined size of both
    inputs determines the number of tasks; they are counted unless ``row_estimate`` is given.
    """
    if row_estimate is None:
        row_estimate = starts.count() + events.count()
    columns = [*by, *alike, at]
    bin_keys = [*by, "_cell"]
    time = col(at).cast("bigint")
    time_bin = _cell(time, width)
    probes_df = starts.filter(all_not_null(*by, at)).select(*columns, *keep)
    probes_df = (probes_df if keep else probes_df.distinct()).withColumn(
        "_cell", time_bin
    )
    event_bins = explode(array_distinct(array(time_bin, _cell(time - width, width))))
    binned_df = events.filter(all_not_null(*by, at)).select(
        *columns, event_bins.alias("_cell")
    )
    # Pre-aggregating simultaneous events adds a shuffle, so it is only worthwhile for hot bins.
    is_hot, _ = find_hot_keys(binned_df, row_estimate, *bin_keys)
    hot_df = (
        binned_df.filter(is_hot)
        .groupBy(binned_df.columns)
        .agg(count("*").alias("_events"))
    )
    regular_df = binned_df.filter(~is_hot).withColumn("_events", lit(1))
    timeline_df = probes_df.withColumn("_events", lit(0)).unionByName(
        regular_df.unionByName(hot_df), allowMissingColumns=True
    )

    def agg_from(offset: int, agg_expr: Column, *extra_keys: str) -> Column:
        """Aggregate the rows at least ``offset`` later. The expanding frame runs in linear time."""
        desc_window = Window.partitionBy(*bin_keys, *extra_keys).orderBy(desc("_time"))
        return agg_expr.over(
            desc_window.rangeBetween(Window.unboundedPreceding, -offset)
        )

    def count_within(span: int, *extra_keys: str) -> Column:
        from_start, after_end = (
            agg_from(offset, F.sum("_events"), *extra_keys) for offset in (0, span + 1)
        )
        return from_start - coalesce(after_end, lit(0))

    def earliest_time(name: str, offset: int = 0) -> Column:
        return agg_from(offset, F.min(when(col("_events") > 0, col(name))))

    def in_range_or_null(name: str) -> Column:
        return when(col(name) <= time + width, col(name)).alias(name)

    result_df = in_short_partitions(timeline_df, row_estimate, *bin_keys)
    count_cols = ["events"]
    result_df = result_df.withColumn("_time", time)
    if alike:
        matching_count = when(all_not_null(*alike), count_within(width, *alike))
        result_df = result_df.withColumn("alike_events", matching_count)
        count_cols.append("alike_events")
    next_time = when(count_within(0) > 1, col(at)).otherwise(
        earliest_time(at, offset=1)
    )
    metrics = {
        "events": count_within(width),
        "first": earliest_time(at),
        "_following": next_time,
    }
    return (
        result_df.withColumns(metrics)
        .withColumn("second", earliest_time("_following"))
        .filter("_events = 0")
        .select(
            *columns,
            *keep,
            *count_cols,
            in_range_or_null("first"),
            in_range_or_null("second"),
        )
    )


def split_skewed_ranges(
    starts: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    at: str,
    width: int,
    row_estimate: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the non-skewed starts, the skewed starts and the skewed starts' candidate events.

    The non-skewed starts are safe to pass to :func:`summarize_ranges` with ``keep``. The candidates
    are all events that may fall in a skewed start's range. ``row_estimate`` counts only starts.
    """
    time = col(at).cast("bigint")
    binned_df = starts.withColumn("_cell", _cell(time, width))
    is_hot, _ = find_hot_keys(binned_df, row_estimate, *by, "_cell")
    candidates_df = (
        events.withColumn("_cell", _cell(time, width))
        .withColumn("_in_crowd", is_hot)
        .withColumn("_cell", _cell(time - width, width))
        .filter(col("_in_crowd") | is_hot)
    )
    regular_df, hot_df = (
        binned_df.filter(cond).drop("_cell") for cond in (~is_hot, is_hot)
    )
    return regular_df, hot_df, candidates_df.select(events.columns)


def _match_by_sort(
    df: DataFrame,
    row_count: int,
    by: Sequence[str],
    at: str,
    probe_id: str,
    allow_exact: bool,
) -> DataFrame:
    """Find each probe's previous (``behind``) and strictly later (``ahead``) event, per key."""
    window = Window.partitionBy(*by)
    events_first = window.orderBy(at, "_is_probe", asc_nulls_last("_event"))
    # Excluding exact matches requires a second sort, so use twice as many tasks.
    windows = [events_first] + (
        [] if allow_exact else [window.orderBy(at, desc("_is_probe"))]
    )
    is_first_at_time = ~lag(at).over(events_first).eqNullSafe(col(at))
    return (
        in_short_partitions(df, len(windows) * row_count, *by)
        .withColumn("_mark", when(is_first_at_time & ~col("_is_probe"), _mark(at)))
        .withColumn("ahead", expr("lead(_mark) IGNORE NULLS").over(windows[0]))
        .withColumn("behind", expr("lag(_mark) IGNORE NULLS").over(windows[-1]))
        .filter("_is_probe")
        .select(probe_id, at, "behind", "ahead")
    )


def _match_by_scan(
    df: DataFrame,
    row_count: int,
    by: Sequence[str],
    at: str,
    probe_id: str,
    allow_exact: bool,
) -> DataFrame:
    """Compute the same matches as :func:`_match_by_sort`, for any number of rows per key.

    Each event sorts just before the probes with the same time. If exact matches are excluded, a
    copy also sorts just after them, so a single sort order works for both directions.
    """
    sides = [-1] if allow_exact else [-1, 1]
    events_df = df.filter(~col("_is_probe")).select(*by, at, "_event")
    markers_df = (
        in_short_partitions(events_df, row_count, "_event")
        .groupBy(*by, at)
        .agg(F.min("_event").alias("_event"))
        .withColumn("_side", explode(lit(sides)))
    )
    probes_df = df.filter("_is_probe").select(*by, at, probe_id, lit(0).alias("_side"))
    scanned_df = scan_in_order(
        probes_df.unionByName(markers_df, allowMissingColumns=True),
        by,
        [at, "_side", probe_id],
        row_estimate=len(sides) * row_count,
        behind=last_before(when(col("_side") == sides[-1], _mark(at))),
        ahead=first_after(when(col("_side") == sides[0], _mark(at))),
    )
    return scanned_df.filter("_side = 0").select(probe_id, at, "behind", "ahead")


def _mark(at: str) -> Column:
    return struct(col(at).alias("time"), col("_event").alias("id"))


def _cell(time: Column, width: int) -> Column:
    return integer_divide(time, lit(_RANGES_PER_CELL * (width + 1)))
