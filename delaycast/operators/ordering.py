"""Running totals, previous/next values and row numbers over ordered groups of any size.

A window function processes each group in a single task. To avoid skew, this module instead
range-partitions the rows into roughly equal partitions, regardless of group boundaries. Windows
run within each partition, and a group that spans several partitions is combined using one
partial aggregate row per partition.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from delaycast.functions.columns import ColumnOrName, any_of, as_column
from delaycast.operators.joins import join_on
from delaycast.plans.lineage import materialize

# Target number of rows that each window task sorts.
_RANGE_ROWS = 250_000
# A key is hot if its row count exceeds this fraction of the target.
_HOT_KEY_FRACTION = 1 / 4
# Average size of the hash buckets used to count keys, as a fraction of the hot key threshold.
_BUCKET_FRACTION = 1 / 16


@dataclass(frozen=True, eq=False)
class Scan:
    """A running aggregate over the rows strictly before or after each row in its group."""

    value: Column
    adds: bool
    looks_ahead: bool

    def summary(self, position: Column) -> Column:
        """Return the partial aggregate that one partition contributes to the others."""
        if self.adds:
            return F.sum(self.value)
        nearest_by = min_by if self.looks_ahead else max_by
        return nearest_by(self.value, when(self.value.isNotNull(), position))

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the scan as a window function. The expanding frame runs in linear time."""
        direction = desc if self.looks_ahead else asc
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (F.sum(value) if self.adds else last(value, ignorenulls=True)).over(
            window
        )

    def merge(self, local_result: Column, carry_over: Column) -> Column:
        """Combine the partition-local result with that of the group's other partitions."""
        if self.adds:
            return coalesce(local_result, lit(0)) + coalesce(carry_over, lit(0))
        return coalesce(local_result, carry_over)


def sum_before(value: ColumnOrName) -> Scan:
    """Build a scan that sums all preceding rows, or returns 0 if there are none."""
    return Scan(as_column(value), adds=True, looks_ahead=False)


def sum_after(value: ColumnOrName) -> Scan:
    """Build a scan that sums all following rows, or returns 0 if there are none."""
    return Scan(as_column(value), adds=True, looks_ahead=True)


def count_before() -> Scan:
    """Build a scan that counts preceding rows, giving each row's 0-based index in its group."""
    return sum_before(lit(1))


def last_before(value: ColumnOrName) -> Scan:
    """Build a scan that returns the last non-null value in the preceding rows."""
    return Scan(as_column(value), adds=False, looks_ahead=False)


def first_after(value: ColumnOrName) -> Scan:
    """Build a scan that returns the first non-null value in the following rows."""
    return Scan(as_column(value), adds=False, looks_ahead=True)


def scan_in_order(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *,
    row_estimate: int | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed over each ``by`` group sorted ascending by ``order_by``.

    The sort key must be unique within a group. Null keys form their own group. The number of
    partitions grows with the input so that their size stays bounded. The input is counted unless
    ``row_estimate`` is given.
    """
    min_ranges = math.ceil(
        (df.count() if row_estimate is None else row_estimate) / _RANGE_ROWS
    )
    range_args = (
        [max(min_ranges, df.sparkSession.sparkContext.defaultParallelism)]
        if min_ranges > 1
        else []
    )
    ranged_df = df.repartitionByRange(*range_args, *by, *order_by)
    ranged_df = ranged_df.withColumn("_range", spark_partition_id())
    has_groups = bool(by)
    if not has_groups:
        by, ranged_df = ["_everything"], ranged_df.withColumn("_everything", lit(True))
    # Range bounds are sampled, so materialize to give every consumer below the same partitions.
    ranged_df = materialize(ranged_df)
    range_keys = ["_range", *by]

    # Only a partition's first and last groups can cross its bounds: at most two rows per partition.
    boundary_df = ranged_df
    if has_groups:
        bounds = array(F.min(struct(*by)), F.max(struct(*by))).alias("_ends")
        bounds_df = (
            ranged_df.groupBy("_range").agg(bounds).select("_range", inline("_ends"))
        )
        boundary_df = join_on(
            ranged_df, broadcast(bounds_df), range_keys, "left_semi", null_safe=True
        )
    partials_df = boundary_df.groupBy(*range_keys).agg(
        *(
            scan.summary(struct(*order_by)).alias(f"_{name}")
            for name, scan in scans.items()
        )
    )
    carry_over_df = partials_df.withColumns(
        {
            f"_{name}": scan.over(col(f"_{name}"), by, ["_range"])
            for name, scan in scans.items()
        }
    ).filter(any_of(isnotnull(f"_{name}") for name in scans))

    joined_df = join_on(
        ranged_df, broadcast(carry_over_df), range_keys, "left", null_safe=True
    )
    if range_args:
        # Otherwise the window shuffle would put several ranges in the same task.
        joined_df = joined_df.repartitionById(*range_args, "_range")
    scan_columns = (
        scan.merge(scan.over(scan.value, range_keys, order_by), col(f"_{name}")).alias(
            name
        )
        for name, scan in scans.items()
    )
    return joined_df.select(*df.columns, *scan_columns)


def in_short_partitions(df: DataFrame, row_estimate: int, *key: str) -> DataFrame:
    """Hash-partition by key into partitions small enough for one task to buffer or sort."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(row_estimate / _RANGE_ROWS), parallelism), *key)


def find_hot_keys(df: DataFrame, row_estimate: int, *key: str) -> tuple[Column, int]:
    """Return a predicate that matches hot keys, and the number of rows it matches.

    Keys are counted by hash bucket to keep memory and shuffle costs low at any cardinality, so
    the few keys that collide with a hot key also match. The predicate lists at most four buckets
    per task. If it lists none, Spark prunes the hot key branch from the plan.
    """
    threshold = _RANGE_ROWS * _HOT_KEY_FRACTION
    num_buckets = max(math.ceil(row_estimate / (threshold * _BUCKET_FRACTION)), 1)
    bucket = pmod(xxhash64(*key or [lit(0)]), lit(num_buckets))
    hot_bucket_counts = dict(
        df.groupBy(bucket).count().filter(col("count") > threshold).collect()
    )
    return bucket.isin(list(hot_bucket_counts)), sum(hot_bucket_counts.values())


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Sort globally and add consecutive 0-based row numbers, using one shuffle.

    Each output partition holds a sorted, contiguous range of row numbers.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )
    starts = itertools.accumulate((size for _, size, _ in stats), initial=0)
    offsets = {
        index: start - min_id for (index, _, min_id), start in zip(stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return sorted_df.select(
        *df.columns, expr(f"_serial + array({offsets_sql})[_range]").alias(name)
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark limits each input partition to ``k`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
