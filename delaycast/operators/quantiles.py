"""Exact order statistics, computed on value counts rather than on rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, try_divide, when

from delaycast.functions.columns import alias_columns
from delaycast.functions.numbers import ceil_fraction
from delaycast.operators.ordering import (
    count_before,
    scan_in_order,
    sum_after,
    sum_before,
)


def value_distribution(
    df: DataFrame, by: Sequence[str], value_col: str, **extra_aggs: Column
) -> DataFrame:
    """Build a cumulative frequency table with one row per group and distinct value.

    ``equal`` counts the group's rows with that value, ``smaller`` counts those with a lower value
    and ``total`` is the group size. ``smaller_values`` counts the distinct lower values, and
    ``mean`` is the group mean. ``extra_aggs`` are computed over the rows with that value.
    """
    counts_df = df.groupBy(*by, value_col).agg(
        count("*").alias("equal"), *alias_columns(extra_aggs)
    )
    value_sum = col("equal") * col(value_col)
    cumulative_df = scan_in_order(
        counts_df,
        by,
        [value_col],
        smaller=sum_before("equal"),
        smaller_values=count_before(),
        larger=sum_after("equal"),
        mass_below=sum_before(value_sum),
        mass_above=sum_after(value_sum),
    )
    return (
        cumulative_df.withColumn("total", expr("smaller + equal + larger"))
        .withColumn(
            "mean", (col("mass_below") + value_sum + col("mass_above")) / col("total")
        )
        .drop("larger", "mass_below", "mass_above")
    )


def central_moment(value_col: str, order: int) -> Column:
    """Aggregate a value distribution to a central moment, exactly 0 if all values are equal."""
    moment = F.sum(col("equal") * (col(value_col) - col("mean")) ** order) / F.sum(
        "equal"
    )
    return when(count("*") > 1, moment).otherwise(0.0)


def sample_variance(value_col: str) -> Column:
    """Aggregate a value distribution to its sample variance, or null for a single observation."""
    return try_divide(central_moment(value_col, 2) * F.sum("equal"), F.sum("equal") - 1)


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate a value distribution to the value at ascending rank ``ceil(probability * n)``."""
    reaches_rank = col("smaller") + col("equal") >= ceil_fraction("total", probability)
    return F.min(when(reaches_rank, col(value_col)))


def quartiles(value_col: str) -> dict[str, Column]:
    """Return the ``q1``, ``q2`` and ``q3`` aggregates for a value distribution."""
    return {f"q{quartile}": quantile(value_col, quartile / 4) for quartile in (1, 2, 3)}


def mean_rank() -> Column:
    """Return the 1-based rank of each value in a value distribution, averaging ties."""
    return col("smaller") + (col("equal") + 1) / 2


def tile(position: Column, total: Column, num_tiles: int) -> Column:
    """Map a 0-based position to its 1-based ``NTILE`` bucket. Larger buckets come first."""
    base_size = floor(total / num_tiles)
    num_large_tiles = total - base_size * num_tiles
    in_large_tile = position < num_large_tiles * (base_size + 1)
    index = when(in_large_tile, position / (base_size + 1)).otherwise(
        (position - num_large_tiles) / base_size
    )
    return (floor(index) + 1).cast("int")
