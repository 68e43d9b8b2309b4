"""Summary statistics for numeric and categorical columns."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    covar_pop,
    covar_samp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from delaycast.functions.columns import alias_columns
from delaycast.functions.distributions import normal_density
from delaycast.functions.numbers import (
    finite_or_null,
    is_finite,
    stable_variance,
    integer_divide,
)
from delaycast.operators.aggregates import CustomAggregates, add_aggregates
from delaycast.operators.joins import LookupTable, join_on
from delaycast.operators.quantiles import (
    central_moment,
    value_distribution,
    quartiles,
    sample_variance,
)
from delaycast.operators.reshaping import (
    reindex_by_values,
    union_all,
    with_totals,
    zero_rounding_errors,
)

# Beyond this many bandwidths a kernel is below 1e-31 of its peak, so its contribution is negligible.
_KERNEL_CUTOFF = 12


def profile_columns(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per column with completeness counts, moments, exact quartiles, mode and norms.

    The statistics cover finite values only. ``weighted_mean`` uses only finite, positive weights.
    """
    valid_weight = when(finite_or_null(weight) > 0, col(weight)) if weight else lit(1.0)
    unpivoted = df.withColumn("weight", valid_weight).unpivot(
        "weight", list(columns), "field", "value"
    )
    kind = (
        when(is_finite("value"), "n")
        .when(isnull("value"), "null_count")
        .otherwise("non_finite")
    )
    classified = unpivoted.withColumns({"kind": kind, "value": finite_or_null("value")})
    stats_by_kind = (
        value_distribution(
            classified, ["field", "kind"], "value", weight=F.sum("weight")
        )
        .groupBy("field", "kind")
        .agg(
            F.sum("equal").alias("rows"),
            struct(*alias_columns(_profile_aggregates())).alias("figures"),
        )
    )
    count_cols = ["null_count", "non_finite", "n"]
    profiles = stats_by_kind.groupBy("field").agg(
        *(
            F.sum(when(col("kind") == name, col("rows"))).alias(name)
            for name in count_cols
        ),
        F.max(when(col("kind") == "n", col("figures"))).alias("figures"),
    )
    reindexed = reindex_by_values(
        profiles.select("field", *count_cols, "figures.*"), "field", columns
    )
    return reindexed.fillna(0, [*count_cols, "non_zero"])


def distribution_stats_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    other_col: str,
    extra: CustomAggregates | None = None,
) -> DataFrame:
    """Compute dispersion, skewness, kurtosis and trimmed mean of a finite-valued column per group.

    The result includes its covariance and correlation with ``other_col``. The trimmed mean
    excludes the lowest and highest 10% of values. ``extra`` adds custom aggregates.
    """
    frequency = col("equal")
    count_below = col("smaller")
    total = col("total")
    trim_count = integer_divide(total, lit(10))
    retained_count = greatest(
        least(count_below + frequency, total - trim_count)
        - greatest(count_below, trim_count),
        lit(0),
    )
    m2, m3, m4 = (central_moment(value_col, order) for order in (2, 3, 4))
    deviation = F.abs(col(value_col) - col("mean"))
    univariate_stats = (
        value_distribution(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency).alias("n"),
            sample_variance(value_col).alias("sample_variance"),
            try_divide(m3, m2**1.5).alias("skew"),
            (try_divide(m4, m2**2) - 3).alias("excess_kurtosis"),
            (F.sum(frequency * deviation) / F.sum(frequency)).alias(
                "mean_abs_deviation"
            ),
            (F.sum(retained_count * col(value_col)) / F.sum(retained_count)).alias(
                "trimmed_mean"
            ),
        )
    )
    stddev_product = sqrt(stable_variance(value_col)) * sqrt(stable_variance(other_col))
    bivariate_stats = df.groupBy(*group_cols).agg(
        covar_samp(value_col, other_col).alias("covariance"),
        try_divide(covar_pop(value_col, other_col), stddev_product).alias(
            "correlation"
        ),
    )
    stats = zero_rounding_errors(
        join_on(univariate_stats, bivariate_stats, group_cols, "inner", null_safe=True)
    )
    return add_aggregates(stats, df, group_cols, extra)


def box_plot_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str, iqr_factor: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count per group.

    Outliers lie more than ``iqr_factor`` interquartile ranges below Q1 or above Q3.
    """
    with_quartiles = with_totals(
        value_distribution(df.filter(is_finite(value_col)), group_cols, value_col),
        group_cols,
        **quartiles(value_col),
    )
    margin = iqr_factor * (col("q3") - col("q1"))
    is_inlier = col(value_col).between(col("q1") - margin, col("q3") + margin)
    return with_quartiles.groupBy(
        *group_cols, col("total").alias("n"), "q1", "q2", "q3"
    ).agg(
        F.min(when(is_inlier, col(value_col))).alias("low_whisker"),
        F.max(when(is_inlier, col(value_col))).alias("high_whisker"),
        F.sum(when(is_inlier, 0).otherwise(col("equal"))).alias("outliers"),
    )


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count each column's finite values in equal-width bins, including empty bins."""
    unpivoted = df.unpivot([], list(columns), "field", "value").filter(
        is_finite("value")
    )
    ranges = LookupTable(
        unpivoted.groupBy("field").agg(
            F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
        ),
        "field",
    )
    low = col("low")
    span = col("span")
    bin_index = col("bin_index")
    last_bin = when(span > 0, bins - 1).otherwise(0)
    assigned_bin = least(floor(try_divide(bins * (col("value") - low), span)), last_bin)
    counts = (
        ranges.attach(unpivoted)
        .groupBy("field", assigned_bin.cast("int").alias("bin_index"))
        .count()
    )
    edges = ranges.table.withColumn(
        "bin_index", explode(sequence(lit(0), last_bin))
    ).select(
        "field",
        "bin_index",
        (low + bin_index * span / bins).alias("low_edge"),
        (low + (bin_index + 1) * span / bins).alias("high_edge"),
    )
    return (
        zero_rounding_errors(edges)
        .join(counts, ["field", "bin_index"], "left")
        .fillna({"count": 0})
    )


def approx_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate percentiles using mergeable sketches, accurate to ``rank_error * n`` ranks."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        value_col, probabilities, math.ceil(2 / rank_error)
    ).alias("estimates")
    aggregated = (
        df.filter(is_finite(value_col))
        .groupBy(*group_cols)
        .agg(count("*").alias("n"), estimates)
    )
    return aggregated.select(
        *group_cols,
        "n",
        *(
            col("estimates")[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return exact counts of values whose share of a column's non-null rows exceeds ``support``."""
    items = df.unpivot([], list(columns), "field", "item").filter("item IS NOT NULL")
    counts = with_totals(
        items.groupBy("field", "item").count(), ["field"], total=F.sum("count")
    )
    return counts.filter(col("count") / col("total") > support).drop("total")


def kernel_density(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    grid_min: int,
    grid_max: int,
    bandwidth: float,
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` of the finite values at each integer grid ``point``.

    Each distinct value is exploded only to the grid points within the kernel cutoff.
    """
    counts = df.filter(is_finite(value_col)).groupBy(*group_cols, value_col).count()
    radius = _KERNEL_CUTOFF * bandwidth
    centre = col(value_col)
    nearby_points = sequence(
        greatest(floor(centre - radius), lit(grid_min)),
        least(ceil(centre + radius), lit(grid_max)),
    )
    contributions = (
        counts.filter(centre.between(grid_min - radius, grid_max + radius))
        .withColumn("point", explode(nearby_points.cast("array<int>")))
        .withColumn(
            "mass", col("count") * normal_density(col("point") - centre, bandwidth)
        )
    )
    grid = (
        counts.groupBy(*group_cols)
        .agg(F.sum("count").alias("n"), lit(0.0).alias("mass"))
        .withColumn("point", explode(sequence(lit(grid_min), lit(grid_max))))
    )
    density = (F.sum("mass") / F.max("n")).alias("density")
    return zero_rounding_errors(
        union_all([contributions, grid]).groupBy(*group_cols, "point").agg(density)
    )


def _profile_aggregates() -> dict[str, Column]:
    frequency = col("equal")
    value = col("value")
    weight = col("weight")
    return {
        "non_zero": F.sum(when(value != 0, frequency)),
        "mean": F.sum(frequency * value) / F.sum(frequency),
        "std_dev": sqrt(sample_variance("value")),
        "minimum": F.min(value),
        **quartiles("value"),
        "maximum": F.max(value),
        "mode": min_by(value, struct(-frequency, value)),
        "l1_norm": F.sum(frequency * F.abs(value)),
        "l2_norm": sqrt(F.sum(frequency * value * value)),
        "weighted_mean": F.sum(weight * value) / F.sum(weight),
    }
