"""Chi-square, ANOVA and Kolmogorov-Smirnov tests implemented as DataFrame aggregations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from delaycast.functions.distributions import chi_square_p_value, normal_cdf
from delaycast.functions.numbers import stable_mean, stable_variance
from delaycast.operators.quantiles import value_distribution, sample_variance
from delaycast.operators.reshaping import reindex_by_values, with_totals

# Critical value of the Kolmogorov-Smirnov statistic times sqrt(n) at the 5% significance level.
_KS_CRITICAL = 1.358


def independence_tests(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Run Pearson's chi-square independence test of each column against a low-cardinality label.

    Empty contingency table cells are never materialized: their expected counts are implied by
    the class total minus the expected counts of the non-empty cells.
    """
    contingency_table = (
        df.unpivot(label_col, list(columns), "test_name", "value")
        .groupBy("test_name", "value", label_col)
        .count()
    )
    value_window = Window.partitionBy("test_name", "value")
    class_stats = (
        contingency_table.withColumn("value_rows", F.sum("count").over(value_window))
        .withColumn("is_first", row_number().over(value_window.orderBy(label_col)) == 1)
        .groupBy("test_name", label_col)
        .agg(
            F.sum("count").alias("class_rows"),
            F.sum(col("count") ** 2 / col("value_rows")).alias("concentration"),
            count_if("is_first").alias("new_values"),
        )
    )
    results = class_stats.groupBy("test_name").agg(
        expr("sum(class_rows) * (sum(concentration / class_rows) - 1)").alias(
            "statistic"
        ),
        expr("(sum(new_values) - 1) * (count(*) - 1)").alias("freedom"),
    )
    return _with_p_value(reindex_by_values(results, "test_name", columns).fillna(0))


def goodness_of_fit(
    df: DataFrame, value: Column, weights: Mapping[object, float]
) -> DataFrame:
    """Run Pearson's chi-square test that the given categories occur in proportion to ``weights``."""
    counts = df.agg(
        array(*(count_if(value == category) for category in weights)).alias("counts")
    )
    observed = [col("counts")[index] for index in range(len(weights))]
    scale = sum(observed) / sum(weights.values())
    terms = (
        try_divide((count - weight * scale) ** 2, weight * scale)
        for count, weight in zip(observed, weights.values())
    )
    dof = lit(len(weights) - 1).cast("bigint")
    return _with_p_value(
        counts.select(sum(terms).alias("statistic"), dof.alias("freedom"))
    )


def one_way_anova(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute each feature's ``sample_variance`` and one-way ``f_statistic`` across classes."""
    class_stats = (
        df.unpivot(label_col, list(columns), "feature", "value")
        .groupBy("feature", label_col)
        .agg(
            F.count("*").alias("n"),
            stable_mean("value").alias("mean"),
            stable_variance("value").alias("variance"),
        )
    )
    n = col("n")
    mean = col("mean")
    feature_window = Window.partitionBy("feature")
    grand_mean = F.sum(n * mean).over(feature_window) / F.sum(n).over(feature_window)
    raw_ss_between = F.sum(n * (mean - col("overall")) ** 2)
    ss_between = when(F.min(mean) < F.max(mean), raw_ss_between).otherwise(0.0)
    ss_within = F.sum(n * col("variance"))
    total = F.sum(n)
    num_groups = F.count("*")
    return (
        class_stats.withColumn("overall", grand_mean)
        .groupBy("feature")
        .agg(
            try_divide(ss_between + ss_within, total - 1).alias("sample_variance"),
            try_divide(
                ss_between * (total - num_groups), ss_within * (num_groups - 1)
            ).alias("f_statistic"),
        )
    )


def normality_tests(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Run a Kolmogorov-Smirnov normality test on each group's standardized values.

    Groups with a single distinct value are excluded. ``rejected`` is true if normality is
    rejected at the 5% significance level.
    """
    distribution = with_totals(
        value_distribution(df, group_cols, value_col),
        group_cols,
        spread=sqrt(sample_variance(value_col)),
    )
    expected_cdf = normal_cdf((col(value_col) - col("mean")) / col("spread"))
    cdf_distance = expr(
        "greatest(expected - smaller / total, (smaller + equal) / total - expected)"
    )
    return (
        distribution.filter("spread > 0")
        .withColumn("expected", expected_cdf)
        .groupBy(*group_cols)
        .agg(F.sum("equal").alias("n"), F.max(cdf_distance).alias("statistic"))
        .withColumn("rejected", col("statistic") > _KS_CRITICAL / sqrt("n"))
    )


def _with_p_value(results: DataFrame) -> DataFrame:
    statistic = when(col("freedom") > 0, greatest("statistic", lit(0.0))).otherwise(0.0)
    return results.withColumn("statistic", statistic).withColumn(
        "p_value", chi_square_p_value("statistic", "freedom")
    )
