"""Univariate selection of numeric features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from delaycast.operators.reshaping import reindex_by_values, with_totals
from delaycast.plans.lineage import materialize
from delaycast.stats.significance import one_way_anova


def screen_features(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    max_categories: int = 10,
    min_variance: float = 8.0,
    top_k: int = 1,
) -> DataFrame:
    """Return per-feature statistics with ``categorical``, ``varies`` and ``selected`` flags.

    The ``top_k`` features with the highest ANOVA F-statistic across the label's classes are
    selected. Ties go to the feature listed first in ``columns``.
    """
    df = materialize(df.select(label, *columns))
    distinct_values = df.unpivot([], list(columns), "feature", "value").distinct()
    cardinality = distinct_values.groupBy("feature").agg(
        count("*").alias("distinct_values")
    )
    stats = reindex_by_values(
        cardinality.join(one_way_anova(df, columns, label), "feature"),
        "feature",
        columns,
    )
    position = array_position(lit(list(columns)), col("feature"))
    sort_key = when(
        isnotnull("f_statistic"), struct(-col("f_statistic"), position, "feature")
    )
    top_features = F.slice(sort_array(collect_list(sort_key)), 1, top_k).feature
    return with_totals(stats.fillna({"distinct_values": 0}), best=top_features).select(
        "feature",
        "distinct_values",
        (col("distinct_values") <= max_categories).alias("categorical"),
        "sample_variance",
        coalesce(col("sample_variance") > min_variance, lit(False)).alias("varies"),
        "f_statistic",
        array_contains("best", col("feature")).alias("selected"),
    )
