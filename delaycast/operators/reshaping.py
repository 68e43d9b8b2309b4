"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, struct

from delaycast.functions.columns import alias_columns
from delaycast.functions.numbers import snap_to_zero
from delaycast.operators.joins import lookup_join
from delaycast.plans.lineage import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def reindex_by_values(
    df: DataFrame, key_col: str, values: Sequence[object]
) -> DataFrame:
    """Return the rows whose key is in ``values``, adding a null-filled row for each missing key."""
    single_row_df = df.sparkSession.range(0, 1, 1, 1)
    return single_row_df.select(explode(lit(list(values))).alias(key_col)).join(
        df, key_col, "left"
    )


def with_totals(df: DataFrame, by: Sequence[str] = (), **totals: Column) -> DataFrame:
    """Add per-group or global aggregates to every row without moving a whole group to one task."""
    df = materialize(df)
    if by:
        return lookup_join(
            df, df.groupBy(*by).agg(*alias_columns(totals)), *by, null_safe=True
        )
    global_totals = df.agg(struct(*alias_columns(totals))).scalar()
    return df.withColumn("_totals", global_totals).select(*df.columns, "_totals.*")


def zero_rounding_errors(df: DataFrame) -> DataFrame:
    """Replace values within rounding error of zero with exactly 0 in all double columns."""
    return df.withColumns(
        {name: snap_to_zero(name) for name, dtype in df.dtypes if dtype == "double"}
    )
