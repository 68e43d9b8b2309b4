"""Equi-joins whose left side may have hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from delaycast.functions.columns import all_of
from delaycast.plans.lineage import materialize, materialize_with_metrics
from delaycast.plans.sizing import (
    get_broadcast_limit,
    estimate_row_bytes,
    get_shuffle_partitions,
)


class LookupTable:
    """A reusable lookup table for joining to larger DataFrames.

    The table is materialized once and its size is estimated. It is broadcast if it fits within the
    broadcast limit, and otherwise joined with :func:`salted_join`. ``count`` is its row count.
    Every broadcast passes through the driver, so the limit is divided by the number of ``versions``
    of the table that an iterative job creates.
    """

    def __init__(
        self, table: DataFrame, *key: str, null_safe: bool = False, versions: int = 1
    ):
        size_bytes = F.sum(estimate_row_bytes(table))
        self.table, metrics = materialize_with_metrics(
            table, size=size_bytes, count=count("*")
        )
        self.count = metrics["count"]
        self.is_small = (metrics["size"] or 0) * versions <= get_broadcast_limit(
            table.sparkSession
        )
        self._key = key
        self._null_safe = null_safe

    def attach(self, df: DataFrame, how: str = "left", **aliases: str) -> DataFrame:
        """Join the lookup table to ``df``.

        ``aliases`` renames lookup columns, including join keys, for this join. ``how`` is
        ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        table = self.table.toDF(
            *(aliases.get(name, name) for name in self.table.columns)
        )
        key = [aliases.get(name, name) for name in self._key]
        if self.is_small:
            return join_on(df, broadcast(table), key, how, self._null_safe)
        if df.isStreaming:
            return join_on(df, table, key, how, self._null_safe)
        return salted_join(df, table, key, how, self._null_safe)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    *key: str,
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join a lookup table with few rows per key to a DataFrame that may be heavily skewed."""
    return LookupTable(table, *key, null_safe=null_safe).attach(df, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``left`` in proportion to its row count.

    A key is hot if it has more rows than the average shuffle partition, so there are fewer hot keys
    than partitions and they are safe to broadcast. Only their matching rows in ``right`` are
    replicated. Salts are hashed from row contents, which keeps task retries deterministic.
    """
    key_hash = xxhash64(*key)
    key_counts = left.groupBy(key_hash.alias("_key_hash")).count()
    rows_per_partition = key_counts.agg(
        F.sum("count")
    ).scalar() / get_shuffle_partitions(left.sparkSession)
    num_salts = ceil(col("count") / rows_per_partition).alias("_salts")
    hot_keys = broadcast(
        materialize(key_counts.select("_key_hash", num_salts).filter("_salts > 1"))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined_df = df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return joined_df.fillna({"_salts": 1}).drop("_key_hash")

    row_salt = pmod(xxhash64(*left.columns), "_salts")
    all_salts = explode(sequence(lit(0).cast("bigint"), col("_salts") - 1))
    salted_df = with_salt_count(left).withColumn("_salt", row_salt).drop("_salts")
    replicated_df = with_salt_count(right).withColumn("_salt", all_salts).drop("_salts")
    return join_on(salted_df, replicated_df, [*key, "_salt"], how, null_safe).drop(
        "_salt"
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns with matching names, preserving the left side's column order.

    With ``null_safe``, null join keys match each other.
    """
    aliases = {name: f"_right_{name}" for name in key}
    eq_op = "<=>" if null_safe else "="
    condition = all_of(
        expr(f"`{name}` {eq_op} `{alias}`") for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
