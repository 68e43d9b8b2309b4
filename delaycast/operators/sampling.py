"""Deterministic random splits and samples based on a hash of each row's id."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, when

from delaycast.functions.numbers import ceil_fraction, uniform_hash
from delaycast.operators.joins import LookupTable
from delaycast.operators.ordering import count_before, scan_in_order

_SAMPLING_BUCKETS = 1024


def is_sampled(fraction: float | Column, seed: int, *key: str) -> Column:
    """Return a predicate that selects a deterministic random ``fraction`` of the rows."""
    return uniform_hash(seed, *key) < fraction


def sample_strata(
    rows: DataFrame,
    stratum: str,
    key: str,
    fractions: Mapping[object, float],
    seed: int,
) -> DataFrame:
    """Sample each row with its stratum's probability. Strata without a fraction are dropped."""
    _validate_fractions(fractions)
    fraction = _value_for_stratum(
        stratum, {label: lit(f) for label, f in fractions.items()}
    )
    return rows.filter(is_sampled(fraction, seed, key))


def sample_strata_exactly(
    rows: DataFrame,
    stratum: str,
    key: str,
    fractions: Mapping[object, float],
    seed: int,
) -> DataFrame:
    """Sample exactly ``ceil(fraction * n)`` rows per stratum, taking the lowest hash values.

    A histogram of the hash values accepts or rejects nearly all rows. Only the boundary bucket,
    where a stratum reaches its sample size, needs to be sorted.
    """
    _validate_fractions(fractions)
    hashed_df = rows.withColumn("_draw", uniform_hash(seed, key))
    hashed_df = hashed_df.withColumn("_cell", floor(col("_draw") * _SAMPLING_BUCKETS))
    stratum_window = Window.partitionBy(stratum)
    size = F.sum("count").over(stratum_window)
    quota = _value_for_stratum(
        stratum, {label: ceil_fraction(size, f) for label, f in fractions.items()}
    )
    preceding_count = F.sum("count").over(stratum_window.orderBy("_cell")) - col(
        "count"
    )
    buckets_df = (
        hashed_df.groupBy(stratum, "_cell")
        .count()
        .withColumn("_room", quota - preceding_count)
        .filter("_room > 0")
        .select(stratum, "_cell", "_room", expr("_room >= count").alias("_whole"))
    )
    candidates_df = LookupTable(buckets_df, stratum, "_cell").attach(hashed_df, "inner")
    boundary_df = scan_in_order(
        candidates_df.filter("NOT _whole"),
        [stratum],
        ["_draw", key],
        _place=count_before(),
    )
    boundary_sample_df = boundary_df.filter("_place < _room").select(*rows.columns)
    return (
        candidates_df.filter("_whole")
        .select(*rows.columns)
        .unionByName(boundary_sample_df)
    )


def _validate_fractions(fractions: Mapping[object, float]) -> None:
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("give each stratum a fraction from 0 to 1")


def _value_for_stratum(stratum: str, values: Mapping[object, Column]) -> Column:
    return coalesce(
        *(when(col(stratum).eqNullSafe(label), v) for label, v in values.items())
    )
