"""Compare generic operators with built-in windows, joins and brute-force results."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    desc,
    first,
    last,
    lit,
    repeat,
    row_number,
    spark_partition_id,
)

from delaycast.functions.numbers import ceil_fraction
from delaycast.operators import ordering
from delaycast.operators.aggregates import Aggregator, add_aggregates
from delaycast.operators.joins import LookupTable, join_on, salted_join
from delaycast.operators.matrices import summarize_tall_matrix
from delaycast.operators.temporal import as_of_join, summarize_ranges
from delaycast.operators.tiles import TILE_COLUMNS, tile_buckets
from delaycast.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of rows share a hot key and 10% have a null key."""
    rng = Random(1)
    keys = [0] * 300 + [None] * 60 + [rng.randrange(1, 80) for _ in range(240)]
    rows = [
        (i, key, rng.choice([None, None, rng.randrange(9)]))
        for i, key in enumerate(keys)
    ]
    return create_small_dataframe(spark, rows, "id bigint, key bigint, value bigint")


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("by", [["key"], []])
def test_scans_match_window_functions(skewed, as_if_large, by):
    window = Window.partitionBy(*by).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.withColumns(
        {
            "position": row_number().over(window) - 1,
            "earlier": coalesce(F.sum("value").over(preceding), lit(0)),
            "later": coalesce(F.sum("value").over(following), lit(0)),
            "last": last("value", ignorenulls=True).over(preceding),
            "next": first("value", ignorenulls=True).over(following),
        }
    )
    result_df = ordering.scan_in_order(
        skewed,
        by,
        ["id"],
        position=ordering.count_before(),
        earlier=ordering.sum_before("value"),
        later=ordering.sum_after("value"),
        last=ordering.last_before("value"),
        next=ordering.first_after("value"),
    )
    assert_same_rows(result_df, expected_df)


def test_row_numbers_are_consecutive_across_partitions(skewed, as_if_large):
    numbered_df = ordering.add_row_numbers(skewed, [desc("id")], "number")
    assert [(row.id, row.number) for row in numbered_df.collect()] == [
        (599 - n, n) for n in range(600)
    ]
    assert max_partition_size(numbered_df) < 150
    assert ordering.add_row_numbers(skewed.limit(0), ["id"], "number").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how, null_safe):
    right_df = create_small_dataframe(
        spark, [(0, "x"), (0, "y"), (None, "n"), (5, "z")], "key bigint, tag string"
    )
    salted_df = salted_join(skewed, right_df, ["key"], how, null_safe)
    assert_same_rows(salted_df, join_on(skewed, right_df, ["key"], how, null_safe))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    hot_key_df = skewed.filter("key = 0")
    right_df = spark.range(80).toDF("key")
    assert max_partition_size(hot_key_df.join(right_df, "key")) == 300
    assert max_partition_size(salted_join(hot_key_df, right_df, ["key"], "inner")) < 150


def test_lookup_is_broadcast_only_within_size_limit(spark):
    def create_lookup_df(num_rows):
        return spark.range(num_rows).select(
            "id", array(repeat(lit("x"), 2**20)).alias("texts")
        )

    assert LookupTable(create_lookup_df(60), "id").is_small
    assert not LookupTable(create_lookup_df(70), "id").is_small


@pytest.mark.parametrize(
    ("options", "previous", "following", "nearest"),
    [
        ({}, [1, 3, 7], [1, 6, None], [1, 6, 7]),
        ({"tolerance": 1}, [1, None, None], [1, 6, None], [1, 6, None]),
        ({"allow_exact": False}, [None, 3, 7], [2, 6, None], [2, 6, 7]),
    ],
)
def test_as_of_join_finds_expected_matches(
    spark, as_if_large, options, previous, following, nearest
):
    probes_df = create_small_dataframe(
        spark, [(0, ts, ts) for ts in (1, 5, 10)], "key int, at int, probe int"
    )
    events_df = create_small_dataframe(
        spark, [(0, ts, ts) for ts in (1, 2, 3, 6, 7)], "key int, at int, event int"
    )
    matches_df = as_of_join(
        probes_df, events_df, ["key"], "at", "probe", "event", **options
    )
    assert sorted(map(tuple, matches_df.collect())) == list(
        zip((1, 5, 10), previous, following, nearest)
    )


@pytest.mark.parametrize("width", [0, 7])
def test_range_summaries_match_brute_force(spark, width):
    times = sorted(Random(2).choices(range(-30, 30), k=40))
    events_df = create_small_dataframe(
        spark, [(0, ts) for ts in times], "key int, at bigint"
    )
    starts_df = spark.range(-40, 40).selectExpr("0 AS key", "id AS at")
    summaries = collect_rows(
        summarize_ranges(starts_df, events_df, ["key"], "at", width)
    )
    assert len(summaries) == 80
    for row in summaries:
        times_in_range = [ts for ts in times if row["at"] <= ts <= row["at"] + width]
        assert [row["events"], row["first"], row["second"]] == [
            len(times_in_range),
            *times_in_range,
            None,
            None,
        ][:3]


def test_tiled_self_join_yields_each_pair_once(skewed):
    low_df, high_df = tile_buckets(
        skewed.dropna(subset="key").selectExpr("id", "key AS bucket"), 20
    )
    joined_df = low_df.toDF(
        *("a" if name == "id" else name for name in low_df.columns)
    ).join(high_df, list(TILE_COLUMNS))
    pairs_df = joined_df.filter("low_part < high_part OR a < id").selectExpr(
        "least(a, id)", "greatest(a, id)"
    )
    sizes = skewed.dropna(subset="key").groupBy("key").count().collect()
    assert (
        pairs_df.count()
        == pairs_df.distinct().count()
        == sum(math.comb(size, 2) for _, size in sizes)
    )
    assert low_df.groupBy(*TILE_COLUMNS).count().agg(F.max("count")).first()[0] < 40


def test_python_aggregator_matches_built_in(skewed, as_if_large):
    mean = Aggregator(
        lambda batch: [batch["id"].sum(), len(batch)], lambda sums: sums[0] / sums[1]
    )
    groups_df = skewed.select("key").distinct()
    assert_same_rows(
        add_aggregates(groups_df, skewed, ["key"], {"mean": mean, "top": F.max("id")}),
        skewed.groupBy("key").agg(avg("id").alias("mean"), F.max("id").alias("top")),
    )


def test_tall_matrix_summary_merges_many_partitions_accurately(spark):
    matrix = np.random.default_rng(3).normal(1e7, 1, (700, 3))
    df = create_small_dataframe(
        spark, [(row,) for row in matrix.tolist()], "vector array<double>"
    )
    summary = summarize_tall_matrix(df.repartition(70), "vector", 3)
    assert summary.rows == 700
    assert np.allclose(summary.covariance(), np.cov(matrix.T), atol=1e-7)


def test_ceil_fraction_rounds_up_exactly(spark):
    result_df = spark.range(1).select(
        *(ceil_fraction(lit(n), 0.07) for n in (0, 100, 101, 10**18))
    )
    assert tuple(result_df.first()) == (0, 7, 8, 7 * 10**16)
