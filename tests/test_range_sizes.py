"""Test that ordered scans scale their partition count with the input size."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, udf

from delaycast.operators import ordering
from delaycast.operators.temporal import as_of_join
from delaycast.plans.lineage import materialize
from delaycast.sources.tables import create_small_dataframe


@pytest.fixture
def range_sizes(monkeypatch):
    """Set the target range partition size to 100 rows and record the actual sizes."""
    sizes = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        sizes.extend(
            row["count"] for row in materialized_df.groupBy("_range").count().collect()
        )
        return materialized_df

    monkeypatch.setattr(ordering, "_RANGE_ROWS", 100)
    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    return sizes


def test_scan_bounds_partition_size_for_large_input(spark, range_sizes):
    result_df = ordering.scan_in_order(
        spark.range(3000), [], ["id"], before=ordering.count_before()
    )
    assert sorted(map(tuple, result_df.collect())) == [(n, n) for n in range(3000)]
    assert max(range_sizes) == result_df.rdd.glom().map(len).max() <= 200


def test_as_of_join_bounds_partition_size_for_hot_key(spark, range_sizes):
    probes_df = spark.range(1000).selectExpr(
        "id AS probe", "0 AS key", "10 * id + 3 AS time"
    )
    events_df = spark.range(1000).selectExpr(
        "id AS event", "0 AS key", "10 * id AS time"
    )
    matches_df = as_of_join(probes_df, events_df, ["key"], "time", "probe", "event")
    assert matches_df.filter(col("probe") == col("nearest")).count() == 1000
    assert max(range_sizes) <= 200


def test_as_of_join_bounds_partition_size_for_tied_timestamps(
    spark, range_sizes, monkeypatch
):
    partition_sizes = []

    def repartition_spy(*args):
        df = ordering.in_short_partitions(*args)
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return df

    monkeypatch.setattr(
        "delaycast.operators.temporal.in_short_partitions", repartition_spy
    )
    probes_df = create_small_dataframe(
        spark, [(0, ts, ts) for ts in (4, 5, 6)], "key int, time int, probe int"
    )
    events_df = spark.range(1000).selectExpr(
        "nullif(id div 2, 0) AS event", "0 AS key", "5 AS time"
    )
    matches = as_of_join(
        probes_df, events_df, ["key"], "time", "probe", "event"
    ).collect()
    assert sorted(map(tuple, matches)) == [
        (4, None, 1, 1),
        (5, 1, 1, 1),
        (6, 1, None, 1),
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) <= 200


def test_scan_summarizes_only_partition_boundary_groups(
    spark, range_sizes, monkeypatch
):
    rows_summarized = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda _: rows_summarized.add(1) or 1, "int")
    monkeypatch.setattr(
        ordering.Scan, "summary", lambda _, position: F.sum(counting_udf(position))
    )
    df = spark.range(1000).selectExpr("id", "nullif(id div 5, 0) AS key")
    result = ordering.scan_in_order(
        df, ["key"], ["id"], before=ordering.count_before()
    ).collect()
    assert sorted((row.id, row.before) for row in result) == [
        (n, n % 5) for n in range(1000)
    ]
    assert rows_summarized.value <= 2 * 5 * len(range_sizes)
