"""Tests for onward connections: brute-force equivalence, shuffle count and skew handling."""

from datetime import datetime, timedelta
from random import Random

import pytest

from delaycast.operators import ordering
from delaycast.operators.temporal import split_skewed_ranges, summarize_ranges
from delaycast.reports.network import count_onward_connections
from delaycast.sources.tables import create_small_dataframe

EPOCH = datetime(1970, 1, 1)
SCHEMA = """
    flight_id bigint, carrier string, origin string, dest string, sched_dep timestamp_ntz,
    sched_arr timestamp_ntz, cancelled boolean"""


@pytest.fixture(scope="module")
def timetable():
    """Generate flights around the Unix epoch with nulls, duplicates, round trips and time skew."""
    random = Random(3)

    def maybe_null(value):
        return None if random.random() < 0.08 else value

    def make_flight(flight_id, airports, time_slots):
        codes = [random.choice("XY"), *random.choices(airports, k=2)]
        times = [
            EPOCH + timedelta(minutes=15 * n) for n in random.choices(time_slots, k=2)
        ]
        return (flight_id, *map(maybe_null, [*codes, *times, random.random() < 0.1]))

    rows = [make_flight(n, "ABC", range(-250, 250)) for n in range(500)]
    rows += [make_flight(n, "A", range(140, 150)) for n in range(500, 800)]
    return rows + rows[::9]


def brute_force_connections(rows):
    operated_flights = {row[:-1] for row in rows if not row[-1]}
    for flight_id, carrier, _, dest, _, arrival in operated_flights:
        if dest is None or arrival is None:
            continue
        connections = [
            (onward_carrier, departure)
            for onward_id, onward_carrier, origin, _, departure, _ in operated_flights
            if onward_id != flight_id and origin == dest and departure
            if timedelta(minutes=45) <= departure - arrival <= timedelta(minutes=180)
        ]
        same_carrier_count = sum(
            carrier is not None and onward_carrier == carrier
            for onward_carrier, _ in connections
        )
        yield flight_id, len(connections), same_carrier_count, min(
            (departure for _, departure in connections), default=None
        )


@pytest.mark.parametrize("task_rows", [100, 250_000])
def test_connections_match_brute_force(
    spark, as_if_large, monkeypatch, timetable, task_rows
):
    monkeypatch.setattr(ordering, "_RANGE_ROWS", task_rows)
    actual = count_onward_connections(
        create_small_dataframe(spark, timetable, SCHEMA)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(brute_force_connections(timetable))


def test_empty_input_returns_no_connections(spark):
    assert (
        count_onward_connections(create_small_dataframe(spark, [], SCHEMA)).collect()
        == []
    )


def test_plan_has_one_shuffle_and_no_join(spark, as_if_large, timetable, capsys):
    count_onward_connections(create_small_dataframe(spark, timetable, SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_skewed_timestamp_is_not_sorted_in_single_task(spark, as_if_large, monkeypatch):
    partition_sizes = []

    def partition_spy(*args):
        df = ordering.in_short_partitions(*args)
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return df

    monkeypatch.setattr(ordering, "_RANGE_ROWS", 100)
    monkeypatch.setattr(
        "delaycast.operators.temporal.in_short_partitions", partition_spy
    )
    arrival = datetime(2024, 1, 1, 9)
    departure = datetime(2024, 1, 1, 10)
    rows = [(n, "X", "A", "A", departure, arrival, False) for n in range(400)]
    result_df = count_onward_connections(create_small_dataframe(spark, rows, SCHEMA))
    assert sorted(map(tuple, result_df.collect())) == [
        (n, 399, 399, departure) for n in range(400)
    ]
    assert max(partition_sizes) <= 2 and result_df.rdd.glom().map(len).max() <= 200


def test_splits_skewed_ranges_with_their_matching_events(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_RANGE_ROWS", 100)
    events_df = spark.range(1000).selectExpr("0 AS key", "id AS at")
    starts_df = events_df.union(spark.range(100).selectExpr("0", "31"))
    unskewed_df, skewed_df, in_range_events_df = split_skewed_ranges(
        starts_df, events_df, ["key"], "at", 1, 1100
    )
    assert (
        unskewed_df.count() + skewed_df.count() == 1100
        and unskewed_df.filter("at = 31").isEmpty()
    )
    times = {row.at for row in in_range_events_df.collect()}
    assert {31, 32} <= times and len(times) < 100


def test_deduplicates_range_starts_and_ignores_null_keys(spark):
    df = create_small_dataframe(
        spark, [(0, 5), (0, 5), (None, 5), (0, None)], "key int, at int"
    )
    actual = summarize_ranges(df, df, ["key"], "at", 3).collect()
    assert [tuple(row) for row in actual] == [(0, 5, 2, 5, 5)]
