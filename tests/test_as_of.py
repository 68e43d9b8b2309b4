"""Tests for as-of join correctness on small and skewed keys, and efficiency on small keys."""

from random import Random

import pytest

from delaycast.operators import ordering
from delaycast.operators.temporal import as_of_join
from delaycast.sources.tables import create_small_dataframe


def edge_case_rows(seed):
    """Generate synthetic (key, time, id) rows with one hot key, nulls and duplicates."""
    random = Random(seed)
    keys = [0] * 150 + [None] * 8 + [random.randrange(1, 30) for _ in range(120)]
    times = [None, *range(-40, 40, 2)]
    ids = [None] * 20 + list(range(200))
    rows = [
        (key, random.choice(times[:9] if key else times), random.choice(ids))
        for key in keys
    ]
    return rows + rows[::7]


def matches(spark, probes, events, by=("key",), **options):
    probes = create_small_dataframe(spark, probes, "key int, at bigint, probe bigint")
    events = create_small_dataframe(
        spark, events, "key bigint, at bigint, event bigint"
    )
    return as_of_join(probes, events, by, "at", "probe", "event", **options)


def brute_force_as_of(probe, events, tolerance, allow_exact):
    probe_key, probe_time, probe_id = probe

    def find_nearest(direction):
        candidates = [
            (direction * (event_time - probe_time), event_id is None, event_id)
            for event_key, event_time, event_id in events
            if event_key == probe_key
            and None not in (probe_key, probe_time, event_time)
        ]
        eligible = (
            c for c in candidates if (0 if allow_exact else 1) <= c[0] <= tolerance
        )
        return min(eligible, default=(tolerance + 1, True, None))

    backward = find_nearest(-1)
    forward = find_nearest(1)
    return (
        probe_id,
        backward[2],
        forward[2],
        (forward if forward[0] < backward[0] else backward)[2],
    )


@pytest.fixture
def scanned_rows(monkeypatch):
    """Record how many rows each as-of join passes to the distributed ordered scan."""
    counts = []

    def scan_spy(df, *args, **kwargs):
        counts.append(df.count())
        return ordering.scan_in_order(df, *args, **kwargs)

    monkeypatch.setattr("delaycast.operators.temporal.scan_in_order", scan_spy)
    return counts


@pytest.mark.parametrize("task_rows", [100, 250_000])
@pytest.mark.parametrize("allow_exact", [True, False])
def test_as_of_join_matches_brute_force(
    spark, as_if_large, monkeypatch, task_rows, allow_exact
):
    monkeypatch.setattr(ordering, "_RANGE_ROWS", task_rows)
    probes = [*edge_case_rows(1), (0, 1, 1), (0, 99, 2), (77, 0, 3)]
    events = edge_case_rows(2)
    actual = matches(
        spark, probes, events, tolerance=4, allow_exact=allow_exact
    ).collect()
    expected = [brute_force_as_of(probe, events, 4, allow_exact) for probe in probes]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_handles_empty_input_on_either_side(spark):
    assert matches(spark, [], [(0, 1, 2)]).collect() == []
    assert matches(spark, [(0, 1, 2)], []).collect() == [(2, None, None, None)]


def test_matches_across_all_rows_without_join_key(spark):
    assert matches(spark, [(0, 5, 1)], [(1, 2, 7), (2, 6, 8)], by=[]).collect() == [
        (1, 7, 8, 8)
    ]


def test_scans_only_skewed_keys_and_each_row_once(spark, scanned_rows, monkeypatch):
    monkeypatch.setattr(ordering, "_RANGE_ROWS", 100)
    rows = [(0, n, n) for n in range(200)] + [
        (1 + n % 4, n, n) for n in range(200, 220)
    ]
    assert matches(spark, rows, rows).filter("probe = nearest").count() == 220
    assert scanned_rows == [400]


def test_unskewed_keys_are_sorted_once(spark, as_if_large, capsys):
    matches(spark, edge_case_rows(1), edge_case_rows(2)).explain()
    plan = capsys.readouterr().out
    assert (
        sum("Sort [" in line and "_is_probe" in line for line in plan.splitlines()) == 1
    )
