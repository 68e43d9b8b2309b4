"""Test reports on a small flight dataset with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from delaycast.reports.aircraft import daily_itineraries, delay_propagation
from tests.support import create_df

DAY = date(2024, 3, 10)


@pytest.fixture
def rotation(spark):
    """Return one aircraft's daily legs, with a duplicate and a route gap from a cancellation."""
    legs = [
        (7, 6, "A", "B", 0.0, 20.0, False),
        (7, 6, "A", "B", 0.0, 20.0, False),
        (3, 8, "B", "C", 30.0, 20.0, None),
        (4, 10, "C", "D", None, None, True),
        (1, 12, "D", "A", 10.0, math.inf, False),
    ]
    columns = (
        "flight_id",
        "hour",
        "origin",
        "dest",
        "dep_delay",
        "arr_delay",
        "cancelled",
    )
    rows = [dict(zip(columns, leg), tail_num="N1", flight_date=DAY) for leg in legs]
    for row in rows:
        row["sched_dep"] = datetime(2024, 3, 10, row["hour"])
        row["sched_arr"] = datetime(2024, 3, 10, row["hour"] + 1)
    return create_df(spark, "flights", rows)


def test_itinerary_counts_gaps_and_breaks_ties_by_lowest_id(rotation):
    (itinerary,) = daily_itineraries(rotation).collect()
    assert tuple(itinerary) == (
        "N1",
        DAY,
        ["A-B", "B-C", "D-A"],
        list("ABCD"),
        "A",
        "A",
        1,
        3,
    )


def test_delay_propagates_across_cancelled_leg(rotation):
    assert sorted(
        map(tuple, delay_propagation(rotation).drop("tail_num").collect())
    ) == [
        (1, 3, None, 20, -10, -0.5, 180),
        (3, 7, 1, 20, 10, 0.5, 60),
        (7, None, 3, None, None, None, None),
    ]
