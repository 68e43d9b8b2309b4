"""Check hypothesis tests, estimates and features with no SQL equivalent against reference code."""

import math
from collections import Counter
from datetime import UTC, timedelta
from fractions import Fraction
from statistics import NormalDist
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from delaycast.features import queries as features
from delaycast.features.design import apply_formula
from delaycast.features.scaling import ColumnStatistics
from delaycast.functions.distributions import chi_square_tail, normal_cdf, student_tails
from delaycast.operators.aggregates import Aggregator
from delaycast.reports.punctuality import route_deviations
from delaycast.reports.queries import approx_distinct_aircraft
from delaycast.sources.tables import read_table, create_small_dataframe
from delaycast.stats import queries as stats
from delaycast.stats.summaries import distribution_stats_by_group
from tests.support import (
    approx_values,
    assert_same_rows,
    delay_bucket,
    column,
    append_table_file,
    read_deduplicated_rows,
    group_rows,
    is_finite,
    collect_rows,
    read_table_rows,
    usable_flight_rows,
)


def chi_square_by_recurrence(statistic, dof):
    half = statistic / 2
    terms = (
        math.exp(a * math.log(half) - half - math.lgamma(a + 1))
        for a in np.arange(dof / 2 - 1, -0.1, -1)
    )
    return sum(terms) + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0)


def is_within_rank_tolerance(value, sorted_values, target_rank, tolerance):
    min_rank = np.searchsorted(sorted_values, value) + 1
    max_rank = np.searchsorted(sorted_values, value, "right")
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


@pytest.mark.parametrize("freedom", [1, 2, 7, 800, 20_001])
@pytest.mark.parametrize("ratio", [0.01, 0.99, 1.02, 30])
def test_chi_square_tail(freedom, ratio):
    expected = chi_square_by_recurrence(freedom * ratio, freedom)
    assert chi_square_tail(freedom * ratio, freedom) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("t", [0, 0.3, 1.0, 1.01, -2.5, 40])
def test_student_tails(t):
    assert student_tails(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi, abs=1e-12
    )
    assert student_tails(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), abs=1e-12
    )
    assert student_tails(t, 9e6) == pytest.approx(student_tails(t, 1e12), abs=1e-6)


def test_normal_cdf(spark):
    z_scores_df = spark.range(-120, 121).select((col("id") / 10).alias("z"))
    for z, value in z_scores_df.select("z", normal_cdf("z")).collect():
        assert value == pytest.approx(NormalDist().cdf(z), abs=1e-14)


def test_chi_square_tests(spark, data_dir):
    flights = usable_flight_rows(data_dir)
    expected = {}
    for field in ("carrier", "origin", "dest"):
        observed = np.array(
            [
                np.bincount(column(rows, "bucket"), minlength=4)
                for rows in group_rows(flights, field).values()
            ]
        )
        expected_freq = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(
            flights
        )
        expected[field] = (
            ((observed - expected_freq) ** 2 / expected_freq).sum(),
            3 * (len(observed) - 1),
        )
    weekday_counts = np.bincount(
        [row["flight_date"].weekday() for row in flights], minlength=7
    )
    expected["weekday"] = (7 * weekday_counts.var() / weekday_counts.mean(), 6)
    assert {
        row[0]: row[1:] for row in stats.category_chi_square(spark, data_dir).collect()
    } == {
        name: approx_values(
            [*result, chi_square_by_recurrence(*result)], rel=1e-9, abs=1e-9
        )
        for name, result in expected.items()
    }


def test_normality_tests(spark, data_dir):
    flights = [
        r
        for r in read_deduplicated_rows(data_dir, "flights")
        if is_finite(r["dep_delay"], r["arr_delay"])
    ]
    expected = {}
    for carrier, rows in group_rows(flights, "carrier").items():
        deltas = np.sort(column(rows, "arr_delay") - column(rows, "dep_delay"))
        if carrier is not None and np.ptp(deltas):
            n, normal = len(deltas), NormalDist(deltas.mean(), deltas.std(ddof=1))
            ks_stat = max(
                max(normal.cdf(x) - i / n, (i + 1) / n - normal.cdf(x))
                for i, x in enumerate(deltas)
            )
            expected[carrier] = approx_values(
                [n, ks_stat, ks_stat > 1.358 / math.sqrt(n)], rel=1e-9
            )
    assert {
        row[0]: row[1:] for row in stats.delay_normality_test(spark, data_dir).collect()
    } == expected


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    arrivals = [
        r
        for r in read_deduplicated_rows(data_dir, "flights")
        if r["origin"] and is_finite(r["arr_delay"])
    ]
    arrivals_by_origin = group_rows(arrivals, "origin")
    estimates = collect_rows(stats.approx_delay_quantiles(spark, data_dir))
    assert sorted(column(estimates, "origin")) == sorted(arrivals_by_origin)
    for row in estimates:
        delays, n = (
            np.sort(column(arrivals_by_origin[row["origin"]], "arr_delay")),
            row["n"],
        )
        assert n == len(delays)
        assert all(
            is_within_rank_tolerance(row[f"p{p}"], delays, p * n / 100, n / 10_000 + 1)
            for p in (50, 90, 99)
        )


def test_approx_distinct_aircraft_is_within_tolerance(spark, data_dir):
    tail_nums_by_key = {}
    for row in read_table_rows(data_dir, "flights"):
        if None not in (row["origin"], row["flight_date"], row["tail_num"]):
            tail_nums_by_key.setdefault(
                (row["origin"], row["flight_date"].replace(day=1)), set()
            ).add(row["tail_num"])
    estimates = {
        row[:2]: row[2] for row in approx_distinct_aircraft(spark, data_dir).collect()
    }
    assert estimates.keys() == tail_nums_by_key.keys()
    exact_counts = np.array([len(tail_nums) for tail_nums in tail_nums_by_key.values()])
    errors = np.abs(exact_counts - [estimates[key] for key in tail_nums_by_key])
    assert np.mean(errors <= 0.15 * exact_counts + 1) >= 0.98 and all(
        errors <= 0.3 * exact_counts + 3
    )


def test_distance_bins_split_at_tertiles(spark, data_dir):
    flights = {
        r["flight_id"]: r
        for r in read_table_rows(data_dir, "flights")
        if is_finite(r["distance"])
    }
    distances = np.sort(column(flights.values(), "distance"))
    n = len(flights)
    binned = collect_rows(features.distance_quantile_bins(spark, data_dir))
    (splits,) = group_rows(binned, "cut1", "cut2")
    assert len(binned) == n
    assert all(
        is_within_rank_tolerance(split, distances, k * n / 3, n / 1000 + 1)
        for k, split in enumerate(splits, 1)
    )
    for row in binned:
        delay = flights[row["flight_id"]]["dep_delay"]
        assert row["haul"] == sum(split <= row["distance"] for split in set(splits))
        assert row["departed_late"] == (
            None if delay is None or math.isnan(delay) else delay > 0
        )


def test_stratified_samples(spark, data_dir, tmp_path):
    flights = read_table_rows(data_dir, "flights")
    buckets = {
        r["flight_id"]: delay_bucket(r["arr_delay"])
        for r in flights
        if is_finite(r["arr_delay"])
    }
    sampled_df = features.flight_stratified_sample(spark, data_dir)
    samples = group_rows(collect_rows(sampled_df), "method", "bucket")
    for bucket, n in Counter(buckets.values()).items():
        fraction = features.SAMPLE_FRACTIONS[bucket]
        exact_ids = set(column(samples["exact", bucket], "flight_id"))
        assert (
            len(exact_ids)
            == len(samples["exact", bucket])
            == math.ceil(Fraction(str(fraction)) * n)
        )
        assert {buckets[flight_id] for flight_id in exact_ids} == {bucket}
        assert abs(len(samples["approximate", bucket]) - fraction * n) <= 5 * math.sqrt(
            n * fraction * (1 - fraction)
        )
    append_table_file(tmp_path, "flights", reversed(flights))
    assert_same_rows(features.flight_stratified_sample(spark, tmp_path), sampled_df)


def expected_time_features(flight):
    sched_dep = flight["sched_dep"]
    sched_arr = flight["sched_arr"]
    delay = flight["dep_delay"]
    expected = [None] * 8
    if sched_dep:
        local_dep = (
            sched_dep.replace(tzinfo=UTC)
            .astimezone(ZoneInfo("America/New_York"))
            .replace(tzinfo=None)
        )
        angle = math.tau * (60 * local_dep.hour + local_dep.minute) / 1440
        calendar = [
            (local_dep.month + 2) // 3,
            local_dep.isocalendar().week,
            (local_dep + timedelta(1)).day == 1,
        ]
        block_minutes = sched_arr and (sched_arr - sched_dep) / timedelta(minutes=1)
        actual_dep = (
            sched_dep + timedelta(minutes=int(delay + math.copysign(0.5, delay)))
            if is_finite(delay)
            else None
        )
        expected = [
            local_dep,
            *calendar,
            math.sin(angle),
            math.cos(angle),
            block_minutes,
            actual_dep,
        ]
    distance = flight["distance"]
    return approx_values(
        [
            *expected,
            math.log(distance) if is_finite(distance) and distance > 0 else None,
        ],
        abs=1e-12,
    )


def test_time_features(spark, data_dir):
    expected = {
        row["flight_id"]: expected_time_features(row)
        for row in read_table_rows(data_dir, "flights")
    }
    assert {
        row[0]: row[1:]
        for row in features.flight_time_features(spark, data_dir).collect()
    } == expected


def test_saved_statistics_apply_to_new_rows(spark, tmp_path):
    schema = "id int, steady double, absent double"
    train_df = create_small_dataframe(
        spark, [(n, 0.1, math.nan) for n in range(3)], schema
    )
    ColumnStatistics.fit(train_df, ["steady", "absent"]).save(spark, str(tmp_path))
    statistics = ColumnStatistics.load(spark, str(tmp_path))
    imputed = statistics.impute(
        create_small_dataframe(spark, [(9, None, None)], schema), "id"
    ).collect()
    assert [row[1:] for row in imputed] == [
        approx_values(["steady", True, *[0.1] * 3]),
        ("absent", True, *[None] * 3),
    ]
    assert statistics.scale(train_df, "id").first()[1:] == (
        "steady",
        0.0,
        0.5,
        1.0,
        0.0,
    )


def test_formula_builds_indicators_and_interactions(spark):
    df = create_small_dataframe(
        spark,
        [("a", 2.0, 1.0), ("a", 3.0, 2.0), ("b", 5.0, 3.0)],
        "c string, x double, y double",
    )
    design_rows = apply_formula(df, "y ~ c + c:x").orderBy("label").collect()
    assert [list(row.features) for row in design_rows] == [
        [1, 2, 0],
        [1, 3, 0],
        [0, 0, 5],
    ]


def test_route_deviations_accepts_custom_aggregations(spark, odd_dir):
    max_delay = Aggregator(
        lambda batch: [batch["arr_delay"].max()], lambda acc: acc[0], np.maximum
    )
    custom_aggs = {"worst": max_delay, "check": F.max("arr_delay")}
    deviations = collect_rows(
        route_deviations(read_table(spark, odd_dir, "flights"), per_route=custom_aggs)
    )
    assert deviations and all(row["worst"] == row["check"] for row in deviations)


def test_distribution_stats_accepts_custom_aggregations(spark):
    df = create_small_dataframe(
        spark, [("a", 1.0), ("a", 4.0), (None, 2.0)], "route string, delay double"
    )
    custom_aggs = {
        "worst": F.max("delay"),
        "squares": Aggregator(
            lambda batch: [(batch["delay"] ** 2).sum()], lambda acc: acc[0]
        ),
    }
    stats_df = distribution_stats_by_group(
        df, ["route"], "delay", "delay", extra=custom_aggs
    )
    assert set(stats_df.select("route", *custom_aggs).collect()) == {
        ("a", 4, 17),
        (None, 2, 4),
    }
