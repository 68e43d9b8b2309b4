"""Streaming results are independent of micro-batch boundaries and restarts."""

import math
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from delaycast.service.requests import build_ingestion_job
from delaycast.sources.tables import read_table, create_small_dataframe, stream_table
from delaycast.streaming import queries, sessions, traffic, words
from delaycast.streaming.experiments import layout_test, build_layout_monitor_job
from delaycast.streaming.learners import OnlineKMeans, OnlineRegression
from delaycast.streaming.monthly import MonthlyTraining
from delaycast.streaming.retries import first_sightings
from delaycast.streaming.scoring import build_online_scoring_job
from delaycast.streaming.sinks import AppendTable, UpsertTable
from tests.support import (
    approx_values,
    assert_matches_sql,
    assert_same_rows,
    column,
    append_table_file,
    read_deduplicated_rows,
    group_rows,
    is_finite,
    collect_rows,
    read_table_rows,
)


def run_stream_in_stages(spark, data_dir, work_dir, tables, build_job, stages=3):
    """Stream the tables in arrival order, with a restart per stage and one replayed batch."""
    for stage in range(stages):
        for name in tables:
            rows = sorted(
                read_table_rows(data_dir, name), key=lambda row: row["received_at"]
            )
            append_table_file(
                work_dir,
                name,
                rows[len(rows) * stage // stages : len(rows) * (stage + 1) // stages],
            )
        job = build_job(
            *(stream_table(spark, work_dir, name) for name in tables), f"{work_dir}/job"
        )
        if stage == 1:
            crash_after_writing(job)
        job.run()
    return job.result()


def crash_after_writing(job):
    def failing_sink(batch_df, batch_id):
        job.sink(batch_df, batch_id)
        raise ConnectionError("stopped on purpose")

    with pytest.raises(PySparkException, match="stopped on purpose"):
        replace(job, sink=failing_sink).run()


STAGED_STREAM_CASES = {
    queries.stream_word_counts: (
        ["reviews"],
        lambda texts, job_dir: words.build_running_word_count_job(
            texts, "body", job_dir, {"hello": 1, "world": 1}
        ),
    ),
    queries.stream_recoverable_word_counts: (
        ["reviews"],
        lambda texts, job_dir: words.build_batch_word_count_job(
            texts, "body", "abc", f"{job_dir}/recovery", job_dir
        ),
    ),
    queries.stream_windowed_word_counts: (
        ["reviews"],
        lambda texts, job_dir: words.build_windowed_word_count_job(
            texts, "body", job_dir, horizon="1 second"
        ),
    ),
    queries.stream_page_counts: (["page_views"], traffic.page_counts),
    queries.stream_zip_error_rate: (["page_views"], traffic.error_rates),
    queries.stream_active_users: (["page_views"], traffic.active_users),
    queries.stream_closed_view_windows: (["page_views"], traffic.closed_view_windows),
    queries.stream_log_grep: (
        ["access_log"],
        lambda log, job_dir: traffic.build_log_search_job([log], "the", job_dir),
    ),
    queries.stream_gap_sessions: (["page_views"], sessions.gap_sessions),
    queries.stream_close_or_gap_sessions: (
        ["session_events"],
        sessions.close_or_gap_sessions,
    ),
    queries.stream_error_close_join: (
        ["page_views", "session_events"],
        sessions.errors_before_close,
    ),
}


@pytest.mark.parametrize("query", STAGED_STREAM_CASES)
def test_results_match_sql_across_batches_and_restarts(spark, odd_dir, tmp_path, query):
    assert_matches_sql(
        run_stream_in_stages(spark, odd_dir, tmp_path, *STAGED_STREAM_CASES[query]),
        query,
        odd_dir,
    )


def test_stream_static_jobs_survive_restarts(spark, odd_dir, tmp_path):
    lexicon, travelers = (
        read_table(spark, odd_dir, name) for name in ("lexicon", "travelers")
    )
    cases = {
        queries.stream_sentiment_top_words: (
            ["reviews"],
            lambda texts, job_dir: words.build_top_sentiment_words_job(
                texts, "body", lexicon, job_dir
            ),
        ),
        queries.stream_watched_users: (
            ["page_views"],
            lambda views, job_dir: traffic.build_watch_list_job(
                views, travelers, job_dir
            ),
        ),
    }
    for query, stream_args in cases.items():
        result = run_stream_in_stages(
            spark, odd_dir, tmp_path / query.__name__, *stream_args
        )
        assert_matches_sql(result, query, odd_dir)


def test_ingestion_survives_restarts(spark, odd_dir, tmp_path):
    def build_job(messages, job_dir):
        return build_ingestion_job(
            messages, read_table(spark, odd_dir, "route_distances"), job_dir
        )

    staged_df = run_stream_in_stages(
        spark, odd_dir, tmp_path, ["prediction_requests"], build_job
    )
    single_run_job = build_job(
        stream_table(spark, odd_dir, "prediction_requests"), f"{tmp_path}/once"
    )
    assert_same_rows(staged_df, single_run_job.drain())


@pytest.mark.parametrize(
    "name", ["pages", "errors", "users", "layout", "words", "happiest"]
)
def test_no_data_loss_when_files_arrive_hours_out_of_order(spark, tmp_path, name):
    lexicon = create_small_dataframe(spark, [("good", 2)], "word string, weight int")
    table, build_job = {
        "pages": ("page_views", traffic.page_counts),
        "errors": ("page_views", traffic.error_rates),
        "users": ("page_views", traffic.active_users),
        "layout": ("page_views", layout_test),
        "words": (
            "reviews",
            lambda texts, job_dir: words.build_windowed_word_count_job(
                texts, "body", job_dir
            ),
        ),
        "happiest": (
            "reviews",
            lambda texts, job_dir: words.build_top_sentiment_words_job(
                texts, "body", lexicon, job_dir
            ),
        ),
    }[name]
    for hours in ((9, 5), (1, 3)):
        for hour in hours:
            base_row = {
                "received_at": datetime(2024, 1, 1, hour),
                "body": "good day",
                "user_id": 1,
            }
            rows = [
                base_row | {"new_layout": n < 2, "load_ms": n * n * hour}
                for n in range(4)
            ]
            append_table_file(tmp_path, table, rows)
        result = build_job(
            stream_table(spark, tmp_path, table, 1), f"{tmp_path}/job"
        ).drain()
    assert_same_rows(
        result,
        build_job(stream_table(spark, tmp_path, table), f"{tmp_path}/once").drain(),
    )


@pytest.mark.parametrize(
    "build", [traffic.page_counts, traffic.error_rates, traffic.active_users]
)
def test_expired_windows_are_evicted_from_state(spark, tmp_path, build):
    for day in range(1, 7):
        append_table_file(
            tmp_path,
            "page_views",
            [{"user_id": 1, "received_at": datetime(2024, 1, day)}],
        )
    views = stream_table(spark, tmp_path, "page_views", 1)
    query = build(views, f"{tmp_path}/job", horizon="1 hour").start()
    query.awaitTermination()
    state_row_counts = [
        sum(state.numRowsTotal for state in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert (
        len(state_row_counts) == 6 and state_row_counts[-1] == 2 * state_row_counts[0]
    )


def test_sessions_end_on_close_event_or_inactivity_gap(spark, tmp_path):
    user_offsets = [
        (1, 13),
        (1, 10),
        (1, 15),
        (1, 17),
        (1, 19),
        (1, 29),
        (2, 45),
        (1, 65),
    ]
    user_times = [
        (user, datetime(2024, 1, 1) + timedelta(seconds=offset))
        for user, offset in user_offsets
    ]
    events = [
        {
            "user_id": user,
            "event_time": ts,
            "received_at": ts,
            "event_type": "NEW_EVENT",
        }
        for user, ts in user_times
    ]
    events[2]["event_type"] = "CLOSE_SESSION"
    append_table_file(tmp_path, "session_events", events)
    sessions_df = queries.stream_close_or_gap_sessions(spark, tmp_path).orderBy(
        "session_start"
    )
    actual = [
        (row.user_id, row.duration_ms, row.event_count) for row in sessions_df.collect()
    ]
    assert actual == [(1, 5000, 3), (1, 7000, 2), (1, 5000, 1), (2, 5000, 1)]


def assert_each_payload_once(deduplicated_rows, data_dir):
    messages = {
        row["message_id"]: row
        for row in read_table_rows(data_dir, "prediction_requests")
    }
    payloads = {row["payload"] for row in messages.values()} - {None}
    assert sorted(row["payload"] for row in deduplicated_rows) == sorted(payloads)
    assert all(row == messages[row["message_id"]] for row in deduplicated_rows)


def test_retried_requests_are_deduplicated(spark, sample):
    assert_each_payload_once(
        collect_rows(queries.stream_request_dedup(spark, sample)), sample
    )


def test_deduplication_state_survives_restarts(spark, odd_dir, tmp_path):
    deduplicated_df = run_stream_in_stages(
        spark, odd_dir, tmp_path, ["prediction_requests"], first_sightings
    )
    assert_each_payload_once(collect_rows(deduplicated_df), odd_dir)


def two_sided_p(t, dof):
    """Compute the two-sided p-value by numerically integrating Student's t density."""
    x = np.linspace(0, abs(t), 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    density = scale / math.sqrt(dof * math.pi) * (1 + x * x / dof) ** (-(dof + 1) / 2)
    return 1 - 2 * np.trapezoid(density, x)


def assert_welch_tests(results, views):
    valid_views = [
        row
        for row in views
        if row["new_layout"] is not None and is_finite(row["load_ms"])
    ]
    minutes = np.array(
        [row["received_at"].replace(second=0, microsecond=0) for row in valid_views]
    )
    load_times = column(valid_views, "load_ms")
    is_new = column(valid_views, "new_layout")
    assert sorted(column(results, "minute_start")) == sorted(set(minutes))
    for row in results:
        new, old = (
            load_times[(minutes <= row["minute_start"]) & arm]
            for arm in (is_new, ~is_new)
        )
        expected = [
            len(new),
            len(old),
            *(arm.mean() if len(arm) else None for arm in (new, old)),
        ]
        if min(len(new), len(old)) < 2 or np.ptp(new) + np.ptp(old) == 0:
            expected += [None, None, None, False]
        else:
            a, b = (arm.var(ddof=1) / len(arm) for arm in (new, old))
            t = (new.mean() - old.mean()) / math.sqrt(a + b)
            dof = (a + b) ** 2 / (a * a / (len(new) - 1) + b * b / (len(old) - 1))
            expected += [t, dof, two_sided_p(t, dof), bool(two_sided_p(t, dof) < 0.05)]
        assert tuple(row.values())[1:] == approx_values(expected, rel=1e-9, abs=1e-7)


def test_layout_experiment_matches_brute_force(spark, sample):
    results = collect_rows(queries.stream_layout_test(spark, sample))
    assert_welch_tests(results, read_table_rows(sample, "page_views"))


def test_layout_experiment_survives_restarts(spark, odd_dir, tmp_path):
    results_df = run_stream_in_stages(
        spark, odd_dir, tmp_path, ["page_views"], layout_test
    )
    assert_welch_tests(collect_rows(results_df), read_table_rows(odd_dir, "page_views"))


def test_layout_experiment_waits_for_variance_and_stops_when_significant(
    spark, tmp_path
):
    observations = (
        [(0, True, 0.1)] * 3 + [(1, False, 0.7)] * 7 + [(2, True, 0.1), (3, False, 0.8)]
    )
    views = [
        {
            "received_at": datetime(2024, 1, 1, 0, minute),
            "new_layout": arm,
            "load_ms": load_ms,
        }
        for minute, arm, load_ms in observations
    ]
    append_table_file(tmp_path, "page_views", views)
    stream = stream_table(spark, tmp_path, "page_views")
    job = layout_test(stream, f"{tmp_path}/job", stop_when_significant=True)
    job.run("1 second")
    assert_welch_tests(collect_rows(job.result()), views)


def monthly_points(data_dir, input_cols):
    points_by_month = {}
    for row in read_deduplicated_rows(data_dir, "flights"):
        if row["flight_date"] and is_finite(*(row[name] for name in input_cols)):
            points_by_month.setdefault(row["flight_date"].replace(day=1), []).append(
                [row[name] for name in input_cols]
            )
    return {
        month: np.array(points) for month, points in sorted(points_by_month.items())
    }


def expected_online_centres(data_dir, decay):
    centres = np.array([[0.0, 0.0], [60.0, 60.0]])
    weights = [1.0, 1.0]
    for month, points in monthly_points(data_dir, OnlineKMeans.inputs).items():
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in (0, 1):
            members = points[nearest == cluster]
            decayed_weight = decay * weights[cluster]
            weights[cluster] = decayed_weight + len(members)
            centres[cluster] = (
                decayed_weight * centres[cluster] + members.sum(axis=0)
            ) / weights[cluster]
            yield approx_values(
                (month, cluster, *centres[cluster], weights[cluster]), rel=1e-10
            )


def expected_online_weights(data_dir):
    for model in ("linear", "logistic"):
        w = np.zeros(3)
        for month, points in monthly_points(data_dir, OnlineRegression.inputs).items():
            dep, arr, distance = points.T
            x = np.column_stack([np.ones(len(points)), dep / 60, distance / 1000])
            for step in range(1, 51):
                error = (
                    x @ w - arr / 60
                    if model == "linear"
                    else 1 / (1 + np.exp(-x @ w)) - (arr >= 0)
                )
                w = w - 0.1 / math.sqrt(step) * (error @ x) / len(points)
            yield approx_values((model, month, len(points), *w), rel=1e-10)


def test_online_kmeans_matches_sequential_updates(spark, data_dir):
    centres = sorted(
        map(tuple, queries.stream_delay_clusters(spark, data_dir).collect())
    )
    assert centres == list(expected_online_centres(data_dir, decay=1))


def test_online_regression_matches_sequential_gradient_descent(spark, data_dir):
    weights = sorted(
        map(tuple, queries.stream_delay_regression(spark, data_dir).collect())
    )
    assert weights == list(expected_online_weights(data_dir))


def test_months_split_across_batches_are_applied_exactly_once(spark, odd_dir, tmp_path):
    flights = sorted(
        read_table_rows(odd_dir, "flights"),
        key=lambda row: row["flight_date"] or date.min,
    )
    for batch in (flights[:500], flights[500:-50], flights[-50:]):
        append_table_file(tmp_path, "flights", batch)
        stream = stream_table(spark, tmp_path, "flights")
        training = MonthlyTraining(stream, OnlineKMeans(decay=0.5), f"{tmp_path}/job")
        crash_after_writing(training.job())
        centres_df = training.job().drain()
    assert max(row.month_start for row in centres_df.collect()) == date(2024, 7, 1)
    training.finish()
    assert sorted(map(tuple, training.finish().collect())) == list(
        expected_online_centres(odd_dir, 0.5)
    )


def test_uncommitted_batch_is_ignored_and_rewritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    spark.range(2).write.parquet(f"{tmp_path}/batch-0000000000")
    assert table.read().isEmpty()
    for _ in range(2):
        table.append(spark.range(5), 0)
    assert table.read().count() == 5


def test_upserts_keep_latest_version_across_compaction_and_replays(spark, tmp_path):
    schema = "key int, version int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], ["version"], fan_in=2)
    for batch_id, version in enumerate([3, 9, 4, 1, 2]):
        for _ in range(2):
            table.upsert(
                create_small_dataframe(
                    spark, [(9, version), (9, 0), (batch_id, 0)], schema
                ),
                batch_id,
            )
    assert sorted(map(tuple, table.read().collect())) == [
        *((key, 0) for key in range(5)),
        (9, 9),
    ]
    assert len(table.superseded()) == 5


def test_gap_sessions_with_watermark_emit_only_closed_sessions(spark, tmp_path):
    times = [
        datetime(2024, 1, 1) + timedelta(seconds=offset) for offset in (0, 10, 21, 500)
    ]
    append_table_file(
        tmp_path, "page_views", [{"user_id": 1, "viewed_at": time} for time in times]
    )
    views = stream_table(spark, tmp_path, "page_views")
    sessions_df = sessions.gap_sessions(
        views, f"{tmp_path}/job", lateness="1 minute"
    ).drain()
    assert sorted(row[3:] for row in sessions_df.collect()) == [
        (10_000, 1),
        (20_000, 2),
    ]


def test_batch_writes_only_changed_gap_sessions(spark, tmp_path):
    start = datetime(2024, 1, 1)
    for offsets in (range(0, 1000, 20), [10, 985], [None], [15]):
        times = [
            None if offset is None else start + timedelta(seconds=offset)
            for offset in offsets
        ]
        append_table_file(
            tmp_path,
            "page_views",
            [{"user_id": 1, "viewed_at": time} for time in times],
        )
    views = stream_table(spark, tmp_path, "page_views", 1)
    sessions_df = (
        sessions.gap_sessions(views, f"{tmp_path}/job").drain().orderBy("session_start")
    )
    assert [row[3:] for row in sessions_df.collect()] == [
        (30_000, 4),
        *[(10_000, 1)] * 47,
        (15_000, 2),
    ]
    batch_dirs = sorted((tmp_path / "job/ledger").glob("batch-*"))
    assert [spark.read.parquet(str(path)).count() for path in batch_dirs] == [
        50,
        5,
        0,
        1,
    ]


def test_views_with_late_or_invalid_timestamps_are_quarantined(
    spark, odd_dir, tmp_path
):
    expected = [
        row["view_id"]
        for row in read_table_rows(odd_dir, "page_views")
        if not row["viewed_at"]
        or not 0 <= (row["received_at"] - row["viewed_at"]).total_seconds() < 10
    ]
    job = traffic.build_untimely_views_job(
        stream_table(spark, odd_dir, "page_views"), str(tmp_path)
    )
    assert sorted(row.view_id for row in job.drain().collect()) == sorted(expected)


def test_far_future_date_causes_no_data_loss_in_online_training(
    spark, odd_dir, tmp_path
):
    flights = read_table_rows(odd_dir, "flights")
    future_flight = {
        "flight_id": -7,
        "flight_date": date(2042, 1, 1),
        "dep_delay": 1,
        "arr_delay": 1,
    }
    for batch in ([future_flight, *flights[::9]], flights):
        append_table_file(tmp_path, "flights", batch)
    stream = stream_table(spark, tmp_path, "flights", 1)
    centres_df = (
        MonthlyTraining(stream, OnlineKMeans(), f"{tmp_path}/job").job().drain()
    )
    assert sorted(map(tuple, centres_df.collect())) == list(
        expected_online_centres(odd_dir, 1)
    )


def test_scoring_uses_models_from_prior_months_regardless_of_input_order(
    spark, odd_dir, tmp_path
):
    job = build_online_scoring_job(
        stream_table(spark, odd_dir, "flights", 1), str(tmp_path)
    )
    crash_after_writing(job)
    weights = sorted(queries.stream_delay_regression(spark, odd_dir).collect())
    centres = sorted(queries.stream_delay_clusters(spark, odd_dir).collect())
    expected = []
    for row in sorted(
        read_deduplicated_rows(odd_dir, "flights"), key=lambda row: row["flight_id"]
    ):
        dep, arr, distance = row["dep_delay"], row["arr_delay"], row["distance"]
        if row["flight_date"] and is_finite(dep, distance):
            month, x = row["flight_date"].replace(day=1), [1, dep / 60, distance / 1000]
            margins = {"linear": 0, "logistic": 0}
            margins |= {
                r.model: np.dot(r[3:], x) for r in weights if r.month_start < month
            }
            prior_centres = {0: (0, 0), 1: (60, 60)} | {
                r[1]: r[2:4] for r in centres if r.month_start < month
            }
            nearest = (
                min(
                    prior_centres, key=lambda k: math.dist(prior_centres[k], (dep, arr))
                )
                if is_finite(arr)
                else None
            )
            scores = (60.0 * margins["linear"], 1 / (1 + np.exp(-margins["logistic"])))
            expected.append(
                approx_values((row["flight_id"], *scores, nearest), rel=1e-8, abs=2e-9)
            )
    assert sorted(map(tuple, job.drain().collect())) == expected


def test_layout_monitor_matches_brute_force(spark, tmp_path):
    rng = np.random.default_rng(0)
    start = datetime(2024, 1, 1)
    views = [
        {
            "url": url,
            "new_layout": bool(arm),
            "load_ms": 0.1 if url == "flat" else rng.normal(1e6),
        }
        | {"received_at": start + timedelta(minutes=int(rng.integers(20)))}
        for url in ["busy"] * 30 + ["flat"] * 9 + ["rare", None]
        for arm in rng.integers(2, size=3)
    ]
    for batch in (views[::2], views[1::2]):
        append_table_file(tmp_path, "page_views", batch)
    warmup_end = start + timedelta(minutes=2)
    expected = {}
    valid_views = [
        row for row in views if row["url"] and row["received_at"] >= warmup_end
    ]
    for url, minute in group_rows(valid_views, "url", "received_at"):
        rows = [
            r
            for r in valid_views
            if r["url"] == url and 0 <= (minute - r["received_at"]).seconds < 300
        ]
        new, old = (
            column(rows, "load_ms")[column(rows, "new_layout") == arm] for arm in (1, 0)
        )
        n, m = len(new), len(old)
        for method in ("welch", "student"):
            stats = [None] * 3
            if min(n, m) > 1 and url != "flat":
                a, b = new.var(ddof=1) / n, old.var(ddof=1) / m
                diff_variance = a + b
                dof = (a + b) ** 2 / (a * a / (n - 1) + b * b / (m - 1))
                if method == "student":
                    dof = n + m - 2.0
                    diff_variance = (
                        (n * new.var() + m * old.var()) / dof * (1 / n + 1 / m)
                    )
                t = (new.mean() - old.mean()) / math.sqrt(diff_variance)
                stats = [t, dof, two_sided_p(t, dof)]
            expected[method, url, minute] = approx_values(
                [n, m, *stats], rel=1e-6, abs=1e-6
            )
    stream = stream_table(spark, tmp_path, "page_views", 1)
    results = (
        build_layout_monitor_job(stream, f"{tmp_path}/job", warmup_end, minutes=5)
        .drain()
        .collect()
    )
    assert {row[:3]: row[3:] for row in results} == expected


def test_appended_batches_are_compacted_into_fewer_directories(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", fan_in=2)
    for batch_id in range(9):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    assert sorted(row.id for row in table.read().collect()) == list(range(9))
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2
    assert [table.has_batch(batch_id) for batch_id in (0, 8, 9)] == [True, True, False]


def test_skewed_failed_views_are_salted_across_join_keys(spark, tmp_path):
    now = datetime(2024, 1, 1)
    base_row = {"user_id": 1, "received_at": now}
    failed_view = base_row | {"status": 500, "viewed_at": now}
    close_event = base_row | {
        "session_event_id": 7,
        "event_type": sessions.CLOSE_SESSION,
        "event_time": now,
    }
    append_table_file(
        tmp_path, "page_views", [failed_view | {"view_id": i} for i in range(400)]
    )
    append_table_file(tmp_path, "session_events", [close_event])
    streams = (
        stream_table(spark, tmp_path, name) for name in ("page_views", "session_events")
    )
    job = sessions.errors_before_close(*streams, f"{tmp_path}/job")
    assert sorted(row[:2] for row in job.drain().collect()) == [
        (i, 7) for i in range(400)
    ]
    state_df = (
        spark.read.format("statestore").option("joinSide", "left").load(job.checkpoint)
    )
    assert max(row["count"] for row in state_df.groupBy("key").count().collect()) < 140
