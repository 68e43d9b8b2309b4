"""End-to-end tests for the delay service, from model training to stored predictions."""

import json
from collections import Counter
from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, rand

from delaycast.features.vocabularies import Vocabularies
from delaycast.flights import CODE_COLUMNS, get_usable_flights
from delaycast.service import monitoring, queries, training
from delaycast.service.features import FEATURES, write_feature_table
from delaycast.service.history import HistoryStore
from delaycast.service.model import (
    PREDICTION_COLUMNS,
    MIN_BINS,
    PROBABILITY_COLUMNS,
    DelayModel,
)
from delaycast.service.predictor import PredictionStore, build_predictor_job
from delaycast.sources.tables import read_table, create_small_dataframe, stream_table
from tests.support import (
    assert_same_rows,
    delay_bucket,
    column,
    read_deduplicated_rows,
    create_df,
    group_rows,
    is_finite,
    collect_rows,
    run_sql,
    sample_dir,
    sql_path,
    read_table_rows,
    usable_flight_rows,
)


@pytest.fixture(scope="module")
def odd_model(spark, odd_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    training.train_model(read_table(spark, odd_dir, "flights"), model_dir)
    return model_dir


def expected_requests(data_dir, training_flights):
    """Return requests by message ID, with the status expected given the training flights."""
    requests = run_sql(
        sql_path(queries.request_intake_stream).read_text(), data_dir
    ).to_pylist()
    get_status = make_status_fn(training_flights)
    return {
        row["message_id"]: {
            **row,
            "status": get_status(row) if row["status"] == "ok" else row["status"],
        }
        for row in requests
    }


def make_status_fn(flights):
    carriers = group_rows(flights, "carrier")
    routes = group_rows(flights, "origin", "dest")

    def get_status(row):
        seen = row["carrier"] in carriers and (row["origin"], row["dest"]) in routes
        return "scored" if seen else "unseen"

    return get_status


def sorted_statuses(rows):
    return sorted((row["message_id"], row["status"]) for row in rows)


def assert_accuracy_reaches_baseline_midpoint(flights, predictions):
    labels = column(flights, "bucket")
    majority_baseline = max(Counter(labels).values()) / len(labels)
    rule_baseline = np.mean(
        [delay_bucket(row["dep_delay"]) == row["bucket"] for row in flights]
    )
    assert np.mean(predictions == labels) >= (majority_baseline + rule_baseline) / 2


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_trained_model_beats_majority_class_baseline(spark, scale):
    flights = usable_flight_rows(sample_dir(scale))
    scored = collect_rows(
        queries.delay_model_train(spark, sample_dir(scale)).orderBy("flight_id")
    )
    probabilities = np.column_stack(
        [column(scored, name) for name in PROBABILITY_COLUMNS]
    )
    assert column(scored, "bucket").tolist() == column(flights, "bucket").tolist()
    assert np.allclose(probabilities.sum(axis=1), 1) and probabilities.min() >= 0
    assert (probabilities.argmax(axis=1) == column(scored, "prediction")).all()
    assert_accuracy_reaches_baseline_midpoint(flights, column(scored, "prediction"))


def test_holdout_accuracy(spark, sample, reported):
    outcomes = collect_rows(
        queries.delay_model_holdout(spark, sample).orderBy("flight_id")
    )
    flights = [
        flight | outcome
        for flight, outcome in zip(usable_flight_rows(sample), outcomes, strict=True)
    ]
    get_status = make_status_fn([row for row in flights if not row["held_out"]])
    assert all(
        (row["prediction"] is None) == (get_status(row) == "unseen") for row in flights
    )
    assert (
        abs(column(flights, "held_out").mean() - 0.3) < 4 * (0.21 / len(flights)) ** 0.5
    )
    holdout_rows = [
        row for row in flights if row["held_out"] and row["prediction"] is not None
    ]
    assert_accuracy_reaches_baseline_midpoint(
        holdout_rows, column(holdout_rows, "prediction")
    )
    (metrics,) = reported("evaluate_holdout")
    assert np.sum(metrics["confusion"]) == len(holdout_rows)
    assert sum(metrics["importances"].values()) == pytest.approx(1)


def test_model_is_independent_of_partitioning_and_row_order(
    spark, odd_dir, odd_model, as_if_large
):
    flights_df = read_table(spark, odd_dir, "flights")
    refitted = DelayModel.fit(flights_df.repartition(5).orderBy(rand(1)))
    input_df = get_usable_flights(flights_df, *CODE_COLUMNS)
    assert_same_rows(
        refitted.score(input_df), DelayModel.load(spark, odd_model).score(input_df)
    )


def test_scoring_plan_has_no_shuffle_or_python_udf(spark, odd_dir, odd_model, capsys):
    DelayModel.load(spark, odd_model).score(
        read_table(spark, odd_dir, "flights")
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_retraining_overwrites_model_and_route_keys_do_not_collide(spark, tmp_path):
    numeric_fields = {"dep_delay": 0.0, "arr_delay": 0.0, "distance": 1.0}
    base_row = {
        "flight_id": 1,
        "flight_date": date(2024, 2, 29),
        "carrier": "",
        **numeric_fields,
    }
    flights = [
        base_row | {"origin": "A-B", "dest": "C"},
        base_row | {"origin": "A", "dest": "B-C"},
    ]
    with pytest.raises(FileNotFoundError, match="no saved model"):
        DelayModel.load(spark, str(tmp_path))
    for flight in flights:
        training.train_model(create_df(spark, "flights", [flight]), str(tmp_path))
    scored_df = DelayModel.load(spark, str(tmp_path)).score(
        create_df(spark, "flights", flights)
    )
    assert [(row.status, row.prediction) for row in scored_df.collect()] == [
        ("unseen", None),
        ("scored", 2),
    ]


def test_training_reports_row_counts_and_handles_high_cardinality_routes(
    spark, reported
):
    numeric_fields = {"dep_delay": 0.0, "arr_delay": 0.0, "distance": 1.0}
    base_row = {
        "flight_date": date(2024, 2, 29),
        "carrier": "XX",
        "origin": "A",
        **numeric_fields,
    }
    usable = [base_row | {"flight_id": i, "dest": str(i)} for i in range(MIN_BINS + 10)]
    unusable = [usable[0] | {"flight_id": -1, "arr_delay": None}, {"flight_id": -2}]
    model = DelayModel.fit(
        create_df(spark, "flights", [*usable, usable[0], *unusable * 2])
    )
    assert reported("train_model") == [
        {"reports": len(usable) + 5, "unusable_reports": 4, "flights": len(usable)}
    ]
    assert (
        model.score(create_df(spark, "flights", usable))
        .filter("status != 'scored'")
        .isEmpty()
    )


def test_batch_scoring_statuses(spark, data_dir):
    get_status = make_status_fn(usable_flight_rows(data_dir))
    expected = {}
    for row in read_deduplicated_rows(data_dir, "flights"):
        if (row["arr_delay"] is None or np.isnan(row["arr_delay"])) and not row[
            "cancelled"
        ]:
            has_keys = None not in [
                row[name] for name in ("flight_date", *CODE_COLUMNS)
            ]
            is_complete = has_keys and is_finite(row["dep_delay"], row["distance"])
            expected[row["flight_id"]] = (
                get_status(row) if is_complete else "incomplete"
            )
    results = collect_rows(queries.delay_batch_scoring(spark, data_dir))
    assert sorted((row["flight_id"], row["status"]) for row in results) == sorted(
        expected.items()
    )
    assert all((row["p3"] is None) == (row["status"] != "scored") for row in results)


def test_streaming_predictions_match_batch_scoring(spark, odd_dir, odd_model):
    requests = expected_requests(odd_dir, usable_flight_rows(odd_dir))
    streamed_df = queries.delay_prediction_stream(spark, odd_dir)
    assert sorted_statuses(collect_rows(streamed_df)) == sorted_statuses(
        requests.values()
    )
    input_rows = [
        {**row, "flight_id": key}
        for key, row in requests.items()
        if row["status"] == "scored"
    ]
    batch_df = DelayModel.load(spark, odd_model).score(
        create_df(spark, "flights", input_rows)
    )
    assert_same_rows(
        streamed_df.filter("prediction IS NOT NULL").select(
            "message_id", *PREDICTION_COLUMNS
        ),
        batch_df.select(col("flight_id").alias("message_id"), *PREDICTION_COLUMNS),
    )


def expected_latest_messages(data_dir):
    requests = expected_requests(data_dir, usable_flight_rows(data_dir))
    messages = [
        row | requests[row["message_id"]]
        for row in read_table_rows(data_dir, "prediction_requests")
    ]
    scored = group_rows(
        (row for row in messages if row["status"] == "scored"), "request_id"
    )
    return {
        request_id: max(rows, key=lambda row: (row["received_at"], row["message_id"]))
        for request_id, rows in scored.items()
    }


def test_upsert_keeps_latest_scored_message(spark, sample):
    stored = collect_rows(queries.prediction_store_upsert(spark, sample))
    latest_messages = expected_latest_messages(sample)
    assert len(stored) == len(latest_messages)
    for row in stored:
        assert row.pop("prediction") in range(4)
        assert row.items() <= latest_messages[row["request_id"]].items()


def test_predictor_resumes_after_crash_without_duplicates(
    spark, odd_dir, odd_model, tmp_path
):
    job = build_predictor_job(
        stream_table(spark, odd_dir, "prediction_requests", files_per_batch=1),
        read_table(spark, odd_dir, "route_distances"),
        odd_model,
        str(tmp_path),
    )

    def crash_after_writing(batch_df, batch_id):
        job.sink(batch_df, batch_id)
        raise ConnectionError("stopped on purpose")

    with pytest.raises(PySparkException, match="stopped on purpose"):
        replace(job, sink=crash_after_writing).run()
    requests = expected_requests(odd_dir, usable_flight_rows(odd_dir)).values()
    assert sorted_statuses(collect_rows(job.drain())) == sorted_statuses(requests)

    published = [
        json.loads(row.value)
        for row in spark.read.text(f"{tmp_path}/responses/b*").collect()
    ]
    scored_ids = [row["message_id"] for row in requests if row["status"] == "scored"]
    assert sorted(column(published, "message_id")) == sorted(scored_ids)
    stored = collect_rows(PredictionStore(spark, f"{tmp_path}/store").current.read())
    latest_messages = expected_latest_messages(odd_dir).values()
    assert sorted(column(stored, "message_id")) == sorted(
        column(latest_messages, "message_id")
    )


def test_outcomes_match_flight_with_nearest_scheduled_departure(spark, data_dir):
    join_keys = ("flight_date", *CODE_COLUMNS)
    arrivals_by_key = group_rows(
        (
            r
            for r in read_deduplicated_rows(data_dir, "flights")
            if is_finite(r["arr_delay"])
        ),
        *join_keys,
    )
    latest_messages = expected_latest_messages(data_dir)
    outcomes = collect_rows(queries.prediction_outcomes(spark, data_dir))
    assert sorted(row["request_id"] for row in outcomes) == sorted(latest_messages)
    for row in outcomes:
        request = latest_messages[row["request_id"]]
        candidates = [
            (
                (
                    abs(flight["sched_dep"] - request["received_at"])
                    if flight["sched_dep"]
                    else timedelta.max
                ),
                flight["flight_id"],
                delay_bucket(flight["arr_delay"]),
            )
            for flight in arrivals_by_key.get(
                tuple(request[name] for name in join_keys), []
            )
        ]
        _, flight_id, bucket = min(candidates, default=(None,) * 3)
        correct = None if bucket is None else bucket == row["prediction"]
        assert (row["flight_id"], row["bucket"], row["correct"]) == (
            flight_id,
            bucket,
            correct,
        )


def test_bootstrap_trains_on_ingested_flight_lines(spark, sample):
    history = run_sql(
        sql_path(queries.flight_history_load).read_text(), sample
    ).to_pylist()
    training_flights = [
        r for r in history if is_finite(r["dep_delay"], r["arr_delay"], r["distance"])
    ]
    requests = expected_requests(sample, training_flights)
    results = collect_rows(queries.delay_service_bootstrap(spark, sample))
    assert sorted_statuses(results) == sorted_statuses(requests.values())
    scored = [
        row | requests[row["message_id"]]
        for row in results
        if row["status"] == "scored"
    ]
    delays = column(scored, "dep_delay")
    predictions = column(scored, "prediction")
    assert predictions[delays > 30].mean() > predictions[delays < 0].mean() + 1


def test_history_load_is_idempotent(spark, odd_dir, tmp_path):
    history = HistoryStore(spark, str(tmp_path))
    lines_df = read_table(spark, odd_dir, "flight_lines")
    counts = history.load(lines_df)
    ledger_before = history.ledger().toArrow()
    assert history.load(lines_df) == counts
    assert_same_rows(history.ledger(), ledger_before)
    assert counts == {
        "accepted": history.flights().count(),
        "rejected": history.quarantine().count(),
    }
    assert any(
        "/flight_date=2025-01-02/" in path for path in history.flights().inputFiles()
    )
    reasons = {row.line: row.reason for row in history.quarantine().collect()}
    assert reasons["2025-01-02,C0,1,QXH,AAA,5,3"] == "wrong_shape"
    assert reasons["2025-02-29,C0,1,QXH,AAA,5,3,250"] == "bad_date"
    assert reasons["2025-01-02,,1,QXH,AAA,5,3,250"] == "missing_code"
    assert reasons["2025-01-02,C0,1,QXH,AAA,NaN,3,250"] == "bad_number"


def test_feature_vector_matches_feature_columns(spark, odd_dir, tmp_path):
    df = write_feature_table(
        read_table(spark, odd_dir, "flights"), f"{tmp_path}/features"
    )
    assert all(
        list(row.features) == [row[name] for name in FEATURES] for row in df.collect()
    )


def test_saved_vocabularies_encode_and_decode_new_rows(spark, tmp_path):
    train_df = create_small_dataframe(
        spark, [("b",), ("c",), ("c",), ("a",), (None,)], "code string"
    )
    Vocabularies.fit(train_df, ["code"]).save(f"{tmp_path}/codes")
    vocabularies = Vocabularies.load(spark, f"{tmp_path}/codes")
    input_df = create_small_dataframe(
        spark, [("a",), ("c",), ("d",), (None,)], "code string"
    )

    def encode(handle_unseen):
        return vocabularies.encode(input_df, ["code"], handle_unseen)

    assert dict(encode("keep").collect()) == {"c": 0, "a": 1, "d": 3, None: 3}
    assert dict(encode("skip").collect()) == {"c": 0, "a": 1}
    with pytest.raises(PySparkException, match="unseen code"):
        vocabularies.encode(input_df, ["code"]).collect()
    decoded_df = vocabularies.decode(encode("skip"), "code", "code_index", "again")
    assert sorted((row.code, row.again) for row in decoded_df.collect()) == [
        ("a", "a"),
        ("c", "c"),
    ]


def extract_json_fields(payload):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }

    def walk(obj, prefix):
        for name, value in obj.items():
            yield prefix + name, json_types.get(type(value), "number")
            if isinstance(value, dict):
                yield from walk(value, f"{prefix}{name}.")

    try:
        return set(walk(json.loads(payload), ""))
    except (TypeError, ValueError, AttributeError):
        return {("$", "malformed")}


def test_payload_field_profile_matches_brute_force(spark, data_dir):
    edge_cases = [
        '{"a": {"x": 1}, "a": {"y": {"z": 1, "z": null}}}',
        '{"a: STRING, b": "", "": {}}',
    ]
    edge_cases.append('{"deep":' * 200 + "1" + "}" * 200)
    extra_rows = [
        {"received_at": datetime(2024, 1, 1), "payload": payload}
        for payload in edge_cases
    ]
    messages = read_table_rows(data_dir, "prediction_requests") + extra_rows
    rows_by_field = group_rows(
        (
            {"member": field, **row}
            for row in messages
            for field in extract_json_fields(row["payload"])
        ),
        "member",
    )
    profile_df = monitoring.profile_payload_fields(
        create_df(spark, "prediction_requests", messages)
    )
    assert sorted(tuple(row.values()) for row in collect_rows(profile_df)) == sorted(
        (*field, len(rows), min(column(rows, "received_at")))
        for field, rows in rows_by_field.items()
    )
