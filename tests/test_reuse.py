"""Test reuse of saved association rules and feature selections, and quarantine replay."""

import json
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException

from delaycast.features.categorical import CategoricalSelection, count_selected_features
from delaycast.features.queries import flight_categorical_selection
from delaycast.service import queries as service
from delaycast.service.predictor import PredictionStore
from delaycast.service.replay import Quarantine
from delaycast.sources.tables import create_small_dataframe
from delaycast.streaming.sinks import UpsertTable
from delaycast.web.queries import page_itemset_rules, page_rule_suggestions
from tests.support import group_rows, read_table_rows, usable_flight_rows


def test_rule_suggestions_match_brute_force(spark, sample):
    rules = [
        rule for rule in page_itemset_rules(spark, sample).collect() if rule.consequent
    ]
    views = [
        r
        for r in read_table_rows(sample, "page_views")
        if None not in (r["user_id"], r["url"])
    ]
    expected = set()
    for user, user_views in group_rows(views, "user_id").items():
        basket, confidences = {row["url"] for row in user_views}, defaultdict(list)
        for rule in rules:
            if basket >= set(rule.itemset.split(" ")) and rule.consequent not in basket:
                confidences[rule.consequent].append(rule.confidence)
        expected |= {(user, url, len(c), max(c)) for url, c in confidences.items()} or {
            (user, None, 0, None)
        }
    actual = page_rule_suggestions(spark, sample).collect()
    assert (
        rules and len(actual) == len(expected) and set(map(tuple, actual)) == expected
    )


def test_categorical_selection_round_trips_and_indexes_new_data(spark, tmp_path):
    schema = "label int, wide int, noise int, telling int"
    train_df = create_small_dataframe(
        spark, [(n % 2, n, n % 3 - 1, 5 * (n % 2) + 2) for n in range(60)], schema
    )
    CategoricalSelection.fit(train_df, train_df.columns[1:], "label", 3).save(
        spark, str(tmp_path)
    )
    saved_model = CategoricalSelection.load(spark, str(tmp_path))
    assert saved_model == CategoricalSelection(
        {"noise": [0, -1, 1], "telling": [2, 7]}, ["telling"]
    )
    new_df = create_small_dataframe(spark, [(0, 99, -1, 7), (0, 99, 4, 2)], schema)
    assert list(map(tuple, saved_model.index(new_df, "keep").collect())) == [
        (0, 99, 1, 1),
        (0, 99, 3, 0),
    ]
    assert saved_model.index(new_df, "skip").count() == 1
    with pytest.raises(PySparkException, match="unseen noise"):
        saved_model.index(new_df).collect()


def test_feature_selection_rules():
    thresholds = {
        "count": 1,
        "share": 0.4,
        "false_positive": 0.05,
        "false_discovery": 0.05,
    }
    thresholds["family_wise"] = 0.05
    p_values = [0.001, 0.021, 0.029, 0.045, 0.5]
    assert [
        count_selected_features(p_values, *rule) for rule in thresholds.items()
    ] == [1, 2, 4, 3, 1]


def test_flight_weekdays_are_zero_indexed(spark, sample):
    rows = sorted(flight_categorical_selection(spark, sample).collect())
    for row, flight in zip(rows, usable_flight_rows(sample), strict=True):
        dep_delay, distance, day, weekday, day_of_year = flight["features"]
        assert row.indexed_features[:5] == [
            dep_delay,
            distance,
            day,
            weekday - 1,
            day_of_year,
        ]
        feature_index = {"day_of_week": 3, "carrier_index": 5}[row.selected_feature]
        assert row.selected_value == row.indexed_features[feature_index]


def test_replay_responds_exactly_once_after_failure(
    spark, sample, tmp_path, monkeypatch
):
    original_replay = Quarantine.replay

    def fail_and_retry_last_replay(quarantine, *paths):
        if not quarantine.answered().isEmpty():
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(UpsertTable, "upsert", lambda *_: 1 / 0)
                original_replay(quarantine, *paths)
        original_replay(quarantine, *paths)

    monkeypatch.setattr(Quarantine, "replay", fail_and_retry_last_replay)
    monkeypatch.setattr(service, "new_folder", lambda *_: str(tmp_path))
    rows = service.quarantine_replay(spark, sample).collect()
    assert len({row.message_id for row in rows}) == len(rows)
    assert len(rows) == len(read_table_rows(sample, "prediction_requests"))
    assert {row.answered_round for row in rows} >= {None, 0, 2}
    for row in rows:
        assert (
            (row.status == "scored")
            == (row.prediction is not None)
            == (row.distance is not None)
        )
        assert (row.first_status == "scored") == (row.answered_round == 0)
        assert (row.status == "malformed") == (row.request_id is None)
    files = (tmp_path / "predictor" / "responses").glob("*/part-*")
    published_ids = [
        json.loads(line)["message_id"]
        for f in files
        for line in f.read_bytes().splitlines()
    ]
    stored_rows = (
        PredictionStore(spark, f"{tmp_path}/predictor/store").answers.read().collect()
    )
    scored_ids = sorted(row.message_id for row in rows if row.status == "scored")
    assert (
        sorted(published_ids)
        == sorted(row.message_id for row in stored_rows)
        == scored_ids
    )
