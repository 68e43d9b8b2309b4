"""Tests that feature hashing computes counts within each input row."""

from delaycast.sources.tables import create_small_dataframe
from delaycast.text.counts import hash_features
from tests.support import group_rows, collect_rows


def test_counts_colliding_features_without_aggregate_or_window(spark):
    rows = [(1, "b a c B d e b", "b"), (2, None, "x"), (3, "", None), (4, "z", None)]
    texts_df = create_small_dataframe(
        spark, rows, "id bigint, text string, code string"
    )
    features_df = hash_features(texts_df, ["code"], slots=2)
    plan = features_df._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Window" not in plan
    actual = collect_rows(features_df)
    assert sorted(tuple(row.values())[:4] for row in actual) == [
        (1, "code", "b", 1),
        *((1, "term", term, 3 if term == "b" else 1) for term in "abcde"),
        (2, "code", "x", 1),
        (4, "term", "z", 1),
    ]
    for slot_rows in group_rows(actual, "id", "slot").values():
        assert {row["slot_total"] for row in slot_rows} == {
            sum(row["occurrences"] for row in slot_rows)
        }
