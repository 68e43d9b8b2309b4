"""Tests for pattern mining (checked against brute force) and account name cleaning."""

import hashlib
import itertools
import re
from functools import cache
from random import Random

from delaycast.sources.tables import create_small_dataframe
from delaycast.web import queries
from delaycast.web.accounts import clean_names, register_cleaning_rule
from delaycast.web.sequences import frequent_sequences
from tests.support import approx_values, create_df, group_rows, read_table_rows


def test_itemsets_and_association_rules_match_brute_force(spark, data_dir):
    views = [
        r
        for r in read_table_rows(data_dir, "page_views")
        if None not in (r["user_id"], r["url"])
    ]
    baskets = [
        {row["url"] for row in rows} for rows in group_rows(views, "user_id").values()
    ]
    counts, frequent_itemsets = {}, [()]
    while frequent_itemsets:
        candidates = [
            (*items, url)
            for items in frequent_itemsets
            for url in set().union(*baskets)
            if (url,) > items[-1:]
        ]
        candidate_counts = {
            items: sum(basket >= set(items) for basket in baskets)
            for items in candidates
        }
        frequent_itemsets = {
            items: n
            for items, n in candidate_counts.items()
            if 10 * n >= 3 * len(baskets)
        }
        counts |= frequent_itemsets
    expected = {}
    for items, n in counts.items():
        expected[" ".join(items), None] = approx_values(
            [n, n / len(baskets), None, None]
        )
        for url in items:
            antecedent = tuple(item for item in items if item != url)
            if antecedent and 5 * n >= 4 * counts[antecedent]:
                lift = n / counts[antecedent] * len(baskets) / counts[url,]
                expected[" ".join(antecedent), url] = approx_values(
                    [n, n / len(baskets), n / counts[antecedent], lift]
                )
    assert {
        row[:2]: row[2:]
        for row in queries.page_itemset_rules(spark, data_dir).collect()
    } == expected


def brute_force_sequences(events):
    histories = {}
    for user, time, item in sorted(event for event in events if None not in event):
        histories.setdefault(user, {}).setdefault(time, set()).add(item)

    def contains_pattern(history, pattern):
        itemsets = iter(history.values())
        return all(
            any(itemset >= set(required_items) for itemset in itemsets)
            for required_items in pattern
        )

    all_frequent, candidates = {}, {
        ((event[2],),) for event in events if None not in event
    }
    for _ in range(5):
        counts = {
            pattern: sum(contains_pattern(h, pattern) for h in histories.values())
            for pattern in candidates
        }
        frequent = {
            pattern: n for pattern, n in counts.items() if 2 * n >= len(histories)
        }
        all_frequent |= frequent
        extensions = list(
            itertools.product(frequent, {pattern[0][0] for pattern in all_frequent})
        )
        candidates = [(*pattern, (item,)) for pattern, item in extensions]
        candidates += [
            (*pattern[:-1], (*pattern[-1], item))
            for pattern, item in extensions
            if item > pattern[-1][-1]
        ]
    return {
        " > ".join(map(" ".join, pattern)): n for pattern, n in all_frequent.items()
    }


def test_page_sequences_match_brute_force(spark, data_dir):
    views = [
        (r["user_id"], r["viewed_at"], r["url"])
        for r in read_table_rows(data_dir, "page_views")
    ]
    assert dict(
        queries.page_sequences(spark, data_dir).collect()
    ) == brute_force_sequences(views)


def test_sequences_with_tied_timestamps_and_user_skew(spark):
    rng = Random(1)
    events = [
        (rng.randrange(12), rng.randrange(5), rng.choice("aabbc")) for _ in range(150)
    ]
    events += [(0, rng.randrange(5000), rng.choice("abcd")) for _ in range(3000)]
    events_df = create_small_dataframe(spark, events, "user int, time int, item string")
    expected = brute_force_sequences(events)
    assert "a b > a b" in expected
    assert sorted(
        map(tuple, frequent_sequences(events_df, "user", "time", "item").collect())
    ) == sorted(expected.items())


@cache
def edits(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_name_cleanup(spark, data_dir):
    expected = {}
    for row in read_table_rows(data_dir, "travelers"):
        words = re.findall(r"\S+", (row["full_name"] or "").lower(), re.ASCII)
        name = " ".join(word[0].upper() + word[1:] for word in words)
        initials = "".join(word[0].upper() for word in words)
        derived_fields = [
            name,
            initials,
            hashlib.sha256(name.encode()).hexdigest(),
            edits(row["handle"], "_".join(words)),
        ]
        trailing_digits = re.search(r"[0-9]*\Z", row["handle"])[0] or None
        expected[row["user_id"]] = (
            len(words),
            *(derived_fields if words else [None] * 4),
            trailing_digits,
        )
    assert {
        row[0]: row[1:]
        for row in queries.traveler_name_cleanup(spark, data_dir).collect()
    } == expected


def test_cleaning_rule_works_in_sql_and_dataframe_api(spark):
    rule = register_cleaning_rule(
        spark, "without_title", lambda name: name.removeprefix("Dr. ")
    )
    assert tuple(
        spark.sql("SELECT without_title('Dr. Bo'), without_title(string(NULL))").first()
    ) == ("Bo", None)
    travelers = create_df(
        spark, "travelers", [{"user_id": 1, "handle": "bo", "full_name": "Dr. bo"}]
    )
    assert clean_names(travelers, rule).first().clean_name == "Bo"
