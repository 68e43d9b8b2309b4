"""Tests for the wildcard automaton against equivalent regexes, and for URL rule precedence."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from delaycast.llm.url_filter import Rule, WildcardAutomaton, apply_url_rules
from delaycast.sources.tables import create_small_dataframe
from tests.llm.support import get_physical_plan, to_arrow_strings


def glob_to_regex(glob: str) -> str:
    host, slash, path = glob.partition("/")
    host = host.replace("*", "[^/]*").replace("?", "[^/]")
    return host + slash + path.replace("*", ".*").replace("?", ".")


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("abé/*?", max_size=8), max_size=40),
    st.lists(st.text("abé€/", max_size=9), min_size=1, max_size=30),
)
def test_first_match_agrees_with_regex(globs, texts):
    match_indices = WildcardAutomaton([glob.encode() for glob in globs]).first_matches(
        to_arrow_strings(texts)
    )
    for text, match_index in zip(texts, match_indices):
        regex_matches = (
            i for i, glob in enumerate(globs) if re.fullmatch(glob_to_regex(glob), text)
        )
        assert match_index == next(regex_matches, -1)


def test_glob_can_span_multiple_machine_words():
    automaton = WildcardAutomaton([b"a" * 150 + b"*\\*"])
    texts = ["a" * 150 + "bc*", "a" * 149 + "bc*", "a" * 150 + "bc"]
    assert automaton.first_matches(to_arrow_strings(texts)).tolist() == [0, -1, -1]


def test_longest_matching_rule_takes_precedence(spark):
    rule_lines = [
        "allow org/",
        "block Example.org/es/",
        "block ads?.*",
        "allow b.net/a",
        "block ?.net/a",
    ]
    cases = {
        "https://WWW.Example.ORG/es/1?next=/fr/": ("Example.org/es/", "block"),
        "https://example.org/ES/1": ("org/", "allow"),
        "https://notexample.org/es/1": ("org/", "allow"),
        "https://example.org": (None, "review"),
        "https://x.com/example.org/es/": (None, "review"),
        "https://x.com?u=http://example.org/es/": (None, "review"),
        "http://m.adsé.co.uk#top": ("ads?.*", "block"),
        "http://b.net/a": ("?.net/a", "block"),
        "http://" + "a." * 9000 + "org/\n": ("org/", "allow"),
        "example.org/es/": (None, "review"),
        "": (None, "review"),
        None: (None, "review"),
    }
    rows = [(i or None, url, "clash") for i, url in enumerate(cases)] * 2
    pages = create_small_dataframe(
        spark, rows, "page_id bigint, url string, host string"
    ).coalesce(1)
    verdicts_df = apply_url_rules(
        pages, [Rule.parse(line) for line in rule_lines], default="review"
    )
    assert [(row.rule, row.verdict) for row in verdicts_df.collect()] == list(
        cases.values()
    ) * 2
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert {row.verdict for row in apply_url_rules(pages, []).collect()} == {"allow"}
    assert apply_url_rules(pages.limit(0), []).collect() == []


@pytest.mark.parametrize("line", ["deny org/", "allow /path"])
def test_rejects_invalid_rules(line):
    with pytest.raises(ValueError):
        Rule.parse(line)
