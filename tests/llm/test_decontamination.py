"""Tests for phrase and proximity matching against a brute-force sliding-window search."""

import random
import re
from collections import Counter

import pytest

from delaycast.llm.decontamination import Decontaminator
from delaycast.llm.phrase_index import PhraseIndex
from delaycast.sources.tables import create_small_dataframe
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window, slop):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        terms = words(item_text)
        for offset in range(max(len(terms) - window + 1, bool(terms))):
            phrase = terms[offset : offset + window]
            for start in (i for i, word in enumerate(doc_words) if word == phrase[0]):
                num_matched = 0
                for end in range(
                    start, min(start + len(phrase) + slop, len(doc_words))
                ):
                    num_matched += doc_words[end] == phrase[num_matched]
                    if num_matched == len(phrase):
                        matched_positions.update(range(start, end + 1))
                        matched_item_ids.add(item_id)
                        break
    return (
        len(doc_words),
        len(matched_positions),
        tuple(sorted(matched_item_ids - {None})),
    )


@pytest.mark.parametrize(("slop", "large"), [(0, True), (2, False)])
def test_report_matches_brute_force(spark, request, slop, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(slop)

    def random_text(size):
        return "".join(
            rng.choice("aAbcdéÉ") + rng.choice([" ", ", ", "\n"]) for _ in range(size)
        )

    items = [(i, random_text(size)) for i, size in enumerate([3, 5, 6, 9, 12, 12], 8)]
    items += [
        (8, generate_text(50, 8)),
        (None, generate_text(53, 8)),
        (1, None),
        (2, "?!"),
        (3, "la " * 7),
        items[1],
    ]
    rows = [
        *((i, random_text(i * 4)) for i in range(60)),
        (60, items[4][1].upper()),
        *edge_case_rows(),
    ]
    decontaminator = Decontaminator(
        create_small_dataframe(spark, items, BENCHMARK_SCHEMA), window=5, slop=slop
    )
    report = decontaminator.report(documents(spark, rows))
    assert Counter(
        (*row[:3], tuple(row.item_ids)) for row in report.collect()
    ) == Counter(
        (doc_id, *brute_force_contamination(text, items, 5, slop))
        for doc_id, text in rows
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report))


def test_saved_index_finds_match_spans_and_filters_contaminated_rows(spark, tmp_path):
    item_text = generate_text(1, 11)
    docs = documents(
        spark, [(1, f"two words {item_text} more"), (2, generate_text(1, 9)), (3, None)]
    )
    PhraseIndex.build(docs, str(tmp_path / "index"))
    index = PhraseIndex.load(spark, str(tmp_path / "index"))
    decontaminator = Decontaminator(
        create_small_dataframe(spark, [(7, item_text)], BENCHMARK_SCHEMA), index=index
    )
    assert sorted(map(tuple, decontaminator.matches(docs).collect())) == [
        (1, [7], 2, 12),
        (1, [7], 3, 13),
    ]
    assert sorted(decontaminator.keep_clean(docs).collect()) == docs.collect()[1:]


def test_empty_benchmark_reports_no_contamination(spark):
    decontaminator = Decontaminator(create_small_dataframe(spark, [], BENCHMARK_SCHEMA))
    assert tuple(decontaminator.report(documents(spark, [(1, "a b")])).first()) == (
        1,
        2,
        0,
        [],
    )
