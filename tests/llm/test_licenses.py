"""Tests for license scanning against a brute-force comparison of all passages and templates."""

import itertools
import re

import pytest

from delaycast.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from delaycast.llm.licenses import find_license_matches, scan_licenses
from delaycast.llm.queries import document_licenses
from delaycast.sources.tables import create_small_dataframe
from tests.llm.support import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import sample_dir, read_table_rows


def bigrams(text):
    return set(
        itertools.pairwise(
            re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        )
    )


def test_scan_matches_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    templates = [(bigrams(text), name) for name, text in standard_templates()]
    expected = {}
    for row in read_table_rows(data_dir, "documents"):
        passages = {row["text"]}
        for separator in (r"\n[ \t\r]*\n", "\n", r"[.!?] |\n"):
            passages |= set(re.split(separator, row["text"]))
        best_matches = [
            max(
                (2 * len(passage & template) / (len(passage) + len(template)), name)
                for template, name in templates
            )
            for passage in map(bigrams, passages)
        ]
        expected[row["doc_id"]] = sorted(
            {name for dice, name in best_matches if dice >= 0.8}
        )
    licenses_df = document_licenses(spark, data_dir)
    assert {row.doc_id: row.licenses for row in licenses_df.collect()} == expected
    assert any(expected.values())
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(licenses_df)
    )


def test_detects_notices_at_each_passage_level_and_none_in_edge_cases(spark):
    mit_text = max(
        (text for name, text in standard_templates() if name == "MIT"), key=len
    )
    header = "/* Copyright 2020 Nobody. All rights reserved." + mit_text.replace(
        "\n", "\n * "
    )
    cases = {
        f"{header} */\n\n{generate_text(1, 900)}": (
            "MIT",
            [ALL_RIGHTS_RESERVED, "MIT"],
        ),
        f"{generate_text(2, 40)}. LICENCED under CC BY-NC 4.0! {generate_text(3, 9)}": (
            "CC-BY-NC-4.0",
            None,
        ),
        f"{generate_text(4, 40)}\nLicensed under CC BY 4.0": ("CC-BY-4.0", None),
        "This work is licensed under the GNU General Public License, version 2": (
            "GPL-2.0-only",
            None,
        ),
    }
    rows = [
        *enumerate(cases),
        (1, list(cases)[1]),
        (7, "My license was released."),
        *edge_case_rows(),
    ]
    results = scan_licenses(documents(spark, rows)).collect()
    assert len(results) == len(rows)
    expected = dict(enumerate(cases.values()))
    for row in results:
        primary, all_licenses = expected.get(row.doc_id, (None, []))
        assert (row.license, row.licenses) == (
            primary,
            [primary] if all_licenses is None else all_licenses,
        )
        assert row.dice is None or 0.8 <= row.dice <= 1


def test_passage_at_size_limit_matches_with_position(spark):
    template_rows = [
        ("short", "a b c"),
        ("short", "A, b c"),
        (None, "a b c d"),
        ("none", None),
    ]
    templates = create_small_dataframe(
        spark, template_rows, "license string, text string"
    )
    docs = documents(spark, [(1, "x y z\n\nu v w\np q. a b c d"), (2, "a b c d e")])
    [match] = find_license_matches(docs, templates).drop("text_hash").collect()
    assert tuple(match) == (1, 2, 2, 2, "short", pytest.approx(0.8), 2)
    assert scan_licenses(docs.limit(0), templates.limit(0)).collect() == []
