"""Tests for language identification, including fallback to weaker signals."""

import numpy as np
import pytest

from delaycast.llm.language import LanguageModel, identify_languages
from delaycast.llm.markup import extract_declared_language, extract_visible_text
from delaycast.llm.queries import page_languages
from delaycast.sources.tables import create_small_dataframe
from tests.support import collect_rows, read_table_rows

PAGE_SCHEMA = "page_id bigint, url string, html string, language string"
ENGLISH = "the weather is what they were thinking about through the night "
GERMAN = "das Wetter ist über Nacht schlechter geworden und bleibt auch so "


def test_sample_page_languages_match_url_path(spark, sample):
    expected = {
        row["page_id"]: row["url"].split("/")[3]
        for row in read_table_rows(sample, "pages")
    }
    rows = collect_rows(page_languages(spark, sample))
    text_accuracy, combined_accuracy = (
        np.mean([row[column] == expected[row["page_id"]] for row in rows])
        for column in ("text_language", "language")
    )
    assert (
        len(rows) == len(expected)
        and combined_accuracy >= text_accuracy >= 0.95
        and combined_accuracy >= 0.98
    )


def test_combines_text_markup_and_url_signals(spark):
    training_rows = [
        (ENGLISH, "en-GB"),
        (GERMAN, "DE"),
        (None, "de"),
        ("stray", None),
        ("stray", "42"),
    ]
    model = LanguageModel.fit(
        create_small_dataframe(spark, training_rows, "text string, lang string")
    )
    assert model.languages == ["de", "en"]
    background_pages = [("http://a.german.com/", GERMAN)] * 20 + [
        ("http://huge.net/", ENGLISH)
    ] * 300
    background_pages += [
        (f"http://{subdomain}.german.com/", GERMAN) for subdomain in "bcdef"
    ]
    cases = {
        ("http://a.german.com/", f"<html lang=de>{ENGLISH * 3}"): "en",
        ("http://user@A.german.com:80/", "<p>123</p>"): "de",
        ("http://new.german.com/", None): "de",
        ("http://huge.net/", ""): "en",
        ("http://new.co.uk/", ""): "en",
        ("http://new.at/", ""): "de",
        ("http://new.org/", "<html lang='en-US'>"): "en",
        (None, f"<script>{ENGLISH * 9}</script>{GERMAN * 5000}"): "de",
    }
    rows = [
        *((None, *page, "x") for page in background_pages),
        *((i, *p, "x") for i, p in enumerate(cases)),
    ]
    pages = create_small_dataframe(spark, rows, PAGE_SCHEMA).coalesce(2)
    predictions = identify_languages(pages, model).collect()
    assert len(predictions) == len(rows) and all(
        0.5 <= row.confidence <= 1 for row in predictions
    )
    language_by_page = {
        row.page_id: row.language for row in predictions if row.page_id is not None
    }
    assert language_by_page == dict(enumerate(cases.values()))
    assert identify_languages(pages.limit(0), model).collect() == []


def test_model_without_languages_predicts_null(spark):
    model = LanguageModel.fit(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    [row] = identify_languages(
        create_small_dataframe(spark, [(1, None, ENGLISH, None)], PAGE_SCHEMA), model
    ).collect()
    assert (row.text_language, row.language, row.confidence) == (None, None, None)


@pytest.mark.parametrize(
    ("html", "text", "declared"),
    [
        (
            '<HTML xml:lang="fr"><nav>menu</nav>a&amp;b<!-- <p>c</p> -->1 < 2',
            "a b 1 < 2",
            "fr",
        ),
        ('<meta content="pt-BR" http-equiv="Content-Language">d<style>e', "d", "pt"),
        ('<html lang="english"><p lang="de">f', "f", None),
    ],
)
def test_extracts_visible_text_and_declared_language(spark, html, text, declared):
    page = create_small_dataframe(spark, [(html,)], "html string")
    visible_text, language_tag = page.select(
        extract_visible_text("html"), extract_declared_language("html")
    ).first()
    assert (visible_text.split(), language_tag) == (text.split(), declared)
