"""Tests for fingerprint feature selection against brute force, and for digest similarity."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from delaycast.llm.blocks import TextBlock
from delaycast.llm.fingerprints import (
    WINDOW_BYTES,
    Fingerprinter,
    digest_similarity,
    entropy_levels,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    generate_text,
    to_arrow_strings,
)


@pytest.fixture(scope="module")
def fingerprinter():
    levels = entropy_levels(TextBlock.of(to_arrow_strings([generate_text(0, 20_000)])))
    return Fingerprinter(np.bincount(levels, minlength=1001))


def test_rolling_entropy_matches_shannon_formula():
    text = (generate_text(1, 60) + "a" * 50 + generate_text(2, 20)).encode()
    levels = entropy_levels(TextBlock.of(to_arrow_strings(["before", text.decode()])))[
        len("before") + 1 :
    ]
    for start in range(len(text) - WINDOW_BYTES + 1):
        probs = (
            np.array(list(Counter(text[start : start + WINDOW_BYTES]).values()))
            / WINDOW_BYTES
        )
        assert (
            abs(levels[start] + 1000 * probs @ np.log2(probs) / math.log2(WINDOW_BYTES))
            <= 1.01
        )
    assert not levels[len(text) - WINDOW_BYTES + 1 :].any()


def test_feature_selection_matches_brute_force(fingerprinter):
    block = TextBlock.of(to_arrow_strings([generate_text(3, 300)]))
    levels = entropy_levels(block)
    counts = fingerprinter.level_counts
    popularity = Counter()
    for start in range(-WINDOW_BYTES, len(levels)):
        candidates = [
            i
            for i in range(start, start + WINDOW_BYTES)
            if 0 <= i < len(levels) and levels[i]
        ]
        if candidates:
            popularity[
                min(candidates, key=lambda i: (counts[levels[i]], levels[i], i))
            ] += 1
    expected_starts = sorted(
        i for i, score in popularity.items() if score >= WINDOW_BYTES // 4
    )
    assert fingerprinter.feature_starts(block).tolist() == expected_starts


def test_similarity_reflects_content_overlap(fingerprinter):
    first = generate_text(4, 3000)
    second = generate_text(5, 3000)
    other = generate_text(6, 3000)
    texts = [
        first + second,
        first + other,
        other[:1234] + first + second,
        other,
        second[900:4000],
    ]
    whole, half, shifted, unrelated, excerpt = fingerprinter.digests(
        to_arrow_strings(texts)
    ).to_pylist()
    assert (
        digest_similarity(whole, half)
        == digest_similarity(half, whole)
        == pytest.approx(0.5, abs=0.08)
    )
    assert (
        min(digest_similarity(whole, shifted), digest_similarity(whole, excerpt)) > 0.93
    )
    assert digest_similarity(whole, unrelated) < 0.02


def test_digest_is_independent_of_batching(fingerprinter):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(7, 40)[:size]
            for size in range(WINDOW_BYTES - 2, WINDOW_BYTES + 3)
        ),
    ]
    unbatched_digests = [
        fingerprinter.digests(to_arrow_strings([text]))[0].as_py() for text in texts
    ]
    assert (
        fingerprinter.digests(to_arrow_strings(texts)).to_pylist() == unbatched_digests
    )


def test_distinct_edge_case_texts_have_distinct_digests(spark):
    docs = documents(spark, edge_case_rows())
    fingerprints_df = fingerprint_documents(docs)
    similarity_rows = fingerprints_df.select(
        "fingerprint",
        fingerprint_similarity("fingerprint", "fingerprint"),
        fingerprint_similarity("fingerprint", lit(None).cast("binary")),
    ).collect()
    assert {
        (self_score, null_score) for _, self_score, null_score in similarity_rows
    } == {(1.0, None)}
    texts = [text or "" for _, text in edge_case_rows()]
    digests = [bytes(row.fingerprint) for row in similarity_rows]
    assert (
        len(set(texts))
        == len(set(digests))
        == len(set(zip(texts, digests, strict=True)))
    )
    assert fingerprint_documents(docs.limit(0)).collect() == []
