"""Test that similarity search prunes incidental shingle matches without losing similar pairs."""

import itertools
from random import Random

import pytest

from delaycast.plans.lineage import materialize
from delaycast.sources.tables import create_small_dataframe
from delaycast.text import similarity

SCHEMA = "id bigint, text string"


@pytest.fixture
def proposed(monkeypatch):
    """Record how many candidate pairs get a full shingle set comparison in each search."""
    counts = []
    original_measure = similarity._measured

    def count_and_measure(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_measure(pairs_df, *args)

    monkeypatch.setattr(similarity, "_measured", count_and_measure)
    monkeypatch.setattr(similarity, "_RANKED_SHINGLES", 500)
    monkeypatch.setattr(similarity, "_PART_POSTINGS", 5)
    return counts


def generate_near_duplicate_texts():
    """Generate texts from a small vocabulary, each paired with a truncated, edited copy."""
    rng, texts = Random(3), []
    for length in [3, 8, 20, 50, 120, 300] * 25:
        words = [rng.randrange(80) for _ in range(length)]
        edited = [word if rng.random() < 0.85 else rng.randrange(80) for word in words]
        texts += rng.sample([words, edited[: rng.randint(length // 2 + 1, length)]], 2)
    return [(text_id, " ".join(map(str, words))) for text_id, words in enumerate(texts)]


def brute_force_similar_pairs(rows, distance_threshold):
    sets = {text_id: set(itertools.pairwise(text.split())) for text_id, text in rows}
    pairs = itertools.combinations(sets, 2)
    distances = (
        (a, b, len(sets[a] ^ sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    )
    return [pair for pair in distances if pair[2] < distance_threshold]


def test_similar_texts_prunes_false_positive_candidates(spark, proposed):
    rows = generate_near_duplicate_texts()
    matches = similarity.similar_texts(
        create_small_dataframe(spark, rows, SCHEMA)
    ).collect()
    assert sorted(map(tuple, matches)) == brute_force_similar_pairs(rows, 0.6)
    assert 50 < len(matches) <= proposed[0] < 2 * len(matches)


def test_collection_search_prunes_false_positive_candidates(spark, proposed, tmp_path):
    rows = generate_near_duplicate_texts()
    corpus_df, query_df = (
        create_small_dataframe(spark, rows[offset::2], SCHEMA) for offset in (0, 1)
    )
    matches = (
        similarity.TextCollection.build(corpus_df, str(tmp_path))
        .within(query_df, 0.6)
        .collect()
    )
    expected = [
        (a, b, distance)
        for a, b, distance in brute_force_similar_pairs(rows, 0.6)
        if (a + b) % 2
    ]
    assert sorted((*sorted(row[:2]), row.distance) for row in matches) == expected
    assert 50 < len(matches) <= proposed[0] < 2 * len(matches)


def test_deduplication_does_not_shuffle_shingle_sets(spark):
    rows = [
        (3, "a b c"),
        (2, "A b c"),
        (2, "A b c"),
        (None, "a b c"),
        (None, "d e"),
        (7, "f g"),
    ]
    shingled_df = materialize(
        similarity._shingle(create_small_dataframe(spark, rows, SCHEMA))
    )
    deduplicated_df = similarity._deduplicate_shingle_sets(shingled_df)
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = [
        (row.id, len(row.shingles)) for row in deduplicated_df.orderBy("id").collect()
    ]
    assert actual == [(None, 1), (2, 2), (7, 1)]
