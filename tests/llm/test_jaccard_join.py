"""Tests for Jaccard join groups, pairs and deduplication against an all-pairs comparison."""

import itertools
import random
from collections import Counter

import pytest

from delaycast.llm import jaccard_join
from delaycast.llm.jaccard_join import JaccardJoin
from delaycast.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    generate_text,
    to_arrow_strings,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "two", f"rare{seed}"])
    return " ".join(words)


def brute_force_components(rows):
    """Return shingle sets, similarity edges between row indices, and each row's connected component."""
    row_shingles = [shingles(text) for _, text in rows]
    edges = {}
    components = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(row_shingles[a] & row_shingles[b])
        if overlap and 4 * overlap >= 3 * (
            union_size := len(row_shingles[a]) + len(row_shingles[b]) - overlap
        ):
            edges[a, b] = overlap / union_size
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return row_shingles, edges, components


@pytest.fixture(scope="module")
def rows():
    chain_words = generate_text(1, 200).split()
    threshold_words = generate_text(2, 44).split()
    header = generate_text(3, 60)
    texts = [
        *(
            apply_random_edits(generate_text(4, 90), seed % 6, seed)
            for seed in range(120)
        ),
        *(" ".join(chain_words[i : i + 60]) for i in range(0, 140, 7)),
        *(" ".join(threshold_words[:size]) for size in (44, 34, 26)),
        *(f"{header} {generate_text(seed, 5 + seed % 12)}" for seed in range(100, 125)),
        *["Four short Words here", "four  SHORT words\nhere", "Écho", "écho", "", None],
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def test_shingle_sets_have_expected_sizes():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "a b c d e f",
        "a" * 9 + " " + "a" * 17,
    ]
    assert list(map(len, shingle_sets(to_arrow_strings(texts)))) == [
        len(shingles(text)) for text in texts
    ]


def test_groups_match_brute_force(spark, rows, as_if_large):
    row_shingles, _, components = brute_force_components(rows)
    component_doc_ids = [
        [rows[i][0] for i in members if rows[i][0] is not None]
        for members in components
    ]
    expected = [
        (doc_id, len(shingle_set), min(member_ids, default=None), len(members))
        for (doc_id, _), shingle_set, member_ids, members in zip(
            rows, row_shingles, component_doc_ids, components
        )
    ]
    assert Counter(
        map(tuple, JaccardJoin(documents(spark, rows)).groups().collect())
    ) == Counter(expected)


def test_pairs_link_counts_and_deduplication_match_brute_force(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_TILE_POSTINGS", 7)
    monkeypatch.setattr(jaccard_join, "_PAIRS_PER_POSTING", 0)
    row_shingles, edges, components = brute_force_components(rows)
    docs = documents(spark, rows)
    join = JaccardJoin(docs)
    first_indices = {row_shingles.index(shingle_set) for shingle_set in row_shingles}
    assert Counter(map(tuple, join.pairs().collect())) == Counter(
        (rows[a][0], rows[b][0], similarity)
        for (a, b), similarity in edges.items()
        if {a, b} <= first_indices
    )
    degrees = Counter(itertools.chain.from_iterable(edges))
    assert Counter(map(tuple, join.link_counts().collect())) == Counter(
        (doc_id, degrees[i]) for i, (doc_id, _) in enumerate(rows)
    )
    input_rows = docs.collect()
    deduplicated_rows = [
        input_rows[i] for i in {min(members) for members in components}
    ]
    assert Counter(join.keep_first().collect()) == Counter(deduplicated_rows)


def test_large_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    near_duplicates = [
        (seed, apply_random_edits(generate_text(5, 120), 1, seed))
        for seed in range(1500)
    ]
    pair_counts = []
    original_verify = JaccardJoin._verified

    def count_and_verify(self, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    groups = JaccardJoin(documents(spark, near_duplicates)).groups().collect()
    assert {(row.component_id, row.component_size) for row in groups} == {(0, 1500)}
    assert sum(pair_counts) < 10 * len(near_duplicates)


@pytest.mark.parametrize("few", [[], [(1, None), (2, " ")]])
def test_groups_handle_empty_input_and_blank_text(spark, few):
    join = JaccardJoin(documents(spark, few))
    assert sorted(map(tuple, join.groups().collect())) == [
        (doc_id, 0, doc_id, 1) for doc_id, _ in few
    ]
