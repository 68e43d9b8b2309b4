"""Tests for text features, similarity search and text models."""

import itertools
import math
import re
from collections import Counter
from datetime import datetime
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from delaycast.sources.published import load_model
from delaycast.sources.tables import create_small_dataframe
from delaycast.text import meaning, queries, similarity
from delaycast.text.classifier import tune_classifier
from delaycast.text.counts import STOP_WORDS
from tests.support import column, read_deduplicated_rows, group_rows, collect_rows


def tokenize_review(review):
    return re.findall(r"\S+", (review["body"] or "").lower(), re.ASCII)


@pytest.fixture
def two_themes(spark):
    """Generate texts that each sample words from one of two disjoint vocabularies."""
    rng = Random(1)
    rows = [
        (
            text_id,
            " ".join(f"{theme}{rng.randrange(12)}" for _ in range(30)),
            theme == "food",
        )
        for text_id, theme in enumerate(["food", "gate"] * 300)
    ]
    return create_small_dataframe(
        spark, rows, "id bigint, text string, is_food boolean"
    )


def test_hashed_features(spark, data_dir):
    expected = Counter()
    for review in read_deduplicated_rows(data_dir, "reviews"):
        expected.update(
            (review["review_id"], "term", term) for term in tokenize_review(review)
        )
        if review["airport"] is not None:
            expected[review["review_id"], "airport", review["airport"]] = 1
    rows = collect_rows(queries.review_hashed_features(spark, data_dir))
    assert {
        (r["review_id"], r["kind"], r["feature"]): r["occurrences"] for r in rows
    } == expected
    feature_count = len(group_rows(rows, "kind", "feature"))
    assert len(group_rows(rows, "kind", "feature", "slot")) == feature_count
    assert (
        len(group_rows(rows, "slot"))
        >= 0.95 * 2**18 * (1 - math.exp(-feature_count / 2**18)) - 1
    )
    for bucket in group_rows(rows, "review_id", "slot").values():
        assert {row["slot_total"] for row in bucket} == {
            sum(row["occurrences"] for row in bucket)
        }


def test_similar_reviews_match_brute_force_jaccard(spark, data_dir):
    bigrams = {
        r["review_id"]: set(itertools.pairwise(tokenize_review(r)))
        for r in read_deduplicated_rows(data_dir, "reviews")
    }
    expected = {}
    for a, b in itertools.combinations(
        sorted(key for key in bigrams if bigrams[key]), 2
    ):
        intersection_size = len(bigrams[a] & bigrams[b])
        union_size = len(bigrams[a]) + len(bigrams[b]) - intersection_size
        if 5 * intersection_size > 2 * union_size:
            expected[a, b] = 1 - intersection_size / union_size
    rows = queries.similar_reviews(spark, data_dir).collect()
    actual = {row[:2]: row.distance for row in rows}
    assert len(actual) == len(rows) == len(expected)
    assert all(
        distance == pytest.approx(expected[pair]) for pair, distance in actual.items()
    )
    assert all(pair in actual for pair, distance in expected.items() if distance == 0)


def test_more_hash_buckets_improve_auc(spark, sample):
    candidates = collect_rows(queries.review_classifier_tuning(spark, sample))
    aucs = {(row["slots"], row["penalty"]): row["mean_auc"] for row in candidates}
    (chosen,) = (row for row in candidates if row["chosen"])
    assert len(aucs) == 6 and chosen["mean_auc"] == max(aucs.values()) >= 0.7
    assert all(aucs[1000, penalty] > aucs[10, penalty] for penalty in (0.1, 0.01))


def test_tuning_handles_edge_case_reviews(spark, odd_dir):
    candidates = collect_rows(queries.review_classifier_tuning(spark, odd_dir))
    assert column(candidates, "chosen").sum() == 1
    assert all(0 <= row["mean_auc"] <= 1 for row in candidates)


def test_saved_classifier_scores_raw_text(spark, two_themes, tmp_path):
    tune_classifier(
        two_themes, "is_food", str(tmp_path), slots=[1, 500], penalties=[0.1]
    )
    input_df = create_small_dataframe(
        spark, [("FOOD1 food2",), ("gate3\tgate4",)], "text string"
    )
    scored_df = load_model(spark, PipelineModel, str(tmp_path)).transform(input_df)
    assert [row.prediction for row in scored_df.collect()] == [1, 0]


def test_nearest_words_belong_to_same_theme(two_themes):
    words_df, texts_df = meaning.fit_word_vectors(two_themes)
    rows = collect_rows(words_df)
    assert all(
        {neighbour[:4] for neighbour in row["nearest_words"]} == {row["word"][:4]}
        for row in rows
    )
    vectors = {row["word"]: row["vector"] for row in rows}
    doc = texts_df.join(two_themes, "id").first()
    assert np.allclose(
        doc.vector, np.mean([vectors[word] for word in doc.text.split()], axis=0)
    )


def test_topic_model_recovers_themes(two_themes):
    topics_df, texts_df = meaning.fit_topics(two_themes, k=2)
    themes = {
        row.topic: {term[:4] for term in row.terms} for row in topics_df.collect()
    }
    assert all(
        themes[row.topic] == {row.text[:4]}
        for row in texts_df.join(two_themes, "id").collect()
    )


def test_every_non_null_review_gets_vector_and_topic_mixture(spark, data_dir):
    expected_ids = sorted(
        r["review_id"]
        for r in read_deduplicated_rows(data_dir, "reviews")
        if r["body"] is not None
    )
    vectors = group_rows(
        collect_rows(queries.review_word_vectors(spark, data_dir)), "kind"
    )
    assert sorted(column(vectors["review"], "review_id")) == expected_ids
    assert np.isfinite(column(vectors["review"], "vector")).all()
    assert all(
        len(set(row["nearest_words"]) - {row["word"]}) == 5 for row in vectors["word"]
    )
    topics = group_rows(collect_rows(queries.review_topics(spark, data_dir)), "kind")
    assert sorted(column(topics["topic"], "topic")) == list(range(10))
    assert sorted(column(topics["review"], "review_id")) == expected_ids
    assert np.allclose(column(topics["review"], "weights").sum(axis=1), 1)


def split_reviews_at_cutoff(data_dir):
    reviews = [
        row
        for row in read_deduplicated_rows(data_dir, "reviews")
        if row["body"] is not None
    ]
    cutoff = sorted(row["received_at"] for row in reviews)[len(reviews) // 2]
    splits = (
        [r for r in reviews if (r["received_at"] >= cutoff) == is_new]
        for is_new in (False, True)
    )
    return *splits, datetime.isoformat(cutoff)


def test_common_prefix_generates_no_candidate_pairs(spark, monkeypatch):
    candidate_counts = []
    original_measured = similarity._measured

    def measured_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_measured(pairs, *args)

    monkeypatch.setattr(similarity, "_measured", measured_spy)
    rows = [
        (n, "a b c d e " + " ".join(f"{n}-{i}" for i in range(6))) for n in range(500)
    ]
    assert similarity.similar_texts(
        create_small_dataframe(spark, rows, "id bigint, text string")
    ).isEmpty()
    assert candidate_counts == [0]


def test_new_reviews_match_nearest_earlier_reviews(spark, data_dir):
    earlier, new, cutoff = split_reviews_at_cutoff(data_dir)
    bigrams = {
        row["review_id"]: set(itertools.pairwise(tokenize_review(row)))
        for row in earlier + new
    }
    expected = {}
    for review_id in (row["review_id"] for row in new if bigrams[row["review_id"]]):
        query, earlier_ids = bigrams[review_id], (row["review_id"] for row in earlier)
        candidates = (
            (len(query ^ bigrams[i]) / len(query | bigrams[i]), i)
            for i in earlier_ids
            if query & bigrams[i]
        )
        nearest = sorted(candidate for candidate in candidates if candidate[0] < 0.6)[
            :2
        ]
        expected[review_id] = (
            len(query),
            [match_id for _, match_id in nearest],
            [distance for distance, _ in nearest],
        )
    rows = queries.new_review_matches(spark, data_dir, cutoff).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_collection_returns_all_texts_within_distance(spark, tmp_path):
    texts_df = create_small_dataframe(
        spark, enumerate(["a b c", "A b c", "a b x", "y z"]), "id bigint, text string"
    )
    matches_df = similarity.TextCollection.build(texts_df, str(tmp_path)).within(
        texts_df.filter("id = 0"), 0.7
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (0, 0, 0),
        (0, 1, 0),
        (0, 2, 2 / 3),
    ]


def test_saved_topic_model_beats_unigram_baseline_on_new_reviews(spark, sample):
    def extract_terms(review):
        return [
            w
            for w in re.findall(r"[^\W_]+", review["body"].lower())
            if w not in STOP_WORDS
        ]

    earlier, new, cutoff = split_reviews_at_cutoff(sample)
    counts = Counter(word for review in earlier for word in extract_terms(review))
    rows = group_rows(
        collect_rows(queries.new_review_topics(spark, sample, cutoff)), "kind"
    )
    word_probs = {row["term"]: row["weights"] for row in rows["term"]}
    assert word_probs.keys() == counts.keys() and np.allclose(
        np.sum(list(word_probs.values()), axis=0), 1
    )
    mixtures = {row["review_id"]: row for row in rows["review"]}
    total = counts.total()
    gains = []
    for review in new:
        row, known = mixtures[review["review_id"]], [
            w for w in extract_terms(review) if w in counts
        ]
        assert (row["known_terms"], row["unknown_terms"]) == (
            len(known),
            len(extract_terms(review)) - len(known),
        )
        log_probs = [
            math.log(np.dot(word_probs[word], row["weights"])) for word in known
        ]
        assert row["log_perplexity"] == (
            pytest.approx(-np.mean(log_probs)) if known else None
        )
        gains += [
            log_prob - math.log(counts[word] / total)
            for log_prob, word in zip(log_probs, known)
        ]
    assert np.mean(gains) >= 0.3
