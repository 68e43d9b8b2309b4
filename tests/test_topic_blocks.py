"""Compare block-partitioned topic models with a per-document reference implementation."""

from collections import Counter
from random import Random

import numpy as np

from delaycast.sources.tables import create_small_dataframe
from delaycast.text import meaning
from delaycast.text.blocks import WordBlocks

SCHEMA = "id bigint, text string"


def generate_texts():
    rng = Random(5)
    texts = [
        " ".join(f"w{rng.randrange(20)}" for _ in range(n % 30)) for n in range(200)
    ]
    return list(enumerate([*texts, None]))


def collect_word_probabilities(model):
    return {row.word: np.array(row.chances) for row in model.table.collect()}


def infer_topics(text, word_probs):
    word_counts = Counter(word for word in text.split() if word in word_probs)
    prob_matrix = np.array([word_probs[word] for word in word_counts])
    counts = np.array(list(word_counts.values()))
    topic_weights = np.ones(prob_matrix.shape[1])
    for _ in range(25):
        topic_counts = (
            prob_matrix
            * topic_weights
            * (counts / (prob_matrix @ topic_weights))[:, None]
        )
        topic_weights = topic_counts.sum(axis=0) + 0.1
        topic_weights /= topic_weights.sum()
    return topic_weights, dict(zip(word_counts, topic_counts))


def test_training_pass_shuffles_each_word_once_per_block(spark, monkeypatch):
    rows = generate_texts()
    texts_df = create_small_dataframe(spark, rows, SCHEMA).repartition(3)
    initial_probs = collect_word_probabilities(
        meaning.TopicModel.fit(texts_df, k=3, passes=0)
    )
    shuffled_row_counts = []
    original_by_block = WordBlocks._by_block

    def by_block_spy(blocks, df):
        shuffled_row_counts.append(df.count())
        return original_by_block(blocks, df)

    monkeypatch.setattr(WordBlocks, "_by_block", by_block_spy)
    actual = collect_word_probabilities(meaning.TopicModel.fit(texts_df, k=3, passes=1))
    assert shuffled_row_counts == [3, 3 * 20]
    expected = dict.fromkeys(initial_probs, 0.05)
    for text in (text for _, text in rows if text):
        for word, counts in infer_topics(text, initial_probs)[1].items():
            expected[word] = expected[word] + counts
    totals = sum(expected.values())
    assert all(
        np.allclose(actual[word], expected[word] / totals, 1e-9, 0)
        for word in initial_probs
    )


def test_infers_topics_for_new_texts_without_collect_list(spark):
    model = meaning.TopicModel.fit(
        create_small_dataframe(spark, generate_texts(), SCHEMA), k=3, passes=1
    )
    new_rows = [(0, "w1 w2 w1 novel"), (1, "novel"), (2, ""), (3, None)]
    mixtures_df = model.mixtures(
        create_small_dataframe(spark, new_rows, SCHEMA).repartitionByRange(4, "id")
    )
    assert (
        "collect_list"
        not in mixtures_df._jdf.queryExecution().optimizedPlan().toString()
    )
    first, *others = sorted(mixtures_df.collect())
    assert np.allclose(
        first.weights,
        infer_topics(new_rows[0][1], collect_word_probabilities(model))[0],
        1e-9,
        0,
    )
    assert (first.known_terms, first.unknown_terms) == (3, 1)
    assert [row[1:] for row in others] == [
        (None, 0, unknown, None) for unknown in (1, 0, None)
    ]
