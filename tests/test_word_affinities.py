"""Tests for blockwise PPMI word affinities against brute-force co-occurrence counts."""

import math
from collections import Counter
from random import Random

import pytest

from delaycast.sources.tables import create_small_dataframe
from delaycast.text import meaning
from delaycast.text.blocks import WordBlocks


def test_out_of_vocabulary_words_count_toward_window_size(spark):
    rng = Random(2)
    documents = [[rng.randrange(12) for _ in range(length % 9)] for length in range(90)]
    pair_counts = Counter()
    for words in documents:
        for position, word in enumerate(words):
            for context_word in words[position + 1 : position + 3]:
                if word < 8 and context_word < 8:
                    pair_counts.update([(word, context_word), (context_word, word)])
    marginals = Counter(word for word, _ in pair_counts.elements())
    ratios = {
        (a, b): count * pair_counts.total() / (marginals[a] * marginals[b])
        for (a, b), count in pair_counts.items()
    }
    rows = [(doc_id, list(map(str, words))) for doc_id, words in enumerate(documents)]
    blocks = WordBlocks(
        create_small_dataframe(
            spark, rows, "id bigint, words array<string>"
        ).repartition(3)
    )
    vocabulary = create_small_dataframe(
        spark, [(str(n), n) for n in range(8)], "word string, id bigint"
    )
    actual = {
        row[:2]: row.weight
        for row in meaning._compute_ppmi(blocks, vocabulary, 2).collect()
    }
    assert actual == pytest.approx(
        {pair: math.log(r) for pair, r in ratios.items() if r > 1}
    )
