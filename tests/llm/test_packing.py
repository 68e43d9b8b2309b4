"""Tests for tokenization, sequence packing and lower bounds on the bin count."""

import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from delaycast.llm import tokenization
from delaycast.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack,
)
from delaycast.llm.queries import packed_sequences
from delaycast.llm.tokenization import tokenize_into_pieces
from delaycast.sources.tables import create_small_dataframe
from tests.llm.support import documents, edge_case_rows
from tests.support import group_rows, collect_rows, read_table_rows

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def tokenizer_path(name=tokenization.DEFAULT_TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def count_valid_sequences(rows, capacity):
    sequences = group_rows(rows, "sequence_id").values()
    for pieces in sequences:
        end = 0
        for piece in sorted(pieces, key=lambda row: row["offset"]):
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= capacity
    return len(sequences)


def optimal_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (closed bin count, open bin load) for a subset of piece indices."""
        candidates = []
        for i in remaining:
            closed_bins, load = solve(remaining - {i})
            fits = load + lengths[i] <= capacity
            candidates.append(
                (closed_bins, load + lengths[i])
                if fits
                else (closed_bins + 1, lengths[i])
            )
        return min(candidates, default=(0, 0))

    return solve(frozenset(range(len(lengths))))[0] + 1


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(30, 31))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + length,
        ]
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)
    lower_bound = bin_count_lower_bound(np.bincount(lengths, minlength=capacity + 1))
    assert (
        sum(lengths) / capacity
        <= lower_bound
        <= optimal_bin_count(lengths, capacity)
        <= len(loads)
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([34] * 20, 10), ([80] * 6 + [25] * 8, 8)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert bin_count_lower_bound(np.bincount(lengths, minlength=101)) == bound


def test_manifest_covers_every_token_of_every_document(spark, sample):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = collect_rows(packed_sequences(spark, sample))
    pieces_by_doc = group_rows(rows, "doc_id")
    for document in read_table_rows(sample, "documents"):
        token_ids = encode_token_ids(tokenizer, document["text"])
        start = 0
        pieces = sorted(pieces_by_doc[document["doc_id"]], key=lambda row: row["piece"])
        for piece_index, piece in enumerate(pieces):
            assert (piece["piece"], piece["start"]) == (piece_index, start)
            assert piece["ids_crc32"] == zlib.crc32(
                token_ids[start : (start := start + piece["length"])]
            )
            assert piece_index == 0 or piece["length"] == 2048
        assert start == len(token_ids)
    assert (
        count_valid_sequences(rows, 2048)
        <= sum(row["length"] for row in rows) / 2048 * 1.005
    )


@pytest.mark.parametrize("name", [tokenization.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_sequences_preserve_token_ids_for_edge_case_texts(spark, monkeypatch, name):
    monkeypatch.setattr(tokenization, "_BLOCK_BYTES", 2000)
    monkeypatch.setattr(tokenization, "_REMEMBERED_CHUNKS", 300)
    rng = random.Random(0)
    fragments = [
        *" \n\t\r.,!'aé7 \u0085　 \x1c😀",
        " ",
        "\n",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rows = [
        *((i, "".join(rng.choices(fragments, k=25))) for i in range(600)),
        *edge_case_rows(),
    ]
    packed_df = pack(
        tokenize_into_pieces(documents(spark, rows), tokenizer_path(name), 64), 64
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual.update(zip(sequence.doc_ids, (piece.tobytes() for piece in pieces)))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = encode_token_ids(tokenizer, text)
        expected.update(
            (doc_id, token_ids[max(end - 64, 0) : end].tobytes())
            for end in range(len(token_ids), 0, -64)
        )
    assert actual == expected


def test_exchanges_reduce_sequence_count_regardless_of_partitioning(spark, reported):
    rng = random.Random(0)
    pieces = create_small_dataframe(
        spark, [(i, 0, rng.randint(150, 600)) for i in range(4000)], PIECE_SCHEMA
    )
    without_exchanges = collect_rows(
        pack(pieces, 1000, partition_pieces=100, max_exchanges=0)
    )
    with_exchanges = collect_rows(pack(pieces, 1000, partition_pieces=100))
    assert len(without_exchanges) == len(with_exchanges) == 4000
    sequences_saved = count_valid_sequences(
        without_exchanges, 1000
    ) - count_valid_sequences(with_exchanges, 1000)
    assert (
        sequences_saved
        == sum(metrics["saved"] for metrics in reported("packing")[2:])
        > 0
    )
    repartitioned_rows = collect_rows(
        pack(pieces.repartition(3), 1000, partition_pieces=100)
    )
    assert sorted(repartitioned_rows, key=str) == sorted(with_exchanges, key=str)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError):
        pack(create_small_dataframe(spark, [(1, 0, length)], PIECE_SCHEMA), 10)
