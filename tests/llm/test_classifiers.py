"""Tests for the quality and toxicity classifiers: held-out recall, solvers and edge cases."""

import itertools
import zlib

import numpy as np
import pytest

from delaycast.llm import queries
from delaycast.llm.blocks import concat_ranges
from delaycast.llm.deobfuscation import Restorer, encode_symbol_ngrams
from delaycast.llm.folder import train_quality_model, train_toxicity_model
from delaycast.llm.quality import (
    QualityModel,
    dual_coordinate_descent,
    log_count_ratios,
)
from delaycast.llm.toxicity import ToxicityModel
from delaycast.llm.training import get_labelled_texts, sample_features
from delaycast.sources.tables import create_small_dataframe
from tests.llm.support import documents, edge_case_rows, generate_text, to_arrow_strings
from tests.support import collect_rows, sample_dir, read_table_rows


@pytest.fixture(scope="module")
def toxicity(spark, sample):
    return train_toxicity_model(spark, sample)


@pytest.mark.parametrize(
    ("query", "label", "rare", "least_recall"),
    [
        (queries.quality_scores, "quality", 0, 0.97),
        (queries.toxicity_scores, "toxic", 1, 0.9),
    ],
)
def test_held_out_recall_meets_threshold(spark, query, label, rare, least_recall):
    data_dir = sample_dir("sf0.1")
    predictions = {row["doc_id"]: row for row in collect_rows(query(spark, data_dir))}
    assert len(predictions) == len(read_table_rows(data_dir, "documents"))
    for doc_id, row in predictions.items():
        assert (
            row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
            and 0 <= row["score"] <= 1
        )
    held_out = [
        row
        for row in read_table_rows(data_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    true_labels = np.array([row[label] for row in held_out])
    is_correct = true_labels == [
        predictions[row["doc_id"]]["predicted"] for row in held_out
    ]
    assert is_correct[true_labels == rare].mean() >= least_recall
    assert is_correct[true_labels != rare].mean() >= 0.99


def test_restorer_deobfuscates_text(toxicity):
    # The insults and obfuscations are synthetic test data.
    cases = {
        "You 1d10t, a s t u p i d m.o.r.o.n and l0s3r!": "you idiot, a stupid moron and loser!",
        "stuuuupid $cum, tr4sh, c l 0 w n": "stupid scum, trash, clown",
        "i  d  i  o  t\np-a-t-h-e-t-i-c": "idiot\npathetic",
        "In 2024 the 😀 was 3.50!!": "in 2024 the 😀 was 3.50!!",
        "": "",
    }
    assert toxicity.restorer.restore(to_arrow_strings(cases)).to_pylist() == list(
        cases.values()
    )


@pytest.mark.parametrize("word", ["1d10t", "l0s3r!!", "t h e r e", "th111ng", "a$$e6t"])
def test_viterbi_finds_minimum_cost_path(toxicity, word):
    restorer = toxicity.restorer
    lattice = restorer.lattice(restorer.alphabet.read(to_arrow_strings([word]))[0])
    candidates, channel_costs = restorer.readings(
        lattice, concat_ranges(lattice.starts, lattice.lengths)
    )

    def path_cost(arcs):
        decoded = np.array(
            [row[arc] for row, arc in zip(candidates, arcs) if arc != 3] + [0] * 3
        )
        ngrams = encode_symbol_ngrams(restorer.alphabet.symbols_of(decoded))
        return restorer.costs[ngrams].sum() + sum(
            row[arc] for row, arc in zip(channel_costs, arcs)
        )

    paths = itertools.product(*(np.flatnonzero(row < np.inf) for row in channel_costs))
    viterbi_path = [
        list(row).index(code) for row, code in zip(candidates, restorer.decode(lattice))
    ]
    assert path_cost(viterbi_path) == pytest.approx(
        min(map(path_cost, paths)), abs=1e-4
    )


def test_toxicity_filter_drops_obfuscated_insults_and_keeps_edge_cases(spark, toxicity):
    # The insults and obfuscations are synthetic test data.
    insults = [(1, "it was the 1d10t and the l0s3r"), (2, "that m o r o n is traaaash")]
    docs = documents(spark, [*insults, *edge_case_rows()])
    assert toxicity.keep_clean(docs).collect() == docs.collect()[2:]
    assert (
        docs.select(toxicity.restorer.restored("text"))
        .first()[0]
        .endswith("idiot and the loser")
    )


def test_quality_model_scores_edge_cases_and_drops_low_quality_text(spark, sample):
    model = train_quality_model(spark, sample)
    docs = documents(
        spark, [(1, generate_text(1, 80).replace(" ", " | ")), *edge_case_rows()]
    )
    junk_score, null_score, empty_score, *other_scores = (
        row[0] for row in docs.select(model.score("text")).collect()
    )
    assert (
        junk_score < 0.3
        and null_score == empty_score
        and all(0 <= score <= 1 for score in [null_score, *other_scores])
    )
    expected = [
        row
        for row, s in zip(
            docs.collect(), [junk_score, null_score, empty_score, *other_scores]
        )
        if s >= 0.3
    ]
    assert model.keep_good(docs).collect() == expected


def test_models_fit_on_empty_training_set_keep_all_rows(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    examples = create_small_dataframe(spark, [], "text string, label bigint")
    assert QualityModel.fit(examples).keep_good(docs).count() == 2
    assert (
        ToxicityModel.fit(Restorer.fit(examples), examples).keep_clean(docs).count()
        == 2
    )


def test_invalid_labels_are_dropped_and_sample_size_is_capped(spark, as_if_large):
    docs = documents(
        spark, [(0, None), *((i, generate_text(i, 10)) for i in range(1, 200))]
    )
    invalid_labels = [(1, None), (2, 7), (3, 0), (3, 1), (None, 1)]
    labels = [
        (0, 1),
        (0, 1),
        *invalid_labels,
        *((i, int(i % 4 > 0)) for i in range(4, 200)),
    ]
    examples = get_labelled_texts(
        docs, create_small_dataframe(spark, labels, "doc_id bigint, good int"), "good"
    )
    assert examples.count() == 197
    _, sampled_labels, weights = sample_features(
        examples, lambda batch: batch["label"], "bigint", 20, 10**6
    )
    assert np.bincount(sampled_labels).tolist() == [10, 10]
    assert weights[sampled_labels == 0].sum() / weights.sum() == pytest.approx(49 / 197)


def test_log_count_ratios_are_zero_for_unseen_and_evenly_distributed_ngrams():
    ratios = log_count_ratios(np.tile([[0, 1000, 1000, 0], [0, 9000, 0, 9000]], 3))
    assert (
        ratios[:2] == pytest.approx([0, 0], abs=1e-3)
        and ratios[2] < -5
        and ratios[3] > 5
    )


def test_coordinate_descent_minimizes_the_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 3))
    labels = np.sign(features @ [1, -2, 0.5] + rng.normal(size=60))
    solution = dual_coordinate_descent(
        [np.arange(3)] * 60, list(features), labels, 3, 0.5, 1e-7, 10**5
    )

    def objective(w):
        return (
            w @ w / 2
            + 0.5 * np.maximum(0, 1 - labels * (features @ w[:3] + w[3])).sum()
        )

    weights = np.append(*solution)
    perturbed_weights = weights + rng.normal(size=(2000, 4)) * 0.01
    assert objective(weights) <= min(map(objective, perturbed_weights)) + 1e-6
