"""Tests that the driver holds one copy of each table and frees memory from completed steps."""

import gc
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from delaycast.llm.classes import UnionFind
from delaycast.llm.corpus import settle
from delaycast.llm.deobfuscation import Restorer
from delaycast.llm.quality import QualityModel
from delaycast.llm.toxicity import ToxicityModel
from delaycast.llm.training import sample_features
from delaycast.operators.arrays import to_list_array


@pytest.fixture
def examples(spark):
    return spark.range(40, numPartitions=2).selectExpr(
        "'word ' || id AS text", "id % 2 AS label"
    )


def measure_peak_memory(fit_fn):
    tracemalloc.start()
    try:
        return fit_fn(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_quality_fit_peak_memory_is_limited_to_ratios_and_weights(examples):
    QualityModel.fit(examples.limit(1))
    model, peak_bytes = measure_peak_memory(lambda: QualityModel.fit(examples))
    assert peak_bytes < 3.5 * model.weights.nbytes


def test_toxicity_fit_peak_memory_is_limited_to_counts_and_weights(examples):
    restorer = Restorer.fit(examples)
    model, peak_bytes = measure_peak_memory(
        lambda: ToxicityModel.fit(restorer, examples)
    )
    assert peak_bytes < 3.75 * model.weights.nbytes


def test_sample_features_orders_rows_without_copying(examples):
    def build_wide_features(batch):
        return to_list_array(np.tile(batch["label"].to_numpy()[:, None], 10_000))

    baseline_bytes = pa.total_allocated_bytes()
    features, labels, _ = sample_features(
        examples, build_wide_features, "array<bigint>", 100, 10**6
    )
    assert pa.total_allocated_bytes() - baseline_bytes < 100_000
    assert [row[0].as_py() for row in features] == labels.tolist() and len(labels) == 40


@pytest.mark.parametrize("step", [settle, lambda edges: UnionFind().merge(edges)])
def test_step_garbage_collects_unreachable_arrow_buffers(spark, step):
    gc.collect()
    baseline_bytes = pa.total_allocated_bytes()
    reference_cycle = [pa.allocate_buffer(10**7)]
    reference_cycle.append(reference_cycle)
    gc.disable()
    try:
        del reference_cycle
        step(spark.range(3).selectExpr("id AS a", "id + 1 AS b"))
        assert pa.total_allocated_bytes() - baseline_bytes < 10**6
    finally:
        gc.enable()
