"""Tests that slot counts stay exact when stored in narrow integer dtypes."""

import numpy as np
import pytest

from delaycast.llm.blocks import count_slots


@pytest.mark.parametrize(
    ("count", "kind"), [(0, np.uint8), (900, np.uint8), (70_000, np.uint32)]
)
def test_slot_counts_are_exact(spark, count, kind):
    df = spark.range(count).selectExpr("least(id, 1000) AS slot", "'' AS text")
    counts = count_slots(df, lambda batch: batch["slot"].to_numpy(), 1001)
    assert counts.dtype == kind
    assert (
        counts == np.bincount(np.minimum(np.arange(count), 1000), minlength=1001)
    ).all()
