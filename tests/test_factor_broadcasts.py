"""Tests that matrix factorization's total broadcast size stays bounded across iterations."""

import numpy as np

from delaycast.models.factorization import FactorizationConfig
from delaycast.plans.execution import session_settings
from delaycast.plans.sizing import BROADCAST_LIMIT_SETTING


def test_broadcast_limit_is_shared_across_iterations(spark):
    ratings_df = spark.range(300).selectExpr(
        "id % 100 AS user", "id % 7 AS item", "1D AS rating"
    )
    config = FactorizationConfig(rank=2, iterations=2, confidence=1.0)
    broadcast_model = config.fit(ratings_df)
    # The user factors take 4,000 bytes per iteration.
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: 6_000}):
        shuffle_model = config.fit(ratings_df)
    assert (
        broadcast_model.users.is_small
        and shuffle_model.items.is_small
        and not shuffle_model.users.is_small
    )
    user_factors = (
        sorted(model.users.table.collect())
        for model in (broadcast_model, shuffle_model)
    )
    assert np.allclose(*([row.vector for row in rows] for rows in user_factors))
