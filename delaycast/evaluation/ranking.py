"""Ranking and multilabel metrics for recommendations."""

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    expr,
    least,
    lit,
    nullif,
    sort_array,
)

from delaycast.plans.lineage import materialize, materialize_with_count


def popularity_metrics(
    likes: DataFrame, user: str, item: str, cutoffs: Sequence[int]
) -> DataFrame:
    """Evaluate a baseline that recommends the most liked items against each user's likes."""
    likes = materialize(likes.select(user, item).dropna().distinct())
    popularity, num_items = materialize_with_count(likes.groupBy(item).count())
    top_items = [
        row[item] for row in popularity.orderBy(desc("count"), item).take(max(cutoffs))
    ]
    recommended = lit(top_items).cast(
        f"array<{likes.schema[item].dataType.simpleString()}>"
    )
    rank = nullif(array_position(recommended, col(item)), lit(0))
    hits = likes.groupBy(user).agg(
        count("*").alias("likes"), sort_array(collect_list(rank)).alias("hit_places")
    )
    return ranking_metrics(
        hits.withColumn("listed", lit(len(top_items))), num_items, cutoffs
    )


def ranking_metrics(
    hits: DataFrame, num_items: int, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute ranking and multilabel metrics across users at each cutoff ``k``.

    ``hits`` has one row per user: ``likes`` (number of relevant items), ``listed`` (number of
    recommended items) and ``hit_places`` (ascending 1-based ranks of the relevant
    recommendations). ``num_items`` is the total number of distinct items.
    """
    ideal_dcgs = itertools.accumulate(1 / math.log2(i + 2) for i in range(max(cutoffs)))
    hits_at_k = hits.withColumn("k", explode(lit(list(cutoffs)))).withColumns(
        {
            "hits": expr("filter(hit_places, place -> place <= k)"),
            "listed": least("listed", "k"),
            "best_gain": element_at(
                lit(list(ideal_dcgs)), least("k", "likes").cast("int")
            ),
        }
    )
    precision_sum = (
        "aggregate(transform(hits, (place, i) -> (i + 1) / place), 0D, (a, b) -> a + b)"
    )
    dcg = "aggregate(hits, 0D, (total, place) -> total + 1 / log2(place + 1))"
    metrics = {
        "precision_at_k": "avg(size(hits) / k)",
        "recall_at_k": "avg(size(hits) / likes)",
        "map_at_k": f"avg({precision_sum} / least(k, likes))",
        "ndcg_at_k": f"avg({dcg} / best_gain)",
        "subset_accuracy": "avg(int(listed + likes = 2 * size(hits)))",
        "hamming_loss": f"avg(listed + likes - 2 * size(hits)) / {num_items:d}",
        "micro_f1": "2 * sum(size(hits)) / sum(listed + likes)",
    }
    return hits_at_k.groupBy("k").agg(
        *(expr(sql).alias(name) for name, sql in metrics.items())
    )
