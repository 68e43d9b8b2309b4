"""Community detection using power iteration clustering (Lin and Cohen, 2010)."""

import itertools
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from delaycast.functions.numbers import DEFAULT_SEED, uniform_hash
from delaycast.graph.adjacency import adjacency, endpoints
from delaycast.operators.joins import LookupTable
from delaycast.plans.lineage import (
    materialize,
    materialize_with_metrics,
    repartition_deterministically,
)
from delaycast.reporting import report

_ITERATIONS_PER_CHECKPOINT = 5


def power_iteration_communities(
    edges: DataFrame,
    k: int = 10,
    iterations: int = 10,
    starts: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each ``id`` a ``community``, out of at most ``k``, and report the modularity.

    Each vertex is initialized with random values that are iteratively updated towards the weighted
    mean of its neighbours. Values converge much faster within communities than between them, so
    k-means on the embedding recovers the communities. Using several independent ``starts`` keeps
    communities from overlapping by chance, as they often do in a one-dimensional embedding.
    """
    affinity_edges = materialize(build_affinity_edges(edges))
    axes = [f"axis_{index}" for index in range(starts)]
    neighbour_means = {
        f"pull_{axis}": expr(f"sum(weight * {axis}) / sum(weight)") for axis in axes
    }
    # Keeping a quarter of the old value prevents oscillation on bipartite graphs, such as chains.
    updates = {
        axis: expr(f"coalesce(0.25D * {axis} + 0.75D * pull_{axis}, {axis})")
        for axis in axes
    }
    axis_means = {
        axis: expr(f"coalesce(sum(out_weight * {axis}) / sum(out_weight), 0)")
        for axis in axes
    }
    with adjacency(affinity_edges, endpoints(edges)) as graph:
        state = graph.vertices.withColumns(
            {axis: uniform_hash(seed, lit(axis), "id") for axis in axes}
        )
        for batch in itertools.batched(range(iterations), _ITERATIONS_PER_CHECKPOINT):
            for _ in batch:
                state = (
                    graph.exchange(state, **neighbour_means)
                    .withColumns(updates)
                    .drop(*neighbour_means)
                )
            state, metrics = materialize_with_metrics(
                state, vertices=count("*"), **axis_means
            )

    centred_vector = array_to_vector(
        array(*(col(axis) - metrics[axis] for axis in axes))
    )
    embeddings = repartition_deterministically(state, metrics["vertices"], "id").select(
        "id", centred_vector.alias("offset")
    )
    embeddings = Normalizer(inputCol="offset", outputCol="features").transform(
        embeddings
    )
    k = embeddings.select("features").distinct().limit(k).count()
    if k < 2:
        return embeddings.select("id", lit(0).alias("community"))
    model = KMeans(k=k, seed=seed, predictionCol="community").fit(embeddings)
    assignments = materialize(model.transform(embeddings).select("id", "community"))
    report(
        "power_iteration_communities",
        modularity=modularity(affinity_edges, assignments),
    )
    return assignments


def build_affinity_edges(edges: DataFrame) -> DataFrame:
    """Symmetrize the edges, summing finite positive weights per pair and dropping self-loops."""
    valid_edges = edges.filter(
        expr("src != dst AND weight > 0") & (col("weight") < math.inf)
    )
    symmetric_edges = valid_edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    return symmetric_edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def modularity(affinity_edges: DataFrame, assignments: DataFrame) -> float | None:
    """Compute the weighted modularity of community assignments over symmetric edges."""
    labels = LookupTable(assignments, "id")
    labelled_edges = labels.attach(
        labels.attach(affinity_edges, id="src"), id="dst", community="other"
    )
    community_weights = labelled_edges.groupBy("community").agg(
        F.sum("weight").alias("total"),
        expr("sum(if(community = other, weight, 0))").alias("inside"),
    )
    modularity_sql = (
        "sum(inside) / sum(total) - sum(total * total) / pow(sum(total), 2)"
    )
    return community_weights.selectExpr(modularity_sql).first()[0]
