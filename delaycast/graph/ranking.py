"""PageRank, run for a fixed number of iterations or until convergence.

Scores start at 1 and are not normalized. Duplicate edges count once, and the scores of dangling
vertices (those without outgoing edges) are not redistributed.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lit

from delaycast.graph.adjacency import Adjacency, adjacency, endpoints
from delaycast.operators.joins import LookupTable
from delaycast.plans.lineage import materialize, materialize_with_metrics
from delaycast.reporting import report

# The base score of every vertex, and the fraction of a score propagated along outgoing edges.
RESET_PROBABILITY = 0.15
DAMPING = 0.85

_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Return the ``score`` of each ``id`` after a fixed number of PageRank iterations."""
    with adjacency(_to_unweighted(edges)) as graph:
        scores = graph.vertices.withColumn("score", lit(1.0))
        for batch in itertools.batched(range(iterations), _ITERATIONS_PER_CHECKPOINT):
            scores = materialize(_run_iterations(graph, scores, len(batch)))
    return scores.select("id", "score")


def converged_pagerank(
    edges: DataFrame, vertices: DataFrame | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Return the ``score`` of each ``id`` once no score changes by more than ``tolerance``.

    The tolerance applies to the relative change per iteration, so larger hubs do not require more
    iterations. Subsequent changes decay by the damping factor, leaving a residual error of up to
    about six times the tolerance.
    """
    if tolerance <= 0:
        raise ValueError("the tolerance must be positive")
    with adjacency(_to_unweighted(edges), vertices) as graph:
        scores, unconverged = graph.vertices.withColumn("score", lit(1.0)), True
        while unconverged:
            scores, metrics = materialize_with_metrics(
                _run_iterations(graph, scores, _ITERATIONS_PER_CHECKPOINT),
                moving=count_if(F.abs("change") > tolerance * col("score")),
            )
            unconverged = metrics["moving"]
    return scores.select("id", "score")


def induced_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the edges whose endpoints both appear in the ``id`` column of ``vertices``."""
    lookup = LookupTable(vertices.select("id"), "id")
    return lookup.attach(
        lookup.attach(edges, "left_semi", id="src"), "left_semi", id="dst"
    )


def rank_named_accounts(
    followers: DataFrame, travelers: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Run PageRank on the subgraph induced by named accounts and report the top five."""
    named = travelers.filter("full_name != ''").selectExpr(
        "user_id AS id", "handle", "full_name"
    )
    accounts = materialize(
        named.join(endpoints(followers).distinct(), "id", "left_semi")
    )
    edges = induced_edges(followers.select("src", "dst").distinct(), accounts)
    scores = converged_pagerank(edges, accounts.select("id"), tolerance)
    ranked = accounts.join(scores, "id").withColumnRenamed("id", "user_id")
    top_accounts = ranked.orderBy(desc("score"), "user_id").take(5)
    report(
        "rank_named_accounts", highest=[account.asDict() for account in top_accounts]
    )
    return ranked


def _to_unweighted(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").distinct().withColumn("weight", lit(1.0))


def _run_iterations(graph: Adjacency, scores: DataFrame, iterations: int) -> DataFrame:
    contribution_sum = expr("sum(weight * score / out_weight)")
    new_score = RESET_PROBABILITY + DAMPING * coalesce("received", lit(0.0))
    updates = {"score": new_score, "change": new_score - col("score")}
    for _ in range(iterations):
        scores = graph.exchange(scores.drop("change"), received=contribution_sum)
        scores = scores.withColumns(updates).drop("received")
    return scores
