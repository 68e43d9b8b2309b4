"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from delaycast.graph.adjacency import endpoints, to_undirected
from delaycast.operators.joins import LookupTable
from delaycast.operators.reshaping import with_totals
from delaycast.plans.lineage import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` with ``component``, the smallest id in its weakly connected component.

    Each vertex is contracted into the lowest-hash vertex among itself and its neighbours. Every
    round shrinks the graph by a constant factor regardless of its diameter, and no step
    collects a vertex's neighbours or a component's members.
    """
    contractions: list[LookupTable] = []
    remaining_edges = write_scratch_table(to_undirected(edges))
    while not remaining_edges.isEmpty():
        priority = {
            endpoint: xxhash64(lit(len(contractions)), endpoint)
            for endpoint in ("src", "dst")
        }
        min_endpoint = when(priority["src"] < priority["dst"], col("src")).otherwise(
            col("dst")
        )
        leader = min_by(min_endpoint, least(*priority.values())).alias("leader")
        incident_edges = remaining_edges.withColumn("id", explode(array("src", "dst")))
        leaders = LookupTable(incident_edges.groupBy("id").agg(leader), "id")
        contractions.append(leaders)
        contracted = leaders.attach(
            leaders.attach(remaining_edges, id="src", leader="a"), id="dst", leader="b"
        )
        remaining_edges = write_scratch_table(
            to_undirected(contracted.selectExpr("a AS src", "b AS dst"))
        )

    # Compose the contractions in reverse order, so each join is only as large as its level.
    labelled = endpoints(edges).distinct().withColumn("leader", col("id"))
    if contractions:
        roots = contractions.pop()
        while contractions:
            roots = LookupTable(_resolve_roots(contractions.pop().table, roots), "id")
        labelled = _resolve_roots(labelled, roots)
    return with_totals(labelled, ["leader"], component=F.min("id")).select(
        "id", "component"
    )


def _resolve_roots(members: DataFrame, roots: LookupTable) -> DataFrame:
    joined = roots.attach(members.toDF("member", "id"))
    return joined.selectExpr("member AS id", "coalesce(leader, id) AS leader")
