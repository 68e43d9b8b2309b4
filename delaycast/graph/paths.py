"""Shortest paths and reachability along directed edges."""

import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    size,
    struct,
    when,
)

from delaycast.graph.adjacency import adjacency, endpoints
from delaycast.operators.joins import LookupTable, lookup_join
from delaycast.operators.reshaping import union_all
from delaycast.plans.lineage import (
    materialize_with_count,
    materialize_with_metrics,
    write_scratch_table,
)
from delaycast.reporting import report

_HOPS_PER_CHECKPOINT = 5
_SINGLE_HOP_PASSES = 6
_PASSES_PER_COMPACTION = 16
_DENSE_FRONTIER_FRACTION = 0.01
# Ignore smaller relative improvements: they can come from summing the same path in another order.
_ROUNDING_TOLERANCE = 1e-14


def shortest_paths(edges: DataFrame, source: int) -> DataFrame:
    """Compute the minimum total ``weight`` from the source to each ``id``; infinite if unreachable.

    Only edges with a finite, non-negative weight are traversed. If the source is not in the
    graph, the smallest id is used instead. Uses Bellman-Ford, where only the frontier (vertices
    whose distance just improved) propagates distances. While the frontier is dense, all vertices
    are processed; after that only the frontier is shuffled and written.
    """
    valid_edges = edges.filter((col("weight") >= 0) & (col("weight") < math.inf))
    grouped_edges = valid_edges.filter("src != dst").groupBy("src", "dst")
    min_weight_edges = grouped_edges.agg(F.min("weight").alias("weight"))
    candidate_distance = expr("min(distance + weight)")
    relaxation = {
        "closer": expr("(offer < distance) IS TRUE"),
        "distance": least("distance", "offer"),
    }
    with adjacency(min_weight_edges, endpoints(edges)) as graph:
        matched_id = F.min(when(col("id") == source, col("id")))
        (start_id,) = graph.vertices.agg(coalesce(matched_id, F.min("id"))).first()
        is_start = col("id") == start_id
        state = graph.vertices.withColumns(
            {"closer": is_start, "distance": when(is_start, 0.0).otherwise(math.inf)}
        )
        is_frontier_dense = True
        while is_frontier_dense:
            for _ in range(_HOPS_PER_CHECKPOINT):
                state = graph.exchange(state, col("closer"), offer=candidate_distance)
                state = state.withColumns(relaxation).drop("offer")
            state, metrics = materialize_with_metrics(
                state, frontier=count_if("closer"), all=count("*")
            )
            is_frontier_dense = (
                metrics["frontier"] > _DENSE_FRONTIER_FRACTION * metrics["all"]
            )
    distances = state.select("id", "distance")
    if not metrics["frontier"]:
        return distances
    frontier = state.filter("closer").select("id", "distance")
    return _run_frontier_search(
        graph.edges.withColumnRenamed("id", "src"), distances, frontier
    )


def _run_frontier_search(
    edges: DataFrame, distances: DataFrame, initial_frontier: DataFrame
) -> DataFrame:
    """Finish the search, appending improvements to ``distances`` and taking the minimum per id."""

    def get_min_distances(df: DataFrame) -> DataFrame:
        return df.groupBy("id").agg(F.min("distance").alias("distance"))

    frontier = LookupTable(initial_frontier, "id")
    for num_passes in itertools.count(1):
        frontier_edges = frontier.attach(edges, "inner", id="src")
        candidates = LookupTable(
            get_min_distances(
                frontier_edges.selectExpr("dst AS id", "distance + weight distance")
            ),
            "id",
        )
        joined = candidates.attach(distances, "inner", distance="offer")
        unimproved_ids = joined.filter(
            col("offer") >= col("distance") * (1 - _ROUNDING_TOLERANCE)
        ).select("id")
        frontier = LookupTable(
            candidates.table.join(unimproved_ids, "id", "left_anti"), "id"
        )
        if not frontier.count:
            report("shortest_paths", frontier_passes=num_passes)
            return get_min_distances(distances)
        distances = distances.union(frontier.table)
        if num_passes % _PASSES_PER_COMPACTION == 0:
            distances = write_scratch_table(get_min_distances(distances))
        if num_passes == _SINGLE_HOP_PASSES:
            edges = union_all([edges, *_generate_chain_shortcuts(edges)])


def _generate_chain_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcut edges spanning 2, 4, 8 and more hops along non-branching chains.

    Reverse edges do not count as branches, so bidirectional chains qualify too. A segment is keyed
    by its ``src`` and ``second`` vertices and stores the ``next`` vertex after its end. Two
    segments with the same ``lowest`` vertex indicate a cycle and are not joined.
    """
    edge = struct("dst", "weight")
    out_edges = array_distinct(array(F.min(edge), F.max(edge))).alias("exits")
    low_degree = LookupTable(
        edges.groupBy("src").agg(out_edges, count("*").alias("n")).filter("n <= 2"),
        "src",
    )
    next_hops = array_except("exits.dst", array("src"))
    initial_segments = low_degree.attach(
        low_degree.table.select("src", inline("exits")), src="dst"
    ).select(
        "src",
        col("dst").alias("second"),
        "dst",
        when(size(next_hops) == 1, next_hops[0]).alias("next"),
        "weight",
        col("dst").alias("lowest"),
    )
    segments = LookupTable(initial_segments, "src", "second")
    onward_aliases = {
        name: f"onward_{name}" for name in ("dst", "next", "weight", "lowest")
    }
    while segments.count:
        joined = segments.attach(
            segments.table, "inner", src="dst", second="next", **onward_aliases
        )
        doubled = joined.filter("lowest != onward_lowest").selectExpr(
            "src",
            "second",
            "onward_dst AS dst",
            "onward_next AS next",
            "weight + onward_weight AS weight",
            "least(lowest, onward_lowest) AS lowest",
        )
        # A checkpoint alone would inherit the size estimate, which each self-join squares.
        segments = LookupTable(write_scratch_table(doubled), "src", "second")
        yield segments.table.select("src", "dst", "weight")


def transitive_closure(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return every ``src`` and ``dst`` pair connected by a path within each ``by`` group.

    Uses semi-naive evaluation: only newly found pairs are extended and written. Early passes
    extend by one edge, which is cheapest in a dense graph with short paths. Later passes extend by
    any known path, doubling the path length covered.
    """
    key_cols = [*by, "src", "dst"]
    extensions = LookupTable(edges.select(*key_cols).dropna().distinct(), *by, "src")
    closure = frontier = extensions.table
    for num_passes in itertools.count(1):
        extended = extensions.attach(
            frontier.withColumnRenamed("dst", "via"), "inner", src="via"
        )
        new_pairs = (
            extended.select(*key_cols).distinct().join(closure, key_cols, "left_anti")
        )
        frontier, num_new_pairs = materialize_with_count(new_pairs)
        if not num_new_pairs:
            return closure
        closure = closure.union(frontier)
        if num_passes >= _SINGLE_HOP_PASSES:
            extensions = LookupTable(closure, *by, "src")
