"""Incremental connected components, backed by a lookup table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from delaycast.operators.joins import LookupTable
from delaycast.plans.lineage import materialize_with_count
from delaycast.plans.memory import release_memory

_LINKS_PER_TASK = 250_000


class UnionFind:
    """A distributed union-find. A set's root is its smallest node; unseen nodes are singletons."""

    def __init__(self) -> None:
        self._roots: LookupTable | None = None

    def label(self, df: DataFrame, node_col: str, label_col: str) -> DataFrame:
        """Add ``label_col`` with the component root of each node in ``node_col``."""
        if self._roots is None:
            return df.withColumn(label_col, col(node_col))
        return _resolve_roots(df, node_col, self._roots, label_col)

    def merge(self, edges: DataFrame) -> int:
        """Merge the components ``a`` and ``b`` of each edge and return the number of edges.

        Each round hooks every component onto its smallest neighbour and compresses paths by pointer
        jumping, then repeats with the edges that still span two components. Star graphs converge in
        two passes and chains in a logarithmic number of jumps. No step collects an entire component
        or adjacency list.
        """
        edges, num_edges = materialize_with_count(edges.select("a", "b"))
        num_remaining = num_edges
        while num_remaining:
            num_partitions = math.ceil(num_remaining / _LINKS_PER_TASK)
            edges = edges.coalesce(num_partitions)
            min_neighbour = F.min(least("a", "b")).alias("root")
            parents = edges.groupBy(greatest("a", "b").alias("member")).agg(
                min_neighbour
            )
            roots = _compress_paths(
                LookupTable(parents.coalesce(num_partitions), "member")
            )
            if self._roots is None:
                self._roots = roots
            else:
                updated_roots = _resolve_roots(self._roots.table, "root", roots, "root")
                self._roots = LookupTable(
                    updated_roots.unionByName(roots.table), "member"
                )
            relabelled = _resolve_roots(
                _resolve_roots(edges, "a", roots, "a"), "b", roots, "b"
            )
            edges, num_remaining = materialize_with_count(relabelled.filter("a <> b"))
        release_memory(edges.sparkSession)
        return num_edges


def _resolve_roots(
    df: DataFrame, node_col: str, roots: LookupTable, label_col: str
) -> DataFrame:
    joined = roots.attach(df, root="found", member=node_col)
    return joined.withColumn(label_col, coalesce("found", node_col)).drop("found")


def _compress_paths(parents: LookupTable) -> LookupTable:
    while not parents.attach(
        parents.table, "left_semi", root="found", member="root"
    ).isEmpty():
        parents = LookupTable(
            _resolve_roots(parents.table, "root", parents, "root"), "member"
        )
    return parents
