"""Partitioned, cached adjacency lists for iterative message-passing algorithms."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from delaycast.functions.columns import alias_columns
from delaycast.operators.joins import lookup_join
from delaycast.operators.reshaping import union_all
from delaycast.plans.lineage import cached, materialize, materialize_with_metrics
from delaycast.plans.sizing import get_shuffle_partitions

SHARD_EDGES_CONF_KEY = "spark.delaycast.shardEdges"
_DEFAULT_SHARD_EDGES = 20_000


def endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``id`` row per edge endpoint, including duplicates."""
    return edges.select(explode(array("src", "dst")).alias("id"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges with ``src < dst``, dropping self-loops."""
    ordered = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return edges.filter("src != dst").select(*ordered).distinct()


@dataclass(frozen=True)
class Adjacency:
    """Outgoing adjacency lists, split into bounded-size shards and cached on the executors.

    ``vertices`` has every ``id`` with its ``out_weight``. An algorithm adds numeric state columns
    to it and calls :meth:`exchange` once per iteration, which shuffles vertices and pre-aggregated
    messages but never the edges. ``edges`` is the flat edge list: ``id``, ``dst`` and ``weight``.
    """

    vertices: DataFrame
    edges: DataFrame
    shards: DataFrame
    has_hubs: bool
    partitions: int

    def exchange(
        self,
        state: DataFrame,
        send_condition: Column | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Aggregate messages over each vertex's incoming edges and add the results to its state.

        An aggregate can reference the source vertex's state and the edge's ``weight``, and must
        ignore rows whose weight is null. It is null if no in-neighbour meets ``send_condition``.
        """
        senders, join_keys = state, ["id"]
        if self.has_hubs:
            shard_ids = expr("explode(sequence(0L, _shards - 1))")
            senders = state.withColumn("_shard", shard_ids)
            join_keys = ["id", "_shard"]
        # Spark skips this shuffle if the last iteration left vertices and edges co-partitioned.
        copartitioned = senders.repartition(self.partitions, *join_keys)
        joined = copartitioned.hint("shuffle_hash").join(self.shards, join_keys)
        # A null-weight self-loop preserves each vertex's state through the aggregation, so
        # the state appears once in the plan and iterations can be chained.
        self_loop = array(
            struct(col("id").alias("dst"), lit(None).cast("double").alias("weight"))
        )
        out_edges = concat(self_loop, "_links")
        if send_condition is not None:
            out_edges = when(send_condition, out_edges).otherwise(self_loop)
        state_cols = [name for name in state.columns if name != "id"]
        state_aggs = {
            name: F.max(when(isnull("weight"), col(name))) for name in state_cols
        }
        messages = joined.select(*state_cols, inline(out_edges))
        return messages.groupBy(col("dst").alias("id")).agg(
            *alias_columns(state_aggs), *alias_columns(aggregates)
        )


@contextmanager
def adjacency(
    edges: DataFrame, vertices: DataFrame | None = None
) -> Iterator[Adjacency]:
    """Yield an Adjacency of distinct weighted edges and extra ``vertices``, cached until exit."""
    spark = edges.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    edges_per_shard = int(
        spark.conf.get(SHARD_EDGES_CONF_KEY, str(_DEFAULT_SHARD_EDGES))
    )
    edges = materialize(edges.selectExpr("src AS id", "dst", "cast(weight AS double)"))
    vertex_dfs = [
        edges,
        edges.selectExpr("dst AS id"),
        *([] if vertices is None else [vertices]),
    ]
    shard_count = greatest(ceil(count("dst") / edges_per_shard), lit(1))
    vertices, metrics = materialize_with_metrics(
        union_all(vertex_dfs)
        .groupBy("id")
        .agg(F.sum("weight").alias("out_weight"), shard_count.alias("_shards")),
        hubs=count_if(col("_shards") > 1),
    )
    if metrics["hubs"]:
        hubs = vertices.filter("_shards > 1").select("id", "_shards")
        edges = lookup_join(edges, hubs, "id").withColumn(
            "_shard", pmod(xxhash64("dst"), "_shards")
        )
    shards = (
        union_all([edges, vertices.selectExpr("id", "0L AS _shard")])
        .fillna({"_shard": 0})
        .repartition(num_partitions, *(["id", "_shard"] if metrics["hubs"] else ["id"]))
        .groupBy("id", "_shard")
        .agg(
            collect_list(when(isnotnull("dst"), struct("dst", "weight"))).alias(
                "_links"
            )
        )
    )
    with cached(shards):
        yield Adjacency(vertices, edges, shards, metrics["hubs"] > 0, num_partitions)
