"""Vertex neighbourhood metrics: triangle counts, neighbour aggregates and degrees."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    col,
    collect_list,
    count,
    datediff,
    expr,
    lit,
    size,
    struct,
)

from delaycast.functions.columns import evaluate_once, alias_columns
from delaycast.graph.adjacency import endpoints, to_undirected
from delaycast.operators.joins import LookupTable
from delaycast.operators.reshaping import union_all
from delaycast.plans.lineage import materialize, materialize_with_metrics
from delaycast.reporting import report


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Count ``triangles`` per ``id``, ignoring direction, duplicate edges and self-loops.

    Edges are oriented towards their higher-degree endpoint, which bounds the out-degree by about
    ``sqrt(2 * |E|)``. Each triangle is then found once, as a common successor of an edge's two
    endpoints. Neighbour pairs are never enumerated.
    """
    undirected = materialize(to_undirected(edges))
    degrees = LookupTable(endpoints(undirected).groupBy("id").count(), "id")
    with_degrees = degrees.attach(
        degrees.attach(undirected, id="src", count="of_src"), id="dst", count="of_dst"
    )
    oriented = with_degrees.selectExpr(
        "if(of_src <= of_dst, src, dst) AS id",
        "if(of_src <= of_dst, dst, src) AS successor",
    )
    successors = LookupTable(
        oriented.groupBy("id").agg(collect_list("successor").alias("successors")), "id"
    )
    candidate_edges = successors.table.selectExpr(
        "id AS corner", "successors AS own", "explode(successors) AS id"
    )
    triangle_edges = (
        successors.attach(candidate_edges, "inner")
        .withColumn("shared", evaluate_once(array_intersect("own", "successors")))
        .filter(size("shared") > 0)
    )
    partial_counts = triangle_edges.selectExpr(
        "size(shared) AS found",
        "posexplode(concat(array(corner, id), shared)) AS (place, id)",
    ).selectExpr("id", "if(place < 2, found, 1) AS triangles")
    zero_counts = endpoints(edges).withColumn("triangles", lit(0))
    counts, metrics = materialize_with_metrics(
        partial_counts.union(zero_counts)
        .groupBy("id")
        .agg(F.sum("triangles").alias("triangles")),
        triangles=expr("coalesce(sum(triangles), 0) div 3"),
    )
    report("triangle_counts", **metrics)
    return counts


def aggregate_neighbours(
    edges: DataFrame, vertices: DataFrame, condition: Column, **aggregates: Column
) -> DataFrame:
    """Aggregate, per ``id``, the incoming edges that meet a condition.

    Expressions can reference endpoint attributes through the ``source`` and ``target`` structs.
    Edges are deduplicated, and edges to or from unknown vertices are dropped.
    """
    vertex_lookup = LookupTable(
        vertices.select("id", struct(*vertices.drop("id").columns).alias("end")), "id"
    )
    triplets = vertex_lookup.attach(
        edges.select("src", "dst").distinct(), "inner", id="src", end="source"
    )
    triplets = vertex_lookup.attach(triplets, "inner", id="dst", end="target")
    return (
        triplets.filter(condition)
        .groupBy(col("dst").alias("id"))
        .agg(*alias_columns(aggregates))
    )


def older_followers(followers: DataFrame, travelers: DataFrame, on: date) -> DataFrame:
    """For each account with older followers, return their count and mean age in days on a date."""
    birth_dates = travelers.filter("birth_date IS NOT NULL").selectExpr(
        "user_id AS id", "birth_date"
    )
    return aggregate_neighbours(
        followers,
        birth_dates,
        expr("source.birth_date < target.birth_date"),
        older_followers=count("*"),
        mean_age_days=avg(datediff(lit(on), "source.birth_date")),
    ).withColumnRenamed("id", "user_id")


def degree_histogram(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Count ``vertices`` per ``degree``. Every edge row counts towards both its endpoints."""
    vertex_rows = union_all(
        [endpoints(edges).withColumn("is_end", lit(True)), vertices.select("id")]
    )
    degrees = vertex_rows.groupBy("id").agg(count("is_end").alias("degree"))
    return degrees.groupBy("degree").agg(count("*").alias("vertices"))
