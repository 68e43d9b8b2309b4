"""Silhouette scores using squared Euclidean distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    count,
    expr,
    greatest,
    isnotnull,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from delaycast.functions.numbers import (
    ratio_or_zero,
    snap_to_zero,
    stable_mean,
    stable_variance,
)
from delaycast.operators.joins import LookupTable
from delaycast.vectors.products import top_k_dot_products
from delaycast.vectors.transforms import dot


def silhouette_scores(points: DataFrame) -> DataFrame:
    """Compute each point's ``silhouette``, given its ``id``, ``vector`` and cluster ``label``.

    The score is null if there is only one cluster, and 0 for points in singleton clusters.

    A point's mean squared distance to a cluster's members equals its squared distance to the
    centroid plus the cluster's total variance, which avoids pairwise comparisons between points.
    """
    clusters = LookupTable(_summarize_clusters(points), "label")
    with_nearest = points.join(
        _find_nearest_other_cluster(points, clusters.table), "id", "left"
    )
    with_stats = clusters.attach(with_nearest, cluster="own")
    with_stats = clusters.attach(with_stats, label="rival", cluster="other")

    cluster_size = col("own.size")
    distances = with_stats.select(
        "id",
        "label",
        try_divide(_mean_distance("own") * cluster_size, cluster_size - 1).alias("a"),
        _mean_distance("other").alias("b"),
    )
    score = when(isnotnull("b"), ratio_or_zero(expr("b - a"), greatest("a", "b")))
    return distances.select("id", "label", snap_to_zero(score).alias("silhouette"))


def _summarize_clusters(points: DataFrame) -> DataFrame:
    dimension_stats = (
        points.select("label", posexplode("vector").alias("slot", "x"))
        .groupBy("label", "slot")
        .agg(
            count("*").alias("size"),
            stable_mean("x").alias("mean"),
            stable_variance("x").alias("variance"),
        )
    )
    centroid = sort_array(collect_list(struct("slot", "mean")))["mean"]
    cluster_stats = struct(
        "size", centroid.alias("centre"), F.sum("variance").alias("spread")
    )
    return (
        dimension_stats.groupBy("label", "size")
        .agg(cluster_stats.alias("cluster"))
        .drop("size")
    )


def _find_nearest_other_cluster(points: DataFrame, clusters: DataFrame) -> DataFrame:
    # Append a bias dimension to both vectors so the nearest cluster has the largest dot product.
    bias = -(dot("cluster.centre", "cluster.centre") + col("cluster.spread")) / 2
    centroids = clusters.select("label", array_append("cluster.centre", bias))
    queries = points.select(struct("id", "label"), array_append("vector", 1.0))
    nearest = top_k_dot_products(
        queries.toDF("id", "vector"), centroids.toDF("id", "vector"), k=2
    )
    other_clusters = nearest.filter("entry != id.label").select(
        "id.id", "entry", "place"
    )
    return other_clusters.groupBy("id").agg(min_by("entry", "place").alias("rival"))


def _mean_distance(cluster_col: str) -> Column:
    squared_diffs = zip_with(
        "vector", f"{cluster_col}.centre", lambda x, y: (x - y) * (x - y)
    )
    return aggregate(
        squared_diffs, col(f"{cluster_col}.spread"), lambda acc, x: acc + x
    )
