"""Flight clustering by delay and distance, using k-means and bisecting k-means."""

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, percentile_approx

from delaycast.flights import MEASURE_COLUMNS, deduplicate_flights
from delaycast.functions.learning import feature_vector
from delaycast.functions.numbers import DEFAULT_SEED, is_finite
from delaycast.models.examples import Examples
from delaycast.plans.execution import map_concurrently
from delaycast.plans.lineage import (
    materialize,
    materialize_with_metrics,
    repartition_deterministically,
)
from delaycast.reporting import report

_TOLERANCE = 0.0025


def cluster_flights(
    flights: DataFrame, k: int = 4, n_init: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign ``flat_cluster`` and ``split_cluster`` from standardized delays and distance.

    Centroids are fitted on the distinct points, each weighted by its flight count.

    Long-tailed delays can send an initialization into a poor local optimum, so each algorithm
    keeps the lowest-cost model of ``n_init`` runs. Centroids, cluster sizes and silhouette scores
    are reported for both algorithms.
    """
    valid_df = flights.filter(is_finite(*MEASURE_COLUMNS))
    if valid_df.isEmpty():
        return valid_df.selectExpr(
            "flight_id", "0 AS flat_cluster", "0 AS split_cluster"
        )
    examples = Examples.of(
        deduplicate_flights(valid_df, *MEASURE_COLUMNS), MEASURE_COLUMNS
    )
    # Bisecting k-means perturbs a centroid in proportion to its norm, so it cannot split one at
    # the origin. Shifting all points by the same offset preserves distances.
    feature_cols = [examples.standardized(name) + 1 for name in MEASURE_COLUMNS]
    points_df = examples.rows.select("*", feature_vector(feature_cols))
    quartiles = [
        percentile_approx(feature, [0.25, 0.75], 100) for feature in feature_cols
    ]
    distinct_df, metrics = materialize_with_metrics(
        examples.rows.groupBy(*MEASURE_COLUMNS).agg(F.count("*").alias("n")),
        count=F.count("*"),
        spread=greatest(*(pair[1] - pair[0] for pair in quartiles)),
    )
    if (count := metrics["count"]) == 1:
        return points_df.selectExpr(
            "flight_id", "0 AS flat_cluster", "0 AS split_cluster"
        )
    repartitioned_df = repartition_deterministically(
        distinct_df, count, *MEASURE_COLUMNS
    )
    distinct_df = materialize(
        repartitioned_df.select("n", feature_vector(feature_cols))
    )
    # One outlier compresses all other standardized values, so scale the tolerance by the IQR.
    tolerance = _TOLERANCE * 2.0 ** math.frexp(metrics["spread"])[1]

    def fit_best_model(estimator: Estimator) -> Model:
        candidates = map_concurrently(
            flights.sparkSession,
            lambda run: estimator.fit(distinct_df, {estimator.seed: hash((seed, run))}),
            range(n_init),
        )
        model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
        _report_clusters(model.transform(points_df), model.getPredictionCol())
        return model

    common_params = {"k": min(k, count), "weightCol": "n"}
    estimators = [
        KMeans(
            predictionCol="flat_cluster",
            initMode="random",
            maxIter=60,
            tol=tolerance,
            **common_params,
        ),
        BisectingKMeans(predictionCol="split_cluster", maxIter=12, **common_params),
    ]
    kmeans_model, bisecting_model = map_concurrently(
        flights.sparkSession, fit_best_model, estimators
    )
    clustered_df = bisecting_model.transform(kmeans_model.transform(points_df))
    return clustered_df.select("flight_id", "flat_cluster", "split_cluster")


def _report_clusters(df: DataFrame, cluster_col: str) -> None:
    centroid_cols = [avg(name).alias(name) for name in MEASURE_COLUMNS]
    clusters = sorted(
        df.groupBy(cluster_col)
        .agg(F.count("*").alias("size"), *centroid_cols)
        .collect()
    )
    evaluator = ClusteringEvaluator(predictionCol=cluster_col)
    silhouette = evaluator.evaluate(df) if len(clusters) > 1 else None
    report(
        "cluster_flights",
        silhouette=silhouette,
        clusters=[row.asDict() for row in clusters],
    )
