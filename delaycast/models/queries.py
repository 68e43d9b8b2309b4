"""Queries that fit models on a data directory and save artifacts to a new shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from delaycast.models import comparison, linear, risk
from delaycast.models.clustering import cluster_flights
from delaycast.models.factorization import FactorizationConfig, Factors
from delaycast.models.mixture import fit_delay_mixture
from delaycast.models.recommendations import recommend_airports, serve_recommendations
from delaycast.operators.reshaping import union_all
from delaycast.plans.lineage import materialize
from delaycast.plans.storage import new_folder
from delaycast.reviews import get_latest_ratings
from delaycast.sources.tables import read_table


def late_flight_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each usable flight's probability of not arriving early."""
    flights = read_table(spark, data_dir, "flights")
    return linear.late_probabilities(flights, new_folder(spark, "late_model"))


def delay_linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients and standard errors for linear and logit models of arrival delay."""
    return linear.coefficient_table(read_table(spark, data_dir, "flights"))


def delay_regression_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation RMSE of twelve ridge, lasso and elastic-net regressions."""
    flights = read_table(spark, data_dir, "flights")
    return linear.tune_regression(flights, new_folder(spark, "delay_regression"))


def delay_classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from seven classifier types for each usable flight."""
    return comparison.compare_classifiers(read_table(spark, data_dir, "flights"))


def delay_regressor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from four regressor types for each usable flight."""
    return comparison.compare_regressors(read_table(spark, data_dir, "flights"))


def late_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic curve mapping departure delay to the risk of arriving 30+ minutes late."""
    return risk.calibrate_risk(read_table(spark, data_dir, "flights"))


def aircraft_disruption_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each aircraft's legs until its first three-hour delay and add survival quantiles."""
    aircraft = risk.count_legs_until_disruption(read_table(spark, data_dir, "flights"))
    return risk.add_survival_quantiles(aircraft, "legs", "observed", "mean_distance")


def flight_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flights by delay and distance, using both flat and divisive clustering."""
    return cluster_flights(read_table(spark, data_dir, "flights"))


def flight_delay_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routine and disrupted components of a Gaussian mixture of flight delays."""
    return fit_delay_mixture(
        read_table(spark, data_dir, "flights"), new_folder(spark, "memberships")
    )


def airport_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten recommended airports along with the airports they rated."""
    ratings = get_latest_ratings(read_table(spark, data_dir, "reviews"))
    return recommend_airports(ratings, new_folder(spark, "recommender"))


def watched_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten airports for each user on the watch list, using the saved factors."""
    ratings = get_latest_ratings(read_table(spark, data_dir, "reviews"))
    watched_users = (
        read_table(spark, data_dir, "travelers").filter("watched").select("user_id")
    )
    return _fit_and_recommend(
        ratings, FactorizationConfig(), watched_users, "airport", "airport"
    )


def implicit_page_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten pages for each user, using page views as implicit feedback."""
    views = read_table(spark, data_dir, "page_views").select("user_id", "url").dropna()
    view_counts = views.groupBy("user_id", "url").agg(count("*").cast("double"))
    config = FactorizationConfig(penalty=0.1, iterations=10, confidence=1.0)
    return _fit_and_recommend(
        view_counts, config, views.select("user_id"), "page", "url"
    )


def _fit_and_recommend(
    ratings: DataFrame,
    config: FactorizationConfig,
    users: DataFrame,
    item_kind: str,
    item_col: str,
) -> DataFrame:
    spark = ratings.sparkSession
    output_dir = new_folder(spark, "recommender")
    config.fit(materialize(ratings.toDF("user", "item", "rating"))).save(
        f"{output_dir}/factors"
    )
    recommendations = serve_recommendations(
        f"{output_dir}/factors", users, f"{output_dir}/recommendations"
    )
    item_factors = Factors.load(spark, f"{output_dir}/factors").items.table
    dfs_by_kind = {
        item_kind: item_factors.toDF(item_col, "factors"),
        "user": recommendations.toDF("user_id", "factors", f"{item_col}s", "scores"),
    }
    combined_df = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
    )
    return combined_df.select(
        "kind", "user_id", item_col, "factors", f"{item_col}s", "scores"
    )
