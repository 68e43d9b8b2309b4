"""Feature engineering queries on the flights table. Duplicate rows are counted once."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnan, lit, when

from delaycast.features.categorical import CategoricalSelection
from delaycast.features.clipping import OutlierClipper
from delaycast.features.design import polynomial_terms, add_one_hot_terms
from delaycast.features.scaling import ColumnStatistics, add_quantile_bins
from delaycast.features.selection import screen_features
from delaycast.features.timetable import time_features
from delaycast.flights import (
    NUMERIC_FEATURES,
    delay_class,
    deduplicate_flights,
    get_usable_flights,
)
from delaycast.functions.numbers import DEFAULT_SEED, is_finite
from delaycast.operators.reshaping import union_all
from delaycast.operators.sampling import sample_strata, sample_strata_exactly
from delaycast.plans.lineage import materialize
from delaycast.plans.storage import new_folder
from delaycast.service.features import FEATURES, build_feature_table
from delaycast.sources.published import load_model, save_model
from delaycast.sources.tables import read_table

SAMPLE_FRACTIONS = {0: 0.3, 1: 0.1, 2: 0.6, 3: 0.3}
_INPUT_COLUMNS = ("dep_delay", "distance")


def flight_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute schedule features for each flight in the America/New_York time zone."""
    return time_features(read_table(spark, data_dir, "flights"), "America/New_York")


def flight_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing departure delays and distances with the mean, median and mode."""
    flights = deduplicate_flights(
        read_table(spark, data_dir, "flights"), *_INPUT_COLUMNS
    )
    return _fit_and_save(flights).impute(flights, "flight_id")


def flight_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, min-max, max-abs and robust scaling to departure delay and distance."""
    flights = deduplicate_flights(
        read_table(spark, data_dir, "flights"), *_INPUT_COLUMNS
    )
    return _fit_and_save(flights).scale(flights, "flight_id")


def flight_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip departure delay and distance outliers using a saved and reloaded pipeline."""
    flights = deduplicate_flights(
        read_table(spark, data_dir, "flights"), *_INPUT_COLUMNS
    )
    clipper = OutlierClipper(
        inputCols=_INPUT_COLUMNS,
        outputCols=[f"{name}_clipped" for name in _INPUT_COLUMNS],
    )
    model_path = new_folder(spark, "clipping")
    save_model(spark, Pipeline(stages=[clipper]).fit(flights), model_path)
    return load_model(spark, PipelineModel, model_path).transform(flights)


def distance_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin flights into short, medium and long haul, and flag late departures."""
    flights = read_table(spark, data_dir, "flights").filter(is_finite("distance"))
    departed_late = when(~isnan("dep_delay"), col("dep_delay") > 0).alias(
        "departed_late"
    )
    return add_quantile_bins(
        deduplicate_flights(flights, "distance", departed_late), "distance", 3, "haul"
    )


def flight_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an arrival delay design matrix with one-hot carrier, interaction and cubic terms."""
    flights = get_usable_flights(read_table(spark, data_dir, "flights"), "carrier")
    terms = {"carrier_flags": lit(1.0), "carrier_by_delay": col("dep_delay")}
    return add_one_hot_terms(flights, "carrier", **terms).select(
        "flight_id",
        col("arr_delay").alias("label"),
        *terms,
        polynomial_terms("dep_delay", "distance", 3).alias("powers"),
    )


def delay_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen numeric features by variance and by ANOVA F-statistic across delay classes."""
    flights = get_usable_flights(read_table(spark, data_dir, "flights"))
    return screen_features(flights, NUMERIC_FEATURES, "bucket")


def flight_categorical_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the model's categorical features and select the best one by chi-square test."""
    features = materialize(build_feature_table(read_table(spark, data_dir, "flights")))
    selection = CategoricalSelection.fit(features, FEATURES, "bucket")
    selection.save(spark, new_folder(spark, "categorical_selection"))
    top_feature = next(iter(selection.selected), None)
    return selection.index(features).select(
        "flight_id",
        "bucket",
        array(*FEATURES).cast("array<double>").alias("indexed_features"),
        lit(top_feature).cast("string").alias("selected_feature"),
        (col(top_feature) if top_feature else lit(None))
        .cast("int")
        .alias("selected_value"),
    )


def flight_stratified_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw one approximate-size and one exact-size sample, both stratified by delay class."""
    arrived = read_table(spark, data_dir, "flights").filter(is_finite("arr_delay"))
    flights = materialize(deduplicate_flights(arrived, delay_class().alias("bucket")))
    samplers = {"approximate": sample_strata, "exact": sample_strata_exactly}
    return union_all(
        sampler(flights, "bucket", "flight_id", SAMPLE_FRACTIONS, seed).select(
            lit(name).alias("method"), "*"
        )
        for name, sampler in samplers.items()
    )


def _fit_and_save(flights: DataFrame) -> ColumnStatistics:
    statistics = ColumnStatistics.fit(flights, _INPUT_COLUMNS)
    statistics.save(
        flights.sparkSession, new_folder(flights.sparkSession, "column_statistics")
    )
    return statistics
