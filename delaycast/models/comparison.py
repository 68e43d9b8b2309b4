"""Comparison of models trained on the numeric features and evaluated on one holdout split."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    FMClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    FMRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, avg, col, expr, sqrt, when

from delaycast.flights import (
    DELAY_CLASSES,
    NUMERIC_FEATURES,
    is_usable,
    get_usable_flights,
)
from delaycast.functions.learning import class_label, feature_vector, array_argmax
from delaycast.functions.numbers import DEFAULT_SEED
from delaycast.models.examples import Examples
from delaycast.models.machines import Machine
from delaycast.operators.sampling import is_sampled
from delaycast.plans.execution import map_concurrently
from delaycast.plans.lineage import materialize, materialize_with_metrics
from delaycast.reporting import report
from delaycast.sources.tables import create_small_dataframe

# Label column for each classifier.
_TARGETS = {
    "decision_tree": "bucket",
    "multinomial": "bucket",
    "one_vs_rest": "bucket",
    "perceptron": "bucket",
    "boosted_trees": "late",
    "linear_svm": "late",
    "factorization": "late",
}
_LOGISTIC_PARAMS = {"maxIter": 30, "tol": 1e-4, "regParam": 1e-4}
# Each estimator caches a copy of the data, so fit sequentially above this many rows per core.
_SHARED_CORE_ROWS = 2_000_000


def compare_classifiers(
    flights: DataFrame, share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict ``bucket`` with four classifiers and ``late`` with three for every usable flight.

    The ``held_out`` flights are excluded from training and used to report each model's accuracy.
    """
    if flights.filter(is_usable()).isEmpty():
        prediction_cols = ", ".join(f"{name} int" for name in _TARGETS)
        schema = f"flight_id bigint, bucket int, late int, held_out boolean, {prediction_cols}"
        return create_small_dataframe(flights.sparkSession, [], schema)
    held_out = is_sampled(share, seed, "flight_id")
    examples = Examples.of(get_usable_flights(flights), NUMERIC_FEATURES, held_out)
    # The class boundaries lie within 30 minutes of zero. Compress the long tail of departure
    # delays so that it does not dominate that range for gradient-based estimators.
    feature_cols = [
        asinh(col("dep_delay") / 15),
        *map(examples.standardized, NUMERIC_FEATURES[1:]),
    ]
    ovr_label_cols = [f"in_bucket_{bucket}" for bucket in range(DELAY_CLASSES)]
    features_df = materialize(
        examples.in_stable_layout().select(
            "flight_id",
            class_label("bucket", DELAY_CLASSES, "bucket"),
            class_label(col("arr_delay") >= 0, 2, "late"),
            held_out.alias("held_out"),
            feature_vector(feature_cols),
            *(
                class_label(col("bucket") == n, 2, name)
                for n, name in enumerate(ovr_label_cols)
            ),
        )
    )
    # Build one-vs-rest manually because PySpark's OneVsRestModel scores row by row in Python.
    ovr_estimators = {
        name: LogisticRegression(labelCol=name, **_LOGISTIC_PARAMS)
        for name in ovr_label_cols
    }
    models = _fit_all(
        features_df,
        examples.count,
        _build_classifiers(len(feature_cols), seed) | ovr_estimators,
    )
    margins = array(*(_margin(models.pop(name)) for name in ovr_label_cols))
    scored_df = _predict_all(features_df, models).withColumn(
        "one_vs_rest", array_argmax(margins)
    )

    prediction_cols = [col(name).cast("int") for name in _TARGETS]
    correct_flags = {
        name: expr(f"int({name} = {target})") for name, target in _TARGETS.items()
    }
    predictions_df, accuracies = materialize_with_metrics(
        scored_df.select("flight_id", "bucket", "late", "held_out", *prediction_cols),
        **{
            name: _held_out_mean(is_correct)
            for name, is_correct in correct_flags.items()
        },
    )
    report("compare_classifiers", held_out_accuracy=accuracies)
    return predictions_df


def compare_regressors(
    flights: DataFrame, share: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict ``arr_delay`` with four regressors for every usable flight.

    The ``held_out`` flights are excluded from training and used to report each model's RMSE.
    """
    if flights.filter(is_usable()).isEmpty():
        prediction_fields = ", ".join(
            f"{name} double" for name in _build_regressors(seed)
        )
        schema = (
            f"flight_id bigint, arr_delay double, held_out boolean, {prediction_fields}"
        )
        return create_small_dataframe(flights.sparkSession, [], schema)
    held_out = is_sampled(share, seed, "flight_id")
    examples = Examples.of(get_usable_flights(flights), NUMERIC_FEATURES, held_out)
    # Scale the label by the standard deviation of departure delays to suit gradient descent.
    label_scale = examples.spreads["dep_delay"]
    features_df = materialize(
        examples.in_stable_layout().select(
            "flight_id",
            "arr_delay",
            held_out.alias("held_out"),
            (col("arr_delay") / label_scale).alias("label"),
            feature_vector([examples.standardized(name) for name in NUMERIC_FEATURES]),
        )
    )
    models = _fit_all(features_df, examples.count, _build_regressors(seed))
    predicted_minutes = [(col(name) * label_scale).alias(name) for name in models]
    squared_errors = {name: (col(name) - col("arr_delay")) ** 2 for name in models}
    predictions_df, rmse_by_model = materialize_with_metrics(
        _predict_all(features_df, models).select(
            "flight_id", "arr_delay", "held_out", *predicted_minutes
        ),
        **{
            name: sqrt(_held_out_mean(squared_error))
            for name, squared_error in squared_errors.items()
        },
    )
    report("compare_regressors", held_out_rmse=rmse_by_model)
    return predictions_df


def _build_classifiers(width: int, seed: int) -> dict[str, Estimator]:
    layers = [width, 8, 6, DELAY_CLASSES]
    estimators = {
        "perceptron": MultilayerPerceptronClassifier(
            layers=layers, maxIter=40, seed=seed
        ),
        "boosted_trees": GBTClassifier(maxIter=10, maxDepth=4, seed=seed),
        "factorization": FMClassifier(
            factorSize=4, stepSize=0.1, maxIter=30, seed=seed
        ),
        "decision_tree": DecisionTreeClassifier(maxDepth=5, seed=seed),
        "multinomial": LogisticRegression(family="multinomial", **_LOGISTIC_PARAMS),
        "linear_svm": LinearSVC(maxIter=20, tol=1e-4, regParam=0.01),
    }
    return {
        name: estimator.setLabelCol(_TARGETS[name])
        for name, estimator in estimators.items()
    }


def _build_regressors(seed: int) -> dict[str, Estimator]:
    tree_params = {"maxBins": 128, "seed": seed}
    forest_params = {"numTrees": 20, "featureSubsetStrategy": "4"}
    return {
        "decision_tree": DecisionTreeRegressor(maxDepth=5, **tree_params),
        "random_forest": RandomForestRegressor(
            maxDepth=5, **forest_params, **tree_params
        ),
        "boosted_trees": GBTRegressor(maxIter=10, maxDepth=4, **tree_params),
        "factorization": FMRegressor(factorSize=4, stepSize=0.1, maxIter=40, seed=seed),
    }


def _fit_all(
    df: DataFrame, count: int, estimators: Mapping[str, Estimator]
) -> dict[str, Model | Machine]:
    train_df = df.filter("NOT held_out")

    def fit(estimator: Estimator) -> Model | Machine:
        if isinstance(estimator, (FMClassifier, FMRegressor)):
            return Machine.fit(estimator, train_df)
        return estimator.fit(train_df)

    if count > _SHARED_CORE_ROWS * df.sparkSession.sparkContext.defaultParallelism:
        return {name: fit(estimator) for name, estimator in estimators.items()}
    return dict(
        zip(estimators, map_concurrently(df.sparkSession, fit, estimators.values()))
    )


def _predict_all(df: DataFrame, models: Mapping[str, Model | Machine]) -> DataFrame:
    for name, model in models.items():
        if isinstance(model, Machine):
            df = df.withColumn(name, model.prediction())
        else:
            df = model.setPredictionCol(name).transform(df).select(*df.columns, name)
    return df


def _margin(model: Model) -> Column:
    features = vector_to_array(col("features"))
    weights = model.coefficients.toArray().tolist()
    return (
        sum(features[i] * weight for i, weight in enumerate(weights)) + model.intercept
    )


def _held_out_mean(value: Column) -> Column:
    return avg(when(col("held_out"), value))
