"""Linear and logistic models of arrival delay on the numeric features."""

import itertools
import math
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if

from delaycast.flights import NUMERIC_FEATURES, get_usable_flights
from delaycast.functions.learning import class_label
from delaycast.functions.numbers import DEFAULT_SEED
from delaycast.operators.matrices import TallSummary, summarize_tall_matrix
from delaycast.operators.sampling import is_sampled
from delaycast.plans.execution import map_concurrently
from delaycast.plans.lineage import materialize_with_metrics
from delaycast.reporting import report
from delaycast.sources.published import save_model
from delaycast.sources.tables import create_small_dataframe

_NEWTON_STEPS = 30


def late_probabilities(
    flights: DataFrame, model_dir: str, reg_param: float = 0.01, l1_ratio: float = 0.0
) -> DataFrame:
    """Predict each usable flight's ``probability`` of not arriving early with logistic regression.

    Regularization applies to the coefficients of the standardized features. The model is saved and
    its coefficients are reported. If all flights have the same label, no model is fitted and the
    label (0 or 1) is returned as the probability.
    """
    features_df, metrics = _assemble_features(flights)
    if metrics["late"] in (0, metrics["flights"]):
        report("late_probabilities", only_label=metrics["late"] > 0)
        return features_df.selectExpr(
            "flight_id", "late", "double(late) AS probability"
        )
    estimator = LogisticRegression(
        regParam=reg_param, elasticNetParam=l1_ratio, tol=1e-10, maxIter=200
    )
    model = estimator.fit(features_df.select("features", class_label("late", 2)))
    save_model(
        flights.sparkSession, PipelineModel([_build_assembler(), model]), model_dir
    )
    coefficients = dict(zip(NUMERIC_FEATURES, model.coefficients.toArray().tolist()))
    report("late_probabilities", intercept=model.intercept, coefficients=coefficients)
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(features_df).select("flight_id", "late", probability)


def coefficient_table(flights: DataFrame) -> DataFrame:
    """Return coefficients and standard errors of two unregularized GLMs and report their deviances.

    ``gaussian`` is a least-squares model of arrival delay and ``binomial`` is a logit model of not
    arriving early. A family's values are null if the features are collinear, or if perfect class
    separation makes the estimates diverge.
    """
    features_df, metrics = _assemble_features(flights)
    terms = [*NUMERIC_FEATURES, "intercept"]
    summary = summarize_tall_matrix(
        features_df, array(*NUMERIC_FEATURES), len(NUMERIC_FEATURES)
    )
    label_cols = {"gaussian": "arr_delay", "binomial": "late"}

    def fit_glm(family: str) -> Iterable[tuple[float, float | None]] | None:
        if not summary.has_full_rank(with_intercept=True):
            return None
        if family == "binomial" and metrics["late"] in (0, metrics["flights"]):
            return None
        if metrics["earliest"] == metrics["latest"]:
            return [*[(0.0, 0.0)] * len(NUMERIC_FEATURES), (metrics["latest"], 0.0)]
        estimator = GeneralizedLinearRegression(
            family=family, maxIter=_NEWTON_STEPS, tol=1e-8
        )
        model = estimator.fit(
            features_df.select(
                "features", col(label_cols[family]).cast("double").alias("label")
            )
        )
        fit_summary = model.summary
        if fit_summary.numIterations == _NEWTON_STEPS:
            return None
        report(
            "coefficient_table",
            family=family,
            deviance=fit_summary.deviance,
            null_deviance=fit_summary.nullDeviance,
        )
        std_errors = (
            e if math.isfinite(e) else None
            for e in fit_summary.coefficientStandardErrors
        )
        return zip(
            [*model.coefficients.toArray().tolist(), model.intercept], std_errors
        )

    def build_rows(family: str) -> list[tuple]:
        estimates = fit_glm(family) or itertools.repeat((None, None))
        return [(family, term, *values) for term, values in zip(terms, estimates)]

    rows = itertools.chain(
        *map_concurrently(flights.sparkSession, build_rows, label_cols)
    )
    schema = "family string, term string, estimate double, std_error double"
    return create_small_dataframe(flights.sparkSession, rows, schema)


def tune_regression(
    flights: DataFrame,
    model_dir: str,
    penalties: Sequence[float] = (0.1, 0.01),
    lasso_shares: Sequence[float] = (0.0, 0.5, 1.0),
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Grid-search regularization and intercept settings and return each validation RMSE.

    Regularized least squares depends on the data only through its means and covariances. The
    flights are therefore summarized once, and each candidate is fitted and scored on a dozen
    synthetic rows with the same moments. The best model is refitted on all usable flights and saved.
    """
    spark = flights.sparkSession
    columns = [*NUMERIC_FEATURES, "arr_delay"]
    is_validation = is_sampled(validation_fraction, seed, "flight_id")

    def summarize_split(condition: Column) -> TallSummary:
        return summarize_tall_matrix(
            get_usable_flights(flights.filter(condition)), array(*columns), len(columns)
        )

    def build_synthetic_df(summary: TallSummary) -> DataFrame:
        schema = ", ".join(f"{name} double" for name in columns)
        return _build_assembler().transform(
            create_small_dataframe(spark, summary.stand_ins(), schema).coalesce(1)
        )

    def fit(
        train_df: DataFrame, candidate: tuple[float, bool, float]
    ) -> LinearRegressionModel:
        params = dict(zip(("regParam", "fitIntercept", "elasticNetParam"), candidate))
        return LinearRegression(labelCol="arr_delay", **params).fit(train_df)

    training, validation = map_concurrently(
        spark, summarize_split, [~is_validation, is_validation]
    )
    if not training.rows or not validation.rows:
        raise ValueError("too few usable flights to set some aside for validation")
    param_grid = list(itertools.product(penalties, (False, True), lasso_shares))
    models = map_concurrently(
        spark, partial(fit, build_synthetic_df(training)), param_grid
    )
    residuals = (
        validation.stand_ins() @ [*m.coefficients, -1] + m.intercept for m in models
    )
    rmse_by_params = {
        p: math.sqrt((r**2).mean()) for p, r in zip(param_grid, residuals)
    }

    best_params = min(rmse_by_params, key=rmse_by_params.get)
    full_summary = training.merge(validation)
    save_model(
        spark,
        PipelineModel(
            [_build_assembler(), fit(build_synthetic_df(full_summary), best_params)]
        ),
        model_dir,
    )
    return create_small_dataframe(
        spark,
        [
            (*candidate, full_summary.rows, rmse, candidate == best_params)
            for candidate, rmse in rmse_by_params.items()
        ],
        """penalty double, with_intercept boolean, lasso_share double, flights bigint,
        rmse double, chosen boolean""",
    )


def _build_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(NUMERIC_FEATURES), outputCol="features")


def _assemble_features(flights: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    usable_df = get_usable_flights(flights).select(
        "flight_id", "arr_delay", *NUMERIC_FEATURES
    )
    labeled_df, metrics = materialize_with_metrics(
        usable_df.withColumn("late", col("arr_delay") >= 0),
        flights=count("*"),
        late=count_if("late"),
        earliest=F.min("arr_delay"),
        latest=F.max("arr_delay"),
    )
    return _build_assembler().transform(labeled_df), metrics
