"""Random forest that classifies flights into four arrival delay classes."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, nullif, struct, when

from delaycast.flights import (
    CODE_COLUMNS,
    DELAY_CLASSES,
    DELAY_EDGES,
    DERIVED_SQL,
    MEASURE_COLUMNS,
    delay_class,
    has_features,
    is_usable,
)
from delaycast.functions.columns import any_of
from delaycast.functions.learning import class_label, array_argmax
from delaycast.functions.numbers import DEFAULT_SEED
from delaycast.operators.ordering import in_short_partitions
from delaycast.plans.lineage import (
    cached,
    materialize_with_metrics,
    repartition_deterministically,
)
from delaycast.reporting import report
from delaycast.service.features import CATEGORIES, FEATURES, build_route_calendar_stage
from delaycast.sources.published import load_model, save_model

PROBABILITY_COLUMNS = tuple(f"p{bucket}" for bucket in range(DELAY_CLASSES))
PREDICTION_COLUMNS = ("prediction", *PROBABILITY_COLUMNS)

# Random forest hyperparameters and the lower bound for ``maxBins``.
FOREST_SETTINGS = {
    "numTrees": 20,
    "maxDepth": 5,
    "impurity": "gini",
    "bootstrap": True,
    "featureSubsetStrategy": "sqrt",
    "maxMemoryInMB": 1024,
}
MIN_BINS = 4657

# ``pair`` is not a feature. It detects unseen airport pairs even when hyphens in the codes
# cause two route strings to collide.
_PAIR_SQL = "concat(length(origin), ':', origin, dest)"
_INDEXED_COLUMNS = (*CATEGORIES, "pair")


class DelayModel:
    """Feature derivation, vocabularies, feature order and random forest saved as one pipeline.

    All stages are built into Spark, so Scala and Java applications can also load the model.
    """

    def __init__(self, stages: PipelineModel):
        self._stages = stages
        _, indexer, _, self._forest = stages.stages
        self._vocabulary_sizes = dict(
            zip(_INDEXED_COLUMNS, map(len, indexer.labelsArray))
        )

    @classmethod
    def fit(cls, flights: DataFrame, seed: int = DEFAULT_SEED) -> "DelayModel":
        """Train on the usable flights. The result is deterministic for a given input and seed."""
        usable_flights, flight_count = _prepare_training_flights(flights)
        if not flight_count:
            raise ValueError("there is no usable flight to train on")

        feature_stage = build_route_calendar_stage(pair=_PAIR_SQL)
        indexer = StringIndexer(
            inputCols=list(_INDEXED_COLUMNS),
            outputCols=[f"{name}_index" for name in _INDEXED_COLUMNS],
        ).fit(feature_stage.transform(usable_flights))
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        repartitioned = repartition_deterministically(
            usable_flights, flight_count, "flight_id"
        )
        training_data = (
            PipelineModel([feature_stage, indexer, assembler])
            .transform(repartitioned)
            .select("features", class_label(delay_class(), DELAY_CLASSES))
        )
        max_bins = max(MIN_BINS, *map(len, indexer.labelsArray))
        with cached(training_data):
            forest = RandomForestClassifier(
                maxBins=max_bins, seed=seed, **FOREST_SETTINGS
            ).fit(training_data)

        # Keep invalid rows so they do not crash serving; ``score`` gives them null predictions.
        serving_stages = [
            indexer.setHandleInvalid("keep"),
            assembler.setHandleInvalid("keep"),
        ]
        return cls(
            PipelineModel([feature_stage, *serving_stages, forest.setPredictionCol("")])
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DelayModel":
        """Load the latest saved model, raising ``FileNotFoundError`` if there is none."""
        return cls(load_model(spark, PipelineModel, model_dir))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Replace the model in ``model_dir``. Predictors started afterwards load the new version."""
        save_model(
            spark, self._stages, model_dir, bucket_edges=DELAY_EDGES, features=FEATURES
        )

    def feature_importances(self) -> dict[str, float]:
        """Return each feature's normalized, impurity-based importance."""
        return dict(zip(FEATURES, self._forest.featureImportances.toArray().tolist()))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``status``, ``prediction`` and ``p0`` to ``p3`` to a batch or streaming DataFrame.

        ``status`` is ``incomplete`` if a feature is missing, ``unseen`` if the carrier or airport
        pair is absent from the training data, and ``scored`` otherwise. Rows with an existing
        ``status`` are scored if it is ``ok`` and otherwise keep it. Predictions and probabilities
        are null for unscored rows. Scoring requires no shuffle or Python UDF.
        """
        if "status" in df.columns:
            rejection_reason = nullif("status", lit("ok"))
        else:
            rejection_reason = when(~has_features(), "incomplete")
        is_unseen = any_of(
            col(f"{name}_index") == self._vocabulary_sizes[name]
            for name in ("carrier", "pair")
        )
        status = coalesce(
            rejection_reason, when(is_unseen, "unseen").otherwise("scored")
        )
        probabilities = when(status == "scored", vector_to_array(col("probability")))
        passthrough_cols = [name for name in df.columns if name != "status"]
        scored = self._stages.transform(df.drop(*DERIVED_SQL)).select(
            *passthrough_cols, status.alias("status"), probabilities.alias("_chances")
        )
        return scored.select(
            *passthrough_cols,
            "status",
            array_argmax("_chances").alias("prediction"),
            *(
                col("_chances")[bucket].alias(name)
                for bucket, name in enumerate(PROBABILITY_COLUMNS)
            ),
        )


def _prepare_training_flights(flights: DataFrame) -> tuple[DataFrame, int]:
    """Return deduplicated usable flights and their count; the same scan reports unusable rows.

    Most records are distinct, so they are repartitioned first to scale tasks with input size.
    """
    flight_struct = when(
        is_usable(), struct("flight_date", *CODE_COLUMNS, *MEASURE_COLUMNS)
    )
    records = flights.select("flight_id", flight_struct.alias("flight"))
    repartitioned = in_short_partitions(records, flights.count(), "flight_id")
    record_counts, metrics = materialize_with_metrics(
        repartitioned.groupBy("flight_id", "flight").count(),
        reports=expr("coalesce(sum(count), 0)"),
        unusable_reports=expr("coalesce(sum(if(flight IS NULL, count, 0)), 0)"),
        flights=count("flight"),
    )
    report("train_model", **metrics)
    return (
        record_counts.filter("flight IS NOT NULL").select("flight_id", "flight.*"),
        metrics["flights"],
    )
