"""Feature engineering for the delay model's nine features."""

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame

from delaycast.features.vocabularies import Vocabularies
from delaycast.flights import (
    CODE_COLUMNS,
    DERIVED_SQL,
    NUMERIC_FEATURES,
    route,
    get_usable_flights,
)
from delaycast.plans.lineage import materialize
from delaycast.sources.published import publish_table

CATEGORIES = (*CODE_COLUMNS, "route")
FEATURES = (*NUMERIC_FEATURES, *(f"{name}_index" for name in CATEGORIES))


def build_route_calendar_stage(**extra_exprs: str) -> SQLTransformer:
    """Build a pipeline stage that adds ``route``, calendar fields and any extra SQL expressions.

    The stage is saved with the model to prevent training-serving skew.
    """
    columns = ", ".join(
        f"{sql} AS {name}" for name, sql in (DERIVED_SQL | extra_exprs).items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def label_flights(flights: DataFrame) -> DataFrame:
    """Return deduplicated usable flights with their label and the inputs to all nine features."""
    return get_usable_flights(flights, *CODE_COLUMNS).withColumn("route", route())


def build_feature_table(flights: DataFrame) -> DataFrame:
    """Return the ``bucket`` label and the nine features for each usable flight."""
    labelled = materialize(label_flights(flights))
    encoded = Vocabularies.fit(labelled, CATEGORIES).encode(labelled, CATEGORIES)
    return encoded.select("flight_id", "bucket", "route", *FEATURES)


def write_feature_table(flights: DataFrame, output_dir: str) -> DataFrame:
    """Publish the feature table with an additional ``features`` vector column."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return publish_table(assembler.transform(build_feature_table(flights)), output_dir)
