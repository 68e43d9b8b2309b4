"""Feature and label column helpers for Spark ML estimators."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_position

from delaycast.functions.columns import ColumnOrName, as_column


def feature_vector(columns: Sequence[ColumnOrName], name: str = "features") -> Column:
    """Assemble numeric columns into a vector. Its size metadata saves estimators a Spark job."""
    vector = array_to_vector(array(*columns).cast("array<double>"))
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": len(columns)}})


def class_label(value: ColumnOrName, num_classes: int, name: str = "label") -> Column:
    """Build a zero-based label whose metadata sets the class count, even if some are absent."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return as_column(value).cast("int").alias(name, metadata=metadata)


def array_argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")
