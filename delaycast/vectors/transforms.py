"""Validation and row-wise transforms for dense vectors."""

import math
from collections.abc import Collection, Sequence

from pyspark.ml.feature import DCT
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    forall,
    lit,
    posexplode,
    size,
    zip_with,
)

from delaycast.functions.columns import ColumnOrName
from delaycast.functions.numbers import ratio_or_zero
from delaycast.operators.reshaping import zero_rounding_errors


def is_valid(vector_col: str, width: int) -> Column:
    """Check whether an array contains exactly ``width`` values, all of them finite."""
    all_finite = forall(vector_col, lambda x: F.abs(x) < math.inf)
    return coalesce((size(vector_col) == width) & all_finite, lit(False))


def norm(vector_col: str, p: float = 2) -> Column:
    """Compute the p-norm of a vector: Euclidean for ``p=2``, Manhattan for ``p=1``."""
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + F.abs(x) ** p) ** (
        1 / p
    )


def l2_normalize(vector_col: str) -> Column:
    """Scale a vector to unit L2 norm, leaving zero vectors unchanged."""
    return zip_with(
        vector_col, array_repeat(norm(vector_col), size(vector_col)), ratio_or_zero
    )


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two vectors."""
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def transform_slots(
    vectors: DataFrame, weights: Sequence[float], slots: Collection[int] | None = None
) -> DataFrame:
    """Explode vectors into one row per slot with its L1/L2-normalized, weighted and DCT values.

    Uses the orthonormal DCT-II. If given, ``slots`` filters the output to those vector indices.
    """
    dense_df = vectors.withColumn("dense", array_to_vector(col("vector")))
    dct_df = DCT(inputCol="dense", outputCol="spectrum").transform(dense_df)
    norms_df = dct_df.withColumns({"l1": norm("vector", 1), "l2": norm("vector", 2)})
    zipped = arrays_zip("vector", vector_to_array(col("spectrum")).alias("spectrum"))
    exploded_df = norms_df.select(
        "id", "l1", "l2", posexplode(zipped).alias("slot", "at")
    )
    if slots is not None:
        exploded_df = exploded_df.filter(col("slot").isin(*slots))
    return zero_rounding_errors(
        exploded_df.select(
            "id",
            "slot",
            ratio_or_zero("at.vector", "l1").alias("unit_l1"),
            ratio_or_zero("at.vector", "l2").alias("unit_l2"),
            (col("at.vector") * lit(list(weights))[col("slot")]).alias("weighted"),
            col("at.spectrum").alias("cosine_term"),
        )
    )
