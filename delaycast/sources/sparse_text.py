"""Read and write labelled vectors in LIBSVM format (``label index:value ...``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, when


def write_sparse_text(
    df: DataFrame, label_col: str, feature_cols: Sequence[str], path: str
) -> None:
    """Write LIBSVM text to a new directory. Feature indices are 1-based and zeros are omitted."""
    pairs = (
        when(col(name) != 0, concat(lit(f"{index}:"), col(name).cast("string")))
        for index, name in enumerate(feature_cols, 1)
    )
    df.select(concat_ws(" ", col(label_col).cast("string"), *pairs)).write.text(path)


def read_sparse_text(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read LIBSVM text into a ``label`` column and a sparse ``features`` vector.

    ``width`` is the number of features. Passing it avoids an extra scan to infer it.
    """
    return spark.read.format("libsvm").option("numFeatures", width).load(path)
