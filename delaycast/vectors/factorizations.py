"""QR decomposition, SVD and PCA of a tall-and-skinny matrix.

The first pass reduces the matrix to a small square summary, which is factorized. The second pass
multiplies each row by the resulting small matrix.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from delaycast.operators.matrices import (
    summarize_tall_matrix,
    multiply_by_matrix,
    normalize_signs,
)
from delaycast.operators.reshaping import zero_rounding_errors
from delaycast.reporting import report
from delaycast.sources.published import publish_table, save_parameters
from delaycast.sources.tables import create_small_dataframe

_ZERO_SINGULAR_VALUE = 1e-12


def gram_factors(vectors: DataFrame, width: int, q_folder: str) -> DataFrame:
    """Return each entry (``i``, ``j``) of the Gram matrix, covariance matrix and R in A = QR.

    The rows of Q are written to ``q_folder``. If the columns are linearly dependent, Q is not
    written and R is null.
    """
    summary = summarize_tall_matrix(vectors, "vector", width)
    null_matrix = np.full((width, width), None)
    covariance = summary.covariance() if summary.rows > 1 else null_matrix
    r_factor = null_matrix
    if summary.has_full_rank():
        r_factor = summary.r_factor()
        q_rows = vectors.withColumn(
            "vector", multiply_by_matrix("vector", np.linalg.inv(r_factor))
        )
        publish_table(q_rows, q_folder)
    entries = [
        (*index, summary.gram[index], covariance[index], r_factor[index])
        for index in np.ndindex(width, width)
    ]
    schema = "i int, j int, gram double, covariance double, r_factor double"
    return zero_rounding_errors(
        create_small_dataframe(vectors.sparkSession, entries, schema)
    )


def leading_singular_vectors(
    vectors: DataFrame, width: int, k: int, model_folder: str
) -> DataFrame:
    """Return the ``singular_value`` and ``left_value`` per ``id`` and 1-based ``component``.

    Zero singular values are dropped. The right singular vectors are saved to ``model_folder``.
    """
    _, singular_values, right_vectors = np.linalg.svd(
        summarize_tall_matrix(vectors, "vector", width).r_factor()
    )
    rank = min(
        k, int((singular_values > singular_values[0] * _ZERO_SINGULAR_VALUE).sum())
    )
    singular_values = singular_values[:rank]
    right_vectors = normalize_signs(right_vectors[:rank])
    parameters = {
        "singular_values": singular_values.tolist(),
        "right_vectors": right_vectors.tolist(),
    }
    save_parameters(vectors.sparkSession, model_folder, parameters)
    left_vectors = vectors.select(
        "id",
        multiply_by_matrix("vector", right_vectors.T / singular_values).alias("left"),
    )
    return zero_rounding_errors(
        left_vectors.select("id", posexplode("left")).select(
            "id",
            (col("pos") + 1).alias("component"),
            lit(singular_values)[col("pos")].alias("singular_value"),
            col("col").alias("left_value"),
        )
    )


def principal_components(
    df: DataFrame, feature_cols: list[str], k: int, model_folder: str
) -> DataFrame:
    """Add ``pc1`` to ``pc<k>`` by projecting the uncentred features onto the top components.

    Also saves the components and reports their explained variance ratios.
    """
    covariance = summarize_tall_matrix(
        df, array(*feature_cols), len(feature_cols)
    ).covariance()
    variances, eigenvectors = np.linalg.eigh(covariance)
    components = normalize_signs(eigenvectors.T[::-1][:k]).tolist()
    variance_ratios = (variances[::-1][:k] / (variances.sum() or 1)).tolist()
    save_parameters(
        df.sparkSession,
        model_folder,
        {"fields": feature_cols, "components": components},
    )
    report("principal_components", variance_shares=variance_ratios)
    return df.withColumns(
        {
            f"pc{i}": sum(
                col(name) * loading for name, loading in zip(feature_cols, component)
            )
            for i, component in enumerate(components, 1)
        }
    )
