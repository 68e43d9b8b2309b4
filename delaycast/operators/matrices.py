"""Distributed operations on tall matrices (array columns) and sparse (i, j, value) matrices."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, floor, spark_partition_id

from delaycast.functions.columns import ColumnOrName, as_column
from delaycast.operators.arrays import to_matrix, to_list_array
from delaycast.operators.joins import lookup_join
from delaycast.plans.lineage import materialize_with_count

_FAN_IN = 64
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class TallSummary:
    """Sufficient statistics for factorizing a tall-and-skinny matrix A.

    ``triangle`` is the R factor from the QR factorization of A with a column of ones prepended. The
    R factors of row blocks are merged by stacking and refactorizing (TSQR; Demmel et al., 2012).
    Using R instead of the Gram matrix keeps small singular values and variances accurate.
    """

    rows: int
    triangle: np.ndarray
    gram: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray

    @classmethod
    def of(cls, block: np.ndarray) -> "TallSummary":
        """Summarize an in-memory block of rows."""
        return cls(
            len(block),
            _qr_r_factor(np.column_stack([np.ones(len(block)), block])),
            block.T @ block,
            block.min(axis=0, initial=np.inf),
            block.max(axis=0, initial=-np.inf),
        )

    def merge(self, other: "TallSummary") -> "TallSummary":
        """Return the combined summary of both sets of rows."""
        return TallSummary(
            self.rows + other.rows,
            _qr_r_factor(np.vstack([self.triangle, other.triangle])),
            self.gram + other.gram,
            np.minimum(self.minimum, other.minimum),
            np.maximum(self.maximum, other.maximum),
        )

    def pack(self) -> np.ndarray:
        """Serialize the summary to a flat array."""
        fields = (self.rows, self.triangle, self.gram, self.minimum, self.maximum)
        return np.concatenate([np.ravel(field) for field in fields])

    @classmethod
    def unpack(cls, packed: np.ndarray, width: int) -> "TallSummary":
        """Deserialize a summary produced by :meth:`pack`."""
        sizes = [1, (width + 1) ** 2, width**2, width]
        row_count, triangle, gram, *min_max = np.split(packed, np.cumsum(sizes))
        return cls(
            int(row_count[0]),
            triangle.reshape(width + 1, -1),
            gram.reshape(width, -1),
            *min_max
        )

    def varies(self) -> np.ndarray:
        """Return a boolean mask of the non-constant columns."""
        return self.minimum < self.maximum

    def covariance(self) -> np.ndarray:
        """Return the sample covariance matrix, or zeros if there are fewer than two rows."""
        centred = self.triangle[1:, 1:] * self.varies()
        return centred.T @ centred / max(self.rows - 1, 1)

    def stand_ins(self) -> np.ndarray:
        """Return a few synthetic rows with the same means and population covariances as A."""
        mean = self.triangle[0, 1:] / self.triangle[0, 0]
        offsets = self.triangle[1:, 1:] * self.varies() * np.sqrt(len(mean) / self.rows)
        return mean + np.vstack([offsets, -offsets])

    def r_factor(self) -> np.ndarray:
        """Return R from A = QR, with a non-negative diagonal."""
        factor = _qr_r_factor(self.triangle[:, 1:])
        return factor * np.where(np.diag(factor) < 0, -1, 1)[:, None]

    def has_full_rank(self, with_intercept: bool = False) -> bool:
        """Check whether the columns, plus an optional intercept, are linearly independent."""
        factor = self.triangle if with_intercept else self.r_factor()
        norms = np.linalg.norm(factor, axis=0)
        return bool(
            norms.all() and np.linalg.svdvals(factor / norms)[-1] > _RANK_TOLERANCE
        )


def summarize_tall_matrix(
    df: DataFrame, vector_col: ColumnOrName, width: int
) -> TallSummary:
    """Summarize vectors of ``width`` finite values by tree aggregation of partition summaries."""

    def merge_summaries(partials: Iterable[TallSummary]) -> TallSummary:
        return reduce(TallSummary.merge, partials, TallSummary.of(np.empty((0, width))))

    def merge_packed_summaries(table: pa.Table) -> TallSummary:
        return merge_summaries(
            TallSummary.unpack(packed.values.to_numpy(), width)
            for packed in table["summary"]
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = merge_summaries(
            TallSummary.of(to_matrix(batch[0])) for batch in batches
        )
        yield pa.record_batch({"summary": [summary.pack()]})

    def merge_group(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "part": table["part"][:1],
                "summary": [merge_packed_summaries(table).pack()],
            }
        )

    vectors = df.select(as_column(vector_col).cast("array<double>").alias("vector"))
    summaries = vectors.mapInArrow(summarize_partition, "summary array<double>")
    partials, count = materialize_with_count(
        summaries.withColumn("part", spark_partition_id())
    )
    while count > _FAN_IN:
        groups = partials.withColumn("part", floor(col("part") / _FAN_IN)).groupBy(
            "part"
        )
        partials, count = materialize_with_count(
            groups.applyInArrow(merge_group, "part bigint, summary array<double>")
        )
    return merge_packed_summaries(partials.toArrow())


def multiply_by_matrix(vector_col: ColumnOrName, matrix: np.ndarray) -> Column:
    """Multiply each row vector by a small matrix."""

    @arrow_udf("array<double>")
    def multiply_rows(vectors: pa.Array) -> pa.Array:
        return to_list_array(to_matrix(vectors) @ matrix)

    return multiply_rows(vector_col)


def normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each row's sign as needed so its largest-magnitude entry (first on ties) is positive."""
    max_indices = np.abs(vectors).round(12).argmax(axis=1)
    return vectors * np.sign(vectors[np.arange(len(vectors)), max_indices])[:, None]


def transpose(entries: DataFrame) -> DataFrame:
    """Transpose a sparse matrix."""
    return entries.selectExpr("j AS i", "i AS j", "value")


def add(left: DataFrame, right: DataFrame, factor: int = 1) -> DataFrame:
    """Compute ``left + factor * right`` for sparse matrices."""
    return _sum_entries(
        left.unionByName(right.withColumn("value", col("value") * factor))
    )


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices, partially aggregating the products before the shuffle."""
    right_entries = right.selectExpr("i AS j", "j AS k", "value AS factor")
    joined_df = lookup_join(left, right_entries, "j", how="inner")
    return _sum_entries(joined_df.selectExpr("i", "k AS j", "value * factor AS value"))


def _sum_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("i", "j").agg(F.sum("value").alias("value"))


def _qr_r_factor(block: np.ndarray) -> np.ndarray:
    width = block.shape[1]
    padding = np.zeros((max(width - len(block), 0), width))
    return np.linalg.qr(np.vstack([block, padding]), mode="r")
