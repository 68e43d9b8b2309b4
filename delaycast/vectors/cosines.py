"""Cosine similarity between the columns of a sparse matrix."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from delaycast.functions.numbers import DEFAULT_SEED
from delaycast.operators.arrays import get_column_type
from delaycast.operators.joins import LookupTable
from delaycast.operators.sampling import is_sampled
from delaycast.plans.lineage import materialize, materialize_with_metrics
from delaycast.plans.sizing import get_shuffle_partitions

_SHORT_ROW_ENTRIES = 32
_COLUMNS_PER_STRIP = 512
_ENTRIES_PER_BLOCK = 100_000
_ROWS_PER_PRODUCT = 4096


class ColumnCosines:
    """A sparse matrix of ``row``, ``column``, ``value`` entries, with precomputed column norms.

    Both methods return the ``cosine`` of each column pair ``a < b`` with non-zero similarity.
    Short rows are expanded into pairwise products, which are partially aggregated before the
    shuffle. Long rows are never expanded into pairs: they are multiplied in blocks as dense
    matrices, so a row may have an entry in every column.
    """

    def __init__(self, entries: DataFrame):
        self._entries, self._figures = materialize_with_metrics(
            entries.filter("value != 0"), largest=F.max(F.abs("value"))
        )
        norm = sqrt(F.sum(col("value") ** 2)).alias("length")
        self._lengths = LookupTable(self._entries.groupBy("column").agg(norm), "column")
        self._columns = self._lengths.table.count()

    def exact(self) -> DataFrame:
        """Compute exact cosine similarities from all entries."""
        return self._cosines(self._entries)

    def sampled(self, threshold: float = 0.1, seed: int = DEFAULT_SEED) -> DataFrame:
        """Compute unbiased estimates that are accurate for similarities of at least ``threshold``.

        Columns with larger norms are sampled at lower rates (Zadeh and Carlsson, "Dimension
        independent matrix square using MapReduce", 2013). Columns with small norms are used in full.
        """
        oversampling = 10 * math.log(max(self._columns, 2)) / threshold
        norm_cutoff = math.sqrt(oversampling) * (self._figures["largest"] or 0)
        sample_rate = least(norm_cutoff / col("length"), lit(1.0))
        sample = self._lengths.attach(self._entries).filter(
            is_sampled(sample_rate, seed, "row", "column")
        )
        weighted = sample.select(
            "row", "column", (col("value") / sample_rate).alias("value")
        )
        return self._cosines(materialize(weighted))

    def _cosines(self, entries: DataFrame) -> DataFrame:
        row_sizes = entries.groupBy("row").count()
        long_rows = LookupTable(
            row_sizes.filter(col("count") > _SHORT_ROW_ENTRIES), "row"
        )
        partial_products = _sparse_products(long_rows.attach(entries, "left_anti"))
        if long_rows.count:
            (num_entries,) = long_rows.table.agg(F.sum("count")).first()
            partial_products = partial_products.union(
                self._dense_products(
                    long_rows.attach(entries, "left_semi"), num_entries
                )
            )
        dot_products = (
            partial_products.groupBy(
                least("x", "y").alias("a"), greatest("x", "y").alias("b")
            )
            .agg(F.sum("product").alias("product"))
            .filter("product != 0")
        )
        with_norms = self._lengths.attach(dot_products, column="a", length="length_a")
        with_norms = self._lengths.attach(with_norms, column="b", length="length_b")
        return with_norms.selectExpr(
            "a", "b", "product / (length_a * length_b) AS cosine"
        )

    def _dense_products(self, entries: DataFrame, num_entries: int) -> DataFrame:
        num_strips = math.ceil(self._columns / _COLUMNS_PER_STRIP)
        num_blocks = math.ceil(num_entries / (num_strips * _ENTRIES_PER_BLOCK))
        strip = col("strip")
        other_strip = col("other")
        tile_keys = {
            "block": pmod(xxhash64("row"), lit(num_blocks)),
            "low": least(strip, other_strip),
            "high": greatest(strip, other_strip),
        }
        column_type = get_column_type(entries, "column")
        return (
            entries.withColumn("strip", pmod(xxhash64("column"), lit(num_strips)))
            .withColumn("other", explode(sequence(lit(0), lit(num_strips - 1))))
            .withColumns(tile_keys)
            .repartition(get_shuffle_partitions(entries.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                _multiply_strips, f"x {column_type}, y {column_type}, product double"
            )
        )


def _sparse_products(entries: DataFrame) -> DataFrame:
    """Return the ``product`` of each entry pair ``x``, ``y`` within rows of bounded length."""
    rows = entries.groupBy("row").agg(
        collect_list(struct("column", "value")).alias("cells")
    )
    return (
        rows.select("cells", posexplode("cells").alias("earlier", "cell"))
        .select("cell", inline(F.slice("cells", 1, col("earlier"))))
        .selectExpr(
            "cell.column AS x", "column AS y", "double(cell.value) * value AS product"
        )
    )


def _multiply_strips(tile: pa.Table) -> pa.Table:
    """Compute the non-zero dot products between two column strips within one row block."""
    rows, columns = (
        tile[name].combine_chunks().dictionary_encode() for name in ("row", "column")
    )
    row_indices = rows.indices.to_numpy()
    col_indices = columns.indices.to_numpy()
    values = tile["value"].to_numpy()
    width = len(columns.dictionary)
    products = np.zeros((width, width))
    for start in range(0, len(rows.dictionary), _ROWS_PER_PRODUCT):
        in_chunk = (row_indices >= start) & (row_indices < start + _ROWS_PER_PRODUCT)
        dense = np.zeros((min(_ROWS_PER_PRODUCT, len(rows.dictionary) - start), width))
        dense[row_indices[in_chunk] - start, col_indices[in_chunk]] = values[in_chunk]
        products += np.triu(dense.T @ dense, 1)
    if tile["low"][0] != tile["high"][0]:
        strip_ids = np.zeros(width)
        strip_ids[col_indices] = tile["strip"].to_numpy()
        products *= strip_ids[:, None] != strip_ids
    x, y = np.nonzero(products)
    column_ids = columns.dictionary
    return pa.table(
        {"x": column_ids.take(x), "y": column_ids.take(y), "product": products[x, y]}
    )
