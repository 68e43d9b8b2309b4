"""User-defined aggregates, written as Spark expressions or Python functions."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf, struct, to_json
from pyspark.sql.types import ArrayType, DoubleType, StructType

from delaycast.operators.joins import join_on


@dataclass(frozen=True)
class Aggregator:
    """A Python aggregate that uses partial aggregation so no task holds a whole group in memory.

    ``summarize`` reduces a subset of a group's rows to a small numeric summary, ``merge`` combines
    two summaries in any order, and ``finish`` computes the result from the fully merged summary.
    """

    summarize: Callable[[pd.DataFrame], Sequence[float]]
    finish: Callable[[np.ndarray], float]
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add

    def apply(
        self, df: DataFrame, group_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        """Return one row per group, with the aggregate in ``output_col``."""
        summarize = self.summarize
        merge = self.merge
        finish = self.finish
        keys = list(group_cols)

        def summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                for group, group_pdf in batch.to_pandas().groupby("_group", sort=False):
                    key = batch.select(keys).take(group_pdf.index[:1].to_numpy())
                    yield group, key, np.asarray(summarize(group_pdf), float)

        def summarize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, partials in itertools.groupby(
                summarize_batches(batches), itemgetter(0)
            ):
                _, (key, *_), summaries = zip(*partials)
                yield key.append_column("summary", pa.array([reduce(merge, summaries)]))

        @pandas_udf("double")
        def merge_and_finish(summaries: pd.Series) -> float:
            return finish(reduce(merge, summaries))

        schema = StructType(list(df.select(*group_cols).schema)).add(
            "summary", ArrayType(DoubleType())
        )
        # Sort so that each partition can stream its rows and still emit one summary per group.
        sorted_df = df.withColumn(
            "_group", to_json(struct(*group_cols))
        ).sortWithinPartitions(*group_cols)
        summaries = sorted_df.mapInArrow(summarize_partition, schema)
        return summaries.groupBy(*group_cols).agg(
            merge_and_finish("summary").alias(output_col)
        )


CustomAggregates = Mapping[str, Column | Aggregator]


def add_aggregates(
    groups_df: DataFrame,
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: CustomAggregates | None,
) -> DataFrame:
    """Compute aggregates over ``df`` and join them to ``groups_df`` (one row per group)."""
    for name, aggregate in (aggregates or {}).items():
        if isinstance(aggregate, Aggregator):
            aggregated_df = aggregate.apply(df, group_cols, name)
        else:
            aggregated_df = df.groupBy(*group_cols).agg(aggregate.alias(name))
        groups_df = join_on(
            groups_df, aggregated_df, group_cols, "left", null_safe=True
        )
    return groups_df
