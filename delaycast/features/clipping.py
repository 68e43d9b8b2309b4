"""ML pipeline stage for clipping outliers.

Delays are long-tailed, and a single data entry error can dominate a linear fit or a distance
metric. As a pipeline stage, the clipper is fitted on each fold's training data and saved with the
model, so training and serving use the same bounds.
"""

import math

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, isnan, isnotnull, least, lit, when

from delaycast.features.scaling import ColumnStatistics, SummaryStats


class _ColumnStage(
    HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable
):
    def __init__(self, **params: object):
        super().__init__()
        self._set(**params)


class OutlierClipper(_ColumnStage, Estimator):
    """Fits clipping bounds ``reach`` interquartile ranges outside each column's exact quartiles.

    Non-finite values are ignored. A column with no finite values is left unbounded.
    """

    reach = Param(
        Params._dummy(),
        "reach",
        "interquartile ranges up to a bound",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: object):
        super().__init__(**params)
        self._setDefault(reach=3.0)

    def _fit(self, dataset: DataFrame) -> "OutlierClipperModel":
        if not 0 <= self.getOrDefault(self.reach) < math.inf:
            raise ValueError("the reach must be finite and not negative")
        input_cols = self.getInputCols()
        column_stats = ColumnStatistics.fit(dataset, input_cols).fields
        lows, highs = zip(*(self._bounds(column_stats[name]) for name in input_cols))
        return OutlierClipperModel(
            inputCols=input_cols,
            outputCols=self.getOutputCols(),
            lows=lows,
            highs=highs,
        )

    def _bounds(self, stats: SummaryStats) -> tuple[float, float]:
        q1, q3 = stats["q1"], stats["q3"]
        if q1 is None:
            return -math.inf, math.inf
        margin = self.getOrDefault(self.reach) * (q3 - q1)
        return q1 - margin, q3 + margin


class OutlierClipperModel(_ColumnStage, Model):
    """Clips values, including infinities, to the fitted bounds. Null and NaN map to null.

    Requires no shuffle and no Python on the executors, so it also supports streaming DataFrames.
    """

    lows = Param(
        Params._dummy(), "lows", "each column's lower bound", TypeConverters.toListFloat
    )
    highs = Param(
        Params._dummy(),
        "highs",
        "each column's upper bound",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lows = self.getOrDefault(self.lows)
        highs = self.getOrDefault(self.highs)
        clipped = map(_clipped, self.getInputCols(), lows, highs)
        return dataset.withColumns(
            dict(zip(self.getOutputCols(), clipped, strict=True))
        )


def _clipped(name: str, low: float, high: float) -> Column:
    is_number = isnotnull(name) & ~isnan(name)
    return when(is_number, least(greatest(name, lit(low)), lit(high)))
