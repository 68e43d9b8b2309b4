"""Size estimates and limits used to choose broadcasts and partition counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_size, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from delaycast.plans.storage import is_local

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_LIMIT_SETTING = "spark.delaycast.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_SLOT_BYTES = 8


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that Spark cannot adapt at runtime.

    Uses the session setting. If it is unset in local mode, where the core count is fixed, this
    defaults to one partition per core.
    """
    if is_local(spark) and not spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of each row in bytes."""
    return _record_bytes([(df[field.name], field.dataType) for field in df.schema])


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has at most half as many partitions as cores.

    Use before expensive per-row work. Large inputs have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _is_fixed_width(dtype: DataType) -> bool:
    return not isinstance(dtype, (StringType, BinaryType, StructType, ArrayType))


def _record_bytes(fields: list[tuple[Column, DataType]]) -> Column:
    variable_sizes = [
        _content_bytes(value, dtype)
        for value, dtype in fields
        if not _is_fixed_width(dtype)
    ]
    return sum(variable_sizes, lit(_SLOT_BYTES * (len(fields) + 1)).cast("bigint"))


def _content_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        size = _record_bytes([(value[field.name], field.dataType) for field in dtype])
    elif not isinstance(dtype, ArrayType):
        size = octet_length(value)
    elif _is_fixed_width(dtype.elementType):
        size = array_size(value).cast("bigint") * _SLOT_BYTES
    else:
        size = aggregate(
            value,
            lit(0).cast("bigint"),
            lambda acc, element: acc
            + _SLOT_BYTES
            + _content_bytes(element, dtype.elementType),
        )
    return coalesce(size, lit(0))
