"""Arithmetic that safely handles nulls, NaN, infinities and division by zero."""

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from delaycast.functions.columns import ColumnOrName, all_of, as_column

EPSILON = 1e-9
DEFAULT_SEED = 2024


def is_finite(*values: ColumnOrName) -> Column:
    """Check whether all values are finite, using range predicates that push down to Parquet."""
    columns = [as_column(value) for value in values]
    return all_of((column > -math.inf) & (column < math.inf) for column in columns)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def snap_to_zero(value: ColumnOrName) -> Column:
    """Replace values within ``EPSILON`` of zero with 0 to remove floating-point noise."""
    return when(F.abs(value) <= EPSILON, 0.0).otherwise(as_column(value))


def ratio_or_zero(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the divisor is zero or either operand is null."""
    return coalesce(try_divide(numerator, divisor), lit(0.0))


def ceil_fraction(count: ColumnOrName, fraction: float) -> Column:
    """Compute ``ceil(fraction * count)`` in integer arithmetic, so 7% of 100 is 7, not 8."""
    ratio = Fraction(str(fraction))
    scaled = as_column(count).cast("decimal(19,0)") * ratio.numerator + (
        ratio.denominator - 1
    )
    return integer_divide(scaled, lit(ratio.denominator))


def min_count_for_fraction(fraction: float, total: int) -> int:
    """Compute ``ceil(fraction * total)`` in exact arithmetic, with a minimum of 1."""
    return max(math.ceil(Fraction(str(fraction)) * total), 1)


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, exact over the whole bigint range."""
    return call_function("div", dividend, divisor)


def stable_mean(value: ColumnOrName) -> Column:
    """Compute the mean clamped to the group's range, so that it is exact for constant input."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


def stable_variance(value: ColumnOrName) -> Column:
    """Compute the population variance, returning exactly 0 for constant input."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def uniform_hash(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a deterministic, uniformly distributed value in [0, 1).

    Unlike ``rand`` it does not depend on partitioning, row order or task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
