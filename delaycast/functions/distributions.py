"""Distribution functions for significance tests, which Spark SQL lacks.

The tail probabilities follow the series and continued fractions of the NIST Digital Library of
Mathematical Functions, chapter 8. They are applied to test statistics, never to raw rows.
"""

import itertools
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    greatest,
    least,
    lit,
    sequence,
    transform,
    udf,
)

from delaycast.functions.columns import ColumnOrName, as_column

_CONVERGENCE_TOLERANCE = 1e-14
_NORMAL_Z_CUTOFF = 8.5
_NORMAL_SERIES_TERMS = 120
_NORMAL_APPROX_DOF = 1e7


def normal_density(deviation: Column, stddev: float) -> Column:
    """Compute the normal PDF at ``deviation`` from the mean."""
    z = deviation / stddev
    return exp(-0.5 * z * z) / (stddev * math.sqrt(2 * math.pi))


def normal_cdf(z: ColumnOrName) -> Column:
    """Compute the standard normal CDF using Marsaglia's series (2004) in Horner form."""
    z = least(greatest(as_column(z), lit(-_NORMAL_Z_CUTOFF)), lit(_NORMAL_Z_CUTOFF))
    odd_numbers = sequence(lit(2 * _NORMAL_SERIES_TERMS + 1), lit(3), lit(-2))

    def evaluate_cdf(x: Column) -> Column:
        series = aggregate(odd_numbers, lit(1.0), lambda acc, n: 1 + acc * x * x / n)
        return 0.5 + x * series * normal_density(x, 1.0)

    return transform(array(z), evaluate_cdf)[0]


def chi_square_p_value(statistic: ColumnOrName, freedom: ColumnOrName) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 for 0 degrees of freedom."""
    return udf(chi_square_tail, "double", useArrow=True)(statistic, freedom)


def student_p_value(statistic: ColumnOrName, freedom: ColumnOrName) -> Column:
    """Return the two-sided p-value of a t statistic, or null for null input."""
    return udf(student_tails, "double", useArrow=True)(statistic, freedom)


def chi_square_tail(statistic: float, freedom: float) -> float:
    """Compute the chi-square survival function via the regularized incomplete gamma function."""
    if freedom <= 0 or statistic <= 0:
        return 1.0
    shape, x = freedom / 2, statistic / 2
    scale = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x > shape + 1:
        terms = ((n * (shape - n), x + 2 * n + 1 - shape) for n in itertools.count(1))
        return scale / _continued_fraction(x + 1 - shape, terms)
    total = term = 1 / shape
    while term > total * _CONVERGENCE_TOLERANCE:
        shape += 1
        term *= x / shape
        total += term
    return 1 - scale * total


def student_tails(statistic: float | None, freedom: float | None) -> float | None:
    """Compute the two-tailed probability under Student's t distribution."""
    if statistic is None or freedom is None or not math.isfinite(statistic + freedom):
        return None
    if freedom > _NORMAL_APPROX_DOF:
        return math.erfc(abs(statistic) / math.sqrt(2))
    t_squared = statistic * statistic
    if t_squared > 1:
        return _incomplete_beta(freedom / (freedom + t_squared), freedom / 2, 0.5)
    return 1 - _incomplete_beta(t_squared / (freedom + t_squared), 0.5, freedom / 2)


def _incomplete_beta(x: float, a: float, b: float) -> float:
    if x == 0:
        return 0.0

    def numerator(n: int) -> float:
        m = n // 2
        factor = -(a + m) * (a + b + m) if n % 2 else m * (b - m)
        return factor * x / ((a + n - 1) * (a + n))

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    scale = math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a
    return scale / _continued_fraction(
        1.0, ((numerator(n), 1.0) for n in itertools.count(1))
    )


def _continued_fraction(b0: float, terms: Iterable[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` from ``(a, b)`` pairs by Lentz's method."""
    tiny = 1e-300
    value, c, d = b0, b0, 0.0
    for numerator, denominator in terms:
        c = denominator + numerator / c or tiny
        d = 1 / (denominator + numerator * d or tiny)
        value *= c * d
        if abs(c * d - 1) < _CONVERGENCE_TOLERANCE:
            break
    return value
