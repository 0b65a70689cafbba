"""The chi-square distribution as a column expression, since Spark SQL has no special functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, ceil, exp, lit, ln, sequence, sqrt, when

# Leading coefficients of Stirling's series, for the powers -1, -3, -5 and -7. Accurate to 11 digits for inputs >= 8.
_STIRLING_COEFFICIENTS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680)
_SHIFT = 8


def log_gamma(value: Column) -> Column:
    """Compute the natural logarithm of the gamma function for a positive `value`."""
    z = value + _SHIFT
    series = sum(
        coefficient * F.pow(z, -1 - 2 * i)
        for i, coefficient in enumerate(_STIRLING_COEFFICIENTS)
    )
    shifted_log_gamma = (z - 0.5) * ln(z) - z + math.log(math.tau) / 2 + series
    return shifted_log_gamma - ln(math.prod(value + offset for offset in range(_SHIFT)))


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Compute the upper-tail chi-square probability (p-value) of `statistic`; null unless `degrees_of_freedom` > 0.

    This is the regularized upper incomplete gamma function, computed by its power series below the mean and its
    continued fraction above. Both need O(sqrt(degrees_of_freedom)) terms and are evaluated by backward recurrence.
    """
    a, x = degrees_of_freedom / 2, statistic / 2
    term_indices = sequence(ceil(10 * sqrt(a)) + 100, lit(1))
    scale = exp(a * ln(x) - x - log_gamma(a))
    series = aggregate(term_indices, lit(1.0), lambda acc, n: 1 + acc * x / (a + n))
    fraction = aggregate(
        term_indices, lit(0.0), lambda acc, n: n * (n - a) / (x + 2 * n + 1 - a - acc)
    )
    p_value = (
        when(x <= 0, 1.0)
        .when(x <= a + 1, 1 - scale * series / a)
        .otherwise(scale / (x + 1 - a - fraction))
    )
    return when(degrees_of_freedom > 0, p_value)
