"""The regularised incomplete beta function, which Spark lacks, implemented with built-in functions.

The continued fraction and its prefactor follow DiDonato and Morris (1992). Both are expressed in
terms of the deviation from the mean to preserve precision for very large parameters.
"""

from collections.abc import Callable
from math import pi

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    ceil,
    exp,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

CONVERGENCE_TOLERANCE = 1e-13
# Stirling's series reaches this tolerance for arguments >= 10, so arguments are shifted up by 10.
STIRLING_SHIFT = 10


def incomplete_beta(a: Column, b: Column, x: Column, y: Column) -> Column:
    """Return the CDF of Beta(a, b) at ``x``. Pass ``1 - x`` at full precision as ``y``."""
    # The continued fraction only converges quickly below the mean, so use symmetry above it.
    is_lower_tail = (a + 1) * y > (b + 1) * x
    tail_args = when(is_lower_tail, array(a, b, x, y)).otherwise(array(b, a, y, x))
    tail = _bind_once(tail_args, lambda args: _lower_tail(*(args[i] for i in range(4))))
    return F.abs(when(is_lower_tail, 0).otherwise(1) - tail)


def _lower_tail(a: Column, b: Column, x: Column, y: Column) -> Column:
    deviation = a * y - b * x

    def log_power(exponent: Column, probability: Column, delta: Column) -> Column:
        log_near_one = when(F.abs(delta) < exponent / 2, log1p(delta / exponent))
        return exponent * log_near_one.otherwise(log(probability * (a + b) / exponent))

    log_powers = log_power(a, x, -deviation) + log_power(b, y, deviation)
    remainders = (
        _stirling_remainder(a + b) - _stirling_remainder(a) - _stirling_remainder(b)
    )
    prefactor = exp(log_powers + remainders) * sqrt(a / (a + b) * b / (2 * pi))
    return prefactor / _continued_fraction(a, b, x, deviation)


def _continued_fraction(a: Column, b: Column, x: Column, deviation: Column) -> Column:
    """Evaluate the continued fraction with Lentz's method, until ``c * d`` converges to 1."""

    def make_state(*values: Column) -> Column:
        names = ("terms", "value", "upper", "lower")
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    def add_term(acc: Column) -> Column:
        m = acc.terms + 1
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = (a + (m - 1)) * (a + b + m - 1) * common_term * x / (a + 2 * m - 1)
        denominator = (
            m + common_term + (a + m) * (deviation + 1 + m * (2 - x)) / (a + 2 * m + 1)
        )
        c = denominator + numerator / acc.upper
        d = 1 / (denominator + numerator * acc.lower)
        return make_state(m, acc.value * c * d, c, d)

    def converge(
        initial: Column, iterations: Column, step: Callable[[Column], Column]
    ) -> Column:
        def iterate(acc: Column, _: Column) -> Column:
            has_converged = F.abs(acc.upper * acc.lower - 1) < CONVERGENCE_TOLERANCE
            return when(has_converged, acc).otherwise(step(acc))

        return aggregate(iterations, initial, iterate)

    # F.aggregate has no early exit, so nest two loops and skip the inner one after convergence.
    iterations = sequence(lit(1), ceil(sqrt(100 + 10 * cbrt(least(a, b)))))
    first_term = a * (deviation + 1) / (a + 1)
    initial = make_state(lit(0.0), first_term, first_term, lit(0.0))
    return converge(
        initial, iterations, lambda acc: converge(acc, iterations, add_term)
    ).value


def _stirling_remainder(z: Column) -> Column:
    """Return log-gamma of ``z`` minus its Stirling approximation."""

    def add_shift_correction(acc: Column, shift: Column) -> Column:
        return acc + (z + shift + 0.5) * log1p(1 / (z + shift)) - 1

    inverse = 1 / (z + STIRLING_SHIFT)
    inv_sq = inverse * inverse
    series = inverse * (
        1 / 12 - inv_sq * (1 / 360 - inv_sq * (1 / 1260 - inv_sq / 1680))
    )
    return aggregate(lit(list(range(STIRLING_SHIFT))), series, add_shift_correction)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), func)[0]
