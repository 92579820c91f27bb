"""Inventory control formulas."""

from math import sqrt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    log2,
    sequence,
    shiftright,
    struct,
    when,
)

from tallymart.functions.beta import incomplete_beta

# The negative binomial tends to Poisson as overdispersion approaches 0; this is effectively 0.
MIN_OVERDISPERSION = 1e-12
# Doubles represent all integers exactly up to this limit.
MAX_UNITS = 2**53
# Number of PMF terms summed in the fast path. Affects performance only, not results.
FIRST_TERMS = 40


def demand_quantile(mean: Column, dispersion: Column, probability: float) -> Column:
    """Return the minimum number of units that covers demand with the given probability.

    Demand is negative binomial with variance ``dispersion * mean``, which reduces to Poisson at a
    dispersion of 1. The exact CDF is used regardless of mean or dispersion. Most products are
    slow-moving, so summing the first few PMF terms is usually enough.
    """
    overdispersion = greatest(dispersion - 1, lit(MIN_OVERDISPERSION))
    return coalesce(
        _quantile_by_summation(mean, overdispersion, probability),
        _quantile_by_bisection(mean, overdispersion, probability),
    )


def economic_order_quantity(
    annual_demand: Column, order_cost: Column | float, holding_cost: Column
) -> Column:
    """Return the integer lot size minimising annual ordering and holding cost; 0 if no demand."""
    # The optimum is the smallest q with q * (q + 1) >= 2 * D * K / h.
    return ceil(F.sqrt(annual_demand * 2 * order_cost / holding_cost + 0.25) - 0.5)


def _quantile_by_summation(
    mean: Column, overdispersion: Column, probability: float
) -> Column:
    """Find the quantile by summing the PMF. Return null if it exceeds ``FIRST_TERMS``."""

    def make_state(units: Column, pmf: Column, prev_cdf: Column) -> Column:
        return struct(
            units.alias("units"), pmf.alias("term"), (prev_cdf + pmf).alias("covered")
        )

    def add_term(acc: Column, units: Column) -> Column:
        pmf = (
            acc.term
            * (mean + acc.units * overdispersion)
            / ((1 + overdispersion) * units)
        )
        next_state = make_state(units, pmf, acc.covered)
        return when(acc.covered < probability, next_state).otherwise(acc)

    return aggregate(
        sequence(lit(1), lit(FIRST_TERMS)),
        make_state(
            lit(0), exp(-mean * log1p(overdispersion) / overdispersion), lit(0.0)
        ),
        add_term,
        lambda acc: when(acc.covered >= probability, acc.units),
    )


def _quantile_by_bisection(
    mean: Column, overdispersion: Column, probability: float
) -> Column:
    """Find the quantile by binary search on the CDF, in a logarithmic number of steps."""
    # Cantelli's inequality gives an upper bound on the quantile for any distribution.
    bound = mean + F.sqrt(mean * (1 + overdispersion)) * sqrt(
        probability / (1 - probability)
    )
    bound = floor(least(bound, lit(MAX_UNITS)))

    def bisect(interval: Column, _: Column) -> Column:
        low, high = interval[0], interval[1]
        mid = shiftright(low + high, 1)
        trial_probs = 1 / (1 + overdispersion), overdispersion / (1 + overdispersion)
        is_covered = (
            incomplete_beta(mean / overdispersion, mid + 1.0, *trial_probs)
            >= probability
        )
        next_interval = when(is_covered, array(low, mid)).otherwise(
            array(mid + 1, high)
        )
        return when(low < high, next_interval).otherwise(interval)

    iterations = sequence(lit(0), ceil(log2(bound + 1)))
    return aggregate(iterations, array(lit(0), bound), bisect)[0]
