from itertools import count, product
from math import exp, lgamma, log
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from tallymart.functions.demand import (
    FIRST_TERMS,
    demand_quantile,
    economic_order_quantity,
)
from tests.support.compare import collect_sorted
from tests.support.spark import make_df


def negative_binomial_pmf(units: int, mean: float, dispersion: float) -> float:
    if dispersion == 1:
        return exp(units * log(mean) - mean - lgamma(units + 1))
    size = mean / (dispersion - 1)
    log_coefficient = lgamma(units + size) - lgamma(size) - lgamma(units + 1)
    return exp(
        log_coefficient - size * log(dispersion) + units * log(1 - 1 / dispersion)
    )


def reference_quantile(mean: float, dispersion: float, probability: float) -> int:
    cdf = 0.0
    for units in count():
        cdf += negative_binomial_pmf(units, mean, dispersion)
        if cdf >= probability:
            return units


def compute_quantiles(spark, means: list[float], probability: float) -> list[tuple]:
    df = make_df(
        spark, "mean double, dispersion double", product(means, [1.0, 1.3, 4.0, 250.0])
    )
    quantile = demand_quantile(col("mean"), col("dispersion"), probability)
    return collect_sorted(df.withColumn("units", quantile))


@pytest.mark.parametrize("probability", [0.5, 0.95, 0.99])
@pytest.mark.parametrize("terms", [1, FIRST_TERMS])
def test_quantile_matches_reference_for_small_demand(
    spark, monkeypatch, probability, terms
):
    monkeypatch.setattr("tallymart.functions.demand.FIRST_TERMS", terms)
    for mean, dispersion, units in compute_quantiles(
        spark, [0.01, 0.4, 3.0, 25.0, 80.0], probability
    ):
        assert units == reference_quantile(mean, dispersion, probability)


@pytest.mark.parametrize("probability", [0.5, 0.95, 0.99])
def test_quantile_matches_reference_for_large_demand(spark, probability):
    means = [290.0, 2_000.0, 10_000.0, 20_000.0]
    for mean, dispersion, units in compute_quantiles(spark, means, probability):
        assert units == reference_quantile(mean, dispersion, probability)


def test_quantile_does_not_overestimate_overdispersed_demand(spark):
    cases = [(0.0, 1.0, 0), (20.0, 200.0, 116), (20.0, 210.0, 117), (20.0, 300.0, 114)]
    cases.append((100.0, 400.0, 484))
    df = make_df(spark, "mean double, dispersion double", cases)
    units = demand_quantile(col("mean"), col("dispersion"), 0.95)
    assert collect_sorted(df.withColumn("units", units)) == cases


def test_quantile_scales_to_huge_demand_and_matches_limiting_distributions(spark):
    df = make_df(spark, "mean double, dispersion double", [(1e12, 1.0), (1e12, 1e12)])
    units = demand_quantile(col("mean"), col("dispersion"), 0.95)
    (poisson_quantile,), (overdispersed_quantile,) = collect_sorted(df.select(units))
    assert poisson_quantile == pytest.approx(NormalDist(1e12, 1e6).inv_cdf(0.95), abs=1)
    assert overdispersed_quantile == pytest.approx(-1e12 * log(0.05), rel=1e-10)


def test_economic_order_quantity_minimizes_cost_over_integer_lot_sizes(spark):
    cases = product([0.3, 12.0, 365.0, 9_000.0], [0.25, 7.0, 900.0])
    df = make_df(spark, "demand double, holding double", cases)
    eoq = economic_order_quantity(col("demand"), 25.0, col("holding"))
    for demand, holding_cost, lot_size in collect_sorted(df.withColumn("lot", eoq)):
        costs = {
            size: 25.0 * demand / size + holding_cost * size / 2
            for size in range(1, 3_000)
        }
        assert costs[lot_size] == pytest.approx(min(costs.values()), rel=1e-12)
