from collections import Counter
from datetime import date, timedelta
from math import isfinite

import numpy as np
import pytest

from tallymart.plans.planning.forecast import demand_forecast, forecast_accuracy
from tallymart.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    to_multiset,
    run_sql_definition,
    collect_sorted,
    read_stored_table,
)
from tests.support.rows import append_to_landing, make_shipment, write_landing

DAYS = [date(2025, 1, 1) + timedelta(offset) for offset in range(84)]
LEARNED, HELD_OUT = DAYS[:70], DAYS[70:]


def make_shipments(warehouse_id: str | None, day: date, count: int) -> list[dict]:
    date_str = f"{day.month}/{day.day}/{day.year}"
    return [
        make_shipment("S1", "O1", warehouse_id=warehouse_id, shipment_date=date_str)
    ] * count


def make_weekly_seasonal_shipments(warehouse_id: str) -> list[dict]:
    return [
        row
        for day in LEARNED
        for row in make_shipments(warehouse_id, day, 10 + 5 * day.weekday())
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_holdout_error_is_within_tolerance_of_weekday_mean_baseline(
    spark, data_dir, scale
):
    overall = (
        forecast_accuracy(spark, str(data_dir / scale))
        .filter("warehouse_id IS NULL")
        .first()
    )
    assert overall.forecast_error <= 1.2 * overall.baseline_error


@pytest.mark.parametrize("seed", range(2))
@pytest.mark.parametrize(
    "rhythms",
    [
        {"weekdays": [20] * 5 + [0] * 2, "weekends": [0] * 5 + [10] * 2},
        {
            "large": [60] * 7,
            "closes midweek": [9, 9, 0, 0, 0, 9, 9],
            "one day": [0] * 6 + [30],
        },
    ],
)
def test_forecast_captures_warehouse_specific_seasonality(spark, inbox, rhythms, seed):
    rng = np.random.default_rng(seed)
    shipments = [
        row
        for warehouse_id, weekday_means in rhythms.items()
        for day in DAYS
        for row in make_shipments(
            warehouse_id, day, rng.poisson(weekday_means[day.weekday()])
        )
    ]
    errors_df = forecast_accuracy(spark, write_landing(inbox, raw_shipments=shipments))
    overall = errors_df.filter("warehouse_id IS NULL").first()
    assert overall.forecast_error <= 1.2 * overall.baseline_error


def test_actuals_baselines_and_errors_match_in_memory_reference(spark, messy, target):
    demand = to_multiset(
        run_sql_definition("dated_shipments", messy), "warehouse_id", "shipment_date"
    )
    active_warehouses = sorted(
        {
            warehouse_id
            for warehouse_id, day in demand
            if warehouse_id is not None and day in LEARNED
        }
    )

    forecasts = collect_sorted(demand_forecast(spark, messy, target))

    assert [row[:2] for row in forecasts] == [
        (warehouse_id, day) for warehouse_id in active_warehouses for day in HELD_OUT
    ]
    expected_errors = Counter()
    for warehouse_id, day, actual, baseline, forecast in forecasts:
        weekday_demand = [
            demand[warehouse_id, train_day]
            for train_day in LEARNED
            if train_day.weekday() == day.weekday()
        ]
        assert (actual, baseline) == (
            demand[warehouse_id, day],
            sum(weekday_demand) / 10,
        )
        assert isfinite(forecast) and forecast >= 0
        expected_errors.update(
            dict.fromkeys((warehouse_id, None), abs(forecast - actual))
        )
    report = read_stored_table(Warehouse(spark, target), "forecast_errors")
    assert dict(
        collect_sorted(report, "warehouse_id", "forecast_error")
    ) == pytest.approx(dict(expected_errors))
    assert_same_rows(forecast_accuracy(spark, messy), report)


def test_forecast_extends_stable_seasonality_without_holdout_leakage(spark, inbox):
    source = write_landing(
        inbox,
        raw_shipments=make_weekly_seasonal_shipments("W1")
        + make_shipments(None, DAYS[3], 99),
    )
    columns = ("warehouse_id", "forecast_date", "forecast_count")
    forecasts = collect_sorted(demand_forecast(spark, source), *columns)
    assert forecasts == [
        ("W1", day, pytest.approx(10 + 5 * day.weekday())) for day in HELD_OUT
    ]

    append_to_landing(
        source,
        raw_shipments=make_shipments("W1", HELD_OUT[0], 500)
        + make_shipments("W2", HELD_OUT[1], 500),
    )
    assert collect_sorted(demand_forecast(spark, source), *columns) == forecasts


def test_forecast_is_robust_to_one_off_promotion_spike(spark, inbox):
    promotion_day = LEARNED[-7]
    shipments = make_weekly_seasonal_shipments("W1") + make_shipments(
        "W1", promotion_day, 1_000
    )
    forecasts_df = demand_forecast(spark, write_landing(inbox, raw_shipments=shipments))
    next_week_row = forecasts_df.filter(
        forecasts_df.forecast_date == promotion_day + timedelta(7)
    ).first()
    typical_demand = 10 + 5 * promotion_day.weekday()
    assert next_week_row.baseline_count == typical_demand + 100
    assert next_week_row.forecast_count == pytest.approx(typical_demand, rel=0.15)
