from datetime import date, timedelta

import pytest

from tallymart.plans.planning.purchasing import purchase_plan
from tallymart.plans.planning.replenishment import (
    StockPolicy,
    inventory_optimization,
    order_quantity_recommendation,
)
from tallymart.plans.star.dimensions import Calendar
from tallymart.sources import tables as t
from tests.support.compare import to_multiset, collect_sorted, run_sql
from tests.support.rows import (
    to_decimal,
    make_order,
    make_product,
    make_shipment,
    make_inventory,
    write_landing,
)

SALES_SQL = """
SELECT product_id, warehouse_id, strptime(order_date_key::VARCHAR, '%Y%m%d')::DATE AS day
FROM fact_order
WHERE order_status NOT IN ('CANCELLED', 'RETURNED') AND order_date_key >= 20250101
"""
SEVEN_WEEK_POLICY = StockPolicy(
    review_days=7, history=Calendar(date(2025, 1, 1), days=49)
)


def compute_service_level(source: str, stock_levels: list[tuple]) -> float:
    """Return the fraction of product-warehouse pairs whose stock covers held-out demand.

    Each pair's demand is summed over its given number of days after the training window.
    """
    sales = to_multiset(run_sql(SALES_SQL, source))
    holdout_start = SEVEN_WEEK_POLICY.history.last_day + timedelta(1)
    demand_met = [
        sum(sales[*key, holdout_start + timedelta(day)] for day in range(round(days)))
        <= units
        for *key, days, units in stock_levels
    ]
    return sum(demand_met) / len(demand_met)


def test_target_stock_meets_service_level_on_held_out_sales(spark, data_dir):
    source = str(data_dir / "sf0.01")
    recommendations_df = order_quantity_recommendation(spark, source, SEVEN_WEEK_POLICY)
    coverage_days = recommendations_df.lead_time_days + SEVEN_WEEK_POLICY.review_days
    stock_levels = collect_sorted(
        recommendations_df.select(
            "product_id", "warehouse_id", coverage_days, "target_stock"
        )
    )
    assert 0.95 <= compute_service_level(source, stock_levels) <= 0.995


def test_reorder_levels_meet_service_level_on_held_out_sales_at_lower_cost(
    spark, data_dir
):
    source = str(data_dir / "sf0.01")
    result = inventory_optimization(spark, source, SEVEN_WEEK_POLICY).toArrow()
    stock_levels = collect_sorted(
        result, "product_id", "warehouse_id", "lead_time_days", "reorder_level"
    )
    assert 0.95 <= compute_service_level(source, stock_levels) <= 0.995
    costs = collect_sorted(result, "optimized_holding_cost", "current_holding_cost")
    optimized_cost, current_cost = map(sum, zip(*costs))
    assert optimized_cost < current_cost


def test_recommends_order_only_for_understocked_warehouse(spark, inbox):
    days = range(1, 29)
    sales = {
        f"{warehouse_id}-{day}": (warehouse_id, day)
        for warehouse_id in ("W1", "W2", "unshipped")
        for day in days
    }
    orders = [
        make_order(order_id, order_date=f"1/{day}/2025")
        for order_id, (_, day) in sales.items()
    ]
    cancelled = [
        make_order(f"C{day}", order_date="1/5/2025", order_status="CANCELLED")
        for day in days
    ]
    shipments = [
        make_shipment(
            order_id,
            order_id,
            warehouse_id=warehouse_id,
            shipment_date="2/1/2025",
            delivery_date="2/4/2025",
        )
        for order_id, (warehouse_id, _) in sales.items()
        if warehouse_id != "unshipped"
    ]
    source = write_landing(
        inbox,
        raw_products=[make_product("P1")],
        raw_orders=orders + cancelled,
        raw_shipments=shipments,
        raw_inventory=[
            make_inventory("I1", "P1", 5),
            make_inventory("I2", "P1", 5_000, warehouse_id="W2"),
        ],
    )
    understocked, well_stocked = (
        order_quantity_recommendation(spark, source).orderBy("warehouse_id").collect()
    )

    units_sold = run_sql(SALES_SQL, source).num_rows
    assert understocked.daily_demand + well_stocked.daily_demand == pytest.approx(
        units_sold / len(days), rel=0.01
    )
    assert understocked.lead_time_days == 7 + 3
    assert (
        understocked.recommended_quantity
        == understocked.target_stock - 5
        > understocked.daily_demand * (10 + 14)
    )
    assert well_stocked.recommended_quantity == 0


@pytest.mark.parametrize("job", [order_quantity_recommendation, inventory_optimization])
def test_daily_demand_is_independent_of_year_and_ignores_outlier_dates(
    spark, inbox, job
):
    def run_for_year(year: int) -> tuple:
        orders = [
            make_order(f"O{n}", order_date=f"6/{n % 5 + 1}/{year}") for n in range(140)
        ]
        orders.append(make_order("stray", order_date="6/1/1999"))
        tables = {
            "raw_products": [make_product("P1")],
            "raw_inventory": [make_inventory("I1", "P1", 5)],
        }
        source = write_landing(inbox / str(year), raw_orders=orders, **tables)
        return (
            job(spark, source).first(),
            run_sql("FROM stg_order_items", source).num_rows,
        )

    result, units_sold = run_for_year(2026)
    assert result.daily_demand == (units_sold + 0.5) / 5
    assert run_for_year(2025) == (result, units_sold)


def test_purchase_plan_uses_actual_sales_lines_and_latest_valid_supply_terms(
    spark, inbox
):
    def make_supply_terms(
        terms_id: int, lead_time_days: int, order_cost: str, holding_cost: str | None
    ) -> dict:
        values = (
            terms_id,
            "P1",
            "W1",
            lead_time_days,
            to_decimal(order_cost),
            to_decimal(holding_cost),
        )
        return dict(zip(t.SUPPLY_TERMS.columns, values))

    days = range(1, 11)
    lines = [
        dict(zip(t.SALES_LINES.columns, (day, f"O{day}", "P1", 4))) for day in days
    ]
    source = write_landing(
        inbox,
        raw_orders=[make_order(f"O{day}", order_date=f"2/{day}/2025") for day in days],
        raw_shipments=[make_shipment(f"S{day}", f"O{day}") for day in days],
        raw_inventory=[make_inventory("I1", "P1", 3), make_inventory("I2", "P2", 50)],
        sales_lines=[*lines, lines[0], lines[1] | {"line_id": 99, "quantity": -4}],
        supply_terms=[
            make_supply_terms(1, 30, "9.00", "20.00"),
            make_supply_terms(2, 5, "1.00", None),
        ],
    )
    sold, unsold = purchase_plan(spark, source).orderBy("product_id").collect()
    assert tuple(sold) == ("P1", "W1", 40, 4.05, 5, 1, 20, False, 3, 30, 12, 36)
    assert (unsold.is_assumed, unsold.lead_time_days, unsold.units_to_order) == (
        True,
        7 + 3,
        0,
    )


@pytest.mark.parametrize(
    "job", [order_quantity_recommendation, inventory_optimization, purchase_plan]
)
def test_returns_one_valid_row_per_product_and_warehouse_on_messy_or_empty_input(
    spark, messy, empty, job
):
    result = job(spark, messy).toArrow()
    assert set(to_multiset(result, "product_id", "warehouse_id").values()) == {1}
    for column in set(result.column_names[2:]) - {"current_reorder_level"}:
        assert all(
            0 <= value < float("inf") for value in result[column].to_pylist()
        ), column
    assert job(spark, empty).isEmpty()


@pytest.mark.parametrize(
    "field", ["service_level", "supplier_days", "order_cost", "holding_rate"]
)
def test_stock_policy_rejects_invalid_parameters(field):
    with pytest.raises(ValueError, match=field):
        StockPolicy(**{field: 0})
