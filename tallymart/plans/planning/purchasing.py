"""Purchase planning based on actual order lines and agreed supplier terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallymart.operators.joins import lookup_join
from tallymart.plans.planning.replenishment import (
    DEFAULT_POLICY,
    StockPolicy,
    compute_stock_positions,
    with_reorder_levels,
)
from tallymart.plans.staging.load import Staging
from tallymart.plans.staging.order_lines import deduplicate_orders
from tallymart.plans.star.facts import select_best_shipments, join_by_order
from tallymart.plans.star.reconciliation import STOCK_KEY
from tallymart.sources import tables as t

AGREEMENT_TERM_COLUMNS = ("lead_time_days", "ordering_cost", "holding_cost")


def get_sales_lines(staging: Staging) -> DataFrame:
    """Return deduplicated sales lines with order date, status and the best shipment's warehouse.

    Lines without a product, a positive quantity or a staged order are dropped.
    """
    raw_lines = staging.landing.read(t.SALES_LINES)
    valid_lines = raw_lines.filter("product_id IS NOT NULL AND quantity > 0").distinct()
    orders = join_by_order(
        deduplicate_orders(staging.read(t.STG_ORDERS)),
        select_best_shipments(staging.read(t.STG_SHIPMENTS)),
    )
    orders = orders.select("order_id", "order_date", "order_status", "warehouse_id")
    return lookup_join(valid_lines, orders, "order_id", "inner", keys_from=raw_lines)


def get_current_terms(terms: DataFrame) -> DataFrame:
    """Return the latest positive value of each supply term per product and warehouse."""
    latest_term_aggs = [
        expr(f"max_by({name}, terms_id) FILTER (WHERE {name} > 0) AS agreed_{name}")
        for name in AGREEMENT_TERM_COLUMNS
    ]
    return terms.groupBy(*STOCK_KEY).agg(*latest_term_aggs)


def purchase_plan(
    spark: SparkSession, source: str, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute what each warehouse should buy now from actual order lines and agreed supply terms.

    Where stock is at or below reorder_level, units_to_order is the smallest multiple of
    order_quantity that raises it above that level. Terms with no agreed value fall back to the
    policy's assumptions; is_assumed flags those rows.
    """
    staging = Staging(spark, source)
    positions = compute_stock_positions(staging, get_sales_lines(staging), policy)
    terms = get_current_terms(staging.landing.read(t.SUPPLY_TERMS))
    overrides = {
        name: expr(f"coalesce(double(agreed_{name}), {name})")
        for name in AGREEMENT_TERM_COLUMNS
    }
    overrides["lead_time_variance"] = expr(
        "nvl2(agreed_lead_time_days, 0, lead_time_variance)"
    )
    positions_with_terms = positions.join(
        terms.hint("merge"), list(STOCK_KEY), "left"
    ).withColumns(overrides)
    lot_count_expr = (
        "greatest(floor((reorder_level - stock_on_hand) / order_quantity) + 1, 0)"
    )
    return with_reorder_levels(positions_with_terms, policy).selectExpr(
        *STOCK_KEY,
        "units_sold",
        "daily_demand",
        *AGREEMENT_TERM_COLUMNS,
        " OR ".join(f"agreed_{name} IS NULL" for name in AGREEMENT_TERM_COLUMNS)
        + " AS is_assumed",
        "stock_on_hand",
        "reorder_level",
        "order_quantity",
        f"{lot_count_expr} * order_quantity AS units_to_order",
    )
