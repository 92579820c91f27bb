"""Recommended order quantities and stock levels per product and warehouse."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    var_pop,
    when,
    zeroifnull,
)

from tallymart.functions.demand import demand_quantile, economic_order_quantity
from tallymart.operators.frames import union_all
from tallymart.operators.joins import lookup_join
from tallymart.plans.reports.trading import get_trading_days
from tallymart.plans.staging.entities import with_shipment_dates
from tallymart.plans.staging.load import Staging
from tallymart.plans.star.dimensions import Calendar
from tallymart.plans.star.facts import FULFILLMENT_DAYS
from tallymart.plans.star.reconciliation import STOCK_KEY, get_lines_with_warehouse
from tallymart.runtime import materialize
from tallymart.sources import tables as t

UNSOLD_STATUSES = ("CANCELLED", "RETURNED")
# Jeffreys prior added to units sold: a short history without sales doesn't imply zero demand.
PRIOR_UNITS = 0.5


@dataclass(frozen=True)
class StockPolicy:
    """Planning assumptions that the source tables don't record.

    Attributes:
        service_level: the target probability of no stockout before a delivery arrives.
        supplier_days: a supplier's time to dispatch; the warehouse's transit time is added.
        review_days: the review period, i.e. the time until recommendations are next acted on.
        order_cost: the fixed cost of one replenishment.
        holding_rate: the annual cost of holding a unit, as a fraction of its price.
        least_unit_value: the minimum unit value, used when the price is lower or unknown.
        longest_transit_days: longer transit times are treated as date errors and excluded.
        history: the training period, e.g. for backtesting on later sales; defaults to all data.
    """

    service_level: float = 0.95
    supplier_days: float = 7.0
    review_days: float = 14.0
    order_cost: float = 25.0
    holding_rate: float = 0.25
    least_unit_value: float = 1.0
    longest_transit_days: int = 60
    history: Calendar | None = None

    def __post_init__(self) -> None:
        if not 0 < self.service_level < 1:
            raise ValueError("service_level must lie strictly between 0 and 1")
        if min(self.order_cost, self.holding_rate, self.least_unit_value) <= 0:
            raise ValueError(
                "order_cost, holding_rate and least_unit_value must be positive"
            )
        if self.supplier_days <= 0 or self.review_days < 0:
            raise ValueError(
                "supplier_days must be positive and review_days not negative"
            )

    def learns_from(self, date_col: str) -> Column:
        """Return a predicate that is true when ``date_col`` falls within the training period."""
        return self.history.covers(date_col) if self.history else lit(True)


DEFAULT_POLICY = StockPolicy()


def compute_stock_positions(
    staging: Staging, lines: DataFrame, policy: StockPolicy
) -> DataFrame:
    """Compute demand, stock, lead time and costs per product and warehouse with sales or stock.

    Unshipped sales are allocated to the product's warehouses in proportion to their own sales.
    They only stay under a null warehouse if the product has no other.

    A line without a quantity counts as one unit. ``dispersion`` is the variance-to-mean ratio of
    daily sales, floored at the Poisson value of 1. All sales are included and averaged over trading
    days, so that an outlier date doesn't dilute the demand rate.
    """
    orders = staging.read(t.STG_ORDERS).filter(policy.learns_from("order_date"))
    positions = _allocate_unshipped_sales(
        _aggregate_sales_and_stock(staging, lines, policy)
    ).withColumn("history_days", lit(max(get_trading_days(orders).count(), 1)))
    with_prices = positions.join(staging.catalogue.products, "product_id", "left")
    # Materializing the transit stats reveals that they are small enough to broadcast.
    with_transit = lookup_join(
        with_prices,
        materialize(_compute_transit_time_stats(staging, policy)),
        "warehouse_id",
    )
    unit_value = f"greatest(double(unit_price), {policy.least_unit_value}D)"
    return with_transit.selectExpr(
        *STOCK_KEY,
        "units_sold",
        "stock_on_hand",
        "current_reorder_level",
        "history_days",
        f"{policy.order_cost}D AS ordering_cost",
        f"{unit_value} * {policy.holding_rate}D AS holding_cost",
        f"(demand_units + {PRIOR_UNITS}D) / history_days AS daily_demand",
        "greatest(try_divide(squares, units_sold) - units_sold / history_days, 1D) AS dispersion",
        f"{policy.supplier_days}D + coalesce(transit_days, 0) AS lead_time_days",
        "coalesce(transit_variance, 0) AS lead_time_variance",
    )


def recommend_orders(positions: DataFrame, policy: StockPolicy) -> DataFrame:
    """Recommend order-up-to quantities that cover the lead time plus the review period."""
    target_stock = _estimate_required_units(
        col("lead_time_days") + policy.review_days, policy
    )
    return positions.withColumn("target_stock", target_stock).selectExpr(
        *STOCK_KEY,
        "units_sold",
        "daily_demand",
        "lead_time_days",
        "stock_on_hand",
        "stock_on_hand / daily_demand AS days_of_cover",
        "target_stock",
        "greatest(target_stock - stock_on_hand, 0) AS recommended_quantity",
    )


def with_reorder_levels(positions: DataFrame, policy: StockPolicy) -> DataFrame:
    """Add the lowest reorder_level that meets the service level and the economic order_quantity."""
    costs = col("ordering_cost"), col("holding_cost")
    lot_size = economic_order_quantity(col("daily_demand") * 365, *costs)
    reorder_level = _estimate_required_units(col("lead_time_days"), policy)
    return positions.withColumns(
        {"reorder_level": reorder_level, "order_quantity": lot_size}
    )


def optimize_levels(positions: DataFrame, policy: StockPolicy) -> DataFrame:
    """Extend ``with_reorder_levels`` with the resulting stock levels and their holding costs."""
    holding_cost = col("holding_cost")
    safety_stock = expr("greatest(reorder_level - daily_demand * lead_time_days, 0)")
    average_stock = safety_stock + (col("order_quantity") + 1) / 2
    max_stock = expr("reorder_level + order_quantity")
    return with_reorder_levels(positions, policy).select(
        *STOCK_KEY,
        "daily_demand",
        "lead_time_days",
        lit(policy.service_level).alias("service_level"),
        "stock_on_hand",
        "current_reorder_level",
        "reorder_level",
        safety_stock.alias("safety_stock"),
        "order_quantity",
        max_stock.alias("max_stock"),
        greatest(col("stock_on_hand") - max_stock, lit(0)).alias("excess_stock"),
        F.round(holding_cost * col("stock_on_hand"), 2).alias("current_holding_cost"),
        F.round(holding_cost * average_stock, 2).alias("optimized_holding_cost"),
    )


def order_quantity_recommendation(
    spark: SparkSession, source: str, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Recommend how many units of each product each warehouse should order now.

    recommended_quantity raises stock_on_hand to target_stock, which covers demand over the lead
    time plus the review period at the policy's service level. days_of_cover indicates urgency.
    """
    staging = Staging(spark, source)
    return recommend_orders(
        compute_stock_positions(staging, get_lines_with_warehouse(staging), policy),
        policy,
    )


def inventory_optimization(
    spark: SparkSession, source: str, policy: StockPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Optimize reorder levels and lot sizes, and compare optimized and current annual holding cost.

    When stock falls to reorder_level, order_quantity units are ordered, so it never has to exceed
    max_stock; current stock above that is excess_stock. safety_stock is the part of the reorder
    level above the expected lead time demand.
    """
    staging = Staging(spark, source)
    return optimize_levels(
        compute_stock_positions(staging, get_lines_with_warehouse(staging), policy),
        policy,
    )


def _aggregate_sales_and_stock(
    staging: Staging, lines: DataFrame, policy: StockPolicy
) -> DataFrame:
    """Aggregate units sold, the sum of squared daily sales, and stock per product and warehouse."""
    sold_lines = lines.filter(
        policy.learns_from("order_date") & ~col("order_status").isin(*UNSOLD_STATUSES)
    )
    units = F.sum(coalesce("quantity", lit(1))).alias("units")
    daily_sales = sold_lines.groupBy(*STOCK_KEY, "order_date").agg(units)
    aggregations = [
        expr("coalesce(sum(units), 0) AS units_sold"),
        expr("sum(pow(units, 2)) AS squares"),
        expr("coalesce(sum(stock_quantity), 0) AS stock_on_hand"),
        expr("sum(reorder_level) AS current_reorder_level"),
    ]
    inventory = staging.read(t.STG_INVENTORY).filter("warehouse_id IS NOT NULL")
    return union_all([daily_sales, inventory]).groupBy(*STOCK_KEY).agg(*aggregations)


def _allocate_unshipped_sales(positions: DataFrame) -> DataFrame:
    """Add ``demand_units``: units sold plus a pro rata share of the product's unshipped sales.

    Each product's window partition has one row per warehouse.
    """
    product_window = Window.partitionBy("product_id")
    has_warehouse = isnotnull("warehouse_id")
    weight = when(has_warehouse, col("units_sold") + PRIOR_UNITS)
    unshipped_units = F.sum(when(has_warehouse, 0).otherwise(col("units_sold"))).over(
        product_window
    )
    allocated_units = zeroifnull(
        unshipped_units * weight / F.sum(weight).over(product_window)
    )
    is_kept = has_warehouse | (count("warehouse_id").over(product_window) == 0)
    demand_units = col("units_sold") + allocated_units
    return positions.withColumns(
        {"demand_units": demand_units, "is_kept": is_kept}
    ).filter("is_kept")


def _compute_transit_time_stats(staging: Staging, policy: StockPolicy) -> DataFrame:
    """Compute the mean and variance of transit days per warehouse over the training period."""
    transit_days = expr(FULFILLMENT_DAYS)
    shipments = with_shipment_dates(staging.landing.read(t.RAW_SHIPMENTS))
    is_in_history = policy.learns_from("shipment_date") & policy.learns_from(
        "delivery_date"
    )
    is_plausible = is_in_history & transit_days.between(0, policy.longest_transit_days)
    transit_times = shipments.withColumn("days", when(is_plausible, transit_days))
    return transit_times.groupBy("warehouse_id").agg(
        avg("days").alias("transit_days"), var_pop("days").alias("transit_variance")
    )


def _estimate_required_units(days: Column, policy: StockPolicy) -> Column:
    """Estimate the units needed to cover ``days`` of demand at the policy's service level.

    Accounts for daily demand variance, uncertainty in the demand rate, and lead time variance.
    """
    demand_rate = col("daily_demand")
    demand_dispersion = col("dispersion") * (1 + days / col("history_days"))
    lead_time_dispersion = demand_rate * col("lead_time_variance") / days
    return demand_quantile(
        demand_rate * days,
        demand_dispersion + lead_time_dispersion,
        policy.service_level,
    )
