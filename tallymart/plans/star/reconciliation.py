"""Reconcile ordered quantities against stock, per product and warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when, zeroifnull

from tallymart.functions.rules import first_matching_label
from tallymart.operators.frames import union_all
from tallymart.operators.joins import lookup_join, null_safe_join
from tallymart.plans.staging.load import Staging
from tallymart.plans.staging.order_lines import split_into_lines, deduplicate_orders
from tallymart.plans.star.dimensions import DEFAULT_CALENDAR, OVERSTOCK_FACTOR, Calendar
from tallymart.plans.star.facts import (
    select_best_shipments,
    read_facts_with_natural_keys,
    join_by_order,
)
from tallymart.runtime import materialize, run_concurrently
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse

VIEW_NAME = "inventory_reconciliation"
VIEW_INPUTS = (t.FACT_ORDER, t.DIM_DATE, t.STG_INVENTORY)
STOCK_KEY = ("product_id", "warehouse_id")
# A stock count is stale if its product and warehouse have an order more than this many days later.
STALE_AFTER_DAYS = 30


def reconcile_inventory(demand_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Return every staged inventory row with its demand, plus demand with no inventory row.

    The full outer join is split into a left join and an anti join, since only a one-sided join can
    spread a skewed key. Both are null-safe so that no filter is pushed down into ``demand_df`` and
    they can reuse its shuffle. Null warehouse IDs are excluded from matching on the inventory side.
    """
    has_warehouse = col("warehouse_id").isNotNull()
    joined_df = lookup_join(
        inventory_df, demand_df, STOCK_KEY, where=has_warehouse, match_nulls=True
    )
    inventory_keys_df = inventory_df.filter(has_warehouse).select(*STOCK_KEY).distinct()
    unmatched_demand_df = null_safe_join(
        demand_df, inventory_keys_df, STOCK_KEY, "left_anti"
    )

    stock = col("stock_quantity")
    reorder_level = col("reorder_level")
    demand_exceeds_stock = col("total_qty_ordered") > stock
    staleness_days = datediff("last_order_date", "last_updated")
    status = first_matching_label(
        {
            "NO_INVENTORY_RECORD": stock.isNull(),
            "DEMAND_EXCEEDS_STOCK": demand_exceeds_stock,
            "BELOW_REORDER_LEVEL": stock <= reorder_level,
            "OVERSTOCK": stock > reorder_level.cast("bigint") * OVERSTOCK_FACTOR,
        },
        otherwise="OK",
    )
    quantity_cols = (
        "stock_quantity",
        "reorder_level",
        "total_qty_ordered",
        "order_line_count",
    )
    return union_all([joined_df, unmatched_demand_df]).select(
        *STOCK_KEY,
        *(zeroifnull(name).alias(name) for name in quantity_cols),
        col("last_updated").alias("inventory_last_updated"),
        "last_order_date",
        stock.isNull().alias("missing_from_inventory"),
        (stock.isNotNull() & demand_exceeds_stock).alias("demand_exceeds_stock"),
        coalesce(staleness_days > STALE_AFTER_DAYS, lit(False)).alias(
            "stale_inventory"
        ),
        status.alias("reconciliation_status"),
    )


def get_lines_with_warehouse(staging: Staging) -> DataFrame:
    """Return order lines with their order's columns and its best shipment's warehouse."""
    shipments_df, catalogue = run_concurrently(
        staging.spark, lambda: staging.read(t.STG_SHIPMENTS), lambda: staging.catalogue
    )
    order_warehouses_df = select_best_shipments(shipments_df).select(
        "order_id", "warehouse_id"
    )
    orders_df = join_by_order(
        deduplicate_orders(staging.read(t.STG_ORDERS)), order_warehouses_df
    )
    return split_into_lines(orders_df, catalogue)


def reconcile_staged(staging: Staging, calendar: Calendar) -> DataFrame:
    """Compute the same reconciliation as the star schema view, directly from ``staging``."""
    in_range_date = when(calendar.covers("order_date"), col("order_date"))
    lines_df = get_lines_with_warehouse(staging).withColumn("full_date", in_range_date)
    demand_df = materialize(_aggregate_demand(lines_df))
    return reconcile_inventory(demand_df, staging.read(t.STG_INVENTORY))


def build_reconciliation_view(warehouse: Warehouse) -> DataFrame:
    """Reconcile the warehouse's stored fact table against its staged inventory."""
    dates_df = warehouse.read(t.DIM_DATE).selectExpr(
        "date_key AS order_date_key", "full_date"
    )
    facts_df = lookup_join(
        read_facts_with_natural_keys(warehouse), dates_df, "order_date_key"
    )
    return reconcile_inventory(
        _aggregate_demand(facts_df), warehouse.read(t.STG_INVENTORY)
    )


def publish_view(warehouse: Warehouse, view_name: str = VIEW_NAME) -> DataFrame:
    """Register the reconciliation of the warehouse's current tables as a temporary view."""
    view_df = build_reconciliation_view(warehouse)
    view_df.createOrReplaceTempView(view_name)
    return view_df


def inventory_reconciliation(
    spark: SparkSession, source: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find missing inventory records, shortages, overstock and stale stock counts.

    Reads the landing directory directly and registers the result as a temp view of the same name.
    """
    view_df = reconcile_staged(Staging(spark, source), calendar)
    view_df.createOrReplaceTempView(VIEW_NAME)
    return view_df


def _aggregate_demand(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy(*STOCK_KEY).agg(
        F.sum("quantity").alias("total_qty_ordered"),
        count("*").alias("order_line_count"),
        F.max("full_date").alias("last_order_date"),
    )
