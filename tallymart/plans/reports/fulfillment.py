"""Fulfillment reports: lead times, warehouse performance and order lifecycle status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    expr,
    lit,
    trunc,
    try_divide,
    when,
)

from tallymart.functions.dates import parse_date
from tallymart.operators.frames import create_literal_df, union_all
from tallymart.operators.profiling import count_by
from tallymart.operators.ranking import first_row_per_key
from tallymart.operators.statistics import MEDIAN, exact_summary
from tallymart.plans.reports.sales import build_order_aggregates
from tallymart.plans.reports.trading import get_trading_days
from tallymart.plans.staging.entities import SHIPMENT_DATES, with_shipment_dates
from tallymart.plans.staging.load import Staging
from tallymart.plans.staging.order_lines import deduplicate_orders
from tallymart.plans.star.dimensions import with_warehouse_site
from tallymart.plans.star.facts import (
    FULFILLMENT_DAYS,
    IS_FULFILLED,
    select_best_shipments,
    join_by_order,
    get_latest_events,
)
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing


def delivery_lead_times(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the days from shipment to delivery overall, per warehouse and per status.

    Includes all raw shipments with a parseable delivery date, even those with negative lead times.
    """
    shipments = Landing(spark, source).read(t.RAW_SHIPMENTS)
    # Pre-aggregate so fewer dates are parsed and fewer rows are tripled by stack().
    shipment_counts = count_by(
        shipments, "warehouse_id", "shipment_status", *SHIPMENT_DATES
    )
    delivered = with_shipment_dates(shipment_counts).filter("delivery_date IS NOT NULL")
    stack_args = "'ALL', NULL, 'WAREHOUSE', warehouse_id, 'STATUS', shipment_status"
    stacked_df = delivered.selectExpr(
        f"stack(3, {stack_args}) AS (breakdown, group_value)",
        f"{FULFILLMENT_DAYS} AS days",
        "row_count AS shipments",
    )
    placeholder = create_literal_df(
        spark, [("ALL", 0)], {"breakdown": "string", "shipments": "bigint"}
    )
    group_cols = ["breakdown", "group_value"]
    summary = exact_summary(
        union_all([stacked_df, placeholder]),
        group_cols,
        "days",
        MEDIAN,
        weight="shipments",
    )
    return summary.selectExpr(
        *group_cols,
        "row_count AS shipment_count",
        "CAST(min_value AS int) AS min_days",
        "CAST(max_value AS int) AS max_days",
        "avg_value AS avg_days",
        "median AS median_days",
        "stddev_value AS stddev_days",
    )


def warehouse_fulfillment(spark: SparkSession, source: str) -> DataFrame:
    """Compare warehouses by order count, fulfillment rate and delivery time.

    Uses the best shipment of each order.
    """
    is_fulfilled = expr(IS_FULFILLED)
    orders = _join_orders_to_shipments(Staging(spark, source))
    metrics = orders.groupBy("warehouse_id").agg(
        *build_order_aggregates(),
        count_if(is_fulfilled).alias("fulfilled_count"),
        count_if(~col("is_valid")).alias("invalid_shipment_count"),
        (count_if(is_fulfilled) / count("*")).alias("fulfillment_rate"),
        avg(when(is_fulfilled, expr(FULFILLMENT_DAYS))).alias("avg_fulfillment_days"),
    )
    warehouse_id, *metric_cols = metrics.columns
    return with_warehouse_site(metrics).select(
        warehouse_id, "warehouse_name", *metric_cols
    )


def on_time_fulfillment(
    spark: SparkSession, source: str, promised_days: int = 7, as_of: date | None = None
) -> DataFrame:
    """Compute the share of due orders delivered within the promised days, by week and channel.

    Orders are grouped by order week, and days are measured from the order date to the delivery of
    the best shipment. Cancelled orders have no delivery commitment and are excluded. An order whose
    promised date is after ``as_of`` (default: the last trading day) counts only as not due, even if
    already delivered, because counting only early deliveries would inflate the rate. The rate is
    null for a week with no due orders.
    """
    staging = Staging(spark, source)
    promised_date = date_add("order_date", promised_days)
    orders = _join_orders_to_shipments(staging).withColumn(
        "promised_date", promised_date
    )
    return _compute_on_time_metrics(
        orders, "channel", as_of or _get_last_trading_day(staging)
    )


def promise_keeping(
    spark: SparkSession, source: str, as_of: date | None = None
) -> DataFrame:
    """Compute the share of due orders delivered by the promised date, by order week and warehouse.

    Each order uses its earliest promised date, so a later promise cannot mask a delay. Promised
    dates that are unparseable or precede the order date are ignored, and orders without a valid one
    are excluded. Otherwise behaves like ``on_time_fulfillment``.
    """
    staging = Staging(spark, source)
    promises = staging.landing.read(t.ORDER_PROMISES).select(
        "order_id", parse_date("promised_date").alias("promised_date")
    )
    # Deduplicate the promises so the join yields one row per order and distinct promised date.
    orders = _join_orders_to_shipments(staging).join(
        promises.distinct().hint("merge"), "order_id"
    )
    valid_promises = orders.filter("promised_date >= order_date")
    earliest_promises = first_row_per_key(valid_promises, "order_id", ["promised_date"])
    return _compute_on_time_metrics(
        earliest_promises, "warehouse_id", as_of or _get_last_trading_day(staging)
    )


def order_lifecycle_summary(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate order count and revenue by order status, shipment status and latest event."""
    staging = Staging(spark, source)
    orders = join_by_order(
        _join_orders_to_shipments(staging),
        get_latest_events(staging.read(t.STG_EVENTS)),
    )
    return orders.groupBy(
        "order_status",
        "shipment_status",
        col("is_valid").alias("is_valid_shipment"),
        col("event_type").alias("latest_event_type"),
        col("event_status").alias("latest_event_status"),
    ).agg(*build_order_aggregates())


def _join_orders_to_shipments(staging: Staging) -> DataFrame:
    orders = deduplicate_orders(staging.read(t.STG_ORDERS))
    return join_by_order(orders, select_best_shipments(staging.read(t.STG_SHIPMENTS)))


def _get_last_trading_day(staging: Staging) -> date | None:
    return (
        get_trading_days(staging.read(t.STG_ORDERS)).agg(F.max("order_date")).first()[0]
    )


def _compute_on_time_metrics(
    orders: DataFrame, group_col: str, as_of: date | None
) -> DataFrame:
    is_due = col("promised_date") <= lit(as_of)
    is_delivered = expr(IS_FULFILLED) & (col("delivery_date") <= lit(as_of))
    is_on_time = when(is_delivered, col("delivery_date") <= col("promised_date"))
    eligible_orders = orders.filter("order_status <> 'CANCELLED'")
    return eligible_orders.groupBy(
        trunc("order_date", "week").alias("order_week"), group_col
    ).agg(
        count("*").alias("order_count"),
        count_if(is_due & is_on_time).alias("on_time_count"),
        count_if(is_due & ~is_on_time).alias("late_count"),
        count_if(is_due & is_on_time.isNull()).alias("unfulfilled_count"),
        count_if(~is_due).alias("not_due_count"),
        try_divide(count_if(is_due & is_on_time), count_if(is_due)).alias(
            "on_time_rate"
        ),
    )
