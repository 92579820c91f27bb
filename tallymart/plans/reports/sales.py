"""Sales reports by customer, product, period and channel.

The first three reports use raw orders, including duplicates and invalid rows. The others use
deduplicated staged orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    desc,
    expr,
    grouping,
    lit,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tallymart.functions.dates import is_weekend, parse_date
from tallymart.functions.numbers import money_sum
from tallymart.operators.ranking import top_n
from tallymart.plans.staging.load import Staging
from tallymart.plans.staging.order_lines import (
    build_catalogue,
    split_into_lines,
    deduplicate_orders,
)
from tallymart.plans.star.dimensions import (
    CUSTOMER,
    DEFAULT_CALENDAR,
    PRODUCT,
    Calendar,
)
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing


def build_order_aggregates(amount_alias: str = "revenue") -> list[Column]:
    """Return aggregates for order_count and the sum of total_amount, named ``amount_alias``."""
    return [
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias(amount_alias),
    ]


def monthly_order_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly order count, revenue and average order value, per channel and overall."""
    orders = Landing(spark, source).read(t.RAW_ORDERS)
    # Pre-aggregate by date string so fewer rows are parsed and expanded by the grouping sets.
    daily = orders.groupBy("order_date", "channel").agg(
        *build_order_aggregates(), F.count("total_amount").alias("amounts")
    )
    monthly = daily.withColumn("order_month", trunc(parse_date("order_date"), "month"))
    grouping_sets = [["order_month", "channel"], ["order_month"]]
    totals = monthly.groupingSets(grouping_sets, "order_month", "channel").agg(
        (grouping("channel") == 1).alias("all_channels"),
        F.sum("order_count").alias("order_count"),
        money_sum("revenue").alias("total_revenue"),
        try_divide(F.sum("revenue").cast("double"), F.sum("amounts")).alias(
            "avg_order_value"
        ),
    )
    return totals.select(
        "order_month",
        "all_channels",
        "channel",
        "order_count",
        "total_revenue",
        "avg_order_value",
    )


def revenue_by_channel_payment(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate order count and revenue by channel and payment method."""
    orders = Landing(spark, source).read(t.RAW_ORDERS)
    return orders.groupBy("channel", "payment_method").agg(
        *build_order_aggregates("total_revenue")
    )


def top_customers(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """Find the customers with the most orders, along with their total spend."""
    orders = Landing(spark, source).read(t.RAW_ORDERS)
    customers = orders.groupBy("customer_id").agg(
        *build_order_aggregates("total_spent")
    )
    return top_n(customers, count, desc("order_count"), ties=["customer_id"])


def segment_sales(
    spark: SparkSession, source: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Aggregate sales by customer region, segment, and weekend versus weekday."""
    staging = Staging(spark, source)
    weekend_flag = when(calendar.covers("order_date"), is_weekend("order_date")).alias(
        "is_weekend"
    )
    # Pre-aggregate to at most three rows per customer so large accounts don't skew the join.
    orders = deduplicate_orders(staging.read(t.STG_ORDERS))
    customer_totals = orders.groupBy("customer_id", weekend_flag).agg(
        *build_order_aggregates()
    )
    customers = CUSTOMER.members(staging).withColumn("is_known", lit(True))
    segmented = customer_totals.join(customers.hint("merge"), "customer_id", "left")
    return segmented.groupBy("region", "customer_segment", "is_weekend").agg(
        F.sum("order_count").alias("order_count"),
        F.count("is_known").alias("customer_count"),
        money_sum("revenue").alias("revenue"),
    )


def product_performance(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate sales by product category, with low-stock and overstock order line counts."""
    staging = Staging(spark, source)
    catalogue = build_catalogue(
        PRODUCT.members(staging),
        "category",
        "sub_category",
        "is_low_stock",
        "is_overstock",
    )
    lines = split_into_lines(deduplicate_orders(staging.read(t.STG_ORDERS)), catalogue)
    # Count each order on its first line in a category to avoid shuffling all order ids.
    categories = "arrays_zip(basket.category, basket.sub_category)"
    is_first_in_category = expr(
        f"array_position({categories}, {categories}[line_number - 1]) = line_number"
    )
    product_aggs = {
        "line_count": F.count("*"),
        "order_count": count_if(is_first_in_category),
        "product_count": lit(1),
        "quantity": zeroifnull(F.sum("quantity")),
        "line_revenue": zeroifnull(F.sum("line_total")),
        "low_stock_line_count": count_if("is_low_stock"),
        "overstock_line_count": count_if("is_overstock"),
    }
    products = lines.groupBy("category", "sub_category", "product_id").agg(
        *(agg_expr.alias(name) for name, agg_expr in product_aggs.items())
    )
    category_aggs = {name: F.sum(name) for name in product_aggs}
    category_aggs["line_revenue"] = money_sum("line_revenue")
    return products.groupBy("category", "sub_category").agg(
        *(agg_expr.alias(name) for name, agg_expr in category_aggs.items())
    )
