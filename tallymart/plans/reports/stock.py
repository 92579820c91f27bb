"""Product, price and stock reports. All except inventory turnover read uncleaned raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count_if, desc, expr

from tallymart.operators.frames import union_with_label
from tallymart.operators.profiling import count_by
from tallymart.operators.ranking import top_n
from tallymart.operators.statistics import MEDIAN, exact_summary
from tallymart.plans.staging.load import Staging
from tallymart.plans.star.dimensions import PRODUCT
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing


def top_stocked_products(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """Find the products with the most stock across all warehouses."""
    inventory = (
        Landing(spark, source)
        .read(t.RAW_INVENTORY)
        .filter("stock_quantity IS NOT NULL")
    )
    products = inventory.groupBy("product_id").agg(
        F.sum("stock_quantity").alias("total_stock")
    )
    return top_n(products, count, desc("total_stock"), ties=["product_id"])


def price_extremes(spark: SparkSession, source: str, count: int = 10) -> DataFrame:
    """List the most expensive and the cheapest products."""
    products = Landing(spark, source).read(t.RAW_PRODUCTS).filter("price IS NOT NULL")
    tiebreakers = ["product_id", "product_name", "category", "sub_category"]
    rankings = {"MOST_EXPENSIVE": desc("price"), "CHEAPEST": asc("price")}
    return union_with_label(
        "ranking",
        {
            name: top_n(products, count, order_by, tiebreakers)
            for name, order_by in rankings.items()
        },
    )


def category_price_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compare the range, mean and exact median of prices across product categories."""
    products = Landing(spark, source).read(t.RAW_PRODUCTS)
    return exact_summary(products, ["category"], "price", MEDIAN).selectExpr(
        "category",
        "row_count AS product_count",
        f"CAST(min_value AS {t.MONEY_TYPE}) AS min_price",
        f"CAST(max_value AS {t.MONEY_TYPE}) AS max_price",
        "avg_value AS avg_price",
        "median AS median_price",
    )


def warehouse_stock_position(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the record count, total stock and low-stock record count per warehouse."""
    inventory = Landing(spark, source).read(t.RAW_INVENTORY)
    return inventory.groupBy("warehouse_id").agg(
        F.count("*").alias("sku_count"),
        F.sum("stock_quantity").alias("total_stock"),
        count_if(expr("stock_quantity <= reorder_level")).alias("low_stock_sku_count"),
    )


def inventory_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count inventory rows, their distinct products, and how many match the product master."""
    landing = Landing(spark, source)
    product_counts = count_by(landing.read(t.RAW_INVENTORY), "product_id")
    master_ids = (
        landing.read(t.RAW_PRODUCTS).selectExpr("product_id AS master_id").distinct()
    )
    return product_counts.join(
        master_ids, expr("product_id = master_id"), "left"
    ).selectExpr(
        "coalesce(sum(row_count), 0) AS inventory_rows",
        "count(product_id) AS inventory_distinct_products",
        "count(master_id) AS matched_product_masters",
    )


def inventory_turnover(spark: SparkSession, source: str) -> DataFrame:
    """Compute units ordered divided by stock on hand per product, to find fast and slow movers."""
    staging = Staging(spark, source)
    lines = staging.read(t.STG_ORDER_ITEMS)
    units_ordered = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    products = PRODUCT.members(staging).join(
        units_ordered.hint("merge"), "product_id", "left"
    )
    return products.selectExpr(
        "product_id",
        "category",
        "total_stock_quantity",
        "coalesce(units, 0) AS units_ordered",
        "try_divide(coalesce(units, 0), total_stock_quantity) AS turnover",
    )
