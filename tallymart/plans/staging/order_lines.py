"""Derive order lines from order headers, since the source has no line-level data.

Each order is split into one to three lines with products assigned by hash. The result is
deterministic, so an incremental rebuild is consistent with a full rebuild.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    lead,
    lit,
    struct,
    when,
)

from tallymart.functions.numbers import prorate
from tallymart.functions.text import stable_hash
from tallymart.operators.joins import lookup_join
from tallymart.operators.numbering import add_row_numbers
from tallymart.operators.ranking import max_row_per_key

MAX_LINES_PER_ORDER = 3


class Catalogue(NamedTuple):
    """Distinct products with a zero-based ``product_number`` ordered by id, and their count."""

    products: DataFrame
    size: int


def build_catalogue(products: DataFrame, *attributes: str) -> Catalogue:
    """Build a catalogue from distinct products, with any extra ``attributes`` for order lines."""
    prices = products.selectExpr("product_id", "price AS unit_price", *attributes)
    return Catalogue(*add_row_numbers(prices, "product_id", "product_number"))


def deduplicate_orders(staged_orders: DataFrame) -> DataFrame:
    """Return one row per non-null order_id, keeping the greatest row for determinism."""
    return max_row_per_key(staged_orders, "order_id")


def deduplicate_products(staged_products: DataFrame) -> DataFrame:
    """Return one row per non-null product_id, keeping the greatest row for determinism."""
    return max_row_per_key(staged_products, "product_id")


def with_line_count(orders: DataFrame) -> DataFrame:
    """Add the number of lines that each order is split into."""
    line_count = stable_hash("order_id") % MAX_LINES_PER_ORDER + 1
    return orders.withColumn("line_count", line_count.cast("int"))


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode each order into line_count rows, adding line_number and order_item_id."""
    lines = orders.withColumn("line_number", expr("explode(sequence(1, line_count))"))
    return lines.withColumn("order_item_id", _build_line_id(col("line_number")))


def get_selected_product_numbers(orders: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the distinct ``product_number`` values assigned to the lines of these orders."""
    lines = explode_order_lines(with_line_count(orders.select("order_id").dropna()))
    product_number = _select_product_number(col("order_item_id"), catalogue)
    return lines.select(product_number.alias("product_number")).distinct()


def split_into_lines(
    orders: DataFrame, catalogue: Catalogue, ids_from: DataFrame | None = None
) -> DataFrame:
    """Split the output of ``deduplicate_orders`` into lines with order and product columns.

    The order amount is prorated by unit price. Single-line orders have a null quantity and
    line_total. The first line_count elements of ``basket`` are the order's products.

    Args:
        ids_from: a DataFrame with the same order ids that is cheaper to scan. If given, products
            are joined to the ids only, which avoids shuffling wide order rows for each lookup.
    """
    if ids_from is None:
        orders = _with_basket(with_line_count(orders), catalogue)
    else:
        orders = orders.join(
            _build_baskets(ids_from, catalogue).hint("merge"), "order_id"
        )
    lines = explode_order_lines(orders)
    priced_lines = lines.selectExpr("*", "basket[line_number - 1] AS _product").select(
        "*", "_product.*"
    )
    price_sum_sql = " + ".join(
        f"if(line_count > {index}, coalesce(basket[{index}].unit_price, 0.00), 0.00)"
        for index in range(MAX_LINES_PER_ORDER)
    )
    line_total = prorate(col("total_amount"), col("unit_price"), expr(price_sum_sql))
    is_multi_line = expr("line_count > 1")
    measures = {
        "quantity": when(is_multi_line, 1),
        "line_total": when(is_multi_line, line_total),
    }
    return priced_lines.withColumns(measures).drop("_product")


def _with_basket(orders: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add ``basket``, an array of the order's products, padded by repeating the last one.

    Joining products before the explode avoids regrouping the lines to sum their prices.
    Hashed product numbers are uniformly distributed, so these joins are not skewed.
    """
    product = struct(*catalogue.products.drop("product_number").columns)
    product_columns = {
        line_number: f"_product_{line_number}"
        for line_number in range(1, MAX_LINES_PER_ORDER + 1)
    }
    orders = orders.withColumn("product_number", lit(0))
    for line_number, column in product_columns.items():
        hashed_number = _select_product_number(
            _build_line_id(lit(line_number)), catalogue
        )
        product_number = coalesce(
            when(col("line_count") >= line_number, hashed_number), "product_number"
        )
        products = catalogue.products.select("product_number", product.alias(column))
        orders = orders.withColumn("product_number", product_number).join(
            products, "product_number"
        )
    basket = array(*product_columns.values())
    return orders.withColumn("basket", basket).drop(
        "product_number", *product_columns.values()
    )


def _build_baskets(orders: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return line_count and ``basket`` per non-null order_id, partitioned and sorted by it."""
    lines = explode_order_lines(
        with_line_count(orders.select("order_id").dropna().distinct())
    )
    product_number = _select_product_number(col("order_item_id"), catalogue).alias(
        "product_number"
    )
    line_keys = lines.select("order_item_id", product_number)
    line_products = lookup_join(
        line_keys, catalogue.products, "product_number", "inner", is_even=True
    )
    line_number_sql = "substring_index(order_item_id, '-', -1)"
    order_id = expr(
        f"left(order_item_id, length(order_item_id) - length({line_number_sql}) - 1)"
    )
    # Repartition first, or the window would shuffle each product both as columns and as a struct.
    line_products = line_products.repartition(order_id).select(
        order_id.alias("order_id"),
        expr(f"int({line_number_sql}) AS line_number"),
        struct(*catalogue.products.drop("product_number").columns).alias("product"),
    )
    product = col("product")
    window = Window.partitionBy("order_id").orderBy("line_number")
    next_products = (
        lead(product, offset).over(window) for offset in range(1, MAX_LINES_PER_ORDER)
    )
    baskets = line_products.withColumn("basket", array(product, *next_products)).filter(
        "line_number = 1"
    )
    non_null_flags = (
        col("basket")[index].isNotNull().cast("int")
        for index in range(MAX_LINES_PER_ORDER)
    )
    return baskets.select("order_id", sum(non_null_flags).alias("line_count"), "basket")


def _select_product_number(line_id: Column, catalogue: Catalogue) -> Column:
    return stable_hash(line_id) % max(catalogue.size, 1)


def _build_line_id(line_number: Column) -> Column:
    return concat_ws("-", "order_id", line_number)
