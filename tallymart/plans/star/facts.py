"""The order fact table: one row per order line, with its order's shipment and latest event."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when

from tallymart.functions.dates import date_key
from tallymart.operators.joins import lookup_join
from tallymart.operators.ranking import first_row_per_key, max_row_per_key
from tallymart.plans.staging.load import Staging
from tallymart.plans.staging.order_lines import (
    Catalogue,
    split_into_lines,
    deduplicate_orders,
)
from tallymart.plans.star.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    PRODUCT,
    WAREHOUSE,
    Dimension,
)
from tallymart.runtime import fits_broadcast
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse

FACT_INPUTS = (t.STG_ORDER_ITEMS, t.STG_ORDERS, t.STG_SHIPMENTS, t.STG_EVENTS)

IS_FULFILLED = "is_valid AND shipment_status = 'DELIVERED'"
FULFILLMENT_DAYS = "datediff(delivery_date, shipment_date)"


def select_best_shipments(shipments: DataFrame) -> DataFrame:
    """Return one staged shipment per order, preferring valid shipments and then the earliest."""
    tiebreakers = ("shipment_id", "warehouse_id", "delivery_date", "shipment_status")
    flagged = shipments.selectExpr("*", "NOT is_valid AS _invalid")
    return first_row_per_key(
        flagged, "order_id", ["_invalid", "shipment_date", *tiebreakers]
    ).drop("_invalid")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest staged event per order, breaking ties by keeping the greatest row."""
    return max_row_per_key(events, "order_id", "event_timestamp")


def join_by_order(orders: DataFrame, *detail_dfs: DataFrame) -> DataFrame:
    """Left join ``orders`` to DataFrames that each have at most one row per order_id.

    Each side was just aggregated by order_id and is already partitioned and sorted by it, so a
    sort-merge join needs no extra shuffle and avoids broadcasting data that scales with orders.
    """
    for detail_df in detail_dfs:
        orders = orders.join(detail_df.hint("merge"), "order_id", "left")
    return orders


def build_fact_rows(
    dimension_dfs: Mapping[Dimension, DataFrame],
    lines: DataFrame | Catalogue,
    orders: DataFrame,
    shipments: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Build fact rows from staged data, looking up surrogate keys in ``dimension_dfs``.

    ``lines`` is either the order lines or, if none exist yet, the catalogue to generate them from.

    Keys are looked up on the narrow inputs, so the wide rows are never shuffled. The primary key
    is order_item_id cast to binary: it needs no coordination, is stable across rebuilds, and
    compresses well, unlike a hash.
    """

    def with_surrogate_key(df: DataFrame, dimension: Dimension) -> DataFrame:
        # Products are assigned by hash, so the product join key is not skewed.
        keys = dimension.keys(dimension_dfs[dimension])
        return lookup_join(df, keys, dimension.id, is_even=dimension is PRODUCT)

    enriched_orders = join_by_order(
        _with_customer_key(orders, CUSTOMER.keys(dimension_dfs[CUSTOMER])),
        select_best_shipments(with_surrogate_key(shipments, WAREHOUSE)),
        get_latest_events(events),
    )
    if isinstance(lines, Catalogue):
        keyed_catalogue = lines._replace(
            products=with_surrogate_key(lines.products, PRODUCT)
        )
        facts = split_into_lines(enriched_orders, keyed_catalogue, ids_from=orders)
    else:
        facts = with_surrogate_key(lines, PRODUCT).join(
            enriched_orders.hint("merge"), "order_id"
        )
    derived_columns = {
        "fact_order_key": col("order_item_id").cast("binary"),
        "order_date_key": date_key("order_date"),
        "shipment_date_key": date_key("shipment_date"),
        "delivery_date_key": date_key("delivery_date"),
        "order_total": col("total_amount"),
        "fulfillment_days": expr(FULFILLMENT_DAYS),
        "is_fulfilled": expr(IS_FULFILLED),
        "is_valid_shipment": col("is_valid"),
        "shipment_dq_reason": col("rejection_reason"),
        "latest_event_type": col("event_type"),
        "latest_event_status": col("event_status"),
    }
    return t.FACT_ORDER.conform(facts.withColumns(derived_columns))


def load_facts(warehouse: Warehouse, staging: Staging) -> None:
    """Overwrite the entire fact table. The dimensions must already be loaded."""
    dimension_dfs = {
        dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS
    }
    items_table, *other_tables = FACT_INPUTS
    lines = staging.read(items_table) if items_table in warehouse else staging.catalogue
    warehouse.write(
        t.FACT_ORDER,
        build_fact_rows(dimension_dfs, lines, *map(staging.read, other_tables)),
    )


def read_facts_with_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Read the stored fact table with natural keys in place of surrogate keys."""
    return drop_surrogate_keys(warehouse.read(t.FACT_ORDER))


def drop_surrogate_keys(facts: DataFrame) -> DataFrame:
    """Drop surrogate keys and null out natural keys with no dimension match, without a join."""
    key_columns = {dimension.id: dimension.fact_key for dimension in DIMENSIONS}
    matched_ids = {
        id_column: when(isnotnull(fact_key), col(id_column))
        for id_column, fact_key in key_columns.items()
    }
    return facts.withColumns(matched_ids).drop("fact_order_key", *key_columns.values())


def best_shipment(spark: SparkSession, source: str) -> DataFrame:
    """Select one shipment per order, preferring valid shipments and then the earliest."""
    return select_best_shipments(Staging(spark, source).read(t.STG_SHIPMENTS))


def last_event(spark: SparkSession, source: str) -> DataFrame:
    """Find the most recent event of each order."""
    return get_latest_events(Staging(spark, source).read(t.STG_EVENTS))


def _with_customer_key(orders: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Deduplicate orders and add customer_key. If both sides are large, the lookup uses ids only."""
    if fits_broadcast(orders) or fits_broadcast(customer_keys):
        return deduplicate_orders(lookup_join(orders, customer_keys, CUSTOMER.id))
    deduplicated = deduplicate_orders(orders)
    key_column = CUSTOMER.fact_key
    ids = deduplicated.select("order_id", CUSTOMER.id)
    matched = lookup_join(ids, customer_keys, CUSTOMER.id, "inner", keys_from=orders)
    return join_by_order(
        deduplicated,
        matched.groupBy("order_id").agg(F.max(key_column).alias(key_column)),
    )
