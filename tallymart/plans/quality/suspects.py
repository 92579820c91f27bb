"""Shared prefilter for the checks that compare orders, shipments and events.

A summary per order_id determines which checks could flag that id and which tables they need. Each
table is joined to the result once, so every check processes only its own few suspect rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from tallymart.functions.dates import parse_date, parse_timestamp
from tallymart.functions.text import normalize_code
from tallymart.operators.frames import struct_array, union_all
from tallymart.operators.joins import adaptive_lookup_join
from tallymart.runtime import map_concurrently, materialize_partitions
from tallymart.sources.landing import Landing
from tallymart.sources.tables import RAW_EVENTS, RAW_ORDERS, RAW_SHIPMENTS, Table

# Check name -> (predicate on the order_id summary that selects suspects, tables the check reads).
SUSPECT_FILTERS = {
    "duplicate_order_groups": ("orders > 1", [RAW_ORDERS]),
    "orphan_rows": ("order_id IS NULL OR orders = 0", [RAW_SHIPMENTS, RAW_EVENTS]),
    "shipment_before_order": (
        "first_shipped < last_ordered",
        [RAW_ORDERS, RAW_SHIPMENTS],
    ),
    "event_before_order": ("first_event < last_ordered", [RAW_ORDERS, RAW_EVENTS]),
    "orders_without_shipments": ("order_id IS NULL OR shipments = 0", [RAW_ORDERS]),
    "orders_without_events": ("order_id IS NULL OR events = 0", [RAW_ORDERS]),
    "delivered_without_delivery": (
        "is_delivered AND (order_id IS NULL OR shipments = 0 OR has_undelivered)",
        [RAW_ORDERS, RAW_SHIPMENTS],
    ),
    "cancelled_but_shipped": (
        "is_cancelled AND shipments > 0",
        [RAW_ORDERS, RAW_SHIPMENTS],
    ),
}


def filter_suspects_by_check(landing: Landing) -> dict[str, Landing]:
    """Return a ``Landing`` per check in ``SUSPECT_FILTERS``.

    Its orders, shipments and events contain only the suspect rows for that check.
    """
    sources = {table: landing.read(table) for table in (RAW_ORDERS, RAW_SHIPMENTS)}
    sources[RAW_EVENTS] = landing.events
    check_flags = struct_array(
        {"table_name": lit(table.name), "check": lit(check), "holds": expr(condition)}
        for check, (condition, tables) in SUSPECT_FILTERS.items()
        for table in tables
    )
    flagged_df = (
        _summarize_by_order_id(landing)
        .select("order_id", inline(check_flags))
        .filter("holds")
    )
    suspect_keys = materialize_partitions(flagged_df.drop("holds"), "table_name")

    def partition_by_check(table: Table) -> dict[str, DataFrame]:
        if table.name not in suspect_keys:
            return {}
        df = adaptive_lookup_join(
            sources[table],
            suspect_keys[table.name],
            ["order_id"],
            "inner",
            match_nulls=True,
        )
        return materialize_partitions(df, "check")

    partitions = map_concurrently(landing.spark, sources, partition_by_check)
    return {
        check: landing.substitute(
            {
                table: partitions[table].get(check, df.limit(0))
                for table, df in sources.items()
            }
        )
        for check in SUSPECT_FILTERS
    }


def _summarize_by_order_id(landing: Landing) -> DataFrame:
    """Return one summary row per order_id, including null, using a skew-resistant aggregation."""
    orders = landing.read(RAW_ORDERS).select(
        "order_id",
        lit(True).alias("is_order"),
        parse_date("order_date").alias("ordered"),
        normalize_code("order_status").alias("status"),
    )
    shipments = landing.read(RAW_SHIPMENTS).select(
        "order_id",
        parse_date("shipment_date").alias("shipped"),
        normalize_code("shipment_status").eqNullSafe("DELIVERED").alias("has_arrived"),
    )
    events = landing.events.select(
        "order_id",
        lit(True).alias("is_event"),
        parse_timestamp("event_timestamp").cast("date").alias("happened"),
    )
    agg_exprs = (
        "count(is_order) AS orders",
        "count(has_arrived) AS shipments",
        "count(is_event) AS events",
        "max(ordered) AS last_ordered",
        "min(shipped) AS first_shipped",
        "min(happened) AS first_event",
        "bool_or(status = 'DELIVERED') AS is_delivered",
        "bool_or(status = 'CANCELLED') AS is_cancelled",
        "bool_or(NOT has_arrived) AS has_undelivered",
    )
    return (
        union_all([orders, shipments, events])
        .groupBy("order_id")
        .agg(*map(expr, agg_exprs))
    )
