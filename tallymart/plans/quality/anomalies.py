"""Single-table and cross-table data quality checks that return the offending raw rows.

Checks run on uncleaned values, duplicate rows are kept, and null join keys never match. Each
``find_`` function is one check; the job of the same name runs it on a landing folder.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, inline, isnull, lit

from tallymart.functions.dates import parse_date, parse_timestamp
from tallymart.functions.text import looks_like_email, normalize_code
from tallymart.operators.frames import (
    create_literal_df,
    struct_array,
    sort_with_salt,
    union_with_label,
    union_all,
    with_column_no_pushdown,
)
from tallymart.operators.joins import find_unmatched
from tallymart.operators.pairs import join_with_duplicates
from tallymart.operators.profiling import value_counts
from tallymart.plans.quality.suspects import filter_suspects_by_check
from tallymart.plans.staging.entities import (
    ORDER_STATUSES,
    with_order_date,
    with_shipment_dates,
)
from tallymart.runtime import fits_broadcast, map_concurrently, materialize_counts
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

# PROCESSING is a valid source status, although orders with that status are not staged.
SOURCE_ORDER_STATUSES = (*ORDER_STATUSES, "PROCESSING")

UNIQUE_COLUMNS = {
    t.RAW_CUSTOMERS: ("customer_id", "email"),
    t.RAW_PRODUCTS: ("product_id", "product_name"),
    t.RAW_ORDERS: ("order_id",),
    t.RAW_SHIPMENTS: ("shipment_id",),
    t.RAW_INVENTORY: ("inventory_id",),
    t.RAW_EVENTS: ("event_id",),
}
PARENT_REFERENCES = {
    t.RAW_ORDERS: ("customer_id", t.RAW_CUSTOMERS),
    t.RAW_INVENTORY: ("product_id", t.RAW_PRODUCTS),
    t.RAW_SHIPMENTS: ("order_id", t.RAW_ORDERS),
    t.RAW_EVENTS: ("order_id", t.RAW_ORDERS),
}
# Rule name -> (table, checked column, SQL predicate matching the rows that violate the rule).
VALUE_RULES = {
    "INVALID_PRICE": (t.RAW_PRODUCTS, "price", "price IS NULL OR price <= 0"),
    "INVALID_AMOUNT": (
        t.RAW_ORDERS,
        "total_amount",
        "total_amount IS NULL OR total_amount <= 0",
    ),
    "INVALID_STATUS": (
        t.RAW_ORDERS,
        "order_status",
        f"upper(trim(order_status)) NOT IN {SOURCE_ORDER_STATUSES}",
    ),
    "NEGATIVE_STOCK": (t.RAW_INVENTORY, "stock_quantity", "stock_quantity < 0"),
}


def find_duplicate_keys(landing: Landing) -> DataFrame:
    """Return duplicate values in columns that should be unique, ignoring null emails."""
    counts = {
        table.name: value_counts(landing.flat(table), columns)
        for table, columns in UNIQUE_COLUMNS.items()
    }
    duplicates = union_with_label("table_name", counts).filter(
        "row_count > 1 AND NOT (column_name = 'email' AND column_value IS NULL)"
    )
    return duplicates.toDF("table_name", "column_name", "key_value", "duplicate_count")


def find_duplicate_order_groups(landing: Landing) -> DataFrame:
    """Return each duplicated order_id and its row count. The star schema keeps only one row."""
    by_id = landing.read(t.RAW_ORDERS).groupBy("order_id")
    return by_id.agg(count("*").alias("duplicate_count")).filter("duplicate_count > 1")


def find_invalid_emails(landing: Landing) -> DataFrame:
    """Return the full rows of customers with a null or malformed email."""
    return landing.read(t.RAW_CUSTOMERS).filter(
        isnull("email") | ~looks_like_email("email")
    )


def find_invalid_values(landing: Landing) -> DataFrame:
    """Return one row per raw row and violated value rule, so an order can appear twice."""
    table_rules = defaultdict(list)
    for rule, (table, _, _) in VALUE_RULES.items():
        table_rules[table].append(rule)
    return union_all(
        _list_rule_violations(landing.read(table), table_rules[table])
        for table in table_rules
    )


def find_malformed_events(landing: Landing) -> DataFrame:
    """Return incomplete events as raw JSON with a flag per missing field.

    Invalid JSON sets all four flags.
    """
    flags = {
        f"no_{name}": isnull(name) for name in ("event_id", "order_id", "event_type")
    }
    flags["no_timestamp"] = parse_timestamp("event_timestamp").isNull()
    return (
        landing.events.withColumns(flags)
        .select("raw", *flags)
        .filter(" OR ".join(flags))
    )


def find_low_stock(landing: Landing) -> DataFrame:
    """Return the full inventory rows at or below their reorder level, unsorted.

    Rows with a null quantity or reorder level are not flagged.
    """
    return landing.read(t.RAW_INVENTORY).filter("stock_quantity <= reorder_level")


def find_orphan_rows(landing: Landing, by_order: Landing | None = None) -> DataFrame:
    """Return the record id and foreign key of each row with no match in its raw parent table.

    If given, ``by_order`` supplies the shipments and events, prefiltered to their suspect rows.
    """
    orphans_by_table = {
        table: _find_orphans(
            by_order if by_order and key == "order_id" else landing, table
        )
        for table, (key, _) in PARENT_REFERENCES.items()
    }
    return _list_orphans(orphans_by_table)


def find_delivery_before_shipment(landing: Landing) -> DataFrame:
    """Return the full rows of shipments delivered before they shipped, with dates parsed.

    Equal or unparseable dates are not flagged.
    """
    return with_shipment_dates(landing.read(t.RAW_SHIPMENTS)).filter(
        "delivery_date < shipment_date"
    )


def find_shipment_before_order(landing: Landing) -> DataFrame:
    """Return one row per shipment and matching order row dated after it, with that order_date."""
    shipments = landing.read(t.RAW_SHIPMENTS)
    parsed_shipments = with_column_no_pushdown(
        shipments, "shipment_date", parse_date("shipment_date")
    )
    early_shipments = _find_rows_before_order_date(
        landing, parsed_shipments, col("shipment_date")
    )
    return early_shipments.withColumn("delivery_date", parse_date("delivery_date"))


def find_event_before_order(landing: Landing) -> DataFrame:
    """Return one row per event and matching order row dated after it. Same-day events are valid."""
    events = landing.flat(t.RAW_EVENTS)
    parsed_events = with_column_no_pushdown(
        events, "event_timestamp", parse_timestamp("event_timestamp")
    )
    return _find_rows_before_order_date(
        landing, parsed_events, col("event_timestamp").cast("date")
    )


def find_orders_without_shipments(landing: Landing) -> DataFrame:
    """Return orders with no matching shipment, regardless of order status."""
    orders = _find_orders_without_children(landing, landing.read(t.RAW_SHIPMENTS))
    return orders.select("order_id", "customer_id", "order_date", "order_status")


def find_orders_without_events(landing: Landing) -> DataFrame:
    """Return orders with no matching event. Events that staging would drop count as matches."""
    return _find_orders_without_children(landing, landing.events).select(
        "order_id", "order_status", "order_date"
    )


def find_delivered_without_delivery(landing: Landing) -> DataFrame:
    """Return delivered orders with no shipment, or one row per undelivered shipment.

    An undelivered shipment is flagged even if another shipment of the order was delivered.
    """
    shipments = landing.read(t.RAW_SHIPMENTS).select("order_id", "shipment_status")
    is_undelivered = ~normalize_code("shipment_status").eqNullSafe("DELIVERED")
    orders = _filter_orders_by_status(landing, "DELIVERED")
    return join_with_duplicates(
        orders, shipments, "order_id", "left", where=is_undelivered
    )


def find_cancelled_but_shipped(landing: Landing) -> DataFrame:
    """Return one row per cancelled order row and matching shipment, regardless of dates."""
    shipments = landing.read(t.RAW_SHIPMENTS)
    shipped = join_with_duplicates(
        shipments, _filter_orders_by_status(landing, "CANCELLED"), "order_id"
    )
    shipment_date = parse_date("shipment_date").alias("shipment_date")
    return shipped.select("order_id", "order_status", "shipment_status", shipment_date)


CHECKS = {
    "duplicate_keys": find_duplicate_keys,
    "duplicate_order_groups": find_duplicate_order_groups,
    "invalid_emails": find_invalid_emails,
    "invalid_values": find_invalid_values,
    "malformed_events": find_malformed_events,
    "low_stock": find_low_stock,
    "orphan_rows": find_orphan_rows,
    "delivery_before_shipment": find_delivery_before_shipment,
    "shipment_before_order": find_shipment_before_order,
    "event_before_order": find_event_before_order,
    "orders_without_shipments": find_orders_without_shipments,
    "orders_without_events": find_orders_without_events,
    "delivered_without_delivery": find_delivered_without_delivery,
    "cancelled_but_shipped": find_cancelled_but_shipped,
}


def anomaly_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run all checks, write one report named after each check, and return the finding counts.

    Unless the orders table is small enough to broadcast, the checks that join it share one join.
    """
    landing = Landing(spark, source)
    landing.parse_events_once()
    suspects = (
        {}
        if fits_broadcast(landing.read(t.RAW_ORDERS))
        else filter_suspects_by_check(landing)
    )

    def run_check(name: str) -> int:
        check_input = suspects.get(name, landing)
        observation = Observation()
        findings = (
            find_orphan_rows(landing, check_input)
            if name == "orphan_rows"
            else CHECKS[name](check_input)
        )
        warehouse.write_report(
            name, findings.observe(observation, count("*").alias("rows"))
        )
        return observation.get["rows"]

    with Warehouse(spark, target) as warehouse:
        counts = map_concurrently(spark, CHECKS, run_check)
    return create_literal_df(
        spark, counts.items(), {"check_name": "string", "finding_count": "bigint"}
    )


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate ids, emails and product names; null ids are grouped as one value."""
    return materialize_counts(find_duplicate_keys(Landing(spark, source)))


def invalid_emails(spark: SparkSession, source: str) -> DataFrame:
    """List the customers whose email is missing or has no dot after an @."""
    return find_invalid_emails(Landing(spark, source))


def invalid_values(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List invalid prices, amounts, statuses and stock quantities.

    The full offending rows are written to one report per rule, such as negative_stock.
    """
    landing = Landing(spark, source)

    def write_violations(rule: str) -> DataFrame:
        return warehouse.write_report(
            rule.lower(), _find_rule_violations(landing, rule)
        )

    with Warehouse(spark, target) as warehouse:
        violations = map_concurrently(spark, VALUE_RULES, write_violations)
    return union_all(
        _list_rule_violations(df, [rule]) for rule, df in violations.items()
    )


def malformed_events(spark: SparkSession, source: str) -> DataFrame:
    """List the events that lack an event_id, order_id, event_type or parseable timestamp."""
    return find_malformed_events(Landing(spark, source))


def low_stock(spark: SparkSession, source: str) -> DataFrame:
    """List the inventory records at or below their reorder level, lowest stock first."""
    return sort_with_salt(
        find_low_stock(Landing(spark, source)), "stock_quantity", "reorder_level"
    )


def orphan_rows(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the rows whose customer, product or order foreign key is null or unmatched.

    The full rows are written to one report per table, such as raw_orders_orphans.
    """
    landing = Landing(spark, source)

    def write_orphans(table: t.Table) -> DataFrame:
        return warehouse.write_report(
            f"{table.name}_orphans", _find_orphans(landing, table)
        )

    with Warehouse(spark, target) as warehouse:
        return _list_orphans(map_concurrently(spark, PARENT_REFERENCES, write_orphans))


def delivery_before_shipment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """List the shipments delivered before they shipped, and write them to invalid_shipments."""
    findings = find_delivery_before_shipment(Landing(spark, source))
    with Warehouse(spark, target) as warehouse:
        return warehouse.write_report("invalid_shipments", findings)


def shipment_before_order(spark: SparkSession, source: str) -> DataFrame:
    """List the shipments dated before their order, once per matching order row."""
    return find_shipment_before_order(Landing(spark, source))


def event_before_order(spark: SparkSession, source: str) -> DataFrame:
    """List the events that precede their order date, once per matching order row."""
    return find_event_before_order(Landing(spark, source))


def orders_without_shipments(spark: SparkSession, source: str) -> DataFrame:
    """List the orders for which no shipment is recorded."""
    return find_orders_without_shipments(Landing(spark, source))


def orders_without_events(spark: SparkSession, source: str) -> DataFrame:
    """List the orders that have no events."""
    return find_orders_without_events(Landing(spark, source))


def delivered_without_delivery(spark: SparkSession, source: str) -> DataFrame:
    """List delivered orders that have no shipment, or once per undelivered shipment."""
    return find_delivered_without_delivery(Landing(spark, source))


def cancelled_but_shipped(spark: SparkSession, source: str) -> DataFrame:
    """List the cancelled orders that have shipments, once per shipment."""
    return find_cancelled_but_shipped(Landing(spark, source))


def _find_rule_violations(landing: Landing, rule: str) -> DataFrame:
    table, _, condition = VALUE_RULES[rule]
    return landing.read(table).filter(condition)


def _list_rule_violations(df: DataFrame, rules: list[str]) -> DataFrame:
    """Evaluate a table's value ``rules`` in a single scan and return one row per violation."""

    def build_violation_fields(rule: str) -> dict[str, Column]:
        table, column, condition = VALUE_RULES[rule]
        is_text = table.columns[column] == "string"
        text_expr, number_expr = (column, "NULL") if is_text else ("NULL", column)
        return {
            "rule_name": lit(rule),
            "record_id": col(table.first_column),
            "text_value": expr(f"CAST({text_expr} AS string)"),
            "number_value": expr(f"CAST({number_expr} AS decimal(12,2))"),
            "_is_broken": expr(condition),
        }

    invalid_df = df.filter(" OR ".join(f"({VALUE_RULES[rule][2]})" for rule in rules))
    rule_results = invalid_df.select(
        inline(struct_array(map(build_violation_fields, rules)))
    )
    return rule_results.filter("_is_broken").drop("_is_broken")


def _find_orphans(landing: Landing, table: t.Table) -> DataFrame:
    key, parent = PARENT_REFERENCES[table]
    is_json = table == t.RAW_EVENTS
    child_df = (
        landing.events.select(*t.EVENT_FIELDS, "raw")
        if is_json
        else landing.read(table)
    )
    return find_unmatched(child_df, landing.read(parent), key)


def _list_orphans(orphans_by_table: dict[t.Table, DataFrame]) -> DataFrame:
    orphan_keys = {
        table.name: df.select(df.columns[0], PARENT_REFERENCES[table][0]).toDF(
            "record_id", "parent_id"
        )
        for table, df in orphans_by_table.items()
    }
    return union_with_label("table_name", orphan_keys)


def _find_rows_before_order_date(
    landing: Landing, df: DataFrame, date_col: Column
) -> DataFrame:
    orders = with_order_date(landing.read(t.RAW_ORDERS)).select(
        "order_id", "order_date"
    )
    return join_with_duplicates(
        df, orders, "order_id", where=date_col < col("order_date")
    )


def _find_orders_without_children(landing: Landing, child_df: DataFrame) -> DataFrame:
    return with_order_date(
        find_unmatched(landing.read(t.RAW_ORDERS), child_df, "order_id")
    )


def _filter_orders_by_status(landing: Landing, status: str) -> DataFrame:
    orders = landing.read(t.RAW_ORDERS).filter(normalize_code("order_status") == status)
    return orders.select("order_id", "order_status")
