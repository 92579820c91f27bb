"""Cleaning logic and validation rules for the six business entities.

Full loads, merges, streams and reject tables all share these definitions to stay consistent.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, trim

from tallymart.functions.dates import parse_date, parse_timestamp
from tallymart.functions.rules import first_failed_rule, first_matching_label
from tallymart.functions.text import normalize_code
from tallymart.operators.frames import with_column_no_pushdown
from tallymart.operators.joins import lookup_join
from tallymart.operators.json_fields import with_json_fields
from tallymart.sources import tables as t

# Allowed status values for staged orders and events.
ORDER_STATUSES = ("PENDING", "PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
EVENT_STATUSES = ("SUCCESS", "FAILED")

SHIPMENT_DATES = ("shipment_date", "delivery_date")
VALIDATION_COLUMNS = ("is_valid", "rejection_reason")


@dataclass(frozen=True, eq=False)
class Entity:
    """Defines how records from a raw table or change log are loaded into a staged table.

    ``clean`` passes unknown columns through unchanged. ``rules`` maps each rejection reason to the
    SQL condition that a cleaned row must satisfy, in evaluation order.
    """

    name: str
    raw: t.Table
    staged: t.Table
    clean: Callable[[DataFrame], DataFrame]
    rules: Mapping[str, str] = field(default_factory=dict)
    log: t.Table | None = None

    @property
    def id(self) -> str:
        """The key column that identifies a record in the change log."""
        return self.staged.first_column

    @property
    def parent(self) -> str:
        """The clustering column, which references the record's parent order or product."""
        return self.staged.cluster

    @property
    def ledger(self) -> t.Table:
        """State table of each id's last applied change, including deletes, and its version."""
        data_columns = {
            name: dtype
            for name, dtype in self.staged.columns.items()
            if name not in VALIDATION_COLUMNS
        }
        metadata_columns = {
            "change_id": "bigint",
            "change_type": "string",
            "applied_in": "bigint",
        }
        name = f"applied_{self.name.lower()}"
        return t.Table(
            name,
            t.STATE,
            {**metadata_columns, **data_columns},
            key=(self.id,),
            cluster=self.id,
        )

    @property
    def locator(self) -> t.Table:
        """Index from each id to its clustering key at load time; the ledger tracks later changes.

        Changes identify a record by id, but most staged tables are clustered by order or product.
        """
        index_columns = {
            name: self.staged.columns[name] for name in (*self.staged.key, self.parent)
        }
        return t.Table(
            f"located_{self.name.lower()}", t.STATE, index_columns, cluster=self.id
        )

    def judge(self, rows: DataFrame) -> DataFrame:
        """Clean all rows and add ``broken_rule``: the first failed rule, or null if valid."""
        return self.clean(rows).withColumn("broken_rule", first_failed_rule(self.rules))

    def accept(self, rows: DataFrame) -> DataFrame:
        """Return the cleaned rows that pass every validation rule."""
        cleaned = self.clean(rows)
        for rule in self.rules.values():
            cleaned = cleaned.filter(rule)
        return cleaned

    def reject(self, rows: DataFrame) -> DataFrame:
        """Return the original, uncleaned rows that fail validation, with a ``rejection_reason``."""
        validated = self.judge(rows.withColumn("_original", struct("*")))
        rejected = validated.filter("broken_rule IS NOT NULL")
        return rejected.selectExpr("_original.*", "broken_rule AS rejection_reason")


def with_order_date(orders: DataFrame) -> DataFrame:
    """Parse order_date in raw orders, leaving other columns unchanged."""
    return with_column_no_pushdown(orders, "order_date", parse_date("order_date"))


def with_shipment_dates(shipments: DataFrame) -> DataFrame:
    """Parse both date columns in raw shipments, leaving other columns unchanged."""
    return shipments.withColumns({name: parse_date(name) for name in SHIPMENT_DATES})


def _normalize_code_columns(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.withColumns({name: normalize_code(name) for name in columns})


def _clean_customers(rows: DataFrame) -> DataFrame:
    return _normalize_code_columns(rows, "state", "region", "customer_segment")


def _clean_products(rows: DataFrame) -> DataFrame:
    text_columns = ("product_name", "category", "sub_category")
    return rows.withColumns({name: trim(name) for name in text_columns})


def _clean_orders(rows: DataFrame) -> DataFrame:
    return _normalize_code_columns(
        with_order_date(rows), "order_status", "payment_method", "channel"
    )


def _clean_shipments(rows: DataFrame) -> DataFrame:
    return _normalize_code_columns(with_shipment_dates(rows), "shipment_status")


def _clean_inventory(rows: DataFrame) -> DataFrame:
    return rows.withColumn("last_updated", col("last_updated").cast("date"))


def _clean_events(rows: DataFrame) -> DataFrame:
    flattened = with_json_fields(rows, "raw", t.EVENT_FIELDS).drop("raw")
    parsed = with_column_no_pushdown(
        flattened, "event_timestamp", parse_timestamp("event_timestamp")
    )
    return _normalize_code_columns(parsed, "event_type", "event_status")


CUSTOMERS = Entity("CUSTOMERS", t.RAW_CUSTOMERS, t.STG_CUSTOMERS, _clean_customers)
PRODUCTS = Entity("PRODUCTS", t.RAW_PRODUCTS, t.STG_PRODUCTS, _clean_products)
ORDERS = Entity(
    "ORDERS",
    t.RAW_ORDERS,
    t.STG_ORDERS,
    _clean_orders,
    rules={
        "UNPARSEABLE_DATE": "order_date IS NOT NULL",
        "INVALID_AMOUNT": "total_amount > 0",
        "UNKNOWN_STATUS": f"order_status IN {ORDER_STATUSES}",
    },
    log=t.ORDER_CHANGES,
)
# Shipments are never dropped; ``flag_shipments`` marks the invalid ones.
SHIPMENTS = Entity(
    "SHIPMENTS",
    t.RAW_SHIPMENTS,
    t.STG_SHIPMENTS,
    _clean_shipments,
    log=t.SHIPMENT_CHANGES,
)
INVENTORY = Entity(
    "INVENTORY",
    t.RAW_INVENTORY,
    t.STG_INVENTORY,
    _clean_inventory,
    rules={
        "MISSING_PRODUCT": "product_id IS NOT NULL",
        "INVALID_STOCK": "stock_quantity >= 0",
        "INVALID_REORDER_LEVEL": "reorder_level >= 0",
    },
    log=t.INVENTORY_CHANGES,
)
EVENTS = Entity(
    "EVENTS",
    t.RAW_EVENTS,
    t.STG_EVENTS,
    _clean_events,
    rules={
        "MISSING_EVENT_ID": "event_id IS NOT NULL",
        "MISSING_ORDER_ID": "order_id IS NOT NULL",
        "UNPARSEABLE_TIMESTAMP": "event_timestamp IS NOT NULL",
        "UNKNOWN_STATUS": f"event_status IN {EVENT_STATUSES}",
    },
    log=t.EVENT_CHANGES,
)

ENTITIES = (CUSTOMERS, ORDERS, PRODUCTS, SHIPMENTS, INVENTORY, EVENTS)
LOGGED_ENTITIES = (ORDERS, SHIPMENTS, INVENTORY, EVENTS)


def flag_shipments(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``rejection_reason`` to cleaned shipments without dropping any rows.

    Orders are aggregated to their latest date to avoid join fan-out: a shipment predates some row
    of its order if and only if it predates the latest. An unmatched order_id is not a failure.
    """
    latest_order_dates = orders.groupBy("order_id").agg(
        F.max("order_date").alias("_ordered")
    )
    reason = first_matching_label(
        {
            "UNPARSEABLE_DATE": expr("shipment_date IS NULL OR delivery_date IS NULL"),
            "DELIVERY_BEFORE_SHIPMENT": expr("delivery_date < shipment_date"),
            "SHIPMENT_BEFORE_ORDER": expr("shipment_date < _ordered"),
        }
    )
    validation_columns = {"is_valid": reason.isNull(), "rejection_reason": reason}
    return (
        lookup_join(shipments, latest_order_dates, "order_id")
        .withColumns(validation_columns)
        .drop("_ordered")
    )
