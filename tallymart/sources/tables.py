"""Table definitions: name, layer, schema and merge key."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

RAW = "raw"
STAGED = "staged"
CURATED = "curated"
REPORTS = "reports"
STATE = "state"

MONEY_TYPE = "decimal(10,2)"


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        key: Merge key. Need not be unique; rows with the same key are replaced together.
        cluster: Clustering column, used for the storage layout and for lookups by CDC batches.
    """

    name: str
    layer: str
    columns: Mapping[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    cluster: str | None = None

    @classmethod
    def like(cls, name: str, layer: str, df: DataFrame) -> "Table":
        """Create a table definition from the schema of ``df``."""
        return cls(name, layer, dict(df.dtypes))

    @property
    def schema(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def first_column(self) -> str:
        return next(iter(self.columns))

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast the declared columns in schema order, followed by ``extra_exprs``."""
        cast_exprs = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in self.columns.items()
        ]
        return df.selectExpr(*cast_exprs, *extra_exprs)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so that the optimizer can eliminate joins against it."""
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        ]
        return spark.range(0).filter("false").selectExpr(*null_exprs)


def text(*names: str) -> dict[str, str]:
    """Declare string columns."""
    return dict.fromkeys(names, "string")


# Raw source tables. No constraints are enforced: any value may be null and any ID duplicated.

_CUSTOMER_COLUMNS = text(
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "city",
    "state",
    "region",
    "customer_segment",
)
_PRODUCT_COLUMNS = {
    **text("product_id", "product_name", "category", "sub_category"),
    "price": MONEY_TYPE,
}
_ORDER_COLUMNS = {
    **text("order_id", "customer_id", "order_date", "order_status"),
    "total_amount": MONEY_TYPE,
    **text("payment_method", "channel"),
}
_SHIPMENT_COLUMNS = text(
    "shipment_id",
    "order_id",
    "warehouse_id",
    "shipment_date",
    "delivery_date",
    "shipment_status",
)
_INVENTORY_COLUMNS = {
    **text("inventory_id", "product_id", "warehouse_id"),
    "stock_quantity": "int",
    "reorder_level": "int",
    "last_updated": "timestamp_ntz",
}
EVENT_FIELDS = ("event_id", "order_id", "event_type", "event_timestamp", "event_status")

RAW_CUSTOMERS = Table("raw_customers", RAW, _CUSTOMER_COLUMNS)
RAW_PRODUCTS = Table("raw_products", RAW, _PRODUCT_COLUMNS)
RAW_ORDERS = Table("raw_orders", RAW, _ORDER_COLUMNS)
RAW_SHIPMENTS = Table("raw_shipments", RAW, _SHIPMENT_COLUMNS)
RAW_INVENTORY = Table("raw_inventory", RAW, _INVENTORY_COLUMNS)
RAW_EVENTS = Table("raw_events_json", RAW, text("raw"))
RAW_TABLES = (
    RAW_CUSTOMERS,
    RAW_PRODUCTS,
    RAW_ORDERS,
    RAW_SHIPMENTS,
    RAW_INVENTORY,
    RAW_EVENTS,
)

NEXT_CUSTOMERS = Table("raw_customers_next", RAW, _CUSTOMER_COLUMNS)
NEXT_PRODUCTS = Table("raw_products_next", RAW, _PRODUCT_COLUMNS)

# CDC metadata. A higher change_id is a later change. An update is a DELETE followed by an INSERT,
# both with is_update set. Delivery is at-least-once and may be out of order.
CHANGE_HEADER = {
    "change_id": "bigint",
    "committed_at": "timestamp_ntz",
    "change_type": "string",
    "is_update": "boolean",
}
ORDER_CHANGES = Table("order_changes", RAW, {**CHANGE_HEADER, **_ORDER_COLUMNS})
SHIPMENT_CHANGES = Table(
    "shipment_changes", RAW, {**CHANGE_HEADER, **_SHIPMENT_COLUMNS}
)
INVENTORY_CHANGES = Table(
    "inventory_changes", RAW, {**CHANGE_HEADER, **_INVENTORY_COLUMNS}
)
EVENT_CHANGES = Table("event_changes", RAW, {**CHANGE_HEADER, **text("raw")})
CHANGE_LOGS = (ORDER_CHANGES, SHIPMENT_CHANGES, INVENTORY_CHANGES, EVENT_CHANGES)

# Required only by some planning jobs. Rows with the same ID in the first column are duplicates.
ORDER_PROMISES = Table(
    "order_promises", RAW, {"promise_id": "bigint", **text("order_id", "promised_date")}
)
SALES_LINES = Table(
    "sales_lines",
    RAW,
    {"line_id": "bigint", **text("order_id", "product_id"), "quantity": "int"},
)
SUPPLY_TERMS = Table(
    "supply_terms",
    RAW,
    {
        "terms_id": "bigint",
        **text("product_id", "warehouse_id"),
        "lead_time_days": "int",
        "ordering_cost": MONEY_TYPE,
        "holding_cost": MONEY_TYPE,
    },
)
PLANNING_TABLES = (ORDER_PROMISES, SALES_LINES, SUPPLY_TERMS)

LANDING_TABLES = (
    *RAW_TABLES,
    NEXT_CUSTOMERS,
    NEXT_PRODUCTS,
    *CHANGE_LOGS,
    *PLANNING_TABLES,
)

# Staged tables: cleaned and typed, but may still contain duplicate rows and duplicate or null IDs.

STG_CUSTOMERS = Table("stg_customers", STAGED, _CUSTOMER_COLUMNS)
STG_PRODUCTS = Table("stg_products", STAGED, _PRODUCT_COLUMNS)
STG_ORDERS = Table(
    "stg_orders",
    STAGED,
    {**_ORDER_COLUMNS, "order_date": "date"},
    key=("order_id",),
    cluster="order_id",
)
STG_SHIPMENTS = Table(
    "stg_shipments",
    STAGED,
    {
        **_SHIPMENT_COLUMNS,
        "shipment_date": "date",
        "delivery_date": "date",
        "is_valid": "boolean",
        "rejection_reason": "string",
    },
    # The key includes every column that validation depends on, so a row with a duplicate or null
    # shipment_id can be revalidated without affecting the others.
    key=("shipment_id", "order_id", "shipment_date", "delivery_date"),
    cluster="order_id",
)
STG_INVENTORY = Table(
    "stg_inventory",
    STAGED,
    {**_INVENTORY_COLUMNS, "last_updated": "date"},
    key=("inventory_id",),
    cluster="product_id",
)
STG_EVENTS = Table(
    "stg_events",
    STAGED,
    {**text(*EVENT_FIELDS), "event_timestamp": "timestamp_ntz"},
    key=("event_id",),
    cluster="order_id",
)
STG_ORDER_ITEMS = Table(
    "stg_order_items",
    STAGED,
    {
        **text("order_item_id", "order_id", "product_id"),
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "line_total": MONEY_TYPE,
    },
    key=("order_id",),
)
# Snapshot of the products used to generate the stored order lines, reused when lines are rebuilt.
CATALOGUE = Table(
    "product_catalogue",
    STATE,
    {"product_number": "bigint", "product_id": "string", "unit_price": MONEY_TYPE},
    cluster="product_number",
)
STAGED_TABLES = (
    STG_CUSTOMERS,
    STG_ORDERS,
    STG_PRODUCTS,
    STG_SHIPMENTS,
    STG_INVENTORY,
    STG_EVENTS,
    STG_ORDER_ITEMS,
)

# The star schema. Each table's first column is its primary key.

DIM_CUSTOMER = Table(
    "dim_customer",
    CURATED,
    {"dim_customer_key": "bigint", **_CUSTOMER_COLUMNS},
    key=("customer_id",),
    cluster="customer_id",
)
DIM_DATE = Table(
    "dim_date",
    CURATED,
    {
        "date_key": "bigint",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "day_of_week": "string",
        "is_weekend": "boolean",
    },
)
DIM_PRODUCT = Table(
    "dim_product",
    CURATED,
    {
        "dim_product_key": "bigint",
        **_PRODUCT_COLUMNS,
        "total_stock_quantity": "bigint",
        "avg_reorder_level": "bigint",
        "warehouse_count": "bigint",
        "is_low_stock": "boolean",
        "is_overstock": "boolean",
    },
    key=("product_id",),
    cluster="product_id",
)
DIM_WAREHOUSE = Table(
    "dim_warehouse",
    CURATED,
    {"dim_warehouse_key": "bigint", **text("warehouse_id", "warehouse_name", "region")},
    key=("warehouse_id",),
)
FACT_ORDER = Table(
    "fact_order",
    CURATED,
    {
        "fact_order_key": "binary",
        **text("order_item_id", "order_id"),
        # Natural keys used for surrogate key lookups, retained even if no dimension row matches.
        **text("product_id", "customer_id", "warehouse_id"),
        "product_key": "bigint",
        "customer_key": "bigint",
        "warehouse_key": "bigint",
        "order_date_key": "bigint",
        "shipment_date_key": "bigint",
        "delivery_date_key": "bigint",
        **text("order_status", "payment_method", "channel", "shipment_status"),
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "line_total": MONEY_TYPE,
        # Repeated on every line of an order, so summing it across lines double-counts orders.
        "order_total": MONEY_TYPE,
        "fulfillment_days": "bigint",
        "is_fulfilled": "boolean",
        "is_valid_shipment": "boolean",
        **text("shipment_dq_reason", "latest_event_type", "latest_event_status"),
    },
    key=("order_id",),
)
CURATED_TABLES = (DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_WAREHOUSE, FACT_ORDER)

# Orders and products affected by one read of the change logs.

CHANGED_ORDERS = Table(
    "changed_orders",
    STATE,
    {
        "order_id": "string",
        "by_order": "boolean",
        "by_shipment": "boolean",
        "by_event": "boolean",
    },
)
CHANGED_PRODUCTS = Table(
    "changed_products",
    STATE,
    {"product_id": "string", "stock_before": "bigint", "stock_after": "bigint"},
)
# Changes merged into staging but not yet applied to the star schema.
PENDING_ORDERS = replace(CHANGED_ORDERS, name="pending_orders")
PENDING_PRODUCTS = replace(CHANGED_PRODUCTS, name="pending_products")
