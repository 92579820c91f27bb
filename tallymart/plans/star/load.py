"""Full load from the landing directory to the star schema, plus key constraint checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit, zeroifnull

from tallymart.operators.frames import struct_array, union_with_label, union_all
from tallymart.operators.integrity import profile_keys
from tallymart.plans.quality.audit import audit_raw_tables
from tallymart.plans.staging.load import Staging
from tallymart.plans.star.dimensions import DEFAULT_CALENDAR, Calendar, load_dimensions
from tallymart.plans.star.facts import (
    FACT_INPUTS,
    read_facts_with_natural_keys,
    load_facts,
)
from tallymart.plans.star.reconciliation import VIEW_NAME, publish_view
from tallymart.runtime import run_concurrently
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

LOADED_TABLES = (*t.STAGED_TABLES, *t.CURATED_TABLES)

# Column summed into each table's control total, used to verify that the load is complete.
CONTROL_COLUMNS = {
    t.STG_ORDERS.name: "total_amount",
    t.STG_PRODUCTS.name: "price",
    t.STG_INVENTORY.name: "stock_quantity",
    t.STG_ORDER_ITEMS.name: "line_total",
    t.DIM_PRODUCT.name: "price",
    t.FACT_ORDER.name: "line_total",
    VIEW_NAME: "total_qty_ordered",
}

# Maps each dimension to the (constraint name, column) of the fact table's foreign key to it.
FOREIGN_KEYS = {
    t.DIM_PRODUCT: ("fk_product", "product_key"),
    t.DIM_CUSTOMER: ("fk_customer", "customer_key"),
    t.DIM_DATE: ("fk_order_date", "order_date_key"),
    t.DIM_WAREHOUSE: ("fk_warehouse", "warehouse_key"),
}


def ensure_loaded(
    spark: SparkSession, source: str, target: str | None = None
) -> Warehouse:
    """Open a warehouse, first loading any missing raw, staged or curated tables.

    Also rebuilds the star schema if its staged inputs were reloaded, which no change log records.
    """
    with Warehouse(spark, target) as warehouse:
        is_complete = all(table in warehouse for table in t.RAW_TABLES + LOADED_TABLES)
        if not is_complete or _has_reloaded_inputs(warehouse):
            _load_layers(warehouse, Landing(spark, source), DEFAULT_CALENDAR)
    return warehouse


def build_control_aggregates(sum_col: str | None) -> list[Column]:
    """Build the row_count and control_total aggregates. The total is null without ``sum_col``."""
    total = zeroifnull(F.sum(sum_col)) if sum_col else lit(None)
    return [
        count("*").alias("row_count"),
        total.cast("decimal(22,2)").alias("control_total"),
    ]


def run_full_load(
    landing: Landing, target: str | None = None, calendar: Calendar = DEFAULT_CALENDAR
) -> Warehouse:
    """Audit the landing tables and overwrite all three layers, using a single file listing."""
    landing.verify()
    with Warehouse(landing.spark, target) as warehouse:
        warehouse.drop(
            *t.RAW_TABLES, *LOADED_TABLES, t.PENDING_ORDERS, t.PENDING_PRODUCTS
        )
        run_concurrently(
            landing.spark,
            lambda: _load_layers(warehouse, landing, calendar),
            lambda: warehouse.write_report("landing_audit", audit_raw_tables(landing)),
        )
    return warehouse


def full_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Audit the raw tables, load the staged and curated layers and publish the reconciliation view.

    All tables are replaced in one atomic commit. Returns each table's row count and control total,
    read back after the write. The audit is saved as the landing_audit report.
    """
    warehouse = run_full_load(Landing(spark, source), target, calendar)
    dfs = {table.name: warehouse.read(table) for table in LOADED_TABLES}
    dfs[VIEW_NAME] = publish_view(warehouse)
    aggregates = {
        name: build_control_aggregates(CONTROL_COLUMNS.get(name)) for name in dfs
    }
    return union_with_label(
        "table_name", {name: dfs[name].select(*aggregates[name]) for name in dfs}
    )


def fact_order(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the star schema and return the facts with natural keys instead of surrogate keys."""
    with Warehouse(spark, target) as warehouse:
        _load_star(warehouse, source)
    return read_facts_with_natural_keys(warehouse)


def star_constraint_check(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Check the stored star schema's primary and foreign keys, which Parquet doesn't enforce.

    A correct load violates only fk_order_date, for orders dated outside the calendar range.
    """
    with Warehouse(spark, target) as warehouse:
        if t.FACT_ORDER not in warehouse:
            _load_star(warehouse, source)
    return union_all(
        _check_key_constraints(warehouse, table) for table in t.CURATED_TABLES
    )


def _has_reloaded_inputs(warehouse: Warehouse) -> bool:
    return max(map(warehouse.loaded_in, FACT_INPUTS)) > warehouse.loaded_in(
        t.FACT_ORDER
    )


def _load_layers(warehouse: Warehouse, landing: Landing, calendar: Calendar) -> None:
    """Register raw tables in place, write the missing staged tables and build the star schema."""
    for table in t.RAW_TABLES:
        if table not in warehouse:
            warehouse.attach(table, landing.path(table))
    staging = Staging(warehouse.spark, landing, warehouse)
    has_order_items = t.STG_ORDER_ITEMS in warehouse
    if not has_order_items:
        warehouse.drop(t.CATALOGUE)
    staging.store_missing(set(t.STAGED_TABLES) - {t.STG_ORDER_ITEMS})
    run_concurrently(
        warehouse.spark,
        lambda: staging.store_missing([] if has_order_items else [t.CATALOGUE]),
        lambda: load_dimensions(warehouse, landing, calendar),
    )
    load_facts(warehouse, staging)
    if not has_order_items:
        # Writing order items first would cost two more shuffles to join products and orders.
        warehouse.write(t.STG_ORDER_ITEMS, warehouse.read(t.FACT_ORDER))


def _load_star(warehouse: Warehouse, source: str) -> None:
    """Write only the star schema. Missing staged tables are computed on the fly."""
    staging = Staging(warehouse.spark, source, warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: staging.catalogue,
        lambda: load_dimensions(warehouse, staging.landing, DEFAULT_CALENDAR),
    )
    load_facts(warehouse, staging)


def _check_key_constraints(warehouse: Warehouse, table: t.Table) -> DataFrame:
    """Return a row for the primary key and, for a dimension, one for the foreign key to it."""
    constraints = [
        _build_constraint_columns(
            f"pk_{table.name}", "row_count", "null_keys", "unidentified_rows"
        )
    ]
    foreign_keys_df = None
    if table in FOREIGN_KEYS:
        fk_name, fk_col = FOREIGN_KEYS[table]
        foreign_keys_df = warehouse.read(t.FACT_ORDER).select(fk_col)
        constraints.append(
            _build_constraint_columns(
                fk_name, "reference_count", "null_references", "dangling_references"
            )
        )
    profile_df = profile_keys(
        warehouse.read(table).select(table.first_column), foreign_keys_df
    )
    return profile_df.select(inline(struct_array(constraints)))


def _build_constraint_columns(
    name: str, checked_col: str, nulls_col: str, violations_col: str
) -> dict[str, Column]:
    return {
        "constraint_name": lit(name),
        "checked_rows": col(checked_col),
        "null_count": col(nulls_col),
        "violation_count": col(violations_col),
    }
