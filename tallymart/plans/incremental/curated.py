"""Incremental refresh of the stored star schema."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from tallymart.functions.rules import first_matching_label
from tallymart.operators.frames import union_all
from tallymart.operators.joins import null_safe_join, filter_by_keys
from tallymart.plans.incremental.merges import (
    Changes,
    MergeBatch,
    MergedStaging,
    materialize_rows_for_keys,
)
from tallymart.plans.incremental.staged import staging_job
from tallymart.plans.incremental.tracking import merge_and_track
from tallymart.plans.staging.entities import (
    CUSTOMERS,
    EVENTS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    Entity,
)
from tallymart.plans.staging.load import read_catalogue
from tallymart.plans.staging.order_lines import (
    get_selected_product_numbers,
    split_into_lines,
    deduplicate_orders,
)
from tallymart.plans.star.dimensions import (
    CUSTOMER,
    DEFAULT_CALENDAR,
    DIMENSIONS,
    PRODUCT,
    WAREHOUSE,
    Calendar,
    Dimension,
)
from tallymart.plans.star.facts import build_fact_rows, drop_surrogate_keys
from tallymart.plans.star.load import ensure_loaded
from tallymart.plans.star.reconciliation import reconcile_staged
from tallymart.runtime import map_concurrently, run_concurrently
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import MAX_PATCHES


def refresh_star_schema(warehouse: Warehouse, merge: MergeBatch | None = None) -> None:
    """Upsert the dimensions, and replace the order lines and fact rows of the pending orders.

    The pending tables are cleared in the same version that publishes the new rows, so after a
    failure each order is either still pending or rebuilt. Staged rows already read by the
    preceding ``merge`` are reused.
    """
    spark, merge = warehouse.spark, merge or MergeBatch(warehouse, {})
    for pending_table in (t.PENDING_ORDERS, t.PENDING_PRODUCTS):
        merge.focus(warehouse.read(pending_table))
    has_pending_orders = t.PENDING_ORDERS in warehouse
    needs_stock_refresh = t.PENDING_PRODUCTS in warehouse and not _was_reloaded(
        warehouse, PRODUCT
    )

    _, lines, details = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark, DIMENSIONS, partial(_sync_dimension, warehouse)
        ),
        lambda: (
            _rebuild_lines(merge)
            if has_pending_orders
            else t.STG_ORDER_ITEMS.empty(spark)
        ),
        lambda: map_concurrently(
            spark, (SHIPMENTS, EVENTS) if has_pending_orders else (), merge.after
        ),
    )
    if has_pending_orders or needs_stock_refresh:
        product_ids = union_all([lines, warehouse.read(t.PENDING_PRODUCTS)]).select(
            "product_id"
        )
        products = materialize_rows_for_keys(
            warehouse, t.DIM_PRODUCT, product_ids.distinct()
        )
        steps = (
            [partial(_rebuild_facts, merge, lines, details, products)]
            if has_pending_orders
            else []
        )
        if needs_stock_refresh:
            steps.append(partial(_refresh_product_stock, merge, products))
        run_concurrently(spark, *steps)
    warehouse.drop(t.PENDING_ORDERS, t.PENDING_PRODUCTS)


def merge_and_refresh(warehouse: Warehouse, changes: Changes) -> None:
    """Merge a batch of changes into the staged layer, then refresh the curated layer."""
    refresh_star_schema(warehouse, merge_and_track(warehouse, changes))


def refresh_from_logs(warehouse: Warehouse, source: str) -> Warehouse:
    """Merge all pending changes and refresh the star schema, reusing the staged rows already read.

    Also processes orders that a previous run merged but did not refresh.
    """
    job = replace(
        staging_job(warehouse.spark, source, warehouse.root), steps=[merge_and_refresh]
    )
    with job.run_pending() as refreshed:
        refresh_star_schema(refreshed)
    return refreshed


def incremental_star_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge all pending changes, refresh the star schema, and return the full stored fact table.

    ``is_rebuilt`` flags the rows of changed orders. Runs a full load first on an empty warehouse.
    """
    with ensure_loaded(spark, source, target) as loaded:
        # Compact now: compaction during the job would renumber the patches that identify rebuilt rows.
        loaded.compact(t.FACT_ORDER, MAX_PATCHES)
    refreshed = refresh_from_logs(loaded, source)
    return drop_surrogate_keys(
        refreshed.read_marked(t.FACT_ORDER, "is_rebuilt", since=loaded)
    )


def refreshed_reconciliation(
    spark: SparkSession, source: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Reconcile demand with stock after applying all change logs in the landing directory."""
    return reconcile_staged(MergedStaging(spark, source), calendar)


def merge_dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the next customer extract into the dimension, and report each row's merge action."""
    extract = CUSTOMERS.accept(Landing(spark, source).read(t.NEXT_CUSTOMERS))
    return _merge_dimension(spark, source, target, CUSTOMER, CUSTOMER.derive(extract))


def merge_dim_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the next product extract with current stock, and report each row's merge action."""
    staging = MergedStaging(spark, source)
    extract = PRODUCTS.accept(staging.landing.read(t.NEXT_PRODUCTS))
    members = PRODUCT.derive(extract, staging.read(t.STG_INVENTORY))
    return _merge_dimension(spark, source, target, PRODUCT, members)


def merge_dim_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert the warehouses introduced by shipment and inventory changes, and flag them as new."""
    members = WAREHOUSE.members(MergedStaging(spark, source, verdicts=False))
    merged = _merge_dimension(spark, source, target, WAREHOUSE, members)
    return merged.withColumn("is_new", col("merge_action") == "INSERTED").drop(
        "merge_action"
    )


def _was_reloaded(warehouse: Warehouse, dimension: Dimension) -> bool:
    dimension_version = warehouse.changed_in(dimension.table)
    return any(
        warehouse.loaded_in(table) > dimension_version for table in dimension.inputs
    )


def _sync_dimension(warehouse: Warehouse, dimension: Dimension) -> None:
    """Upsert any members that arrived since the dimension was last written.

    If an input was reloaded, all members are upserted. New customers and products arrive only this
    way, while new warehouses can also arrive in change records that reference them.
    """
    dimension_version = warehouse.changed_in(dimension.table)
    if _was_reloaded(warehouse, dimension):
        dimension.upsert(warehouse, dimension.members(warehouse))
    elif (
        dimension is WAREHOUSE
        and max(map(warehouse.changed_in, dimension.inputs)) > dimension_version
    ):
        is_new_insert = f"change_type = 'INSERT' AND applied_in > {dimension_version}"
        ledgers = (
            warehouse.read_versions(entity.ledger) for entity in (SHIPMENTS, INVENTORY)
        )
        dimension.upsert(
            warehouse, dimension.derive(*(df.filter(is_new_insert) for df in ledgers))
        )


def _refresh_product_stock(merge: MergeBatch, products: DataFrame) -> None:
    """Recompute stock for the pending products. ``products`` must include their stored rows."""
    existing = filter_by_keys(
        products, merge.warehouse.read(t.PENDING_PRODUCTS).select("product_id")
    )
    members = PRODUCT.derive(t.STG_PRODUCTS.conform(existing), merge.after(INVENTORY))
    PRODUCT.update(merge.warehouse, members, existing)


def _rebuild_lines(merge: MergeBatch) -> DataFrame:
    """Replace the order lines of the pending orders, and return the new lines."""
    warehouse = merge.warehouse
    orders, catalogue = run_concurrently(
        warehouse.spark, lambda: merge.after(ORDERS), lambda: read_catalogue(warehouse)
    )
    products = materialize_rows_for_keys(
        warehouse, t.CATALOGUE, get_selected_product_numbers(orders, catalogue)
    )
    lines = split_into_lines(
        deduplicate_orders(orders), catalogue._replace(products=products)
    )
    return warehouse.replace_keys(
        t.STG_ORDER_ITEMS, _read_pending_orders(warehouse), lines
    )


def _rebuild_facts(
    merge: MergeBatch,
    lines: DataFrame,
    details: Mapping[Entity, DataFrame],
    products: DataFrame,
) -> None:
    warehouse = merge.warehouse
    orders = merge.after(ORDERS)
    dimension_dfs = {
        CUSTOMER: warehouse.read(
            t.DIM_CUSTOMER, among=orders.select("customer_id").distinct()
        ),
        PRODUCT: products,
        WAREHOUSE: warehouse.read(t.DIM_WAREHOUSE),
    }
    facts = build_fact_rows(
        dimension_dfs, lines, orders, details[SHIPMENTS], details[EVENTS]
    )
    warehouse.replace_keys(t.FACT_ORDER, _read_pending_orders(warehouse), facts)


def _read_pending_orders(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(t.PENDING_ORDERS).select("order_id")


def _merge_dimension(
    spark: SparkSession,
    source: str,
    target: str | None,
    dimension: Dimension,
    members: DataFrame,
) -> DataFrame:
    """Upsert ``members`` and compare the stored dimension with its previous version."""
    with Warehouse(spark, target) as warehouse:
        before = dimension.ensure(warehouse, source)
        dimension.upsert(warehouse, members)
    surrogate_key, *attributes = dimension.table.columns
    previous = before.select(
        dimension.id,
        col(surrogate_key).alias("previous_key"),
        struct(*attributes).alias("_old"),
    )
    action = first_matching_label(
        {
            "INSERTED": isnull("previous_key"),
            "UNCHANGED": struct(*attributes) == col("_old"),
        },
        otherwise="UPDATED",
    )
    joined = null_safe_join(
        warehouse.read(dimension.table), previous, [dimension.id], "left"
    )
    return joined.select(
        surrogate_key, "previous_key", *attributes, action.alias("merge_action")
    )
