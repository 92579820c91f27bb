"""Track the orders and products affected by a set of changes, so only those need to be rebuilt.

Both valid and invalid changes are tracked.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallymart.operators.frames import union_all
from tallymart.plans.incremental.merges import (
    Changes,
    MergeBatch,
    MergedStaging,
    read_changes,
)
from tallymart.plans.staging.entities import (
    EVENTS,
    INVENTORY,
    ORDERS,
    SHIPMENTS,
    Entity,
)
from tallymart.plans.staging.load import Staging
from tallymart.runtime import materialize, run_concurrently
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse

ORDER_FLAGS = {ORDERS: "by_order", SHIPMENTS: "by_shipment", EVENTS: "by_event"}

# Returns an entity's staged rows whose ids appear in the changes.
TargetRowsReader = Callable[[Entity], DataFrame]


def find_affected_keys(
    entity: Entity, changes: Changes, aimed_at: TargetRowsReader
) -> DataFrame:
    """Return the order or product ids in an entity's changes and in the staged rows they target.

    Both are needed, because a change to a row's parent id affects the old and the new parent.
    """
    parent_ids = changes[entity].select(entity.parent)
    if entity.parent != entity.id:
        parent_ids = parent_ids.union(aimed_at(entity).select(entity.parent))
    return parent_ids.dropna()


def merge_and_track(warehouse: Warehouse, changes: Changes) -> MergeBatch:
    """Apply changes to the staging tables and record the keys pending a star schema refresh.

    Orders and products stay pending until a refresh consumes them, and the returned batch is scoped
    to them. A product keeps the stock_before that it had when it became pending.
    """
    batch = MergeBatch(warehouse, changes)
    spark = warehouse.spark

    def track_orders() -> None:
        orders = _flag_affected_orders(
            changes, batch.aimed_at, warehouse.read(t.PENDING_ORDERS)
        )
        batch.focus(warehouse.write(t.PENDING_ORDERS, orders))

    def merge_orders() -> None:
        if tasks := [
            partial(batch.apply, entity) for entity in ORDER_FLAGS if entity in changes
        ]:
            run_concurrently(spark, track_orders, *tasks)
            batch.judge_shipments()

    def merge_inventory() -> None:
        if INVENTORY in changes:
            pending = warehouse.read(t.PENDING_PRODUCTS)
            find_products = partial(
                _find_affected_products, changes, batch.aimed_at, pending
            )
            products, _ = run_concurrently(
                spark, find_products, partial(batch.apply, INVENTORY)
            )
            batch.focus(products)
            stock_totals = _aggregate_stock_totals(
                products, batch.before(INVENTORY), batch.after(INVENTORY), pending
            )
            warehouse.write(t.PENDING_PRODUCTS, stock_totals)

    run_concurrently(spark, merge_orders, merge_inventory)
    return batch


def changed_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Track the orders whose fact rows may be affected by the order, shipment and event logs.

    Overwrites the changed_orders table. Keys pending a star schema refresh are left unchanged.
    """
    staging = Staging(spark, source, verdicts=False)
    changes = read_changes(staging.landing, ORDER_FLAGS)
    orders = _flag_affected_orders(
        changes,
        _make_target_rows_reader(staging, changes),
        t.CHANGED_ORDERS.empty(spark),
    )
    with Warehouse(spark, target) as warehouse:
        return warehouse.write(t.CHANGED_ORDERS, orders)


def changed_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Track the products affected by the inventory log, with their stock before and after.

    Overwrites the changed_products table. Keys pending a star schema refresh are left unchanged.
    """
    before = Staging(spark, source)
    after = MergedStaging(spark, before.landing)
    empty_df = t.CHANGED_PRODUCTS.empty(spark)
    changes = read_changes(before.landing, [INVENTORY])
    products = _find_affected_products(
        changes, _make_target_rows_reader(before, changes), empty_df
    )
    inventory_dfs = (
        staging.read(t.STG_INVENTORY, among=products) for staging in (before, after)
    )
    with Warehouse(spark, target) as warehouse:
        return warehouse.write(
            t.CHANGED_PRODUCTS,
            _aggregate_stock_totals(products, *inventory_dfs, empty_df),
        )


def _make_target_rows_reader(staging: Staging, changes: Changes) -> TargetRowsReader:
    return lambda entity: staging.read(
        entity.staged, changes[entity].select(entity.id).distinct()
    )


def _flag_affected_orders(
    changes: Changes, aimed_at: TargetRowsReader, earlier: DataFrame
) -> DataFrame:
    flagged_dfs = [
        find_affected_keys(entity, changes, aimed_at).withColumn(flag, lit(True))
        for entity, flag in ORDER_FLAGS.items()
        if entity in changes
    ]
    flag_aggs = [
        expr(f"bool_or({flag} IS TRUE) AS {flag}") for flag in ORDER_FLAGS.values()
    ]
    return union_all([earlier, *flagged_dfs]).groupBy("order_id").agg(*flag_aggs)


def _find_affected_products(
    changes: Changes, aimed_at: TargetRowsReader, earlier: DataFrame
) -> DataFrame:
    product_ids = find_affected_keys(INVENTORY, changes, aimed_at)
    return materialize(product_ids.union(earlier.select("product_id")).distinct())


def _aggregate_stock_totals(
    products: DataFrame, before: DataFrame, after: DataFrame, earlier: DataFrame
) -> DataFrame:
    dfs = [
        products,
        earlier.selectExpr("product_id", "stock_before AS earlier"),
        before.selectExpr("product_id", "stock_quantity AS before"),
        after.selectExpr("product_id", "stock_quantity AS after"),
    ]
    stock_aggs = [
        expr("coalesce(max(earlier), sum(before), 0) AS stock_before"),
        expr("coalesce(sum(after), 0) AS stock_after"),
    ]
    return union_all(dfs).groupBy("product_id").agg(*stock_aggs)
