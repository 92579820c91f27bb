"""Incrementally maintained summaries of staged tables: latest event per order, low-stock products.

Streaming aggregations don't support retractions, and these logs update rows, move them between
groups and delete them. So each batch is merged into the staged table, and only the affected groups
are recomputed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tallymart.plans.incremental.merges import (
    Changes,
    MergeBatch,
    ensure_lookup_indexes,
)
from tallymart.plans.incremental.tracking import find_affected_keys
from tallymart.plans.staging.entities import EVENTS, INVENTORY, Entity
from tallymart.plans.staging.load import Staging
from tallymart.plans.star.facts import join_by_order, get_latest_events
from tallymart.runtime import materialize, run_concurrently
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import ChangeJob


@dataclass(frozen=True)
class LiveSummary:
    """An aggregate table over an entity's staged rows, with at most one row per grouping key."""

    table: t.Table
    entity: Entity
    summarise: Callable[[DataFrame], DataFrame]

    def job(
        self, spark: SparkSession, source: str, target: str | None = None
    ) -> ChangeJob:
        """Build the job that maintains the summary, bootstrapping from the raw table on first run.

        It needs a dedicated warehouse, or it would miss changes that another job merged first.
        """
        with Warehouse(spark, target) as warehouse:
            if self.table not in warehouse:
                if self.entity.staged in warehouse:
                    raise ValueError(
                        f"{self.table.name} needs a target of its own, not {target}"
                    )
                Staging(spark, source, warehouse).store_missing([self.entity.staged])
                warehouse.write(
                    self.table, self.summarise(warehouse.read(self.entity.staged))
                )
            ensure_lookup_indexes(warehouse, [self.entity])
        landing = Landing(spark, source)
        return ChangeJob(
            self.table.name, landing, warehouse.root, [self.entity], [self._update]
        )

    def _update(self, warehouse: Warehouse, changes: Changes) -> None:
        merge = MergeBatch(warehouse, changes)
        affected_keys_df, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                find_affected_keys(self.entity, changes, merge.aimed_at).distinct()
            ),
            lambda: merge.apply(self.entity),
        )
        merge.focus(affected_keys_df)
        warehouse.replace_keys(
            self.table, affected_keys_df, self.summarise(merge.after(self.entity))
        )


def latest_events_with_counts(events: DataFrame) -> DataFrame:
    """Return each order's latest staged event and its count of distinct event ids."""
    counts_df = events.groupBy("order_id").agg(
        count_distinct("event_id").alias("event_count")
    )
    return join_by_order(get_latest_events(events), counts_df)


def low_stock_products(inventory: DataFrame) -> DataFrame:
    """Return products whose stock across all warehouses is at or below their total reorder level."""
    totals_df = inventory.groupBy("product_id").agg(
        F.sum("stock_quantity").alias("total_stock"),
        F.sum("reorder_level").alias("total_reorder_level"),
    )
    return totals_df.filter("total_stock <= total_reorder_level")


LATEST_EVENTS = LiveSummary(
    t.Table(
        "latest_events",
        t.CURATED,
        {**t.STG_EVENTS.columns, "event_count": "bigint"},
        key=("order_id",),
    ),
    EVENTS,
    latest_events_with_counts,
)
LOW_STOCK = LiveSummary(
    t.Table(
        "low_stock_products",
        t.CURATED,
        {
            "product_id": "string",
            "total_stock": "bigint",
            "total_reorder_level": "bigint",
        },
        key=("product_id",),
    ),
    INVENTORY,
    low_stock_products,
)


def stream_latest_event(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process pending event changes and return each order's latest non-deleted event."""
    return (
        LATEST_EVENTS.job(spark, source, target).run_pending().read(LATEST_EVENTS.table)
    )


def stream_low_stock(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process pending inventory changes and return the products that are currently low on stock.

    ``was_low`` indicates whether a product was already low before any changes were applied.
    """
    current_df = (
        LOW_STOCK.job(spark, source, target).run_pending().read(LOW_STOCK.table)
    )
    initial_df = low_stock_products(Staging(spark, source).read(t.STG_INVENTORY))
    initial_df = initial_df.selectExpr("product_id", "true AS was_low")
    return current_df.join(initial_df, "product_id", "left").fillna({"was_low": False})
