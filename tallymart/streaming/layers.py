"""Streaming jobs that keep the staged and curated layers up to date."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.frames import union_with_label
from tallymart.plans.incremental.curated import merge_and_refresh, refresh_star_schema
from tallymart.plans.incremental.staged import staging_job
from tallymart.plans.incremental.tracking import merge_and_track
from tallymart.plans.staging.entities import EVENTS, INVENTORY, ORDERS, SHIPMENTS
from tallymart.plans.staging.load import ensure_staged
from tallymart.plans.star.facts import read_facts_with_natural_keys
from tallymart.plans.star.load import ensure_loaded
from tallymart.sources.landing import Landing
from tallymart.sources.tables import REPORTS, Table, text
from tallymart.streaming.runner import ChangeJob

# Common schema for the union of the four staged tables.
STAGED_RECORDS = Table(
    "staged_records",
    REPORTS,
    {
        **text("entity", "record_id", "parent_id"),
        "record_date": "date",
        "status": "string",
        "amount": "decimal(12,2)",
        "rejection_reason": "string",
    },
)
_RECORD_COLUMN_MAPPINGS = {
    ORDERS: {
        "customer_id": "parent_id",
        "order_date": "record_date",
        "order_status": "status",
        "total_amount": "amount",
    },
    SHIPMENTS: {
        "order_id": "parent_id",
        "shipment_date": "record_date",
        "shipment_status": "status",
    },
    INVENTORY: {
        "product_id": "parent_id",
        "last_updated": "record_date",
        "stock_quantity": "amount",
    },
    EVENTS: {
        "order_id": "parent_id",
        "event_timestamp": "record_date",
        "event_status": "status",
    },
}


def curated_job(
    spark: SparkSession, source: str, target: str | None = None
) -> ChangeJob:
    """Build a replacement for the staging job that also refreshes the star schema after each batch.

    Orders that an earlier run merged but didn't refresh are refreshed here, since the job itself
    only triggers on new data.
    """
    with ensure_loaded(spark, source, target) as warehouse:
        refresh_star_schema(warehouse)
    return replace(
        staging_job(spark, source, warehouse.root), steps=[merge_and_refresh]
    )


def order_merge_job(
    spark: SparkSession, source: str, target: str | None = None
) -> ChangeJob:
    """Build a job that merges only the order log, for a warehouse that needs no other entity."""
    warehouse = ensure_staged(spark, source, target, [ORDERS.staged])
    return ChangeJob(
        "orders", Landing(spark, source), warehouse.root, [ORDERS], [merge_and_track]
    )


def stream_raw_to_stg(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process pending changes from all four logs and return the union of the staged tables."""
    warehouse = staging_job(spark, source, target).run_pending()
    staged_dfs = {
        entity.name: warehouse.read(entity.staged).withColumnsRenamed(
            {entity.id: "record_id", **column_mapping}
        )
        for entity, column_mapping in _RECORD_COLUMN_MAPPINGS.items()
    }
    return STAGED_RECORDS.conform(union_with_label("entity", staged_dfs))


def stream_stg_to_curated(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply pending changes from all four logs to both layers and return the stored fact table."""
    return read_facts_with_natural_keys(
        curated_job(spark, source, target).run_pending()
    )
