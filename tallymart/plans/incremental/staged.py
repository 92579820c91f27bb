"""On-demand jobs that incrementally update the stored staging tables.

Each job first loads any of its staging tables that are missing from the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymart.operators.frames import union_with_label, union_all
from tallymart.operators.ranking import max_row_per_key
from tallymart.plans.incremental.merges import (
    ensure_lookup_indexes,
    convert_invalid_to_deletes,
    merge_changes,
    read_changes,
)
from tallymart.plans.incremental.tracking import merge_and_track
from tallymart.plans.staging.entities import (
    EVENTS,
    INVENTORY,
    LOGGED_ENTITIES,
    ORDERS,
    SHIPMENTS,
    Entity,
)
from tallymart.plans.staging.load import ensure_staged
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import ChangeJob


def staging_job(
    spark: SparkSession, source: str, target: str | None = None
) -> ChangeJob:
    """Build the job that merges the four change logs into staging, on demand or on a schedule."""
    tables = [entity.staged for entity in LOGGED_ENTITIES]
    with ensure_staged(spark, source, target, tables) as warehouse:
        ensure_lookup_indexes(warehouse, LOGGED_ENTITIES)
    landing = Landing(spark, source)
    return ChangeJob(
        "staging", landing, warehouse.root, LOGGED_ENTITIES, [merge_and_track]
    )


def incremental_staging_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply all pending changes from the four logs and return merge metrics per staging table.

    The run shares its checkpoint with the scheduled job, and only advances it once the merged
    tables and the tracking tables, pending_orders and pending_products, have been published.
    """
    job = staging_job(spark, source, target)
    before = Warehouse(spark, job.target)
    after = job.run_pending()
    counts = {
        entity.staged.name: _merge_counts(before, after, entity)
        for entity in LOGGED_ENTITIES
    }
    metric_columns = (
        "rows_before",
        "inserted_ids",
        "updated_ids",
        "deleted_ids",
        "rows_after",
    )
    by_table = union_with_label("table_name", counts).groupBy("table_name")
    return by_table.agg(*(F.sum(name).alias(name) for name in metric_columns))


def merge_stg_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge order inserts, updates and deletes into the staged orders, and return the table."""
    return _merge_logs(spark, source, target, ORDERS).read(t.STG_ORDERS)


def merge_stg_shipments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge order and shipment changes, and return shipments validated against the new orders."""
    return _merge_logs(spark, source, target, ORDERS, SHIPMENTS).read(t.STG_SHIPMENTS)


def merge_stg_inventory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge stock changes into the staged inventory, and return the table."""
    return _merge_logs(spark, source, target, INVENTORY).read(t.STG_INVENTORY)


def merge_stg_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge event inserts, updates and deletes into the staged events, and return the table."""
    return _merge_logs(spark, source, target, EVENTS).read(t.STG_EVENTS)


def strict_order_merge(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the order log so that an invalid change deletes its order instead of being ignored."""
    return _merge_logs(spark, source, target, ORDERS, strict=True).read(t.STG_ORDERS)


def _merge_logs(
    spark: SparkSession,
    source: str,
    target: str | None,
    *entities: Entity,
    strict: bool = False
) -> Warehouse:
    changes = read_changes(Landing(spark, source), entities)
    if strict:
        changes = {
            entity: convert_invalid_to_deletes(df) for entity, df in changes.items()
        }
    with ensure_staged(
        spark, source, target, [entity.staged for entity in entities]
    ) as warehouse:
        has_downstream_tables = (
            t.STG_ORDER_ITEMS in warehouse or t.DIM_PRODUCT in warehouse
        )
        merge_fn = merge_and_track if has_downstream_tables else merge_changes
        merge_fn(warehouse, changes)
    return warehouse


def _merge_counts(before: Warehouse, after: Warehouse, entity: Entity) -> DataFrame:
    """Return the table's merge metrics as three partial rows. Only changed ids are compared."""
    applied = after.read_versions(entity.ledger).filter(
        col("applied_in") > before.version
    )
    latest_changes = max_row_per_key(
        applied.select(entity.id, "change_id", "change_type"), entity.id
    )
    existing = before.read(entity.staged, among=latest_changes.select(entity.id))
    existing = existing.selectExpr(entity.id, "true AS known").distinct()
    change_counts = latest_changes.join(
        existing.hint("merge"), entity.id, "left"
    ).selectExpr(
        "count_if(change_type = 'INSERT' AND known IS NULL) AS inserted_ids",
        "count_if(change_type = 'INSERT' AND known) AS updated_ids",
        "count_if(change_type = 'DELETE' AND known) AS deleted_ids",
    )
    rows_before = before.read(entity.staged).selectExpr("count(*) AS rows_before")
    rows_after = after.read(entity.staged).selectExpr("count(*) AS rows_after")
    return union_all([rows_before, change_counts, rows_after])
