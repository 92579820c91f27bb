"""Staging data quality checks: raw and staged row counts, rejected rows and column widths."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tallymart.functions.numbers import percent
from tallymart.operators.frames import union_with_label
from tallymart.operators.profiling import count_by, aggregate_metrics, row_counts
from tallymart.plans.staging.entities import ENTITIES, Entity
from tallymart.plans.staging.load import Staging
from tallymart.runtime import map_concurrently, run_concurrently
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

# Maximum length, in characters, that downstream consumers expect for each string column.
DECLARED_WIDTHS = {
    t.STG_CUSTOMERS: {
        "customer_id": 10,
        "customer_name": 100,
        "email": 150,
        "phone": 20,
        "city": 50,
        "state": 10,
        "region": 20,
        "customer_segment": 20,
    },
    t.STG_ORDERS: {
        "order_id": 10,
        "customer_id": 10,
        "order_status": 20,
        "payment_method": 20,
        "channel": 10,
    },
    t.STG_PRODUCTS: {
        "product_id": 10,
        "product_name": 100,
        "category": 50,
        "sub_category": 50,
    },
    t.STG_SHIPMENTS: {
        "shipment_id": 20,
        "order_id": 20,
        "warehouse_id": 10,
        "shipment_status": 20,
    },
    t.STG_INVENTORY: {"inventory_id": 10, "product_id": 10, "warehouse_id": 10},
    t.STG_EVENTS: {
        "event_id": 20,
        "order_id": 20,
        "event_type": 30,
        "event_status": 20,
    },
}


def staging_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all seven staged tables and compare each entity's raw and staged row counts.

    Also writes the shipment quality and order line summaries as reports.
    """
    with Warehouse(spark, target) as warehouse:
        warehouse.drop(*t.STAGED_TABLES)
        staging = Staging(spark, source, warehouse)
        staging.store_missing(t.STAGED_TABLES)
        shipments = warehouse.read(t.STG_SHIPMENTS)
        lines = warehouse.read(t.STG_ORDER_ITEMS)
        run_concurrently(
            spark,
            lambda: warehouse.write_report(
                "shipment_dq_summary", count_shipments_by_validity(shipments)
            ),
            lambda: warehouse.write_report(
                "order_items_summary", count_line_types(lines)
            ),
        )
    raw_counts = row_counts(
        "entity", {entity.name: staging.landing.read(entity.raw) for entity in ENTITIES}
    )
    staged_counts = row_counts(
        "entity", {entity.name: warehouse.read(entity.staged) for entity in ENTITIES}
    )
    return raw_counts.toDF("entity", "raw_count").join(
        staged_counts.toDF("entity", "staged_count"), "entity"
    )


def count_shipments_by_validity(shipments: DataFrame) -> DataFrame:
    """Count staged shipments by validity and rejection reason."""
    grouped = shipments.groupBy("is_valid", "rejection_reason")
    return grouped.agg(count("*").alias("shipment_count"))


def count_line_types(lines: DataFrame) -> DataFrame:
    """Count lines and orders by item type (single-item or multi-item)."""
    item_type = expr("if(quantity IS NULL, 'SINGLE_ITEM (null qty)', 'MULTI_ITEM')")
    # Every order has exactly one first line, so counting those avoids a distinct count.
    is_first_line = col("order_item_id").endswith("-1")
    return lines.groupBy(item_type.alias("item_type")).agg(
        count("*").alias("line_count"), count_if(is_first_line).alias("order_count")
    )


def shipment_dq_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the staged shipments by validity and by first failed rule."""
    return count_shipments_by_validity(Staging(spark, source).read(t.STG_SHIPMENTS))


def order_items_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count lines and orders for single-item and multi-item orders."""
    return count_line_types(Staging(spark, source).read(t.STG_ORDER_ITEMS))


def quarantine_rejects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine the raw rows that fail validation and return each one's entity, id and reason.

    Full rows are written to the reject_orders, reject_inventory and reject_events reports, and
    their counts to reject_counts.
    """
    landing = Landing(spark, source)
    report_names = {
        entity: f"reject_{entity.name.lower()}" for entity in ENTITIES if entity.rules
    }

    def write_rejects(entity: Entity) -> DataFrame:
        return warehouse.write_report(
            report_names[entity], entity.reject(landing.read(entity.raw))
        )

    with Warehouse(spark, target) as warehouse:
        rejects = map_concurrently(spark, report_names, write_rejects)
        rejects_by_table = {report_names[entity]: df for entity, df in rejects.items()}
        warehouse.write_report(
            "reject_counts", row_counts("table_name", rejects_by_table)
        )
    reasons_by_entity = {
        entity.name: entity.clean(df).selectExpr(
            f"{entity.id} AS record_id", "rejection_reason"
        )
        for entity, df in rejects.items()
    }
    return union_with_label("entity", reasons_by_entity)


def reject_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count the raw rows rejected by each staging rule, with their share of the entity's rows.

    Valid rows are counted under a null reason.
    """
    landing = Landing(spark, source)
    reasons_by_entity = {
        entity.name: entity.judge(landing.read(entity.raw)).select("broken_rule")
        for entity in ENTITIES
    }
    reason = col("broken_rule").alias("rejection_reason")
    # Each window partition is small: one row per rule of an entity.
    raw_count = F.sum("row_count").over(Window.partitionBy("entity"))
    counts = count_by(union_with_label("entity", reasons_by_entity), "entity", reason)
    return counts.withColumn("pct", percent(col("row_count"), raw_count))


def staged_width_check(spark: SparkSession, source: str) -> DataFrame:
    """Check staged strings against their declared column widths, which Parquet doesn't enforce."""
    staging = Staging(spark, source, verdicts=False)

    def build_width_metrics(column: str, width: int) -> dict[str, Column]:
        return {
            "declared_width": lit(width),
            "max_length": expr(f"max(length({column}))"),
            "too_long_count": expr(f"count_if(length({column}) > {width})"),
        }

    metrics_by_table = {
        table.name: aggregate_metrics(
            staging.read(table),
            "column_name",
            {name: build_width_metrics(name, width) for name, width in widths.items()},
        )
        for table, widths in DECLARED_WIDTHS.items()
    }
    return union_with_label("table_name", metrics_by_table)
