"""Landing audit that validates the raw tables before downstream jobs run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit

from tallymart.operators.frames import struct_array, union_all
from tallymart.operators.integrity import profile_keys
from tallymart.operators.profiling import sample_rows
from tallymart.plans.quality.anomalies import find_delivery_before_shipment
from tallymart.runtime import map_concurrently
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse

SAMPLE_SIZE = 5
# Parent table -> child table that references its key and is checked for orphans.
AUDITED_CHILD_TABLES = {t.RAW_CUSTOMERS: t.RAW_ORDERS, t.RAW_ORDERS: t.RAW_SHIPMENTS}


def audit_raw_tables(landing: Landing) -> DataFrame:
    """Count rows, null keys and duplicate keys per raw table.

    Orphan and invalid rows are also counted where applicable.
    """
    invalid_counts = find_delivery_before_shipment(landing).selectExpr(
        f"'{t.RAW_SHIPMENTS.name}' AS table_name", "count(*) AS invalid_count"
    )
    metrics = union_all(
        [
            *(_compute_key_metrics(landing, table) for table in t.RAW_TABLES),
            invalid_counts,
        ]
    )
    return metrics.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in metrics.columns[1:])
    )


def landing_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Verify that the six raw tables exist as declared, and count basic data quality issues.

    Raises ``LandingError`` listing what is missing. Sample rows of each table are written to
    landing_samples, and of shipments delivered before they shipped to invalid_shipment_samples.
    """
    landing = Landing(spark, source)
    landing.verify()
    sample_sources = {
        "landing_samples": {table.name: landing.read(table) for table in t.RAW_TABLES},
        "invalid_shipment_samples": {
            t.RAW_SHIPMENTS.name: find_delivery_before_shipment(landing)
        },
    }
    with Warehouse(spark, target) as warehouse:
        map_concurrently(
            spark,
            sample_sources,
            lambda name: warehouse.write_report(
                name, sample_rows(sample_sources[name], SAMPLE_SIZE)
            ),
        )
    return audit_raw_tables(landing)


def _compute_key_metrics(landing: Landing, table: t.Table) -> DataFrame:
    """Return a row of key metrics for the table, plus an orphan count row for any child table.

    Both rows come from the same aggregation.
    """
    df = landing.flat(table)
    key = df.columns[0]
    key_counts = {
        "row_count": col("row_count"),
        "null_key_count": col("null_keys"),
        "duplicate_key_count": col("repeated_keys"),
    }
    null_bigint = lit(None).cast("bigint")
    metric_rows = [
        {"table_name": lit(table.name), **key_counts, "orphan_count": null_bigint}
    ]
    foreign_keys = None
    if child := AUDITED_CHILD_TABLES.get(table):
        foreign_keys = landing.read(child).select(key)
        empty_counts = dict.fromkeys(key_counts, null_bigint)
        orphan_count = expr("null_references + dangling_references")
        metric_rows.append(
            {
                "table_name": lit(child.name),
                **empty_counts,
                "orphan_count": orphan_count,
            }
        )
    return profile_keys(df.select(key), foreign_keys).select(
        inline(struct_array(metric_rows))
    )
