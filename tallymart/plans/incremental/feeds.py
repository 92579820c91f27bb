"""Change feed analysis: net changes, snapshot diffs and changes skipped by a merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tallymart.functions.numbers import money_sum
from tallymart.functions.rules import first_matching_label
from tallymart.operators.changes import net_changes, snapshot_diff
from tallymart.operators.joins import lookup_join
from tallymart.operators.ranking import max_row_per_key
from tallymart.plans.incremental.merges import MergedStaging
from tallymart.plans.staging.entities import CUSTOMERS, ORDERS
from tallymart.plans.star.dimensions import customer_members
from tallymart.sources import tables as t
from tallymart.sources.landing import Landing


def net_order_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compact the order change log to the net change per order, keeping the raw logged values."""
    key, *value_cols = t.RAW_ORDERS.columns
    return net_changes(Landing(spark, source).read(t.ORDER_CHANGES), key, value_cols)


def customer_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Derive a change feed from two full customer extracts, since customers have no change log."""
    landing = Landing(spark, source)
    old_df, new_df = (
        customer_members(CUSTOMERS.accept(landing.read(extract)))
        for extract in (t.RAW_CUSTOMERS, t.NEXT_CUSTOMERS)
    )
    return snapshot_diff(old_df, new_df, CUSTOMERS.id).select(
        "change_type", "is_update", *old_df.columns
    )


def stale_staged_orders(spark: SparkSession, source: str) -> DataFrame:
    """Find staged orders that drifted from the source because a merge skipped their last change."""
    staging = MergedStaging(spark, source)
    cause = first_matching_label(
        {
            "MISSED_DELETE": expr("change_type = 'DELETE'"),
            "INVALID_UPDATE": expr(
                "change_type = 'INSERT' AND broken_rule IS NOT NULL"
            ),
        }
    )
    changes = ORDERS.judge(staging.landing.read(t.ORDER_CHANGES)).withColumn(
        "cause", cause
    )
    latest_changes = max_row_per_key(
        changes.select("order_id", "change_id", "cause"), "order_id"
    )
    stale_orders = lookup_join(
        staging.read(t.STG_ORDERS),
        latest_changes.filter("cause IS NOT NULL"),
        "order_id",
        "inner",
        keys_from=staging.landing.read(t.RAW_ORDERS),
    )
    return stale_orders.groupBy("order_id", "cause", "change_id").agg(
        count("*").alias("stale_row_count"),
        money_sum("total_amount").alias("stale_amount"),
    )
