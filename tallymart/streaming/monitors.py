"""Change log monitors: volume and quality metrics, and alerts on shipments that predate their order.

Late changes must never be dropped, so no watermark can bound the state of Spark's streaming
deduplication or stream-stream join. These jobs keep their state in Parquet instead, where it uses
no executor memory and a hot order key isn't confined to one task. State is clustered by commit
hour, and each batch reads only the hours its changes can match, however far apart those are.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, window

from tallymart.operators.changes import IS_EFFECTIVE_CHANGE
from tallymart.operators.clustering import compute_key_ranges, in_key_ranges
from tallymart.operators.frames import union_with_label
from tallymart.operators.pairs import join_less_than
from tallymart.plans.incremental.merges import Changes
from tallymart.plans.staging.entities import LOGGED_ENTITIES, ORDERS, SHIPMENTS, Entity
from tallymart.runtime import map_concurrently
from tallymart.sources.landing import Landing
from tallymart.sources.tables import CHANGE_HEADER, REPORTS, STATE, Table, text
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import ChangeJob, Step

QUALITY_WINDOW = "5 minutes"
ALERT_WITHIN_HOURS = 48
# More buckets replicate each shipment more times, but yield fewer pairs outside the alert window.
TIME_BUCKETS_PER_ALERT_WINDOW = 3

_COUNT_CONDITIONS = {
    "insert_count": "change_type = 'INSERT' AND NOT is_update",
    "update_count": "change_type = 'INSERT' AND is_update",
    "delete_count": "change_type = 'DELETE'",
    "rejected_count": "is_rejected",
}
CHANGE_QUALITY = Table(
    "change_quality",
    REPORTS,
    {
        "log_name": "string",
        "window_start": "timestamp_ntz",
        **dict.fromkeys(_COUNT_CONDITIONS, "bigint"),
    },
    key=("log_name", "window_start"),
)
EARLY_SHIPMENT_ALERTS = Table(
    "early_shipment_alerts",
    REPORTS,
    {
        "shipment_change_id": "bigint",
        "order_change_id": "bigint",
        **text("shipment_id", "order_id"),
        "shipment_date": "date",
        "order_date": "date",
    },
)


def _define_history_table(name: str, **columns: str) -> Table:
    return Table(
        name, STATE, {**columns, "commit_hour": "bigint"}, cluster="commit_hour"
    )


_COMMIT_HOUR = "timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', committed_at)"
_COUNTED_CHANGES = _define_history_table(
    "counted_changes", log_name="string", **CHANGE_HEADER, is_rejected="boolean"
)
_ARRIVAL_COLUMNS = {
    "change_id": "bigint",
    "committed_at": "timestamp_ntz",
    "order_id": "string",
}
_HISTORY_TABLES = {
    SHIPMENTS: _define_history_table(
        "seen_shipments", **_ARRIVAL_COLUMNS, shipment_id="string", shipment_date="date"
    ),
    ORDERS: _define_history_table("seen_orders", **_ARRIVAL_COLUMNS, order_date="date"),
}


def change_quality_job(
    spark: SparkSession, source: str, target: str | None = None
) -> ChangeJob:
    """Build a job that counts inserts, updates, deletes and rejects per log and 5-minute window."""
    return _build_monitor_job(
        spark, source, target, CHANGE_QUALITY, LOGGED_ENTITIES, _update_change_counts
    )


def early_shipment_job(
    spark: SparkSession, source: str, target: str | None = None
) -> ChangeJob:
    """Build a job that raises an alert when a logged shipment is dated before its logged order."""
    entities = (SHIPMENTS, ORDERS)
    return _build_monitor_job(
        spark, source, target, EARLY_SHIPMENT_ALERTS, entities, _raise_alerts
    )


def stream_change_quality(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process pending changes from all four logs and return 5-minute volume and quality metrics."""
    return change_quality_job(spark, source, target).run_pending().read(CHANGE_QUALITY)


def stream_shipment_before_order(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Process pending changes from the shipment and order logs and return all alerts.

    An alert is a pair of inserted or updated rows, committed within 48 hours of each other, in
    which the shipment is dated before the order.
    """
    return (
        early_shipment_job(spark, source, target)
        .run_pending()
        .read(EARLY_SHIPMENT_ALERTS)
    )


def _build_monitor_job(
    spark: SparkSession,
    source: str,
    target: str | None,
    output_table: Table,
    entities: Sequence[Entity],
    step: Step,
) -> ChangeJob:
    with Warehouse(spark, target) as warehouse:
        warehouse.declare(output_table)
    return ChangeJob(
        output_table.name, Landing(spark, source), warehouse.root, entities, [step]
    )


def _update_change_counts(warehouse: Warehouse, changes: Changes) -> None:
    """Add previously unseen changes to their window totals, however late they arrive."""
    flagged_dfs = {
        entity.log.name: df.filter(IS_EFFECTIVE_CHANGE).selectExpr(
            *CHANGE_HEADER,
            f"{entity.id} IS NULL OR broken_rule IS NOT NULL AS is_rejected",
        )
        for entity, df in changes.items()
    }
    new_changes_df = _record_new_changes(
        warehouse, _COUNTED_CHANGES, union_with_label("log_name", flagged_dfs)
    )
    windowed_df = new_changes_df.withColumn(
        "window_start", window("committed_at", QUALITY_WINDOW).start
    )
    batch_counts_df = windowed_df.groupBy(*CHANGE_QUALITY.key).agg(
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in _COUNT_CONDITIONS.items()
        )
    )
    existing_counts_df = warehouse.read(
        CHANGE_QUALITY, among=batch_counts_df.select(*CHANGE_QUALITY.key)
    )
    grouped_counts = batch_counts_df.unionByName(existing_counts_df).groupBy(
        *CHANGE_QUALITY.key
    )
    warehouse.upsert(
        CHANGE_QUALITY,
        grouped_counts.agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)),
    )


def _raise_alerts(warehouse: Warehouse, changes: Changes) -> None:
    """Join new shipments to all orders and prior shipments to new orders, emitting each pair once."""
    pre_batch_snapshot = warehouse.snapshot()

    def record_inserts(entity: Entity) -> DataFrame:
        inserts_df = changes[entity].filter(
            "change_type = 'INSERT' AND order_id IS NOT NULL"
        )
        return _record_new_changes(warehouse, _HISTORY_TABLES[entity], inserts_df)

    new_changes = map_concurrently(warehouse.spark, changes, record_inserts)
    if SHIPMENTS in new_changes and _HISTORY_TABLES[ORDERS] in warehouse:
        orders_df = _filter_history_by_commit_hour(
            warehouse.read(_HISTORY_TABLES[ORDERS]),
            new_changes[SHIPMENTS],
            ALERT_WITHIN_HOURS,
        )
        warehouse.append(
            EARLY_SHIPMENT_ALERTS,
            _find_early_shipment_pairs(new_changes[SHIPMENTS], orders_df),
        )
    if ORDERS in new_changes and _HISTORY_TABLES[SHIPMENTS] in pre_batch_snapshot:
        shipments_df = _filter_history_by_commit_hour(
            pre_batch_snapshot.read(_HISTORY_TABLES[SHIPMENTS]),
            new_changes[ORDERS],
            ALERT_WITHIN_HOURS,
        )
        warehouse.append(
            EARLY_SHIPMENT_ALERTS,
            _find_early_shipment_pairs(shipments_df, new_changes[ORDERS]),
        )


def _find_early_shipment_pairs(
    shipments_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return shipment/order pairs within the alert window in which the shipment is dated first.

    Commit times are bucketed so that only buckets that can fall within the window are joined.
    """
    time_bucket = (
        f"commit_hour div {ALERT_WITHIN_HOURS // TIME_BUCKETS_PER_ALERT_WINDOW}"
    )
    candidate_buckets = f"sequence({time_bucket} - {TIME_BUCKETS_PER_ALERT_WINDOW}, {time_bucket} + {TIME_BUCKETS_PER_ALERT_WINDOW})"

    def prepare_join_side(df: DataFrame, prefix: str, bucket_expr: str) -> DataFrame:
        column_mapping = {
            "change_id": f"{prefix}_change_id",
            "committed_at": f"{prefix}_at",
        }
        bucketed_df = df.withColumn("period", expr(bucket_expr)).drop("commit_hour")
        return bucketed_df.withColumnsRenamed(column_mapping)

    pairs_df = join_less_than(
        prepare_join_side(shipments_df, "shipment", f"explode({candidate_buckets})"),
        prepare_join_side(orders_df, "order", time_bucket),
        on=["order_id", "period"],
        lower="shipment_date",
        upper="order_date",
    )
    return pairs_df.filter(
        f"abs(shipment_at - order_at) <= INTERVAL {ALERT_WITHIN_HOURS} HOURS"
    )


def _record_new_changes(
    warehouse: Warehouse, history_table: Table, changes: DataFrame
) -> DataFrame:
    """Deduplicate ``changes`` against ``history_table``, then append and return the new rows."""
    deduplicated_df = history_table.conform(
        changes.withColumn("commit_hour", expr(_COMMIT_HOUR))
    ).distinct()
    if history_table in warehouse:
        join_keys = [
            name for name in ("log_name", "change_id") if name in history_table.columns
        ]
        existing_df = _filter_history_by_commit_hour(
            warehouse.read(history_table), changes, hours=0
        )
        deduplicated_df = deduplicated_df.join(existing_df, join_keys, "left_anti")
    return warehouse.append(history_table, deduplicated_df)


def _filter_history_by_commit_hour(
    history_df: DataFrame, changes: DataFrame, hours: int
) -> DataFrame:
    """Filter ``history_df`` to rows committed within ``hours`` of any change's commit hour.

    The filter uses key ranges, so a few other rows may be included.
    """
    commit_hours_df = changes.selectExpr(f"{_COMMIT_HOUR} AS hour").distinct()
    candidate_hours_df = commit_hours_df.selectExpr(
        f"explode(sequence(hour - {hours}, hour + {hours})) AS hour"
    )
    return history_df.filter(
        in_key_ranges("commit_hour", compute_key_ranges(candidate_hours_df, "hour"))
    )
