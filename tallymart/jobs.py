"""Registry of the jobs exposed by the CLI, by category and name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallymart.plans.governance import access, environments, export
from tallymart.plans.incremental import curated, feeds, repair, staged, tracking
from tallymart.plans.planning import forecast, purchasing, replenishment
from tallymart.plans.quality import anomalies, audit, distributions, profiles
from tallymart.plans.reports import customers, fulfillment, sales, stock
from tallymart.plans.staging import checks
from tallymart.plans.staging import load as staging
from tallymart.plans.star import dimensions, facts, reconciliation
from tallymart.plans.star import load as star
from tallymart.streaming import layers, monitors, summaries
from tallymart.streaming.runner import ChangeJob

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Source profiles": (
        audit.landing_audit,
        profiles.source_profile,
        profiles.combined_profile,
        profiles.approx_distinct_profile,
        profiles.numeric_stats,
        profiles.approx_quantiles,
        profiles.phone_and_name_stats,
        profiles.date_ranges,
        distributions.value_distributions,
        distributions.crosstabs,
        distributions.value_histograms,
        distributions.activity_trends,
    ),
    "Anomalies": (
        anomalies.anomaly_report,
        anomalies.duplicate_keys,
        anomalies.invalid_emails,
        anomalies.invalid_values,
        anomalies.malformed_events,
        anomalies.low_stock,
        anomalies.orphan_rows,
        anomalies.delivery_before_shipment,
        anomalies.shipment_before_order,
        anomalies.event_before_order,
        anomalies.orders_without_shipments,
        anomalies.orders_without_events,
        anomalies.delivered_without_delivery,
        anomalies.cancelled_but_shipped,
    ),
    "Staging": (
        checks.staging_load,
        staging.stg_customers,
        staging.stg_orders,
        staging.stg_products,
        staging.stg_shipments,
        staging.stg_inventory,
        staging.stg_events,
        staging.stg_order_items,
        staging.order_item_sequence,
        checks.shipment_dq_summary,
        checks.order_items_summary,
        checks.quarantine_rejects,
        checks.reject_summary,
        checks.staged_width_check,
    ),
    "Star schema": (
        star.full_load,
        dimensions.dim_customer,
        dimensions.dim_date,
        dimensions.dim_product,
        dimensions.dim_warehouse,
        facts.best_shipment,
        facts.last_event,
        star.fact_order,
        reconciliation.inventory_reconciliation,
        star.star_constraint_check,
    ),
    "Incremental loads": (
        staged.incremental_staging_merge,
        curated.incremental_star_refresh,
        staged.merge_stg_orders,
        staged.strict_order_merge,
        staged.merge_stg_shipments,
        staged.merge_stg_inventory,
        staged.merge_stg_events,
        curated.merge_dim_customer,
        curated.merge_dim_product,
        curated.merge_dim_warehouse,
        curated.refreshed_reconciliation,
        repair.late_customer_repair,
        tracking.changed_orders,
        tracking.changed_products,
        feeds.net_order_changes,
        feeds.customer_snapshot_diff,
        feeds.stale_staged_orders,
    ),
    "Streams, run to the end of the logs": (
        layers.stream_raw_to_stg,
        layers.stream_stg_to_curated,
        summaries.stream_latest_event,
        summaries.stream_low_stock,
        monitors.stream_change_quality,
        monitors.stream_shipment_before_order,
    ),
    "Access and environments": (
        access.masked_customers,
        access.role_layer_access,
        environments.promote_environments,
        environments.environment_role_access,
        export.export_curated,
    ),
    "Reports": (
        sales.monthly_order_trend,
        sales.revenue_by_channel_payment,
        sales.top_customers,
        sales.segment_sales,
        sales.product_performance,
        customers.top_cities_and_domains,
        customers.duplicate_customer_groups,
        stock.top_stocked_products,
        stock.price_extremes,
        stock.category_price_stats,
        stock.warehouse_stock_position,
        stock.inventory_coverage,
        stock.inventory_turnover,
        fulfillment.delivery_lead_times,
        fulfillment.warehouse_fulfillment,
        fulfillment.on_time_fulfillment,
        fulfillment.promise_keeping,
        fulfillment.order_lifecycle_summary,
    ),
    "Planning": (
        forecast.demand_forecast,
        forecast.forecast_accuracy,
        replenishment.order_quantity_recommendation,
        replenishment.inventory_optimization,
        purchasing.purchase_plan,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}

# Streaming jobs that can process the change logs continuously on a schedule.
STREAMS: dict[str, Callable[..., ChangeJob]] = {
    "staged": staged.staging_job,
    "curated": layers.curated_job,
    "orders": layers.order_merge_job,
    "latest_events": summaries.LATEST_EVENTS.job,
    "low_stock": summaries.LOW_STOCK.job,
    "change_quality": monitors.change_quality_job,
    "early_shipments": monitors.early_shipment_job,
}
