import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tallymart.plans.incremental.staged import staging_job
from tallymart.plans.incremental.tracking import merge_and_track
from tallymart.plans.star.dimensions import PRODUCT, WAREHOUSE
from tallymart.plans.star.facts import read_facts_with_natural_keys
from tallymart.plans.star.reconciliation import build_reconciliation_view
from tallymart.sources import tables as t
from tallymart.streaming.layers import curated_job
from tests.support.compare import (
    MERGED_TABLES,
    PENDING_TABLES,
    assert_same_rows,
    assert_tables_match_definitions,
    to_multiset,
    run_sql_definition,
)
from tests.support.rows import (
    make_customer,
    append_to_landing,
    make_event,
    insert,
    make_order,
    make_product,
    make_shipment,
    make_inventory,
    write_landing,
)
from tests.support.spark import NO_BROADCASTS, NO_COALESCING, setting
from tests.support.work import recorded_work


def test_incremental_star_schema_matches_full_rebuild_after_failed_batch(
    spark, trickle, target
):
    source = trickle.source

    trickle.deliver_next()
    curated_job(spark, source, target).run_pending()

    trickle.deliver_next()
    job = curated_job(spark, source, target)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        replace(job, steps=[merge_and_track, lambda *_: 1 / 0]).run_pending()

    trickle.deliver_next()
    warehouse = curated_job(spark, source, target).run_pending()

    rebuilt_facts = run_sql_definition("rebuilt_facts", source)
    assert_tables_match_definitions(warehouse, source, MERGED_TABLES)
    assert_same_rows(read_facts_with_natural_keys(warehouse), rebuilt_facts)
    order_items_df = warehouse.read(t.STG_ORDER_ITEMS)
    assert_same_rows(order_items_df, rebuilt_facts.select(order_items_df.columns))
    assert_same_rows(
        build_reconciliation_view(warehouse),
        run_sql_definition("refreshed_reconciliation", source),
    )
    assert_same_rows(
        warehouse.read(t.DIM_PRODUCT).drop(PRODUCT.key), PRODUCT.members(warehouse)
    )
    dim_warehouse_rows = to_multiset(
        warehouse.read(t.DIM_WAREHOUSE).drop(WAREHOUSE.key)
    )
    assert to_multiset(WAREHOUSE.members(warehouse)) <= dim_warehouse_rows
    assert set(dim_warehouse_rows.values()) == {1}
    assert warehouse.read(t.PENDING_ORDERS).isEmpty()


def test_pending_orders_and_products_accumulate_until_star_schema_refresh(
    spark, trickle, target
):
    for _ in range(trickle.deliveries):
        trickle.deliver_next()
        warehouse = staging_job(spark, trickle.source, target).run_pending()

    assert_tables_match_definitions(
        warehouse, trickle.source, MERGED_TABLES | PENDING_TABLES
    )


def test_batch_with_narrow_key_range_uses_one_pruned_scan_per_table(
    spark, inbox, target
):
    num_rows = 40_000
    ids = [
        f"{number:06d}" for number in random.Random(1).sample(range(num_rows), num_rows)
    ]
    source = write_landing(
        inbox,
        raw_customers=[make_customer(key) for key in ids],
        raw_products=[make_product(key) for key in ids[:100]],
        raw_orders=[make_order(key, customer_id=key) for key in ids],
        raw_shipments=[make_shipment(key, key) for key in ids],
        raw_inventory=[make_inventory(key, key) for key in ids],
        raw_events_json=[make_event(key, key) for key in ids],
    )
    with setting(spark, NO_BROADCASTS | NO_COALESCING):
        job = curated_job(spark, source, target)
    changes = list(enumerate(sorted(ids)[20_500:20_505]))
    append_to_landing(
        source,
        order_changes=[
            insert(change_id, make_order(key, "5.00", customer_id=key))
            for change_id, key in changes
        ],
        shipment_changes=[
            insert(change_id, make_shipment(key, "020510"))
            for change_id, key in changes
        ],
        inventory_changes=[
            insert(change_id, make_inventory(key, key, 1)) for change_id, key in changes
        ],
        event_changes=[
            insert(change_id, make_event(key, "020510")) for change_id, key in changes
        ],
    )
    with recorded_work(spark) as metrics:
        warehouse = job.run_pending()

    large_tables = [
        t.STG_ORDERS,
        t.STG_SHIPMENTS,
        t.STG_INVENTORY,
        t.STG_EVENTS,
        t.DIM_CUSTOMER,
    ]
    assert all(len(warehouse.read(table).inputFiles()) >= 8 for table in large_tables)
    assert [metrics.scans[table.name] for table in large_tables] == [1] * len(
        large_tables
    )
    assert (metrics.scans["dim_product"], metrics.scans["fact_order"]) == (1, 0)
    assert max(metrics.rows_of.values()) <= num_rows / 20
    updated_facts_df = warehouse.read(t.FACT_ORDER).filter("order_total = 5")
    assert to_multiset(
        updated_facts_df, "shipment_status", "latest_event_type"
    ).keys() == {(None, None)}
