from tallymart.plans.incremental.curated import (
    incremental_star_refresh,
    merge_dim_customer,
    merge_dim_product,
)
from tallymart.plans.incremental.feeds import stale_staged_orders
from tallymart.plans.incremental.repair import (
    late_customer_repair,
    repair_customer_keys,
)
from tallymart.plans.incremental.staged import (
    incremental_staging_merge,
    merge_stg_orders,
    merge_stg_shipments,
    strict_order_merge,
)
from tallymart.plans.incremental.tracking import changed_orders, changed_products
from tallymart.plans.staging.entities import ORDERS
from tallymart.plans.staging.load import stg_customers, stg_orders
from tallymart.plans.star.load import ensure_loaded, fact_order
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse
from tests.support.compare import (
    MERGED_TABLES,
    PENDING_TABLES,
    assert_same_rows,
    assert_tables_match_definitions,
    to_multiset,
    collect_sorted,
)
from tests.support.rows import (
    make_customer,
    delete,
    append_to_landing,
    make_event,
    insert,
    make_order,
    make_product,
    make_shipment,
    make_inventory,
    update,
    write_landing,
)
from tests.support.spark import get_physical_plan
from tests.support.work import recorded_work


def collect_amounts(orders_df) -> list[tuple]:
    return collect_sorted(orders_df, "order_id", "total_amount")


def test_out_of_order_changes_do_not_overwrite_newer_rows_or_undo_deletes(
    spark, inbox, target
):
    source = write_landing(
        inbox,
        raw_orders=[
            make_order("changed"),
            make_order("changed", "5.00"),
            make_order("deleted"),
            make_order(None),
        ],
        order_changes=[
            insert(20, make_order("changed", "20.00")),
            delete(21, make_order("deleted")),
        ],
    )
    assert collect_amounts(merge_stg_orders(spark, source, target)) == [
        (None, 100),
        ("changed", 20),
    ]

    late_changes = [
        insert(10, make_order("changed")),
        insert(11, make_order("deleted")),
        insert(12, make_order("new")),
    ]
    late_source = write_landing(inbox / "later", order_changes=late_changes)
    merged_df = merge_stg_orders(spark, late_source, target)
    assert collect_amounts(merged_df) == [(None, 100), ("changed", 20), ("new", 100)]


def test_invalid_changes_leave_stale_orders_unless_merge_is_strict(spark, inbox):
    change_log = [
        *update(1, make_order("refunded"), make_order("refunded", "0.00")),
        delete(3, make_order("withdrawn", order_status="VOID")),
        *update(4, make_order("repaired"), make_order("repaired", None)),
        *update(6, make_order("repaired", None), make_order("repaired", "7.00")),
    ]
    orders = [make_order("refunded"), make_order("withdrawn"), make_order("repaired")]
    source = write_landing(inbox, raw_orders=orders, order_changes=change_log)

    merged_df = merge_stg_orders(spark, source)
    assert collect_amounts(merged_df) == [
        ("refunded", 100),
        ("repaired", 7),
        ("withdrawn", 100),
    ]
    assert collect_sorted(stale_staged_orders(spark, source)) == [
        ("refunded", "INVALID_UPDATE", 2, 1, 100),
        ("withdrawn", "MISSED_DELETE", 3, 1, 100),
    ]
    assert collect_amounts(strict_order_merge(spark, source)) == [("repaired", 7)]


def test_merge_reapplies_all_changes_after_full_reload(spark, inbox, target):
    source = write_landing(
        inbox,
        raw_orders=[make_order("O1")],
        order_changes=[delete(1, make_order("O1"))],
    )
    merge_stg_orders(spark, source, target)
    assert collect_amounts(stg_orders(spark, source, target)) == [("O1", 100)]
    assert collect_amounts(merge_stg_orders(spark, source, target)) == []


def test_order_changes_revalidate_unchanged_shipments(spark, inbox):
    later_date = {"order_date": "3/4/2025"}
    source = write_landing(
        inbox,
        raw_orders=[
            make_order("redated"),
            make_order("deleted", **later_date),
            make_order("same"),
        ],
        raw_shipments=[
            *[make_shipment(None, "redated")] * 2,
            make_shipment(None, "same"),
            make_shipment("S1", "deleted"),
            make_shipment("S1", "late"),
            make_shipment("S1", "same"),
        ],
        order_changes=[
            *update(1, make_order("redated"), make_order("redated", **later_date)),
            delete(3, make_order("deleted", **later_date)),
            insert(4, make_order("late", **later_date)),
        ],
    )
    assert collect_sorted(
        merge_stg_shipments(spark, source), "shipment_id", "order_id", "is_valid"
    ) == [
        (None, "redated", False),
        (None, "redated", False),
        (None, "same", True),
        ("S1", "deleted", True),
        ("S1", "late", False),
        ("S1", "same", True),
    ]


def test_shipments_loaded_after_merge_are_validated_against_merged_orders(
    spark, inbox, target
):
    change_log = [insert(1, make_order("O1", order_date="3/4/2025"))]
    source = write_landing(
        inbox, raw_shipments=[make_shipment("S1", "O1")], order_changes=change_log
    )
    merge_stg_orders(spark, source, target)
    assert collect_sorted(merge_stg_shipments(spark, source, target), "is_valid") == [
        (False,)
    ]


def test_incremental_staging_merge_is_idempotent(spark, messy, target):
    incremental_staging_merge(spark, messy, target)
    report = incremental_staging_merge(spark, messy, target)

    for _, count_before, *change_counts, count_after in collect_sorted(report):
        assert (count_before, change_counts) == (count_after, [0, 0, 0])
    assert_tables_match_definitions(
        Warehouse(spark, target), messy, MERGED_TABLES | PENDING_TABLES
    )


def test_change_tracking_reports_only_current_source_and_preserves_pending_orders(
    spark, inbox, target
):
    def write_change_logs(name: str) -> str:
        return write_landing(
            inbox / name,
            order_changes=[insert(1, make_order(name))],
            inventory_changes=[insert(1, make_inventory("I1", name, 7))],
        )

    first_source = write_change_logs("A")
    second_source = write_change_logs("B")
    incremental_staging_merge(spark, first_source, target)
    changed_orders(spark, first_source, target)
    changed_products(spark, first_source, target)

    assert collect_sorted(changed_orders(spark, second_source, target)) == [
        ("B", True, False, False)
    ]
    assert collect_sorted(changed_products(spark, second_source, target)) == [
        ("B", 0, 7)
    ]
    warehouse = Warehouse(spark, target)
    assert collect_sorted(warehouse.read(t.CHANGED_ORDERS), "order_id") == [("B",)]
    assert collect_sorted(warehouse.read(t.PENDING_ORDERS), "order_id") == [("A",)]


def test_late_customer_repair_matches_full_rebuild_and_is_idempotent(
    spark, inbox, target
):
    customer_ids = ("both", "old", "new", "neither", None)
    source = write_landing(
        inbox,
        raw_customers=[make_customer("both", city="Before"), make_customer("old")],
        raw_customers_next=[make_customer("both", city="After"), make_customer("new")],
        raw_products=[make_product("P1")],
        raw_orders=[
            make_order(f"by {customer_id}", customer_id=customer_id)
            for customer_id in customer_ids
        ],
    )
    facts_df = late_customer_repair(spark, source, target)
    assert to_multiset(facts_df, "order_id", "customer_id", "is_repaired").keys() == {
        ("by both", "both", False),
        ("by old", "old", True),
        ("by new", "new", False),
        ("by neither", None, False),
        ("by None", None, False),
    }
    repaired_warehouse = Warehouse(spark, target)
    assert ("both", "After") in to_multiset(
        repaired_warehouse.read(t.DIM_CUSTOMER), "customer_id", "city"
    )
    with Warehouse(spark, target) as rerun_warehouse:
        repair_customer_keys(rerun_warehouse)
    assert rerun_warehouse.version == repaired_warehouse.version

    fact_order(spark, source, target)
    assert_same_rows(
        Warehouse(spark, target).read(t.FACT_ORDER),
        repaired_warehouse.read(t.FACT_ORDER),
    )


def test_ledger_compaction_keeps_one_row_per_key_and_retains_tombstones(
    spark, inbox, target
):
    source = write_landing(
        inbox, order_changes=[insert(5, make_order("O1")), insert(6, make_order("O2"))]
    )
    merge_stg_orders(spark, source, target)
    append_to_landing(
        source,
        order_changes=[
            delete(8, make_order("O1")),
            insert(9, make_order("O2", "9.00")),
        ],
    )
    merge_stg_orders(spark, source, target)
    with Warehouse(spark, target) as warehouse:
        warehouse.compact(ORDERS.ledger)
    entries = collect_sorted(
        warehouse.read_versions(ORDERS.ledger), "order_id", "change_id", "change_type"
    )
    assert entries == [("O1", 8, "DELETE"), ("O2", 9, "INSERT")]

    late_source = write_landing(
        inbox / "late", order_changes=[insert(7, make_order("O1"))]
    )
    assert collect_amounts(merge_stg_orders(spark, late_source, target)) == [("O2", 9)]


def test_dim_customer_upsert_is_idempotent(spark, messy, target):
    first_df, second_df = (merge_dim_customer(spark, messy, target) for _ in range(2))
    assert to_multiset(second_df, "merge_action").keys() == {("UNCHANGED",)}
    assert_same_rows(
        *(df.drop("previous_key", "merge_action") for df in (first_df, second_df))
    )


def test_inventory_changes_preserve_product_attributes_from_newer_extract(
    spark, inbox, target
):
    next_extract = [make_product("P1", "12.00"), make_product("P2", "5.00")]
    source = write_landing(
        inbox,
        raw_products=[make_product("P1", "10.00")],
        raw_products_next=next_extract,
    )
    ensure_loaded(spark, source, target)
    merge_dim_product(spark, source, target)

    inventory_changes = [
        insert(1, make_inventory("I1", "P1", 7)),
        insert(2, make_inventory("I2", "P2", 8)),
    ]
    append_to_landing(source, inventory_changes=inventory_changes)
    incremental_star_refresh(spark, source, target)

    products_df = Warehouse(spark, target).read(t.DIM_PRODUCT)
    assert collect_sorted(
        products_df, "product_id", "price", "total_stock_quantity"
    ) == [
        ("P1", 12, 7),
        ("P2", 5, 8),
    ]


def test_refresh_picks_up_reloaded_orders_missing_from_change_logs(
    spark, inbox, target
):
    shipments = [make_shipment("S1", "O1")]
    source = write_landing(
        inbox, raw_products=[make_product("P1")], raw_shipments=shipments
    )
    ensure_loaded(spark, source, target)
    append_to_landing(source, raw_orders=[make_order("O1", order_date="3/4/2025")])
    stg_orders(spark, source, target)

    facts_df = incremental_star_refresh(spark, source, target)
    assert to_multiset(facts_df, "order_id", "shipment_dq_reason").keys() == {
        ("O1", "SHIPMENT_BEFORE_ORDER")
    }


def test_refresh_rebuilds_only_changed_orders_and_preserves_surrogate_keys(
    spark, inbox, target
):
    source = write_landing(
        inbox,
        raw_customers=[make_customer("C1")],
        raw_products=[make_product("P1")],
        raw_inventory=[make_inventory("I1", "P1", 20)],
        raw_orders=[
            make_order(order_id) for order_id in ("same", "deleted", "loses", "gains")
        ],
        raw_shipments=[make_shipment("S1", "loses"), make_shipment("S2", "same")],
        raw_events_json=[make_event("E1", "loses")],
        order_changes=[
            delete(1, make_order("deleted")),
            insert(2, make_order("new", customer_id="C2")),
        ],
        shipment_changes=[insert(1, make_shipment("S1", "gains", warehouse_id="W7"))],
        event_changes=[insert(1, make_event("E1", "gains"))],
        inventory_changes=[insert(1, make_inventory("I1", "P1", 3))],
    )
    before = ensure_loaded(spark, source, target)
    append_to_landing(source, raw_customers=[make_customer("C2")])
    stg_customers(spark, source, target)

    facts_df = incremental_star_refresh(spark, source, target)

    columns = (
        "order_id",
        "customer_id",
        "warehouse_id",
        "latest_event_type",
        "is_rebuilt",
    )
    assert to_multiset(facts_df, *columns).keys() == {
        ("same", "C1", "W1", None, False),
        ("loses", "C1", None, None, True),
        ("gains", "C1", "W7", "PAYMENT", True),
        ("new", "C2", None, None, True),
    }
    after = Warehouse(spark, target)
    assert collect_sorted(
        after.read(t.DIM_PRODUCT), "total_stock_quantity", "is_low_stock"
    ) == [(3, True)]
    for table in (t.DIM_CUSTOMER, t.DIM_PRODUCT, t.DIM_WAREHOUSE):
        key_columns = (table.first_column, *table.key)
        assert to_multiset(before.read(table), *key_columns) <= to_multiset(
            after.read(table), *key_columns
        )
    old_facts_df = before.read(t.FACT_ORDER)
    new_facts_df = after.read(t.FACT_ORDER)
    assert set(old_facts_df.inputFiles()) < set(new_facts_df.inputFiles())
    assert_same_rows(
        new_facts_df.filter("order_id = 'same'"),
        old_facts_df.filter("order_id = 'same'"),
    )

    rerun_df = incremental_star_refresh(spark, source, target)
    assert_same_rows(rerun_df.drop("is_rebuilt"), facts_df.drop("is_rebuilt"))
    assert Warehouse(spark, target).version == after.version


def test_refresh_scans_staged_orders_only_once(spark, inbox, target):
    source = write_landing(
        inbox,
        raw_products=[make_product("P1")],
        raw_orders=[make_order("O1")],
        raw_shipments=[make_shipment("S1", "O1")],
        order_changes=[insert(1, make_order("O1", "5.00"))],
    )
    ensure_loaded(spark, source, target)
    with recorded_work(spark) as metrics:
        facts_df = incremental_star_refresh(spark, source, target)
    assert metrics.scans["stg_orders"] == 1
    assert to_multiset(facts_df, "order_total", "is_rebuilt").keys() == {(5, True)}


def test_repaired_facts_are_read_without_a_join(spark, inbox):
    source = write_landing(
        inbox,
        raw_customers=[make_customer("late")],
        raw_customers_next=[make_customer("known")],
        raw_products=[make_product("P1")],
        raw_orders=[
            make_order(str(customer_id), customer_id=customer_id)
            for customer_id in ("late", "known", "lost", None)
        ],
    )
    facts_df = late_customer_repair(spark, source)
    assert "Join" not in get_physical_plan(facts_df)
    assert set(to_multiset(facts_df, "order_item_id").values()) == {1}
    assert to_multiset(facts_df, "order_id", "customer_id", "is_repaired").keys() == {
        ("late", "late", True),
        ("known", "known", False),
        ("lost", None, False),
        ("None", None, False),
    }
