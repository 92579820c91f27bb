from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal

from tallymart.plans.staging.checks import quarantine_rejects, staging_load
from tallymart.plans.staging.load import (
    stg_events,
    stg_order_items,
    stg_orders,
    stg_shipments,
)
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    assert_tables_match_definitions,
    collect_sorted,
    read_stored_table,
)
from tests.support.rows import (
    make_event,
    make_order,
    make_product,
    make_shipment,
    make_inventory,
    write_landing,
)


def test_orders_are_cleaned_and_dropped_only_for_invalid_date_amount_or_status(
    spark, inbox
):
    padded_order = make_order(
        "O1", order_date="1/5/2025", order_status=" placed ", channel="web\t"
    )
    orders = [
        padded_order,
        padded_order,
        make_order(None, customer_id=None, payment_method=None),
        make_order("bad date", order_date="2/30/2025"),
        make_order("free", "0.00"),
        make_order("no amount", None),
        make_order("in progress", order_status="PROCESSING"),
    ]
    cleaned_row = ("O1", "C1", date(2025, 1, 5), "PLACED", 100, "CARD", "WEB\t")
    assert collect_sorted(
        stg_orders(spark, write_landing(inbox, raw_orders=orders))
    ) == [
        (None, None, date(2025, 3, 1), "PLACED", 100, None, "WEB"),
        cleaned_row,
        cleaned_row,
    ]


def test_shipments_get_first_matching_rejection_reason_and_none_are_dropped(
    spark, inbox
):
    orders = [
        make_order("O1", order_date="3/2/2025"),
        make_order("O2", order_date="3/1/2025"),
        make_order("O2", order_date="3/3/2025"),
        make_order("dropped", "0.00", order_date="3/9/2025"),
        make_order(None, order_date="3/9/2025"),
    ]
    shipments = [
        make_shipment("S1 same day", "O1", delivery_date="3/2/2025"),
        make_shipment("S2 before one of two order rows", "O2"),
        make_shipment("S3 also delivered early", "O2", delivery_date="3/1/2025"),
        make_shipment("S4 under way", "O2", delivery_date=None),
        make_shipment("S5 order not staged", "dropped"),
        make_shipment("S6 no order", None),
    ]
    staged_df = stg_shipments(
        spark, write_landing(inbox, raw_orders=orders, raw_shipments=shipments)
    )
    assert [
        row[1:]
        for row in collect_sorted(
            staged_df, "shipment_id", "is_valid", "rejection_reason"
        )
    ] == [
        (True, None),
        (False, "SHIPMENT_BEFORE_ORDER"),
        (False, "DELIVERY_BEFORE_SHIPMENT"),
        (False, "UNPARSEABLE_DATE"),
        (True, None),
        (True, None),
    ]


def test_events_require_both_ids_a_timestamp_and_a_valid_status(spark, inbox):
    events = [
        make_event(7, " O1", event_type=None, event_status=" failed"),
        make_event(None, "O1"),
        make_event("E2", None),
        make_event("E3", "O1", event_timestamp="2025-03-01"),
        make_event("E4", "O1", event_status="PENDING"),
        {"raw": make_event("E5", "O1")["raw"].removesuffix("}")},
    ]
    staged_df = stg_events(spark, write_landing(inbox, raw_events_json=events))
    assert collect_sorted(staged_df) == [
        ("7", " O1", None, datetime(2025, 3, 1, 10), "FAILED")
    ]


def test_line_totals_sum_to_order_total_within_rounding(spark, inbox):
    orders = [make_order(f"O{number}", "100.01") for number in range(60)]
    products = [
        make_product(f"P{number}", f"{number * 7 + 1}.33") for number in range(9)
    ]
    order_items_df = stg_order_items(
        spark, write_landing(inbox, raw_orders=orders, raw_products=products)
    )

    line_totals_by_order = defaultdict(list)
    for order_id, line_total in collect_sorted(
        order_items_df, "order_id", "line_total"
    ):
        line_totals_by_order[order_id].append(line_total)
    assert Counter(map(len, line_totals_by_order.values())).keys() == {1, 2, 3}
    for line_totals in line_totals_by_order.values():
        assert line_totals == [None] or abs(
            sum(line_totals) - Decimal("100.01")
        ) <= Decimal("0.01")


def test_staging_load_overwrites_existing_tables(spark, sample, messy, target):
    staging_load(spark, sample, target)
    staging_load(spark, messy, target)
    table_names = [table.name for table in t.STAGED_TABLES]
    table_names += ["shipment_dq_summary", "order_items_summary"]
    assert_tables_match_definitions(
        Warehouse(spark, target), messy, {name: name for name in table_names}
    )


def test_quarantine_preserves_raw_values_of_rejected_rows(spark, inbox, target):
    rejected_order = make_order(
        "O2", "-1.00", order_date="3/1/2025", order_status=" unheard of "
    )
    source = write_landing(
        inbox,
        raw_orders=[make_order("O1"), rejected_order, rejected_order],
        raw_inventory=[make_inventory("I1", "P1")],
        raw_events_json=[{"raw": "made-up text that is no JSON"}],
    )
    first_run_df = quarantine_rejects(spark, source, target)

    warehouse = Warehouse(spark, target)
    expected_row = (*rejected_order.values(), "INVALID_AMOUNT")
    assert (
        collect_sorted(read_stored_table(warehouse, "reject_orders"))
        == [expected_row] * 2
    )
    assert collect_sorted(read_stored_table(warehouse, "reject_events")) == [
        ("made-up text that is no JSON", "MISSING_EVENT_ID")
    ]
    assert dict(collect_sorted(read_stored_table(warehouse, "reject_counts"))) == {
        "reject_orders": 2,
        "reject_inventory": 0,
        "reject_events": 1,
    }
    assert_same_rows(quarantine_rejects(spark, source, target), first_run_df)
