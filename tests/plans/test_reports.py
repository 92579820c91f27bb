"""Tests for the reports. All email addresses are synthetic."""

from datetime import date

from tallymart.plans.reports.customers import duplicate_customer_groups
from tallymart.plans.reports.fulfillment import on_time_fulfillment, promise_keeping
from tallymart.plans.reports.sales import monthly_order_trend, top_customers
from tests.support.compare import collect_sorted
from tests.support.rows import make_customer, make_order, make_shipment, write_landing


def test_duplicate_customers_are_matched_across_extracts_on_valid_emails_only(
    spark, inbox
):
    first_extract = [
        make_customer("C3", email="one@example.org"),
        make_customer("C2", email=" ONE@example.org"),
        make_customer("C10", email="two@example.org"),
        make_customer("C4", email="none"),
        make_customer("C5", email="none"),
        make_customer(None, email="three@example.org"),
    ]
    next_extract = [
        make_customer("C2", email="Two@Example.org"),
        make_customer("C6", email="three@example.org"),
    ]
    source = write_landing(
        inbox, raw_customers=first_extract, raw_customers_next=next_extract
    )
    groups_df = duplicate_customer_groups(spark, source)
    assert collect_sorted(groups_df) == [
        ("C10", "C10", 3),
        ("C2", "C10", 3),
        ("C3", "C10", 3),
    ]


def test_top_customers_breaks_ties_by_id_with_nulls_last(spark, inbox):
    orders = [
        make_order("O1", None, customer_id=customer_id)
        for customer_id in (None, "C2", "C1", "C9", "C9")
    ]
    ranking_df = top_customers(spark, write_landing(inbox, raw_orders=orders), count=3)
    assert collect_sorted(ranking_df) == [
        (1, "C9", 2, None),
        (2, "C1", 1, None),
        (3, "C2", 1, None),
    ]


def test_monthly_trend_distinguishes_null_channel_from_rollup_total(spark, inbox):
    orders = [
        make_order("O1", "10.00", channel=None),
        make_order("O2", "30.00"),
        make_order("O3", None),
    ]
    march = date(2025, 3, 1)
    assert collect_sorted(
        monthly_order_trend(spark, write_landing(inbox, raw_orders=orders))
    ) == [
        (march, False, None, 1, 10, 10),
        (march, False, "WEB", 2, 30, 30),
        (march, True, None, 3, 40, 20),
    ]


def test_delivery_on_last_promised_day_is_on_time(spark, inbox):
    orders = [
        make_order(order_id) for order_id in ("in time", "late", "lost", "unshipped")
    ]
    source = write_landing(
        inbox,
        raw_orders=[*orders, make_order("cancelled", order_status="CANCELLED")],
        raw_shipments=[
            make_shipment("S1", "in time", delivery_date="3/4/2025"),
            make_shipment("S2", "late", delivery_date="3/5/2025"),
            make_shipment(
                "S3", "lost", delivery_date="3/3/2025", shipment_status="LOST"
            ),
        ],
    )
    week_start = date(2025, 2, 24)
    rates_df = on_time_fulfillment(
        spark, source, promised_days=3, as_of=date(2025, 3, 5)
    )
    assert collect_sorted(rates_df) == [(week_start, "WEB", 4, 1, 1, 2, 0, 0.25)]


def test_on_time_rate_excludes_orders_not_due_by_last_trading_day(spark, inbox):
    orders = [
        make_order("due", order_date="3/3/2025"),
        make_order("nearly", order_date="3/4/2025"),
    ]
    orders += [make_order(f"O{number}", order_date="3/10/2025") for number in range(30)]
    shipment = make_shipment("S1", "due", shipment_date="3/4/2025")
    outlier_order = make_order("stray", order_date="3/1/2100")
    source = write_landing(
        inbox, raw_orders=[*orders, outlier_order], raw_shipments=[shipment]
    )
    assert collect_sorted(on_time_fulfillment(spark, source)) == [
        (date(2025, 3, 3), "WEB", 2, 1, 0, 0, 1, 1.0),
        (date(2025, 3, 10), "WEB", 30, 0, 0, 0, 30, None),
        (date(2100, 3, 1), "WEB", 1, 0, 0, 0, 1, None),
    ]


def test_order_is_measured_against_earliest_valid_promised_date(spark, inbox):
    promised_dates = {
        "kept": ["3/5/2025", "2/1/2025", "soon"],
        "postponed": ["3/9/2025", "3/4/2025"],
        "open": ["1/1/2099"],
        "unpromised": [None],
    }
    promises = [
        {"order_id": order_id, "promised_date": day}
        for order_id in promised_dates
        for day in promised_dates[order_id]
    ]
    source = write_landing(
        inbox,
        raw_orders=[make_order(order_id) for order_id in promised_dates],
        raw_shipments=[
            make_shipment(order_id, order_id) for order_id in promised_dates
        ],
        order_promises=promises * 2,
    )
    rates_df = promise_keeping(spark, source, as_of=date(2025, 3, 31))
    assert collect_sorted(rates_df) == [(date(2025, 2, 24), "W1", 3, 1, 1, 0, 1, 0.5)]
