import json
import re
from bisect import bisect_left, bisect_right

import pytest

from tallymart.plans.quality.anomalies import (
    CHECKS,
    anomaly_report,
    duplicate_keys,
    invalid_values,
    low_stock,
    orphan_rows,
)
from tallymart.plans.quality.audit import landing_audit
from tallymart.plans.quality.distributions import value_histograms
from tallymart.plans.quality.profiles import (
    approx_distinct_profile,
    approx_quantiles,
    source_profile,
)
from tallymart.sources import tables as t
from tallymart.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_tables_match_definitions,
    to_multiset,
    run_sql_definition,
    collect_sorted,
    run_sql,
    read_stored_table,
)
from tests.support.rows import make_customer, make_order, make_inventory, write_landing
from tests.support.work import recorded_work

MEASURED_VALUES_SQL = """
SELECT * FROM numeric_values
UNION ALL
SELECT 'delivery_days', (delivery_date - shipment_date)::INTEGER FROM dated_shipments
"""


@pytest.fixture(params=["large", "messy", "empty"])
def source(request, data_dir) -> str:
    """Return a landing path; approximations only differ from exact values on the large one."""
    if request.param == "large":
        return str(data_dir / "sf0.1")
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, source):
    estimates = collect_sorted(approx_distinct_profile(spark, source))
    pairs = zip(
        estimates,
        collect_sorted(run_sql_definition("source_profile", source)),
        strict=True,
    )
    for (*column, non_null_count, estimate), (
        *expected_column,
        row_count,
        null_count,
        exact,
    ) in pairs:
        assert (column, non_null_count) == (expected_column, row_count - null_count)
        assert estimate == pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_approx_quartiles_are_observed_values_within_rank_error_bound(spark, source):
    measured_values = collect_sorted(run_sql(MEASURED_VALUES_SQL, source).drop_null())
    estimates = collect_sorted(approx_quantiles(spark, source))
    assert [percentile for _, percentile, *_ in estimates] == [25, 50, 75] * 5
    for measure, percentile, count, estimate in estimates:
        values = [value for name, value in measured_values if name == measure]
        assert count == len(values)
        if not values:
            assert estimate is None
            continue
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 1 + count / 1000
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_audit_and_profile_write_sample_rows_for_every_table(spark, sample, target):
    landing_audit(spark, sample, target)
    source_profile(spark, sample, target)

    warehouse = Warehouse(spark, target)
    expected_columns = [(table.name, list(table.columns)) for table in t.RAW_TABLES]
    for report, sample_size in {"landing_samples": 5, "source_samples": 10}.items():
        actual_columns = [
            (name, list(json.loads(row)))
            for name, row in collect_sorted(read_stored_table(warehouse, report))
        ]
        assert actual_columns == sorted(expected_columns * sample_size)
    invalid_rows = [
        json.loads(row)
        for _, row in collect_sorted(
            read_stored_table(warehouse, "invalid_shipment_samples")
        )
    ]
    assert [row["delivery_date"] < row["shipment_date"] for row in invalid_rows] == [
        True
    ] * 5


def test_anomaly_report_writes_results_of_each_check(spark, messy, target):
    anomaly_report(spark, messy, target)
    checks = {name: name for name in CHECKS if name != "duplicate_order_groups"}
    assert_tables_match_definitions(Warehouse(spark, target), messy, checks)


def test_invalid_and_orphan_rows_are_written_with_all_columns(spark, inbox, target):
    invalid_order = make_order("O1", "-1.00", order_status=" lost ")
    source = write_landing(inbox, raw_orders=[invalid_order])
    invalid_values(spark, source, target)
    orphan_rows(spark, source, target)
    for report in ("invalid_amount", "invalid_status", "raw_orders_orphans"):
        assert collect_sorted(read_stored_table(Warehouse(spark, target), report)) == [
            tuple(invalid_order.values())
        ]


def test_null_ids_count_as_duplicates_but_null_emails_do_not(spark, inbox):
    customers = [make_customer(None, email=None), make_customer("C1", email="")] * 2
    assert collect_sorted(
        duplicate_keys(spark, write_landing(inbox, raw_customers=customers))
    ) == [
        ("raw_customers", "customer_id", None, 2),
        ("raw_customers", "customer_id", "C1", 2),
        ("raw_customers", "email", "", 2),
    ]


def test_low_stock_is_sorted_by_quantity_ascending(spark, messy):
    rows = low_stock(spark, messy).toArrow().to_pylist()
    levels = [(row["stock_quantity"], row["reorder_level"]) for row in rows]
    assert len(set(levels)) > 5
    assert levels == sorted(levels)


def test_half_open_buckets_put_only_high_values_in_last_bucket(spark, inbox):
    orders = [
        make_order("O1", amount)
        for amount in ("99.99", "499.50", "4999.99", "5000.00", None)
    ]
    source = write_landing(
        inbox, raw_orders=orders, raw_inventory=[make_inventory("I1", "P1", -1)]
    )
    assert collect_sorted(value_histograms(spark, source)) == [
        ("stock_quantity", "500+", 1),
        ("total_amount", "5000+", 4),
        ("total_amount", "Under 100", 1),
    ]
    amount_buckets = (None, "Under 100", "100-499", "1000-4999", "5000+")
    assert to_multiset(value_histograms(spark, source, half_open=True)).keys() == {
        ("stock_quantity", None, 1),
        *(("total_amount", bucket, 1) for bucket in amount_buckets),
    }


def test_duplicate_check_scales_shuffle_partitions_with_input_size(
    spark, inbox, monkeypatch
):
    def count_shuffle_partitions(num_orders: int) -> int:
        orders = [make_order(f"O{number}") for number in (0, *range(num_orders))]
        source = write_landing(inbox / str(num_orders), raw_orders=orders)
        with recorded_work(spark) as metrics:
            assert collect_sorted(duplicate_keys(spark, source)) == [
                ("raw_orders", "order_id", "O0", 2)
            ]
        return max(
            map(
                int,
                re.findall(r"hashpartitioning\(.*, (\d+)\)", "".join(metrics.plans)),
            )
        )

    monkeypatch.setattr("tallymart.runtime.KEY_FILE_BYTES", 2**12)
    assert count_shuffle_partitions(20_000) > 2 * count_shuffle_partitions(10)
