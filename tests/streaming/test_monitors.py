from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from tallymart.streaming.monitors import (
    CHANGE_QUALITY,
    EARLY_SHIPMENT_ALERTS,
    change_quality_job,
    early_shipment_job,
    stream_shipment_before_order,
)
from tests.support.compare import assert_same_rows, run_sql_definition, collect_sorted
from tests.support.rows import (
    append_to_landing,
    insert,
    make_order,
    make_shipment,
    write_landing,
)
from tests.support.work import recorded_work


@pytest.mark.parametrize(
    ("new_job", "output", "definition"),
    [
        (change_quality_job, CHANGE_QUALITY, "stream_change_quality"),
        (early_shipment_job, EARLY_SHIPMENT_ALERTS, "stream_shipment_before_order"),
    ],
)
def test_late_changes_are_counted_and_batch_replay_is_idempotent(
    spark, trickle, target, new_job, output, definition
):
    for delivery in range(trickle.deliveries):
        trickle.deliver_next()
        job = new_job(spark, trickle.source, target)
        repeats = 2 if delivery == 1 else 1
        warehouse = replace(job, steps=[*job.steps] * repeats).run_pending()
    assert_same_rows(
        warehouse.read(output), run_sql_definition(definition, trickle.source)
    )


def test_shipment_joins_orders_committed_within_48_hours_before_or_after(
    spark, inbox, target
):
    shipped_at = datetime(2025, 3, 28, 9)
    join_window = timedelta(hours=48)
    shipment_change = insert(
        1, make_shipment("S1", "O1", shipment_date="2/1/2025"), committed_at=shipped_at
    )
    source = write_landing(inbox, shipment_changes=[shipment_change])
    assert stream_shipment_before_order(spark, source, target).isEmpty()

    outside_window = join_window + timedelta(microseconds=1)
    time_offsets = {
        1: -outside_window,
        2: -join_window,
        3: join_window,
        4: outside_window,
    }
    order_changes = [
        insert(change_id, make_order("O1"), committed_at=shipped_at + time_offset)
        for change_id, time_offset in time_offsets.items()
    ]
    append_to_landing(source, order_changes=order_changes)
    alerts_df = stream_shipment_before_order(spark, source, target)
    assert collect_sorted(alerts_df, "order_change_id") == [(2,), (3,)]


def test_late_change_does_not_scan_intervening_days(spark, inbox, target):
    def make_change(change_id: int, minute: int) -> dict:
        committed_at = datetime(2025, 3, 1) + timedelta(minutes=minute)
        return insert(change_id, make_order("O1"), committed_at=committed_at)

    source = write_landing(
        inbox, order_changes=[make_change(i, i) for i in range(30_000)]
    )
    change_quality_job(spark, source, target).run_pending()
    append_to_landing(
        source,
        order_changes=[
            make_change(7, 7),
            make_change(40_000, 9),
            make_change(40_001, 29_990),
        ],
    )
    with recorded_work(spark) as metrics:
        warehouse = change_quality_job(spark, source, target).run_pending()
    assert 0 < metrics.rows_of["counted_changes"] <= 3_000
    assert (
        warehouse.read(CHANGE_QUALITY).groupBy().sum("insert_count").first()[0]
        == 30_002
    )
