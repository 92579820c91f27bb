import pytest

from tallymart.plans.staging.load import stg_events
from tallymart.streaming.summaries import stream_latest_event, stream_low_stock
from tests.support.compare import assert_same_rows, run_sql_definition, collect_sorted
from tests.support.rows import (
    delete,
    append_to_landing,
    make_event,
    insert,
    make_inventory,
    update,
    write_landing,
)


@pytest.mark.parametrize("job", [stream_latest_event, stream_low_stock])
def test_incremental_summary_matches_sql_definition(spark, trickle, target, job):
    for _ in range(trickle.deliveries):
        trickle.deliver_next()
        summary_df = job(spark, trickle.source, target)
    assert_same_rows(summary_df, run_sql_definition(job.__name__, trickle.source))


def test_latest_event_is_recomputed_when_event_is_reassigned_or_deleted(
    spark, inbox, target
):
    later_timestamp = {"event_timestamp": "2025-03-02T10:00:00"}
    events = [
        make_event("E1", "O1"),
        make_event("E2", "O1", **later_timestamp),
        make_event("E3", "O2"),
    ]
    source = write_landing(inbox, raw_events_json=events)
    columns = ("order_id", "event_id", "event_count")
    summary_df = stream_latest_event(spark, source, target)
    assert collect_sorted(summary_df, *columns) == [("O1", "E2", 2), ("O2", "E3", 1)]

    update_changes = update(1, events[1], make_event("E2", "O3", **later_timestamp))
    append_to_landing(source, event_changes=[*update_changes, delete(3, events[2])])
    summary_df = stream_latest_event(spark, source, target)
    assert collect_sorted(summary_df, *columns) == [("O1", "E1", 1), ("O3", "E2", 1)]


def test_low_stock_adds_products_at_reorder_level_and_removes_those_above(spark, inbox):
    stock_levels = {"falls": (11, 10), "stays low": (10, 0), "recovers": (10, 11)}
    deleted_row = make_inventory("I9", "loses its record", 0)
    initial_rows = [
        make_inventory(key, key, before) for key, (before, _) in stock_levels.items()
    ]
    updated_rows = [
        make_inventory(key, key, after) for key, (_, after) in stock_levels.items()
    ]
    changes = [insert(change_id, row) for change_id, row in enumerate(updated_rows)]
    source = write_landing(
        inbox,
        raw_inventory=[*initial_rows, deleted_row],
        inventory_changes=[*changes, delete(9, deleted_row)],
    )
    low_stock_df = stream_low_stock(spark, source)
    assert collect_sorted(low_stock_df) == [
        ("falls", 10, 10, False),
        ("stays low", 0, 10, True),
    ]


def test_summary_rejects_target_with_staged_table_owned_by_another_job(
    spark, empty, target
):
    stg_events(spark, empty, target)
    with pytest.raises(ValueError, match="target of its own"):
        stream_latest_event(spark, empty, target)
