import os
import time
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tallymart.plans.staging.entities import INVENTORY, ORDERS
from tallymart.runtime import materialize, run_concurrently
from tallymart.sources.landing import Landing
from tallymart.sources.tables import STATE, Table
from tallymart.streaming import runner
from tallymart.streaming.runner import ChangeJob
from tests.support.compare import collect_sorted
from tests.support.rows import (
    append_to_landing,
    insert,
    make_order,
    make_inventory,
    write_landing,
)


@pytest.fixture
def source(inbox) -> str:
    return write_landing(inbox, order_changes=[insert(1, make_order("O1"))])


@pytest.fixture
def batches() -> list[dict]:
    return []


@pytest.fixture
def new_job(spark, source, target, batches):
    """Return a factory for jobs that record each batch's change IDs, then run any extra steps."""

    def record_change_ids(_, changes) -> None:
        change_ids = {
            entity.name: collect_sorted(df, "change_id")
            for entity, df in changes.items()
        }
        batches.append(
            {name: [row[0] for row in rows] for name, rows in change_ids.items()}
        )

    def make_job(*steps, **options) -> ChangeJob:
        landing = Landing(spark, source)
        return ChangeJob(
            "noting",
            landing,
            target,
            [ORDERS, INVENTORY],
            [record_change_ids, *steps],
            **options
        )

    return make_job


def test_run_processes_only_changes_since_previous_run(new_job, source, batches):
    job = new_job()
    assert batches == []
    job.run_pending()
    new_job().run_pending()
    append_to_landing(source, order_changes=[insert(2, make_order("O2"))])
    append_to_landing(source, inventory_changes=[insert(7, make_inventory("I1", "P1"))])
    new_job().run_pending()
    assert batches == [{"ORDERS": [1]}, {"ORDERS": [2], "INVENTORY": [7]}]


def test_failed_batch_is_reprocessed_on_next_run(new_job, batches):
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        new_job(lambda *_: 1 / 0).run_pending()
    new_job().run_pending()
    assert batches == [{"ORDERS": [1]}] * 2


def test_file_with_old_modification_time_is_not_skipped(new_job, inbox, batches):
    new_job().run_pending()
    existing_files = set(inbox.rglob("part-*"))
    append_to_landing(inbox, order_changes=[insert(2, make_order("O2"))])
    (late_file,) = set(inbox.rglob("part-*")) - existing_files
    os.utime(late_file, (1e9, 1e9))
    new_job().run_pending()
    assert batches == [{"ORDERS": [1]}, {"ORDERS": [2]}]


def test_max_batch_bytes_splits_backlog_into_multiple_batches(new_job, source, batches):
    append_to_landing(source, order_changes=[insert(2, make_order("O2"))])
    new_job(max_batch_bytes=1).run_pending()
    assert sorted(batch["ORDERS"] for batch in batches) == [[1], [2]]


def test_reload_fails_running_job_and_next_run_replays_from_start(new_job, batches):
    def simulate_reload(warehouse, _) -> None:
        warehouse.rewind_streams()

    with pytest.raises(StreamingQueryException, match="was reloaded"):
        new_job(simulate_reload, lambda *_: None).run_pending()
    new_job().run_pending()
    assert batches == [{"ORDERS": [1]}] * 2


def test_scheduled_job_processes_changes_as_they_arrive(new_job, source, batches):
    query = new_job().start(every="1 second")
    try:
        query.processAllAvailable()
        append_to_landing(source, order_changes=[insert(2, make_order("O2"))])
        # Wait twice: a trigger that started before the append may find no new data and end the first wait.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert batches == [{"ORDERS": [1]}, {"ORDERS": [2]}]


def test_batch_cleans_up_only_its_own_scratch_files(spark, new_job):
    scratch_files = []

    def record_scratch_files(_, changes) -> None:
        for df in [
            changes[ORDERS],
            *run_concurrently(spark, lambda: materialize(spark.range(3))),
        ]:
            scratch_files.extend(urlparse(file).path for file in df.inputFiles())
        assert all(map(os.path.exists, scratch_files))

    preexisting_df = materialize(spark.range(3))
    new_job(record_scratch_files).run_pending()
    assert scratch_files and not any(map(os.path.exists, scratch_files))
    assert preexisting_df.count() == 3


def test_tables_are_compacted_at_job_start_and_never_within_a_batch(
    new_job, source, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_PATCHES", 2)
    state_table = Table("seen", STATE, {"change_id": "bigint"})
    for change_id in (2, 3):
        append_to_landing(source, order_changes=[insert(change_id, make_order("O1"))])
    job = new_job(
        lambda batch_warehouse, changes: batch_warehouse.append(
            state_table, changes[ORDERS]
        ),
        max_batch_bytes=1,
    )

    assert job.run_pending().unused_folders() == []
    warehouse = job.run_pending()
    assert len(warehouse.unused_folders()) == 3
    assert collect_sorted(warehouse.read(state_table)) == [(1,), (2,), (3,)]


def test_follow_restarts_query_without_interrupting_running_batch(
    new_job, batches, monkeypatch
):
    monkeypatch.setattr(runner, "SECONDS_BETWEEN_COMPACTIONS", 2)
    original_start = ChangeJob.start

    def start_unless_done(job: ChangeJob, every: str):
        if completed_batches:
            raise InterruptedError
        return original_start(job, every)

    completed_batches = []
    monkeypatch.setattr(ChangeJob, "start", start_unless_done)
    with pytest.raises(InterruptedError):
        new_job(lambda *_: completed_batches.append(time.sleep(3))).follow()
    new_job().run_pending()
    assert batches == [{"ORDERS": [1]}]
