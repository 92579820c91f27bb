import random
from pathlib import Path

import pytest

from tallymart.sources.tables import STAGED, STATE, Table
from tallymart.sources.warehouse import (
    ConcurrentWriteError,
    MissingTableError,
    Warehouse,
)
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.spark import NO_BROADCASTS, make_df, get_physical_plan, setting
from tests.support.work import recorded_work

ITEMS = Table(
    "items", STAGED, {"key": "string", "value": "int"}, key=("key",), cluster="key"
)
OTHERS = Table("others", STAGED, ITEMS.columns)


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, ITEMS.schema, rows)


def test_tables_are_committed_atomically_on_context_exit(spark, target, items):
    with Warehouse(spark, target) as warehouse:
        warehouse.write(ITEMS, items(("a", 1)))
        warehouse.write(OTHERS, items(("b", 2)))
        assert Warehouse(spark, target).tables == []
    reopened = Warehouse(spark, target)
    assert reopened.tables == [ITEMS, OTHERS]
    assert collect_sorted(reopened.read(ITEMS)) == [("a", 1)]


def test_failed_job_leaves_committed_tables_unchanged(spark, target, items):
    with Warehouse(spark, target) as warehouse:
        warehouse.write(ITEMS, items(("a", 1)))
    with pytest.raises(RuntimeError), Warehouse(spark, target) as warehouse:
        warehouse.write(ITEMS, items(("a", 2)))
        raise RuntimeError
    reopened = Warehouse(spark, target)
    assert collect_sorted(reopened.read(ITEMS)) == [("a", 1)]
    assert ["/v2-" in folder for folder in reopened.unused_folders()] == [True]


def test_table_can_be_overwritten_by_query_on_itself(spark, target, items):
    warehouse = Warehouse(spark, target)
    original_df = warehouse.write(ITEMS, items(("a", 1)))
    updated_df = warehouse.write(
        ITEMS, original_df.selectExpr("value + 1 AS value", "key")
    )
    assert (collect_sorted(original_df), collect_sorted(updated_df)) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_conflicting_commit_raises_concurrent_write_error(spark, target, items):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    with first_writer:
        first_writer.write(ITEMS, items(("fast", 1)))
    with pytest.raises(ConcurrentWriteError), second_writer:
        second_writer.write(ITEMS, items(("slow", 1)))
    assert collect_sorted(Warehouse(spark, target).read(ITEMS)) == [("fast", 1)]


def test_finds_latest_version_across_manifest_folders(spark, target, monkeypatch):
    monkeypatch.setattr("tallymart.sources.warehouse.MANIFESTS_PER_FOLDER", 2)
    for _ in range(5):
        with Warehouse(spark, target) as warehouse:
            warehouse.rewind_streams()
    # A job that failed mid-commit may have left the next manifest folder empty.
    Path(target, "_manifests", "0000003").mkdir()
    assert Warehouse(spark, target).version == 5


def test_only_state_tables_can_be_read_before_first_write(spark, target):
    warehouse = Warehouse(spark, target)
    assert collect_sorted(warehouse.read(Table("seen", STATE, ITEMS.columns))) == []
    with pytest.raises(MissingTableError, match="items"):
        warehouse.read(ITEMS)


def test_upsert_does_not_rewrite_existing_data_files(spark, target, items):
    warehouse = Warehouse(spark, target)
    base_df = warehouse.write(
        ITEMS, items(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5))
    )
    warehouse.upsert(
        ITEMS, items(("a", 9), ("b", 0), ("d", 9), (None, 9)), delete_if="value = 0"
    )
    patched_df = warehouse.read(ITEMS)
    assert set(base_df.inputFiles()) < set(patched_df.inputFiles())
    assert collect_sorted(patched_df) == [(None, 9), ("a", 9), ("c", 4), ("d", 9)]

    warehouse.compact(ITEMS)
    assert "Join" not in get_physical_plan(warehouse.read(ITEMS))
    assert_same_rows(warehouse.read(ITEMS), patched_df)


@pytest.mark.usefixtures("either_join")
def test_patch_sequence_matches_in_memory_model(spark, target, items):
    rng = random.Random(4)
    warehouse = Warehouse(spark, target)
    keys = [None, *"abcdefghijk"]
    expected = [(key, 0) for key in keys * 2]
    warehouse.write(ITEMS, items(*expected))
    for step in range(1, 10):
        warehouse.compact(ITEMS, min_patches=5)
        replaced_keys = rng.sample(keys, 3)
        rows = [(key, step) for key in replaced_keys]
        if step % 3 == 0:
            warehouse.append(ITEMS, items(*rows))
            replaced_keys = []
        elif step % 3 == 1:
            warehouse.upsert(ITEMS, items(*rows))
        else:
            rows = rows[:1] * 2
            warehouse.replace_keys(
                ITEMS, make_df(spark, "key string", zip(replaced_keys)), items(*rows)
            )
        expected = [row for row in expected if row[0] not in replaced_keys] + rows

    assert_same_rows(warehouse.read(ITEMS), items(*expected))
    assert_same_rows(
        warehouse.read(ITEMS, among=make_df(spark, "value int", [(0,), (7,)])),
        items(*(row for row in expected if row[1] in (0, 7))),
    )
    assert len(warehouse.unused_folders()) == 6


def test_heavily_patched_table_scans_base_files_once(spark, target):
    warehouse = Warehouse(spark, target)
    df = spark.range(10_000).selectExpr("string(id) AS key", "0 AS value")
    warehouse.write(ITEMS, df)
    warehouse.upsert(ITEMS, df.filter("key LIKE '%7'"))
    with setting(spark, NO_BROADCASTS), recorded_work(spark) as metrics:
        assert len(collect_sorted(warehouse.read(ITEMS))) == 10_000
    assert metrics.rows_read == 10_000 + 2 * 1_000


def test_replace_where_deletes_only_previously_written_rows(spark, target, items):
    with Warehouse(spark, target) as warehouse:
        warehouse.write(ITEMS, items(("a", 0), ("b", 1), ("c", None), ("d", 2)))
        warehouse.upsert(ITEMS, items(("b", 0)))
        warehouse.replace_where(ITEMS, "value = 0", items(("e", 0), ("f", 0)))
        warehouse.upsert(ITEMS, items(("d", 0), ("f", 3)))
    reopened = Warehouse(spark, target)
    patched_rows = collect_sorted(reopened.read(ITEMS))
    reopened.compact(ITEMS)
    assert (
        patched_rows
        == collect_sorted(reopened.read(ITEMS))
        == [("c", None), ("d", 0), ("e", 0), ("f", 3)]
    )


def test_unpatched_table_is_copied_without_shuffle(spark, target, items):
    source_warehouse = Warehouse(spark, f"{target}/origin")
    target_warehouse = Warehouse(spark, f"{target}/copy")
    source_df = source_warehouse.write(ITEMS, items(("b", 1), ("a", 2), (None, 3)))
    with setting(spark, NO_BROADCASTS), recorded_work(spark) as metrics:
        target_warehouse.copy_from(source_warehouse, ITEMS)
    assert not any("Exchange" in plan for plan in metrics.plans)
    assert_same_rows(target_warehouse.read(ITEMS), source_df)
